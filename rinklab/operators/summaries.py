"""Shot summaries behind the season charts: tallies, distance and angle bins, histograms, audits.

Every summary reduces the shot table with partial (map-side) aggregation first; only the
small per-bin tables are joined or reshaped. Equal-width histograms need the value range
before binning, which is one small aggregate whose two numbers go to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.session import checkpoint_root
from rinklab.functions.binning import histogram_bin, histogram_bin_hi, histogram_bin_lo, histogram_edges, width_bins


def _season_filter(df: DataFrame, season: int | None) -> DataFrame:
    if season is None:
        return df
    return df.filter(F.floor(F.col("game_id") / F.lit(1000000)) == season)


def shot_type_tally(shots: DataFrame, season: int | None = None) -> DataFrame:
    """Shots (goals included), goals and non-goals per non-null shot type."""
    goals = F.count_if(F.col("event_type") == "goal")
    return (
        _season_filter(shots, season)
        .filter(F.col("shot_type").isNotNull())
        .groupBy("shot_type")
        .agg(F.count(F.lit(1)).alias("shots"), goals.alias("goals"))
        .withColumn("non_goals", F.col("shots") - F.col("goals"))
    )


def _with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", F.floor(F.col("game_id") / F.lit(1000000)).cast("int"))


def outcomes_by_distance(distances: DataFrame, width: int = 5) -> DataFrame:
    """Shots, goals and misses per right-closed 5-foot distance bin, per season."""
    binned = width_bins(
        _with_season(distances), "distance", ["season"], {"shots": F.lit(1), "goals": F.col("is_goal")}, width
    )
    return binned.select(
        "season", "bin_lo", "bin_hi", "shots", "goals", (F.col("shots") - F.col("goals")).alias("misses")
    )


def goal_pct_by_type_distance(distances: DataFrame, width: int = 5) -> DataFrame:
    """Goal fraction and its log10 form per season, shot type and distance bin.

    Edges come from each season's largest distance over all its rows; every shot type
    present that season appears in every bin.
    """
    base = _with_season(distances).filter(F.col("distance").isNotNull() & ~F.isnan("distance"))
    sums = {"shots": F.col("_typed"), "goals": F.col("_typed") * F.col("is_goal")}
    # Untyped rows take part in the edges only: they carry zero weight and a stand-in type.
    rows = base.withColumns(
        {
            "_typed": F.col("shot_type").isNotNull().cast("int"),
            "shot_type": F.col("shot_type"),
        }
    )
    binned = width_bins(rows, "distance", ["season", "shot_type"], sums, width, edges_by=["season"])
    binned = binned.filter(F.col("shot_type").isNotNull())
    frac = F.try_divide(F.col("goals").cast("double"), F.col("shots").cast("double"))
    return binned.select(
        "season", "shot_type", "bin_lo", "bin_hi", "shots", "goals",
        frac.alias("goal_fraction"),
        F.log10(frac + F.lit(0.001)).alias("log_fraction"),
    )


def goal_pct_pivot(goal_pct: DataFrame) -> DataFrame:
    """The chart's pivot: one row per season and shot type, one column per bin's lower edge."""
    return goal_pct.groupBy("season", "shot_type").pivot("bin_lo").agg(F.first("goal_fraction"))


def goal_rate_by_distance(features: DataFrame, season: int | None = None, width: int = 5) -> DataFrame:
    """Shots, mean label and bin midpoint per right-closed distance bin."""
    return _goal_rate(_season_filter(features, season), "distance_from_net", width, origin_from_min=False)


def goal_rate_by_angle(features: DataFrame, season: int | None = None, width: int = 5) -> DataFrame:
    """Shots, mean label and bin midpoint per right-closed angle bin, origin trunc(min) - 5."""
    return _goal_rate(_season_filter(features, season), "angle_from_net", width, origin_from_min=True)


def _goal_rate(df: DataFrame, value: str, width: int, origin_from_min: bool) -> DataFrame:
    rows = df.withColumn("_all", F.lit(1))
    binned = width_bins(rows, value, ["_all"], {"shots": F.lit(1), "goals": F.col("is_goal")}, width, origin_from_min)
    return binned.select(
        "bin_lo", "bin_hi",
        ((F.col("bin_lo") + F.col("bin_hi")) / 2).alias("bin_mid"),
        "shots",
        F.try_divide(F.col("goals").cast("double"), F.col("shots").cast("double")).alias("goal_rate"),
    )


def _narrow(rows: DataFrame) -> DataFrame:
    """Materialise the few columns a histogram needs, so the range and the counts share one read."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def _value_range(df: DataFrame, value: str, by: Sequence[str] = ()) -> list:
    return df.groupBy(*by).agg(F.min(value).alias("lo"), F.max(value).alias("hi")).collect()


def shot_histogram(features: DataFrame, variable: str = "distance_from_net", bins: int = 30) -> DataFrame:
    """Equal-width counts of one variable per goal label, on edges shared by both labels."""
    rows = _narrow(features.filter(F.col(variable).isNotNull() & ~F.isnan(variable)).select(
        F.col(variable).alias("v"), "is_goal"
    ))
    rng = _value_range(rows, "v")
    if not rng or rng[0]["lo"] is None:
        return _empty_histogram(features, variable)
    lo, hi = histogram_edges(float(rng[0]["lo"]), float(rng[0]["hi"]), bins)
    counts = rows.groupBy("is_goal", histogram_bin(F.col("v"), lo, hi, bins).alias("bin")).count()
    labels = counts.select("is_goal").distinct()
    frame = labels.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = frame.join(counts, ["is_goal", "bin"], "left")
    return out.select(
        F.lit(variable).alias("variable"),
        F.col("is_goal").cast("int").alias("is_goal"),
        "bin",
        histogram_bin_lo(F.col("bin"), lo, hi, bins).alias("bin_lo"),
        histogram_bin_hi(F.col("bin"), lo, hi, bins).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("shots"),
    )


def _empty_histogram(features: DataFrame, variable: str) -> DataFrame:
    return features.limit(0).select(
        F.lit(variable).alias("variable"), F.col("is_goal").cast("int"), F.lit(0).alias("bin"),
        F.lit(0.0).alias("bin_lo"), F.lit(0.0).alias("bin_hi"), F.lit(0).cast("bigint").alias("shots"),
    )


def shot_histogram_2d(features: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of shots on a bins x bins grid of distance by angle; every cell appears."""
    rows = _narrow(features.filter(
        F.col("distance_from_net").isNotNull() & F.col("angle_from_net").isNotNull()
        & ~F.isnan("distance_from_net") & ~F.isnan("angle_from_net")
    ).select("distance_from_net", "angle_from_net"))
    rng = rows.agg(
        F.min("distance_from_net").alias("dlo"), F.max("distance_from_net").alias("dhi"),
        F.min("angle_from_net").alias("alo"), F.max("angle_from_net").alias("ahi"),
    ).collect()[0]
    spark = features.sparkSession
    if rng["dlo"] is None:
        return spark.createDataFrame([], "distance_bin int, angle_bin int, distance_lo double, angle_lo double, shots bigint")
    dlo, dhi = histogram_edges(float(rng["dlo"]), float(rng["dhi"]), bins)
    alo, ahi = histogram_edges(float(rng["alo"]), float(rng["ahi"]), bins)
    counts = rows.groupBy(
        histogram_bin(F.col("distance_from_net"), dlo, dhi, bins).alias("distance_bin"),
        histogram_bin(F.col("angle_from_net"), alo, ahi, bins).alias("angle_bin"),
    ).count()
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("distance_bin"))
    grid = axis.withColumn("angle_bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, ["distance_bin", "angle_bin"], "left")
    return out.select(
        "distance_bin", "angle_bin",
        histogram_bin_lo(F.col("distance_bin"), dlo, dhi, bins).alias("distance_lo"),
        histogram_bin_lo(F.col("angle_bin"), alo, ahi, bins).alias("angle_lo"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("shots"),
    )


def empty_net_histogram(features: DataFrame, bins: int = 30, empty_net_weight: int = 10) -> DataFrame:
    """Goal counts by distance for empty-net and defended goals, each on its own edges."""
    goals = _narrow(features.filter(
        (F.col("is_goal") == 1) & F.col("distance_from_net").isNotNull() & ~F.isnan("distance_from_net")
    ).select("empty_net", "distance_from_net"))
    ranges = {bool(r["empty_net"]): histogram_edges(float(r["lo"]), float(r["hi"]), bins)
              for r in _value_range(goals.withColumnRenamed("distance_from_net", "v"), "v", ["empty_net"])}
    spark = features.sparkSession
    if not ranges:
        return spark.createDataFrame([], "empty_net boolean, bin int, bin_lo double, bin_hi double, goals bigint, weighted_goals bigint")

    def pick(which: int) -> tuple:
        lo = F.lit(None).cast("double")
        hi = F.lit(None).cast("double")
        for flag, (a, b) in ranges.items():
            lo = F.when(F.col("empty_net") == flag, F.lit(a)).otherwise(lo)
            hi = F.when(F.col("empty_net") == flag, F.lit(b)).otherwise(hi)
        return lo, hi

    lo, hi = pick(0)
    counts = goals.groupBy("empty_net", histogram_bin(F.col("distance_from_net"), lo, hi, bins).alias("bin")).count()
    frame = spark.createDataFrame([(flag,) for flag in ranges], "empty_net boolean").withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    out = frame.join(counts, ["empty_net", "bin"], "left")
    n = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        "empty_net", "bin",
        histogram_bin_lo(F.col("bin"), lo, hi, bins).alias("bin_lo"),
        histogram_bin_hi(F.col("bin"), lo, hi, bins).alias("bin_hi"),
        n.alias("goals"),
        F.when(F.col("empty_net"), n * empty_net_weight).otherwise(n).alias("weighted_goals"),
    )


def long_range_goal_audit(features: DataFrame, threshold: float = 150.0) -> DataFrame:
    """Goals on a defended net from beyond ``threshold`` feet: suspected coordinate errors."""
    return features.filter(
        (F.col("is_goal") == 1) & ~F.col("empty_net") & (F.col("distance_from_net") > threshold)
    ).select("game_id", "play_idx", "event_id", "team_id", "period", "x_coord", "y_coord", "net_x", "distance_from_net")
