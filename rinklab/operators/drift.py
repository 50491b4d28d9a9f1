"""How far the model inputs of a season have moved from those of all earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.functions.ranking import running_totals
from rinklab.operators.prep import CATEGORICAL, FEATURE_SETS
from rinklab.session import checkpoint_root

DRIFT = "season int, feature string, n bigint, n_before bigint, missing double, missing_before double, drift double"


def feature_drift(features: DataFrame) -> DataFrame:
    """One row per feature and season but the first: sizes, shares of missing values, and the drift between 0 and 1.

    For numbers, drift is the largest distance between the two cumulative distributions (the Kolmogorov-Smirnov statistic), for
    categories half the summed difference of the levels' shares; it is null if a side has no values. Values are counted per season in one
    aggregation, so shots are read once and what is ranked are different values.
    """
    spark = features.sparkSession
    numeric = list(FEATURE_SETS["full"][0])
    names = [*numeric, *CATEGORICAL]
    checkpoint_root(spark)
    rows = features.select("season", *[F.col(c).cast("double").alias(c) for c in numeric], *CATEGORICAL).checkpoint(eager=True)
    seasons = [r[0] for r in rows.where("season IS NOT NULL").select("season").distinct().orderBy("season").collect()]
    if len(seasons) < 2:
        return spark.createDataFrame([], DRIFT)
    of = [f"s{i}" for i in range(len(seasons))]

    def counted(columns: list[str], value: str) -> DataFrame:
        """Occurrences of each value of each column in every season; null is a value here."""
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        long = rows.selectExpr("season", f"stack({len(columns)}, {pairs}) AS (feature, {value})")
        return long.groupBy("feature", value).agg(*[F.count_if(F.col("season") == s).alias(c) for s, c in zip(seasons, of)])

    numbers, levels = counted(numeric, "value"), counted(list(CATEGORICAL), "level")
    sizes = numbers.unionByName(levels, allowMissingColumns=True).groupBy("feature").agg(
        *[F.sum(c).alias(f"all_{c}") for c in of],
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull() | F.col("level").isNotNull(), F.col(c))), F.lit(0)).alias(f"n_{c}") for c in of],
    ).checkpoint(eager=True)

    def before(prefix: str, i: int):
        return sum((F.col(f"{prefix}{c}") for c in of[1:i]), F.col(f"{prefix}{of[0]}"))

    def distance(prefix: str, i: int):
        """Between the shares of season ``i`` and of all earlier ones."""
        return F.abs(F.try_divide(F.col(f"{prefix}{of[i]}").cast("double"), F.col(f"n_{of[i]}"))
                     - F.try_divide(before(prefix, i).cast("double"), before("n_", i)))

    later = range(1, len(seasons))
    ranked = running_totals(numbers.where("value IS NOT NULL"), [("value", True)], of, group=["feature"]).join(sizes, "feature")
    moved = ranked.groupBy("feature").agg(*[F.max(distance("_cum_", i)).alias(f"d{i}") for i in later])
    shares = levels.where("level IS NOT NULL").join(sizes, "feature")
    moved = moved.unionByName(shares.groupBy("feature").agg(*[(F.sum(distance("", i)) / 2).alias(f"d{i}") for i in later]))

    per_season = F.array(*[
        F.struct(
            F.lit(seasons[i]).cast("int").alias("season"), F.col(f"n_{of[i]}").alias("n"), before("n_", i).alias("n_before"),
            ((F.col(f"all_{of[i]}") - F.col(f"n_{of[i]}")) / F.col(f"all_{of[i]}")).alias("missing"),
            ((before("all_", i) - before("n_", i)) / before("all_", i)).alias("missing_before"),
            F.col(f"d{i}").alias("drift"),
        ) for i in later
    ])
    return sizes.where(F.col("feature").isin(names)).join(moved, "feature", "left").select("feature", F.inline(per_season)).select(
        "season", "feature", "n", "n_before", "missing", "missing_before", "drift"
    )
