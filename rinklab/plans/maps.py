"""Season shot maps: league and team density surfaces with league comparisons, by season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rinklab.operators import density as dens


def season_fingerprints(normalized: DataFrame) -> DataFrame:
    """Per season: number of shots and an order-free hash of its shot keys."""
    return normalized.groupBy(F.floor(F.col("game_id") / F.lit(1000000)).cast("int").alias("season")).agg(
        F.count(F.lit(1)).alias("shots"), F.sum(F.xxhash64("game_id", "play_idx") % F.lit(1 << 40)).alias("fingerprint")
    )


def season_shot_maps(normalized: DataFrame, out: str) -> DataFrame:
    """Write maps partitioned by season; on a rerun only seasons whose shots changed are rebuilt."""
    spark = normalized.sparkSession
    now = season_fingerprints(normalized).cache()
    try:
        before = spark.read.parquet(f"{out}/_fingerprints")
        changed = now.join(before, ["season", "shots", "fingerprint"], "left_anti")
    except AnalysisException:
        changed = now
    seasons = [r[0] for r in changed.select("season").collect()]
    if seasons:
        surfaces = dens.league_and_team_surfaces(normalized, seasons)
        maps = dens.season_maps(surfaces)
        (maps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season").parquet(f"{out}/maps"))
        now.write.mode("overwrite").parquet(f"{out}/_fingerprints_next")
        spark.read.parquet(f"{out}/_fingerprints_next").write.mode("overwrite").parquet(f"{out}/_fingerprints")
    return spark.read.parquet(f"{out}/maps").select(
        "season", "team_id", "ix", "iy", "team_density", "league_density", "diff", "pct_diff", "max_abs_diff"
    )
