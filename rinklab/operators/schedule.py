"""Which games should exist: candidate ids per season and type, playoff slots, and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLAYOFF_SLOTS = 224  # 4 rounds x 8 matchups x 7 games


def regular_count(season: Column) -> Column:
    """Candidate preseason/regular numbers: 1230 before 2017, 1271 for 2017-2020, 1353 from 2021."""
    return F.when(season < 2017, 1230).when(season <= 2020, 1271).otherwise(1353)


def playoff_number(slot: Column) -> Column:
    """Game number ``0RMG`` of a playoff slot 1..224: round, matchup, game."""
    n = slot - 1
    rnd = F.floor(n / 56) + 1
    matchup = F.pmod(F.floor(n / 7), F.lit(8)) + 1
    game = F.pmod(n, F.lit(7)) + 1
    return rnd * 100 + matchup * 10 + game


def game_manifest(spark: SparkSession, seasons: Sequence[int], game_types: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Candidate game ids (``game_id``, ``season``, ``game_type``, ``slot``) for seasons x types."""
    base = spark.createDataFrame([(int(s), int(t)) for s in seasons for t in game_types], "season int, game_type int")
    last = (
        F.when(F.col("game_type") == 3, F.lit(PLAYOFF_SLOTS))
        .when(F.col("game_type") == 4, F.lit(1))
        .otherwise(regular_count(F.col("season")))
    )
    exploded = base.withColumn("slot", F.explode(F.sequence(F.lit(1), last)))
    number = F.when(F.col("game_type") == 3, playoff_number(F.col("slot"))).otherwise(F.col("slot"))
    return exploded.select(
        (F.col("season").cast("bigint") * 1000000 + F.col("game_type") * 10000 + number).alias("game_id"),
        "season", "game_type", "slot",
    )


def resolve_playoff_games(spark: SparkSession, games: DataFrame, seasons: Sequence[int], slots: Sequence[int]) -> DataFrame:
    """Each requested (season, slot) with the first existing playoff game at or after its id.

    A forward as-of lookup: requested slot ids and existing game ids are ordered together
    within a season and each slot takes the next existing id.
    """
    valid = [int(s) for s in slots if 1 <= int(s) <= PLAYOFF_SLOTS]
    req = spark.createDataFrame([(int(se), s) for se in seasons for s in valid], "season int, slot int").withColumn(
        "slot_game_id", F.col("season").cast("bigint") * 1000000 + 30000 + playoff_number(F.col("slot"))
    )
    existing = games.filter(F.col("game_type") == 3).select("season", "game_id").distinct()
    both = req.select("season", "slot", F.col("slot_game_id").alias("id"), F.lit(None).cast("bigint").alias("game_id")).unionByName(
        existing.select("season", F.lit(None).cast("int").alias("slot"), F.col("game_id").alias("id"), "game_id")
    )
    # Slots sort before an existing game with the same id, so "at or after" includes it.
    w = Window.partitionBy("season").orderBy(F.col("id"), F.col("game_id").asc_nulls_first()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    ahead = both.withColumn("resolved_game_id", F.first("game_id", ignorenulls=True).over(w))
    return ahead.filter(F.col("slot").isNotNull()).select(
        "season", "slot", F.col("id").alias("slot_game_id"), "resolved_game_id"
    )


def pending_games(candidates: DataFrame, checked_files: DataFrame, processed_ids: DataFrame) -> DataFrame:
    """Candidates not processed: 'missing' (no file), 'invalid' (no valid file) or 'unprocessed'."""
    files = checked_files.filter(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.max((F.col("status") == "ok").cast("int")).alias("_valid")
    )
    todo = candidates.join(processed_ids.select("game_id").distinct(), "game_id", "left_anti")
    j = todo.join(files, "game_id", "left")
    reason = F.when(F.col("_valid").isNull(), "missing").when(F.col("_valid") == 0, "invalid").otherwise("unprocessed")
    return j.select("game_id", "season", "game_type", reason.alias("reason"))
