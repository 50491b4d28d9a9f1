"""Landing game files into season-partitioned tables, incrementally and restartably.

``ingest_game_files`` validates every new file, quarantines the bad ones with their
status, keeps one document per game (earliest landed, ties to the smallest path) and
writes accepted documents, parsed, under ``season=``. ``build_shot_features`` turns
accepted games that have no feature rows yet into feature rows. Both append through
:class:`~rinklab.sources.store.CommittedTables`, so a stopped run can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rinklab.operators.features import FEATURE_COLUMNS, complex_features
from rinklab.operators.plays import explode_plays
from rinklab.sources.documents import season_of, with_document
from rinklab.session import checkpoint_root
from rinklab.sources.store import CommittedTables, run_id_of

LEDGER_SCHEMA = "path string, landed_at timestamp, game_id bigint, status string, season int"


def ingest_game_files(game_files: DataFrame, root: str) -> DataFrame:
    """Land new files and return the status of every file landed so far.

    Writes under ``root``: ``games`` (accepted documents, parsed, by season), ``quarantine``
    (rejected files with their status) and ``ledger`` (one status row per file).
    """
    spark = game_files.sparkSession
    tables = CommittedTables(spark, root)
    ledger = tables.read("ledger", LEDGER_SCHEMA)
    new = game_files.select("path", "landed_at", "body").join(ledger.select("path"), "path", "left_anti")
    run = run_id_of(new, "path")
    if run is not None:
        checked = with_document(new).cache()
        accepted_before = ledger.filter(F.col("status") == "accepted").select("game_id")
        ok = checked.filter(F.col("status") == "ok")
        # The earliest copy per game is a partially aggregated minimum, and it is joined back by
        # game_id, so a game landed many times is reduced map-side and AQE can split it in the join.
        first_copy = ok.groupBy("game_id").agg(F.min(F.struct("landed_at", "path")).alias("_min"))
        ranked = (
            ok.join(first_copy, "game_id")
            .join(accepted_before.withColumn("_seen", F.lit(True)), "game_id", "left")
            .withColumn(
                "_first",
                (F.col("landed_at") == F.col("_min.landed_at")) & (F.col("path") == F.col("_min.path"))
                & F.col("_seen").isNull(),
            )
        )
        valid_rows = ranked.select(
            "path", "landed_at", "game_id",
            F.when(F.col("_first"), "accepted").otherwise("duplicate").alias("status"),
            season_of(F.col("game_id")).alias("season"),
        )
        bad_rows = checked.filter(F.col("status") != "ok").select(
            "path", "landed_at", "game_id", "status", F.lit(None).cast("int").alias("season")
        )
        statuses = valid_rows.unionByName(bad_rows).cache()
        games = ranked.filter("_first").select(
            "game_id", season_of(F.col("game_id")).alias("season"), "path", "landed_at", "doc"
        )
        tables.write("games", games, run, ["season"], ["game_id"])
        tables.write("quarantine", checked.filter(F.col("status") != "ok").select("path", "landed_at", "status", "body"), run)
        tables.write("ledger", statuses, run)
        tables.commit(run)
        checked.unpersist()
        statuses.unpersist()
    return tables.read("ledger", LEDGER_SCHEMA)


def accepted_games(spark: SparkSession, root: str) -> DataFrame:
    """Committed accepted documents (``game_id``, ``season``, ``path``, ``landed_at``, ``doc``)."""
    df = CommittedTables(spark, root).read("games")
    if df is None:
        raise FileNotFoundError(f"no ingested games under {root}")
    return df


def of_games(rows: DataFrame, seasons: Sequence[int] | None = None, game_ids: Sequence[int] | None = None) -> DataFrame:
    """The rows of some seasons or games of a stored table; only their partitions, and the files that may hold them, are read."""
    if game_ids is not None:
        ids = sorted({int(g) for g in game_ids})
        rows = rows.filter(F.col("game_id").isin(ids))
        seasons = sorted({g // 1_000_000 for g in ids} & set(seasons if seasons is not None else [g // 1_000_000 for g in ids]))
    if seasons is not None:
        rows = rows.filter(F.col("season").isin([int(s) for s in seasons]))
    return rows


def stored_features(spark: SparkSession, root: str, seasons: Sequence[int] | None = None, game_ids: Sequence[int] | None = None) -> DataFrame:
    """Feature rows that :func:`build_shot_features` has written under ``root``, of all, some seasons' or some games' shots."""
    df = CommittedTables(spark, root).read("features")
    if df is None:
        raise FileNotFoundError(f"no shot features under {root}")
    return of_games(df, seasons, game_ids).select(*FEATURE_COLUMNS)


def build_shot_features(games: DataFrame, root: str) -> DataFrame:
    """Append feature rows of games without any yet; return every committed feature row."""
    spark = games.sparkSession
    tables = CommittedTables(spark, root)
    done = tables.read("features")
    todo = games if done is None else games.join(done.select("game_id").distinct(), "game_id", "left_anti")
    run = run_id_of(todo.select("game_id"), "game_id")
    if run is not None:
        feats = complex_features(explode_plays(todo))
        tables.write("features", feats, run, ["season"], ["game_id", "play_idx"])
        tables.commit(run)
    out = tables.read("features")
    if out is None:
        return complex_features(explode_plays(games.limit(0)))
    return out.select(*FEATURE_COLUMNS)


def write_games_incremental(features: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Append feature rows of games not yet in ``target`` (matched by game_id); return them.

    Games already present are never rewritten. The rows written are checkpointed first, so
    the returned table is exactly what this run appended.
    """
    spark = features.sparkSession
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    try:
        present = reader.format(fmt).load(target).select("game_id").distinct()
        new = features.join(present, "game_id", "left_anti")
    except AnalysisException:
        new = features
    checkpoint_root(spark)
    new = new.checkpoint(eager=True)
    if not new.isEmpty():
        writer = new.write.mode("append").partitionBy("season")
        if fmt == "csv":
            writer.option("header", True).csv(target)
        else:
            writer.format(fmt).save(target)
    return new


def combine_seasons(spark: SparkSession, folder: str, seasons: Sequence[int] | None = None, out: str | None = None) -> DataFrame:
    """Union all season parts of a season-partitioned table, aligned by column name.

    Parts lacking a column contribute nulls for it. With ``out`` the result is written once
    and read back.
    """
    df = spark.read.option("mergeSchema", "true").option("basePath", folder).parquet(folder)
    if seasons is not None:
        df = df.filter(F.col("season").isin([int(s) for s in seasons]))
    if out is not None:
        df.write.mode("errorifexists").parquet(out)
        return spark.read.parquet(out)
    return df
