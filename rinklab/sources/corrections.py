"""Bring the stored feature table up to date with games that were fetched again after a correction.

Feature rows are never rewritten in place. A corrected game's new rows are appended with the path of the document they
come from, together with a row that names this version. Readers take each game from its latest version, so all
rows of a game change together and those of other games stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.operators.features import FEATURE_COLUMNS, complex_features
from rinklab.operators.plays import explode_plays
from rinklab.sources.documents import choose_documents, name_matches_game_json, season_of, with_document
from rinklab.sources.ingest import accepted_games, stored_features
from rinklab.sources.store import CommittedTables, run_id_of

VERSIONS = "game_id bigint, landed_at timestamp, path string, content bigint"


def latest_documents(game_files: DataFrame) -> DataFrame:
    """The latest-landed valid document of each game, ties to the smallest path."""
    files = game_files.select("path", "landed_at", "body").filter(name_matches_game_json(F.col("path")))
    return choose_documents(with_document(files), (F.col("landed_at").desc(), F.col("path"))).select("game_id", "path", "landed_at", "doc")


def _newest(versions: DataFrame) -> DataFrame:
    order = F.struct(-F.unix_micros("landed_at"), "path")
    newest = F.min_by(F.struct("landed_at", "path", "content"), order)
    return versions.groupBy("game_id").agg(newest.alias("v")).select("game_id", "v.*")


def apply_game_corrections(game_files: DataFrame, warehouse: str) -> DataFrame:
    """Replace the feature rows of stored games whose latest document differs; returns the whole updated table.

    ``warehouse`` is the folder that ``build_shot_features`` has filled. Files may be given again or in several calls; broken
    ones change nothing, and games that aren't stored yet are left to the ingestion.
    """
    spark = game_files.sparkSession
    tables = CommittedTables(spark, f"{warehouse}/corrections")
    stored = accepted_games(spark, f"{warehouse}/landing").select("game_id", "landed_at", "path", F.xxhash64("doc").alias("content"))
    known = _newest(stored.unionByName(tables.read("versions", VERSIONS)))
    latest = latest_documents(game_files).withColumn("content", F.xxhash64("doc")).join(
        known.select("game_id", F.struct("landed_at", "path", "content").alias("known")), "game_id"
    )
    later = (F.col("landed_at") > F.col("known.landed_at")) | ((F.col("landed_at") == F.col("known.landed_at")) & (F.col("path") < F.col("known.path")))
    changed = latest.filter(later & (F.col("content") != F.col("known.content"))).withColumn("season", season_of(F.col("game_id"))).cache()
    run = run_id_of(changed, "path")
    if run is not None:
        rows = complex_features(explode_plays(changed, keep=("path",)), keep=("path",))
        tables.write("features", rows, run, ["season"], ["game_id", "play_idx"])
        tables.write("versions", changed.select("game_id", "landed_at", "path", "content"), run)
        tables.commit(run)
    changed.unpersist()
    return corrected_features(spark, warehouse)


def corrected_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """The feature table with every game in its latest version."""
    tables = CommittedTables(spark, f"{warehouse}/corrections")
    versions = _newest(tables.read("versions", VERSIONS))
    untouched = stored_features(spark, f"{warehouse}/features").join(versions, "game_id", "left_anti")
    rows = tables.read("features")
    if rows is None:
        return untouched
    return untouched.unionByName(rows.join(versions, ["game_id", "path"], "left_semi").select(*FEATURE_COLUMNS))
