"""Live scoring of games in progress with Structured Streaming.

Landed snapshots (each one the whole game so far) are read as a stream from files or from a table that is a
folder. Two streaming queries share the work.

The first reads snapshots. Every micro-batch, in ``foreachBatch``:

1. parses and validates the snapshots; unusable ones go to a quarantine with their status;
2. turns used snapshots into shot rows (``shots``);
3. keeps, per ``(game_id, event_id)``, the version from the batch's earliest-landed snapshot (ties by file
   name, then array position), so a much-polled game sends each event once;
4. computes features of those events on their own snapshot (the net side uses all shots of that snapshot),
   scores them with a fixed registered model, with the version active when the snapshot landed and, if
   asked, with a trained model, and writes them as ``candidates``.

The second reads the candidates. Its keyed state, which Spark checkpoints, holds the earliest-landed version of every
event of a game. Versions that are new or earlier than the known one go to ``events``, with new team totals in
``team_totals``. The outcome depends on when snapshots landed, not on the order or the batches in which they are
read: a later snapshot never changes an event, and one that landed earlier but is read later does.

Events enter the state after they are scored, and stay there once they are written. All tables are written into partitions of
their ``batch_id`` (overwriting on replay), so a retried batch adds nothing. A batch costs what its own games cost,
however many batches came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from rinklab.operators.features import complex_features
from rinklab.operators.plays import explode_shot_plays, tidy_shots
from rinklab.operators.scoring import probability
from rinklab.plans.training import ModelStore, SavedModel
from rinklab.session import setting
from rinklab.sources.documents import with_document
from rinklab.sources.registry import LogisticModel, find_model, model_versions
from rinklab.sources.schemas import LIVE_SNAPSHOTS, MODEL_REGISTRY

DEFAULT_MODEL = "xg-logit-distance-angle"

# Snapshots that a task holds in memory at once. Each is the text of a whole game, of which the reader would take thousands.
SNAPSHOTS_AT_ONCE = 64

# Bytes of Parquet that a task reads, and what opening a file counts. Spark's usual 128 MB can hold gigabytes of snapshots, as they
# repeat each other and compress a hundredfold. A task sorts all its shots to find the first version of each event.
SPLIT_BYTES = 512 * 1024
FILE_BYTES = 16 * 1024

# Feature columns that the shot rows do not already carry.
FEATURE_ONLY = [
    "distance_from_net", "angle_from_net", "is_goal", "net_x", "net_y", "game_seconds", "last_event_type",
    "last_x_coord", "last_y_coord", "time_from_last_event", "distance_from_last_event", "rebound",
    "change_in_shot_angle", "speed",
]

SHOT_COLUMNS = [
    "file_name", "game_id", "play_idx", "event_id", "event_type", "period", "team_id", "x_coord", "y_coord",
    "shooter_id", "shot_type", "empty_net",
]


EVENTS = (
    "game_id bigint, event_id bigint, first_file_name string, landed_at timestamp, play_idx int, event_type string, team_id bigint, "
    "x_coord double, y_coord double, shot_type string, period int, is_goal int, net_x int, distance_from_net double, "
    "angle_from_net double, model_ref string, probability double, versioned_model_ref string, versioned_probability double, "
    "trained_probability double"
)
TOTALS = "shots bigint, goals bigint, xg double, versioned_xg double"
SHOTS = (
    "file_name string, game_id bigint, play_idx int, event_id bigint, event_type string, period int, team_id bigint, x_coord double, "
    "y_coord double, shooter_id bigint, shot_type string, empty_net boolean, landed_at timestamp"
)
SCHEMAS = {
    "shots": SHOTS, "candidates": EVENTS, "events": EVENTS, "team_totals": f"game_id bigint, team_id bigint, {TOTALS}",
    "quarantine": "file_name string, landed_at timestamp, status string",
}
CHANGES = f"{EVENTS}, {TOTALS}"
# What the state keeps of every event of a game: its version and what it adds to the totals.
KNOWN = (
    "event_id array<bigint>, landed_at array<bigint>, first_file_name array<string>, play_idx array<bigint>, team_id array<bigint>, "
    "is_goal array<bigint>, probability array<double>, versioned_probability array<double>"
)


def versioned_probability(models: list[LogisticModel], landed_at: Column) -> tuple[Column, Column]:
    """(model_ref, probability) of the highest version registered at or before ``landed_at``."""
    ref = F.lit(None).cast("string")
    prob = F.lit(None).cast("double")
    for m in sorted(models, key=lambda m: m.version):
        active = landed_at >= F.lit(m.registered_at)
        ref = F.when(active, F.lit(m.model_ref)).otherwise(ref)
        prob = F.when(active, probability(m)).otherwise(prob)
    return ref, prob


def first_versions(shots: DataFrame, file: str = "file_name") -> DataFrame:
    """Per (game_id, event_id): the row of the earliest-landed snapshot (ties by name, position)."""
    order = F.struct("landed_at", file, "play_idx")
    cols = [c for c in shots.columns if c not in ("game_id", "event_id")]
    first = F.min_by(F.struct(*cols), order)
    return shots.filter(F.col("event_id").isNotNull()).groupBy("game_id", "event_id").agg(first.alias("r")).select(
        "game_id", "event_id", "r.*"
    )


def trained_scores(events: DataFrame, model: SavedModel) -> DataFrame:
    """``events`` with ``trained_probability``, which is null without a team, period or coordinates."""
    key = ["game_id", "event_id"]
    scores = model.score(events.where("net_x IS NOT NULL"), keep=key).withColumnRenamed("probability", "trained_probability")
    return events.join(scores, key, "left")


def keep_earliest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The versions of one game's events that are earlier than the known ones, and rows with the new totals of their teams."""
    known = {}
    if state.exists:
        known = {row[0]: row[1:] for row in zip(*state.get)}
    changed, teams = [], set()
    for batch in batches:
        for at, row in enumerate(batch.itertuples(index=False)):
            version = (row.landed_at.value, row.first_file_name, int(row.play_idx))
            before = known.get(row.event_id)
            if before is not None and before[:3] <= version:
                continue
            value = [None if pd.isna(v) else v for v in (row.team_id, row.is_goal, row.probability, row.versioned_probability)]
            known[int(row.event_id)] = (*version, *[None if v is None else int(v) for v in value[:2]], *value[2:])
            teams |= {known[row.event_id][3]} | ({before[3]} if before is not None else set())
            changed.append(batch.iloc[[at]])
    if not changed:
        return
    state.update(tuple(list(column) for column in zip(*[(event, *known[event]) for event in sorted(known)])))
    names = [column.split()[0] for column in CHANGES.split(", ")]
    yield pd.concat(changed).reindex(columns=names)
    totals = []
    for team in sorted(teams - {None}):
        # Summed anew in the order of the events, so that totals don't depend on the batches.
        own = [known[event][4:] for event in sorted(known) if known[event][3] == team]
        goals, xg, versioned = (sum(v for v in column if v is not None) for column in zip(*own)) if own else (0, 0.0, 0.0)
        totals.append({"game_id": key[0], "team_id": team, "shots": len(own), "goals": goals, "xg": float(xg), "versioned_xg": float(versioned)})
    if totals:
        yield pd.DataFrame(totals).reindex(columns=names)


@dataclass
class LiveScorer:
    """The per-batch logic and its output tables under ``root``."""

    spark: SparkSession
    root: str
    registry_path: str
    model_name: str = DEFAULT_MODEL
    fixed_version: int | None = None
    trained: tuple[str, str] | None = None  # folder of saved models, and a model's name

    def __post_init__(self):
        self._trained: SavedModel | None = None
        self._versions: list[LogisticModel] = []
        self._fixed: LogisticModel | None = None
        self._load_models()

    def _load_models(self) -> None:
        """Reload the registry; on failure keep the last good models."""
        try:
            reg = self.spark.read.schema(MODEL_REGISTRY).parquet(self.registry_path)
            versions = model_versions(reg, self.model_name)
            fixed = find_model(reg, self.model_name, self.fixed_version)
        except Exception:  # a failed load keeps the models already in use
            if self._fixed is None:
                raise
            return
        self._versions, self._fixed = versions, fixed

    def _load_trained(self) -> None:
        """Load the saved model's latest version if there is a new one; on failure keep the last good one."""
        models, name = self.trained
        try:
            store = ModelStore(self.spark, models)
            version = store.next_version(name) - 1
            if self._trained is None or self._trained.ref != f"{name}:{version}":
                self._trained = store.load(name)
        except Exception:  # a failed load keeps the model already in use
            if self._trained is None:
                raise

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(self.path(name))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Snapshots to shots, quarantined files and scored candidates."""
        self._load_models()
        checked = with_document(batch.select("file_name", "landed_at", "body"))
        usable = checked.withColumn("doc", F.when(F.col("status") == "ok", F.col("doc")))
        # Snapshots repeat all earlier plays, so only those that features need are kept, and on disk: a batch may be of any size.
        rows = explode_shot_plays(usable, keep=("file_name", "landed_at", "status")).persist(StorageLevel.DISK_ONLY)
        self._write(rows.filter(F.col("status") != "ok").select("file_name", "landed_at", "status"), "quarantine", batch_id)
        plays = rows.filter((F.col("status") == "ok") & F.col("play_idx").isNotNull()).drop("status")
        shots = tidy_shots(plays, keep=("file_name", "landed_at"))
        self._write(shots.select(*SHOT_COLUMNS, "landed_at"), "shots", batch_id)

        # Features of each event on the first snapshot of the batch that has it.
        firsts = first_versions(shots).persist(StorageLevel.DISK_ONLY)
        wanted = firsts.select("file_name").distinct()
        snap_plays = plays.join(wanted, "file_name", "left_semi")
        feats = complex_features(snap_plays, game_key="file_name", keep=("file_name",))
        scored = firsts.join(feats.select("file_name", "play_idx", *FEATURE_ONLY), ["file_name", "play_idx"], "left")
        if self.trained is not None:
            self._load_trained()
            scored = trained_scores(scored, self._trained)
        else:
            scored = scored.withColumn("trained_probability", F.lit(None).cast("double"))
        vref, vprob = versioned_probability(self._versions, F.col("landed_at"))
        candidates = scored.select(
            "game_id", "event_id", F.col("file_name").alias("first_file_name"), "landed_at", "play_idx",
            "event_type", "team_id", "x_coord", "y_coord", "shot_type", "period",
            F.coalesce(F.col("is_goal"), (F.col("event_type") == "goal").cast("int")).alias("is_goal"),
            "net_x", "distance_from_net", "angle_from_net",
            F.lit(self._fixed.model_ref).alias("model_ref"),
            probability(self._fixed).alias("probability"),
            vref.alias("versioned_model_ref"),
            vprob.alias("versioned_probability"),
            "trained_probability",
        )
        self._write(candidates, "candidates", batch_id)
        firsts.unpersist()
        rows.unpersist()

    def settle(self, changes: DataFrame, batch_id: int) -> None:
        """Write the events that are new or now known from an earlier snapshot, and their teams' totals."""
        changes = changes.persist(StorageLevel.DISK_ONLY)
        self._write(changes.filter(F.col("event_id").isNotNull()).drop("shots", "goals", "xg", "versioned_xg"), "events", batch_id)
        totals = changes.filter(F.col("event_id").isNull()).select("game_id", "team_id", "shots", "goals", "xg", "versioned_xg")
        self._write(totals, "team_totals", batch_id)
        changes.unpersist()

    def team_totals(self) -> DataFrame:
        """The latest totals per (game, team)."""
        latest = F.max_by(F.struct("shots", "goals", "xg", "versioned_xg"), "batch_id")
        return self.table("team_totals").groupBy("game_id", "team_id").agg(latest.alias("t")).select("game_id", "team_id", "t.*").filter("shots > 0")

    def events(self) -> DataFrame:
        """Each event once, in its earliest-landed version."""
        return first_versions(self.table("events"), "first_file_name")

    def table(self, name: str) -> DataFrame:
        """A written table with the ``batch_id`` of its rows; empty if nothing has been written yet."""
        schema = f"{SCHEMAS[name]}, batch_id bigint"
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


def snapshot_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshots as a stream with the declared schema.

    ``landing`` is a folder of Parquet files, a table that Spark wrote, or a pattern that names such files or tables.
    """
    reader = spark.readStream.schema(LIVE_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def changed_events(spark: SparkSession, candidates: str) -> DataFrame:
    """The candidates that are earlier than the known version of their event, with rows of team totals, as a stream."""
    # A replayed batch replaces its files; the same versions change nothing.
    reader = spark.readStream.schema(f"{EVENTS}, batch_id bigint").option("ignoreMissingFiles", True)
    return reader.parquet(candidates).drop("batch_id").groupBy("game_id").applyInPandasWithState(
        keep_earliest, CHANGES, KNOWN, "update", GroupStateTimeout.NoTimeout
    )


def run_live(
    spark: SparkSession,
    landing: str,
    registry_path: str,
    root: str,
    model_name: str = DEFAULT_MODEL,
    fixed_version: int | None = None,
    max_files_per_trigger: int | None = None,
    trained: tuple[str, str] | None = None,
) -> LiveScorer:
    """Process everything landed so far (``availableNow``), resuming from the checkpoints under ``root``."""
    scorer = LiveScorer(spark, root, registry_path, model_name, fixed_version, trained)

    def run(stream: DataFrame, write, checkpoint: str) -> None:
        query = (
            stream.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", f"{root}/{checkpoint}")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    with (
        setting(spark, "spark.sql.parquet.columnarReaderBatchSize", SNAPSHOTS_AT_ONCE),
        setting(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES),
        setting(spark, "spark.sql.files.openCostInBytes", FILE_BYTES),
    ):
        run(snapshot_stream(spark, landing, max_files_per_trigger), scorer.process, "_checkpoint")
    if not scorer.table("candidates").isEmpty():
        run(changed_events(spark, scorer.path("candidates")), scorer.settle, "_event_state")
    return scorer


def stream_shots(scorer: LiveScorer) -> DataFrame:
    return scorer.table("shots").select(*SHOT_COLUMNS)


def stream_new_events(scorer: LiveScorer) -> DataFrame:
    return scorer.events().select(
        "game_id", "event_id", "first_file_name", "play_idx", "event_type", "team_id", "x_coord", "y_coord", "shot_type"
    )


def stream_score(scorer: LiveScorer) -> DataFrame:
    return scorer.events().select(
        "game_id", "event_id", "team_id", "is_goal", "net_x", "distance_from_net", "angle_from_net", "model_ref", "probability"
    )


def stream_score_versioned(scorer: LiveScorer) -> DataFrame:
    return scorer.events().select(
        "game_id", "event_id", F.col("versioned_model_ref").alias("model_ref"), F.col("versioned_probability").alias("probability")
    )


def live_trained_xg(scorer: LiveScorer) -> DataFrame:
    return scorer.events().select("game_id", "event_id", "team_id", "is_goal", F.col("trained_probability").alias("probability"))


def stream_team_xg(scorer: LiveScorer) -> DataFrame:
    return scorer.team_totals().select("game_id", "team_id", "shots", "goals", "xg")


def live_game_xg(scorer: LiveScorer) -> DataFrame:
    return scorer.team_totals().select("game_id", "team_id", "shots", "goals", F.col("versioned_xg").alias("xg"))
