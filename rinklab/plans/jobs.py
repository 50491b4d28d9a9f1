"""Ready-to-run jobs over a folder of landed tables, one per report or table the library makes.

Each job takes a SparkSession and the folder holding ``game_files.parquet``,
``live_snapshots.parquet``, ``teams.parquet`` and ``model_registry.parquet``, and returns a
DataFrame. Jobs that write tables take their output location from the session's
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.operators import audit
from rinklab.operators import density as dens
from rinklab.operators import evaluation as ev
from rinklab.operators import features as feat
from rinklab.operators import drift, prep, strength
from rinklab.operators import plays as pl
from rinklab.operators import scoring
from rinklab.operators import summaries as sm
from rinklab.plans.expected_goals import DEFAULT_MODEL, game_team_expected_goals
from rinklab.plans import expected_goals as xg_plans
from rinklab.plans import maps, recalibration, reports
from rinklab.plans import training as tr
from rinklab.plans.games import game_features, game_play_features, game_plays, game_shots, game_simple_features
from rinklab.session import checkpoint_root, read_table, scratch_path
from rinklab.operators import schedule
from rinklab.sources import documents as docs
from rinklab.sources import ingest
from rinklab.streaming import live
from rinklab.sources.registry import find_model


# Up to so many games are looked up by their ids.
FEW_GAMES = 1_000


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_files")


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_registry")


# Documents and plays -------------------------------------------------------------------


def read_games(spark: SparkSession, folder: str) -> DataFrame:
    """One header row per accepted game document."""
    return docs.read_games(_files(spark, folder))


def validate_games(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per landed file."""
    return docs.validate_games(_files(spark, folder))


def explode_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Every play of every accepted game."""
    return game_plays(_files(spark, folder)).select(*pl.PLAY_COLUMNS)


def tidy_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Shots on goal and goals."""
    return game_shots(_files(spark, folder))


def _features(spark: SparkSession, folder: str, warehouse: str | None, beginnings=None, seasons=None, game_ids=None) -> DataFrame:
    """Feature rows from a warehouse that ``build_shot_features`` has filled, else from the landed files.

    Of the files, only those are parsed that have one of the ``beginnings`` of game ids in their text.
    """
    if warehouse is not None:
        return ingest.stored_features(spark, f"{warehouse}/features", seasons, game_ids)
    files = _files(spark, folder)
    return game_features(files if beginnings is None else docs.naming_games(files, beginnings))


def filter_phase(spark: SparkSession, folder: str, season: int = 2020, game_type: int = 2, warehouse: str | None = None) -> DataFrame:
    """Shots of one season and game type (default the 2020 regular season)."""
    if warehouse is not None:
        shots = _features(spark, folder, warehouse, seasons=[season])
    else:
        shots = game_shots(docs.naming_games(_files(spark, folder), [f"{season}{game_type:02}"]))
    return pl.filter_phase(shots, season, game_type).select(
        "game_id", "play_idx", "event_id", "event_type", "season", "game_type"
    )


def game_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Start time, teams, score, shots on goal and play count per game."""
    return pl.game_summary(docs.read_games(_files(spark, folder)))


def play_context(spark: SparkSession, folder: str, requests: DataFrame | None = None, warehouse: str | None = None) -> DataFrame:
    """Requested plays with each team's end. By default every play of every game is requested,
    together with one position past the end of each game.

    With few requested games, only their files are read from a ``warehouse`` or parsed."""
    few = None
    if requests is not None:
        few = [r[0] for r in requests.select(F.col("game_id").cast("bigint")).where("game_id IS NOT NULL").distinct().limit(FEW_GAMES + 1).collect()]
        few = few if len(few) <= FEW_GAMES else None
    if warehouse is not None:
        documents = ingest.of_games(ingest.accepted_games(spark, f"{warehouse}/landing"), game_ids=few)
    else:
        files = _files(spark, folder)
        documents = docs.accepted_documents(files if few is None else docs.naming_games(files, few))
    if requests is None:
        requests = documents.select(
            "game_id", F.explode(F.sequence(F.lit(1), F.size("doc.plays") + 1)).alias("i")
        )
    return pl.play_context(requests, documents)


def game_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each game in id order within its season and type."""
    return pl.game_catalog(docs.read_games(_files(spark, folder)))


def game_extract(spark: SparkSession, folder: str, game_ids=None, out: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Feature rows of chosen games (default every accepted game), written as Parquet and JSON."""
    few = game_ids if game_ids is not None and len(game_ids) <= FEW_GAMES else None
    rows = _features(spark, folder, warehouse, few, game_ids=few)
    if game_ids is not None:
        rows = pl.game_extract(rows, game_ids)
    base = out or scratch_path(spark, "game-extract")
    pl.write_extract(rows, f"{base}/table", f"{base}/json")
    return spark.read.parquet(f"{base}/table").select(
        "game_id", "play_idx", "event_id", "is_goal", "distance_from_net", "angle_from_net"
    )


# Features ------------------------------------------------------------------------------


def game_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed game seconds of every play."""
    return feat.game_clock(game_plays(_files(spark, folder))).select(
        "game_id", "play_idx", "period", "time_in_period", "game_seconds"
    )


def previous_event(spark: SparkSession, folder: str) -> DataFrame:
    """The preceding play's type, coordinates and clock for every play."""
    return game_play_features(_files(spark, folder)).select(
        "game_id", "play_idx", "last_event_type", "last_x_coord", "last_y_coord", "last_game_seconds"
    )


def event_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds and distance since the previous play, and the rebound flag."""
    return game_play_features(_files(spark, folder)).select(
        "game_id", "play_idx", "time_from_last_event", "distance_from_last_event", "rebound"
    )


def attacking_net(spark: SparkSession, folder: str) -> DataFrame:
    """Attacked net per game, team and period."""
    return feat.attacking_net(game_shots(_files(spark, folder)))


def simple_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, angle, label and net per shot."""
    return game_simple_features(_files(spark, folder)).select(*feat.SIMPLE_COLUMNS)


def shot_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance table with unknown distance where the net was not decided."""
    return feat.shot_distances(game_simple_features(_files(spark, folder)))


def rebound_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Angle change and speed of rebound shots."""
    return game_features(_files(spark, folder)).select(
        "game_id", "play_idx", "rebound", "change_in_shot_angle", "speed"
    )


def complex_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 31-column shot feature table."""
    return game_features(_files(spark, folder))


def shot_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each shot was taken on a power play, short-handed or at even strength."""
    return strength.shot_strength(game_plays(_files(spark, folder)))


def normalize_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Shot coordinates turned so every team attacks +x."""
    return feat.normalize_coordinates(game_simple_features(_files(spark, folder)))


# Scoring -------------------------------------------------------------------------------


def score_shots(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Goal probability of every shot under a registered model (default its highest version)."""
    model = find_model(_registry(spark, folder), model_name, version)
    return scoring.score_shots(game_features(_files(spark, folder)), model)


def team_xg(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Expected goals per team and game."""
    return scoring.team_xg(score_shots(spark, folder, model_name, version))


def game_team_xg(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Shots, goals and expected goals per team and game."""
    return game_team_expected_goals(_files(spark, folder), _registry(spark, folder), model_name, version)


def random_baseline(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A reproducible uniform score per shot."""
    return scoring.random_baseline(game_features(_files(spark, folder)), seed)


# Summaries -----------------------------------------------------------------------------



def shot_type_tally(spark: SparkSession, folder: str, season: int | None = None) -> DataFrame:
    """Shots, goals and non-goals per shot type (default every season)."""
    return sm.shot_type_tally(game_shots(_files(spark, folder)), season)


def _distances_with_season(spark: SparkSession, folder: str) -> DataFrame:
    return feat.shot_distances(game_simple_features(_files(spark, folder)))


def outcomes_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Shots, goals and misses per 5-foot bin and season."""
    return sm.outcomes_by_distance(_distances_with_season(spark, folder))


def goal_pct_by_type_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Goal fraction per shot type and 5-foot bin and season."""
    return sm.goal_pct_by_type_distance(_distances_with_season(spark, folder))


def goal_rate_by_distance(spark: SparkSession, folder: str, season: int | None = None) -> DataFrame:
    """Goal rate per 5-foot distance bin."""
    return sm.goal_rate_by_distance(game_simple_features(_files(spark, folder)), season)


def goal_rate_by_angle(spark: SparkSession, folder: str, season: int | None = None) -> DataFrame:
    """Goal rate per 5-degree angle bin."""
    return sm.goal_rate_by_angle(game_simple_features(_files(spark, folder)), season)


def shot_histogram(spark: SparkSession, folder: str, variable: str = "distance_from_net") -> DataFrame:
    """Thirty-bin histogram of distance or angle per goal label."""
    return sm.shot_histogram(game_simple_features(_files(spark, folder)), variable)


def shot_histogram_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty by thirty histogram of distance by angle."""
    return sm.shot_histogram_2d(game_simple_features(_files(spark, folder)))


def empty_net_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Goal counts by distance for empty-net and defended goals."""
    return sm.empty_net_histogram(game_simple_features(_files(spark, folder)))


def long_range_goal_audit(spark: SparkSession, folder: str, threshold: float = 150.0) -> DataFrame:
    """Goals on a defended net from beyond the threshold."""
    return sm.long_range_goal_audit(game_simple_features(_files(spark, folder)), threshold)


# Density -------------------------------------------------------------------------------


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return feat.normalize_coordinates(game_simple_features(_files(spark, folder)))


def shot_density(spark: SparkSession, folder: str, season: int | None = None, team_id: int | None = None) -> DataFrame:
    """Density surfaces: one season and team (or the league) when given, else every season's
    league surface (team_id null) and every team's surface."""
    norm = _normalized(spark, folder)
    if season is not None:
        return dens.shot_density(norm, season, team_id)
    return dens.league_and_team_surfaces(norm)


def density_vs_league(spark: SparkSession, folder: str, season: int | None = None) -> DataFrame:
    """Team minus league density per cell, for one season or all."""
    surfaces = dens.league_and_team_surfaces(_normalized(spark, folder), None if season is None else [season])
    return dens.density_vs_league(surfaces)


# Evaluation ----------------------------------------------------------------------------


def _scored_rows(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    return ev.labelled(score_shots(spark, folder, model_name, version), keep=("game_id", "play_idx"), materialize=True)


def roc_curve(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """ROC points of a registered model on every shot."""
    return ev.roc_curve(_scored_rows(spark, folder, model_name, version))


def roc_auc(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """ROC AUC of a registered model on every shot."""
    return ev.roc_auc(_scored_rows(spark, folder, model_name, version))


def goal_rate_by_percentile(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Goal rate per exact score percentile bucket."""
    return ev.goal_rate_by_percentile(_scored_rows(spark, folder, model_name, version))


def goal_rate_by_percentile_approx(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Goal rate per approximate score percentile bucket."""
    return ev.goal_rate_by_percentile_approx(_scored_rows(spark, folder, model_name, version))


def cumulative_goals(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Share of goals captured going down the score ranking."""
    return ev.cumulative_goals(_scored_rows(spark, folder, model_name, version))


def calibration_curve(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None, bins: int = 10) -> DataFrame:
    """Reliability diagram data."""
    return ev.calibration_curve(_scored_rows(spark, folder, model_name, version), bins)


def classification_metrics(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Accuracy, log loss, precision, recall and F1 at 0.5."""
    return ev.classification_metrics(_scored_rows(spark, folder, model_name, version))


# Preparation ---------------------------------------------------------------------------


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per feature-table column."""
    return prep.null_profile(game_features(_files(spark, folder)))


def null_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing cell of the feature table."""
    return prep.null_cells(game_features(_files(spark, folder)))


def clean_non_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Shots with finite coordinates, infinite speed as -1."""
    return prep.clean_non_finite(game_features(_files(spark, folder))).select(
        "game_id", "play_idx", "x_coord", "y_coord", "speed"
    )


def impute(spark: SparkSession, folder: str) -> DataFrame:
    """Filled model inputs, fitted on every cleaned shot."""
    rows = prep.clean_non_finite(game_features(_files(spark, folder)))
    return prep.impute(rows).select(
        "game_id", "play_idx", "x_coord", "y_coord", "distance_from_net", "angle_from_net", "time_from_last_event",
        "distance_from_last_event", "change_in_shot_angle", "speed", "shot_type", "last_event_type", "is_goal",
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form indicators of the two categoricals."""
    rows = prep.impute(prep.clean_non_finite(game_features(_files(spark, folder))))
    return prep.one_hot(rows)


def standardize(spark: SparkSession, folder: str, feature_set: str = "compact") -> DataFrame:
    """Long-form z-scores of a feature set's model inputs."""
    return prep.standardize(game_features(_files(spark, folder)), feature_set)


def train_validation_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Train or validation for every shot."""
    return prep.train_validation_split(game_features(_files(spark, folder)), seed).select("game_id", "play_idx", "split")


def design_matrix(spark: SparkSession, folder: str, feature_set: str = "compact") -> DataFrame:
    """Label and feature vector per shot for a named feature set."""
    rows, _ = prep.design_matrix(game_features(_files(spark, folder)), feature_set)
    return rows


# Models --------------------------------------------------------------------------------


def _store(spark: SparkSession, root: str | None) -> tr.ModelStore:
    return tr.ModelStore(spark, root or scratch_path(spark, "models"))


def _train_valid(spark: SparkSession, folder: str, seed: int = 42):
    train, valid = tr.split_rows(game_features(_files(spark, folder)), seed)
    return train.cache(), valid.cache()


def logistic_models(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Coefficients of the three logistic models fitted on the training rows; each is saved."""
    train, _ = _train_valid(spark, folder)
    return tr.logistic_models(train, _store(spark, root))


def naive_bayes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Class priors, means and variances of the Gaussian naive Bayes model."""
    train, valid = _train_valid(spark, folder)
    stats, _, _ = tr.naive_bayes(train, _store(spark, root), valid)
    return stats


def decision_tree_search(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Cross-validated accuracy of the 30 tree settings; the best one is refitted and saved."""
    train, _ = _train_valid(spark, folder)
    table, _, _ = tr.best_tree(train, _store(spark, root))
    return table


def boosted_baseline(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validation probabilities of default boosted trees on distance and angle."""
    train, valid = _train_valid(spark, folder)
    model, prepared = tr.boosted_baseline(train, _store(spark, root))
    return tr.scored_validation(model, valid, prepared).withColumnRenamed("is_goal", "label")


def boosted_cv(spark: SparkSession, folder: str, root: str | None = None, feature_set: str = "full") -> DataFrame:
    """Cross-validated log loss per boosting round and the chosen round count."""
    train, _ = _train_valid(spark, folder)
    table, _, _ = tr.boosted_cv(train, feature_set, _store(spark, root))
    return table


def boosted_grid_search(spark: SparkSession, folder: str, root: str | None = None, grid: dict | None = None,
                        max_fits: int | None = None) -> DataFrame:
    """Boosted-tree settings (default: all 324) ranked by three-fold log loss, written as a results table.

    With the same ``root`` a later call goes on with the search; ``max_fits`` ends a call early.
    """
    train, _ = _train_valid(spark, folder)
    out = scratch_path(spark, "grid-results")
    tr.boosted_grid_search(train, root or scratch_path(spark, "grid-search"), grid, max_fits=max_fits).write.parquet(out)
    return spark.read.parquet(out)


def feature_importance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Split count, mean gain and mean cover per feature of the cross-validated boosted model."""
    train, _ = _train_valid(spark, folder)
    _, model, prepared = tr.boosted_cv(train, "full", _store(spark, root))
    return tr.importance(spark, model, prepared, scratch_path(spark, "importance"))


def select_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Importance ranks of the numeric features and whether each is kept; the boosted model
    is retrained and saved on the kept features."""
    train, _ = _train_valid(spark, folder)
    store = _store(spark, root)
    _, model, prepared = tr.boosted_cv(train, "full", store)
    return tr.boosted_selected(train, model, prepared, store)[0]


def neural_network(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validation probabilities of the 128-64-32 network; the evaluated model is saved."""
    train, valid = _train_valid(spark, folder)
    model, prepared = tr.neural_network(train, _store(spark, root), valid)
    return tr.scored_validation(model, valid, prepared).withColumnRenamed("is_goal", "label")


def boosted_missing_values(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validation probabilities of boosted trees that keep missing values apart from real ones; the model is saved."""
    return tr.boosted_missing_values(*_train_valid(spark, folder), _store(spark, root))


def support_vector_machine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validation decisions of a support vector machine with a curved boundary; the model and its metrics are saved."""
    return tr.support_vector_machine(*_train_valid(spark, folder), _store(spark, root))


def train_xg_models(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every model family trained, evaluated on one validation split and saved with a version."""
    return tr.train_xg_models(game_features(_files(spark, folder)), root or scratch_path(spark, "models"))


# Registry models on shots -----------------------------------------------------------------


def compare_models(spark: SparkSession, folder: str, model_refs=None) -> DataFrame:
    """ROC AUC of every registered model on the shots every one of them can score."""
    return reports.compare_models(game_features(_files(spark, folder)), _registry(spark, folder), model_refs)


def holdout_report(spark: SparkSession, folder: str, season: int = 2020, model_refs=None, out: str | None = None,
                   warehouse: str | None = None) -> DataFrame:
    """Metrics of the production models on one season, regular season and playoffs apart."""
    shots = _features(spark, folder, warehouse, [f"{season}{game_type:02}" for game_type in (2, 3)], seasons=[season])
    return reports.holdout_report(shots, _registry(spark, folder), season, model_refs,
                  out or scratch_path(spark, "holdout"))


def holdout_trained_models(spark: SparkSession, folder: str, root: str | None = None, train_seasons=(2016, 2017, 2018, 2019),
                           season: int = 2020) -> DataFrame:
    """Metrics on an unseen season of every model family, trained on earlier seasons and saved."""
    return reports.holdout_trained_models(game_features(_files(spark, folder)), root or scratch_path(spark, "season-models"),
                                          train_seasons, season)


def recalibrate_scores(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None,
                       season: int | None = None, root: str | None = None) -> DataFrame:
    """A season's goal probabilities (default: the latest's), corrected by the goal rates of all earlier seasons."""
    checkpoint_root(spark)
    scored = _scored_features(spark, folder, model_name, version).checkpoint(eager=True)
    return recalibration.recalibrate_scores(scored, root or scratch_path(spark, "recalibration"), season)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input of each season has moved from all earlier seasons."""
    return drift.feature_drift(game_features(_files(spark, folder)))


# Landing, storage and schedules -------------------------------------------------------------


def ingest_game_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land every game file: statuses of all files; accepted games written by season."""
    return ingest.ingest_game_files(_files(spark, folder), root or scratch_path(spark, "landing"))


def build_shot_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest, then extend the season-partitioned feature table with newly accepted games."""
    base = root or scratch_path(spark, "warehouse")
    # The name decides before the earliest copy of a game is chosen.
    ingest.ingest_game_files(_files(spark, folder).filter(docs.name_matches_game_json(F.col("path"))), f"{base}/landing")
    return ingest.build_shot_features(ingest.accepted_games(spark, f"{base}/landing"), f"{base}/features")


def game_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate game ids for every season and type present among the landed games."""
    seasons = [r[0] for r in docs.read_games(_files(spark, folder)).select("season").distinct().orderBy("season").collect()]
    return schedule.game_manifest(spark, seasons)


def resolve_playoff_games(spark: SparkSession, folder: str, seasons=None, slots=None) -> DataFrame:
    """First existing playoff game at or after each slot (default: all slots of every season)."""
    games = docs.read_games(_files(spark, folder))
    if seasons is None:
        seasons = [r[0] for r in games.select("season").distinct().orderBy("season").collect()]
    return schedule.resolve_playoff_games(spark, games, seasons, slots or range(1, schedule.PLAYOFF_SLOTS + 1))


def pending_games(spark: SparkSession, folder: str, processed: DataFrame | None = None, seasons=None,
                  game_types=(1, 2, 3, 4)) -> DataFrame:
    """Candidate games not yet processed, with the reason. By default the processed set is the
    games of the current feature table and the seasons are those present among the files."""
    checkpoint_root(spark)
    checked = docs.file_ledger(_files(spark, folder), pl.SHOT_EVENTS).checkpoint(eager=True)
    if seasons is None:
        seasons = [r[0] for r in checked.filter("status = 'ok'").select(docs.season_of(F.col("game_id")).alias("s"))
                   .distinct().orderBy("s").collect()]
    if processed is None:
        named = checked.filter((F.col("status") == "ok") & docs.name_matches_game_json(F.col("path")))
        chosen = F.min_by("has_events", F.struct("landed_at", "path"))
        processed = named.groupBy("game_id").agg(chosen.alias("has_shots")).filter("has_shots")
    return schedule.pending_games(schedule.game_manifest(spark, seasons, game_types), checked, processed)


def season_shot_maps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """League and team density maps of every season with league comparisons, written by season."""
    return maps.season_shot_maps(_normalized(spark, folder), out or scratch_path(spark, "shot-maps"))


# Live games ------------------------------------------------------------------------------------


def _live(spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None,
          fixed_version: int | None = None, trained: tuple[str, str] | None = None) -> live.LiveScorer:
    return live.run_live(
        spark,
        # A pattern, because a stream can't be given a single file by its name.
        f"{folder.rstrip('/')}/live_snapshots*.parquet",
        f"{folder.rstrip('/')}/model_registry.parquet",
        root or scratch_path(spark, "live"),
        fixed_version=fixed_version,
        max_files_per_trigger=max_files_per_trigger,
        trained=trained,
    )


def stream_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Shot rows of every usable landed snapshot."""
    return live.stream_shots(_live(spark, folder))


def stream_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each live shot event once, as first seen."""
    return live.stream_new_events(_live(spark, folder))


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Geometry and goal probability of each newly seen live shot."""
    return live.stream_score(_live(spark, folder))


def stream_score_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """Goal probability under the model version active when the first snapshot landed."""
    return live.stream_score_versioned(_live(spark, folder))


def stream_team_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Running shots, goals and expected goals per live game and team."""
    return live.stream_team_xg(_live(spark, folder))


def live_game_xg(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end live scoring with versioned models: team totals."""
    return live.live_game_xg(_live(spark, folder))


def live_trained_xg(spark: SparkSession, folder: str, models: str | None = None, name: str = "boosted_selected") -> DataFrame:
    """Live shots scored with a trained model of any family; models are trained first if ``name`` isn't saved yet."""
    store = _store(spark, models)
    if store.next_version(name) == 1:
        if name == "boosted_selected":
            select_features(spark, folder, store.root)
        else:
            train_xg_models(spark, folder, store.root)
    return live.live_trained_xg(_live(spark, folder, trained=(store.root, name)))


def live_shot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Live shots as first seen against the stored documents: the same, changed, withdrawn or missed."""
    return audit.audit_live_shots(live.stream_new_events(_live(spark, folder)), game_shots(_files(spark, folder)))


# Season rollups ---------------------------------------------------------------------------------


def _scored_features(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    model = find_model(_registry(spark, folder), model_name, version)
    return scoring.score_shots(game_features(_files(spark, folder)), model,
                               keep=("game_id", "play_idx", "season", "team_id", "goalie_id", "shooter_id", "is_goal"))


def team_season_xg(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Games, shots, goals, expected goals and goals above expected per team and season."""
    return xg_plans.team_season_xg(_scored_features(spark, folder, model_name, version), read_table(spark, folder, "teams"))


def goalie_goals_saved_above_expected(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL,
                                      version: int | None = None) -> DataFrame:
    """Shots faced, goals against and goals saved above expected per goalie and season."""
    return xg_plans.goalie_goals_saved_above_expected(_scored_features(spark, folder, model_name, version))


def shooter_xg(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Shots, goals, expected goals and goals above expected per shooter and season."""
    return xg_plans.shooter_xg(_scored_features(spark, folder, model_name, version))


def game_xg_timeline(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL, version: int | None = None) -> DataFrame:
    """Running expected goals and goals of each team through each game."""
    model = find_model(_registry(spark, folder), model_name, version)
    scored = scoring.score_shots(game_features(_files(spark, folder)), model,
                                 keep=("game_id", "play_idx", "team_id", "period", "game_seconds", "is_goal"))
    return xg_plans.game_xg_timeline(scored)
