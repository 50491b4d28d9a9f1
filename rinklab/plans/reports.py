"""Reports over registered models: side-by-side comparison and the hold-out season report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.functions.clock import sql_string
from rinklab.operators import evaluation as ev
from rinklab.operators.scoring import probability
from rinklab.plans.training import MODEL_NAMES, ModelStore, split_rows, train_xg_models
from rinklab.sources.registry import all_models, find_model_ref

KEY = ("game_id", "play_idx")
REPORT = "model_ref string, game_type int, n bigint, goals bigint, auc double, accuracy double, log_loss double"


def _models(registry: DataFrame, model_refs: Sequence[str] | None, stage: str | None = None):
    if model_refs is None:
        return all_models(registry, stage)
    return [find_model_ref(registry, r) for r in model_refs]


def scored_by_models(features: DataFrame, models, keep: Sequence[str] = (*KEY, "is_goal", "game_type")) -> DataFrame:
    """Long table (key, model_ref, label, score): every shot scored by every model, in one pass."""
    wide = features.select(*keep, *[probability(m).alias(f"_p{i}") for i, m in enumerate(models)])
    pairs = ", ".join(f"{sql_string(m.model_ref)}, _p{i}" for i, m in enumerate(models))
    long = wide.selectExpr(*keep, f"stack({len(models)}, {pairs}) AS (model_ref, probability)")
    return long


def compare_models(features: DataFrame, registry: DataFrame, model_refs: Sequence[str] | None = None,
                   row_filter=None) -> DataFrame:
    """One ROC AUC per model on the shots where every listed model gives a score; no rows without models."""
    models = _models(registry, model_refs)
    if not models:
        return features.sparkSession.createDataFrame([], "model_ref string, n bigint, auc double")
    rows = features if row_filter is None else features.filter(row_filter)
    wide = rows.select(*KEY, "is_goal", *[probability(m).alias(f"_p{i}") for i in range(len(models)) for m in [models[i]]])
    all_scored = F.lit(True)
    for i in range(len(models)):
        all_scored = all_scored & F.col(f"_p{i}").isNotNull()
    wide = wide.filter(all_scored)
    pairs = ", ".join(f"{sql_string(m.model_ref)}, _p{i}" for i, m in enumerate(models))
    long = wide.selectExpr(*KEY, "is_goal", f"stack({len(models)}, {pairs}) AS (model_ref, probability)")
    labelled = ev.labelled(long, keep=("model_ref",), materialize=True)
    auc = ev.roc_auc(labelled, ["model_ref"])
    return auc.select("model_ref", (F.col("n_pos") + F.col("n_neg")).alias("n"), "auc")


def holdout_report(features: DataFrame, registry: DataFrame, season: int = 2020,
                   model_refs: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """n, goals, AUC, accuracy and log loss per model and game type (2 and 3) of one season.

    With ``out`` the ROC, percentile, cumulative and calibration tables of every model and
    game type are written beneath it. Without models there are no rows.
    """
    models = _models(registry, model_refs, None if model_refs is not None else "production")
    if not models:
        return features.sparkSession.createDataFrame([], REPORT)
    shots = features.filter((F.col("season") == season) & F.col("game_type").isin(2, 3))
    long = scored_by_models(shots, models)
    return _report(ev.labelled(long, keep=(*KEY, "model_ref", "game_type"), materialize=True), "model_ref", out)


def _report(rows: DataFrame, model: str, out: str | None) -> DataFrame:
    """Metrics per ``model`` column and game type; with ``out`` they and the curves are written beneath it."""
    by = [model, "game_type"]
    report = ev.classification_metrics(rows, by).join(ev.roc_auc(rows, by), by).select(
        *by, "n", F.col("n_pos").alias("goals"), "auc", "accuracy", "log_loss"
    )
    if out is None:
        return report
    ev.roc_curve(rows, by).write.mode("overwrite").parquet(f"{out}/roc")
    ev.cumulative_goals(rows, by=by).write.mode("overwrite").parquet(f"{out}/cumulative")
    ev.calibration_curve(rows, 10, by).write.mode("overwrite").parquet(f"{out}/calibration")
    ev.goal_rate_by_percentile(rows, 100, by).write.mode("overwrite").parquet(f"{out}/percentile")
    report.write.mode("overwrite").parquet(f"{out}/metrics")
    return rows.sparkSession.read.parquet(f"{out}/metrics")


def holdout_trained_models(features: DataFrame, root: str, train_seasons: Sequence[int] = (2016, 2017, 2018, 2019),
                           season: int = 2020) -> DataFrame:
    """Every model family trained on some seasons and measured on another, as loaded from where it was saved.

    ``features`` is stored by season first, so that training and scoring read only their own seasons. Models
    go to ``root/models``, metrics and curves to ``root/report``. Empty if the training rows lack goals or misses.
    """
    if season in train_seasons:
        raise ValueError(f"season {season} is held out and can't be trained on")
    spark = features.sparkSession
    seasons = [*train_seasons, season]
    features.filter(F.col("season").isin(seasons)).write.partitionBy("season").parquet(f"{root}/features")
    stored = spark.read.schema(features.schema).parquet(f"{root}/features")
    training = stored.filter(F.col("season").isin(list(train_seasons)))
    if split_rows(training)[0].select(F.coalesce("is_goal", F.lit(0))).distinct().count() < 2:
        return spark.createDataFrame([], REPORT.replace("model_ref", "model"))
    train_xg_models(training, f"{root}/models")
    shots = stored.filter((F.col("season") == season) & F.col("game_type").isin(2, 3))
    store = ModelStore(spark, f"{root}/models")
    scored = [
        store.load(name).score(shots, keep=(*KEY, "game_type", "is_goal")).withColumn("model", F.lit(name)) for name in MODEL_NAMES
    ]
    rows = ev.labelled(reduce(DataFrame.unionByName, scored), keep=(*KEY, "model", "game_type"), materialize=True)
    return _report(rows, "model", f"{root}/report")
