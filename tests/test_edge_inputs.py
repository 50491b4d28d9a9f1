"""Empty tables, single levels, extreme clocks and awkward names give defined results."""

import math

import pytest
from pyspark.sql import functions as F

from rinklab.operators import evaluation as ev
from rinklab.operators import models, prep
from rinklab.operators.features import event_deltas
from rinklab.plans import reports


def test_empty_scored_table(spark):
    rows = ev.labelled(spark.createDataFrame([], "game_id bigint, play_idx int, is_goal int, probability double"))
    auc = ev.roc_auc(rows).first()
    assert (auc.auc, auc.n_pos, auc.n_neg) == (None, 0, 0)
    metrics = ev.classification_metrics(rows).first()
    assert metrics.n == 0 and metrics.accuracy is None


def test_one_hot_without_kept_levels(spark):
    rows = spark.createDataFrame([(1, 1, "wrist", "hit")], "game_id bigint, play_idx int, shot_type string, last_event_type string")
    out = prep.one_hot(rows)
    assert out.columns == ["game_id", "play_idx", "column_name", "level", "value"] and out.count() == 0


def test_extreme_clocks_do_not_overflow(spark):
    rows = spark.range(1).select(
        F.lit(2**31 - 1).alias("game_seconds"), F.lit(-(2**31)).alias("last_game_seconds"), F.lit("hit").alias("last_event_type"),
        *[F.lit(0.0).alias(c) for c in ("x_coord", "y_coord", "last_x_coord", "last_y_coord")],
    )
    assert event_deltas(rows).first().time_from_last_event == 2**32 - 1


def test_model_names_may_hold_apostrophes(spark, monkeypatch):
    class Model:
        model_ref = "o'neil/xg:1"

    monkeypatch.setattr(reports, "probability", lambda m: F.lit(0.5))
    rows = spark.createDataFrame([(1, 1, 1, 2)], "game_id bigint, play_idx int, is_goal int, game_type int")
    assert reports.scored_by_models(rows, [Model()]).first().model_ref == "o'neil/xg:1"


def test_boosting_losses_are_log_losses(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = spark.range(200).select((F.col("id") % 10).cast("double").alias("x"), (F.col("id") % 10 + F.col("id") % 3 > 7).cast("double").alias("label"))
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    model = models.boosted(maxIter=3).fit(rows)
    p = model.transform(rows).select("label", vector_to_array("probability")[1].alias("p")).collect()
    want = -sum(math.log(r.p if r.label else 1 - r.p) for r in p) / len(p)
    assert models.log_losses(model, rows)[-1] == pytest.approx(want)
