"""Correct a model's goal probabilities by what earlier seasons showed."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.operators import evaluation as ev


def learn_correction(scored: DataFrame, path: str) -> IsotonicRegressionModel | None:
    """The never-decreasing function of ``probability`` that is closest to the goals, saved at ``path``; None without rows.

    Equal probabilities are pooled first, so what is fitted are different probabilities and not shots.
    """
    rows = scored.filter(F.col("probability").isNotNull())
    pooled = rows.groupBy("probability").agg(F.avg(F.coalesce("is_goal", F.lit(0))).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if pooled.isEmpty():
        return None
    model = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="weight", predictionCol="calibrated").fit(pooled)
    model.save(path)
    return model


def corrected(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """``scored`` with ``calibrated``: linear between learned probabilities, and null where the probability is."""
    if model is None:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    known = model.transform(scored.withColumn("_known", F.col("probability").isNotNull()).fillna(0.0, ["probability"]))
    value = lambda c: F.when(F.col("_known"), F.col(c))
    return known.withColumns({"probability": value("probability"), "calibrated": value("calibrated")}).drop("_known")


def recalibrate_scores(scored: DataFrame, root: str, season: int | None = None) -> DataFrame:
    """``(game_id, play_idx, is_goal, probability, calibrated)`` of a season (default: the latest), corrected by all earlier ones.

    The correction is saved as ``root/correction``, the season's calibration curves before and after it as ``root/calibration``.
    """
    if season is None:
        season = scored.agg(F.max("season")).first()[0]
    model = learn_correction(scored.filter(F.col("season") < season), f"{root}/correction")
    rows = corrected(scored.filter(F.col("season") == season), model).select("game_id", "play_idx", "is_goal", "probability", "calibrated")
    curves = [
        ev.calibration_curve(ev.labelled(rows, score=score)).withColumn("stage", F.lit(stage))
        for stage, score in (("before", "probability"), ("after", "calibrated"))
    ]
    curves[0].unionByName(curves[1]).write.parquet(f"{root}/calibration")
    return rows
