"""Goal probabilities from registered logistic models, expected-goal totals and a random floor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinklab.sources.registry import LogisticModel

# Features a missing value of which means "not a rebound" and counts as zero.
ZERO_WHEN_MISSING = ("change_in_shot_angle", "speed")


def feature_value(name: str) -> Column:
    """A feature column as a double: booleans as 1/0, rebound metrics null as 0."""
    c = F.col(name).cast("double")
    if name in ZERO_WHEN_MISSING:
        c = F.coalesce(c, F.lit(0.0))
    return c


def probability(model: LogisticModel) -> Column:
    """``1 / (1 + exp(-(intercept + sum(w_i * f_i))))``; null when a required feature is null."""
    z = F.lit(model.intercept)
    for name, w in zip(model.features, model.weights):
        z = z + F.lit(w) * feature_value(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_shots(features: DataFrame, model: LogisticModel, keep: tuple[str, ...] = ("game_id", "play_idx", "team_id", "is_goal")) -> DataFrame:
    """Add ``model_ref`` and ``probability`` to every shot of a feature table."""
    return features.select(
        *keep, F.lit(model.model_ref).alias("model_ref"), probability(model).alias("probability")
    )


def team_xg(scored: DataFrame) -> DataFrame:
    """Expected goals per (game, team): the sum of non-null shot probabilities (0 when none)."""
    return (
        scored.filter(F.col("team_id").isNotNull())
        .groupBy("game_id", "team_id")
        .agg(F.coalesce(F.sum("probability"), F.lit(0.0)).alias("xg"))
    )


def game_team_xg(scored: DataFrame) -> DataFrame:
    """Shots, goals and expected goals per (game, team)."""
    return (
        scored.filter(F.col("team_id").isNotNull())
        .groupBy("game_id", "team_id")
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.sum("is_goal").cast("bigint").alias("goals"),
            F.coalesce(F.sum("probability"), F.lit(0.0)).alias("xg"),
        )
    )


def uniform_hash(seed: int, salt: str, *keys: str) -> Column:
    """A reproducible value in [0, 1) from a seeded hash of the row key."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(k) for k in keys])
    # Keep the top 53 bits so the value is exact in a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def random_baseline(features: DataFrame, seed: int = 42) -> DataFrame:
    """A uniform score per shot from a hash of (game_id, play_idx, seed), independent of the split."""
    return features.select("game_id", "play_idx", uniform_hash(seed, "random-baseline", "game_id", "play_idx").alias("score"))
