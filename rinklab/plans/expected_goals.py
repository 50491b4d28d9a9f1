"""Expected goals per team and game with a registered model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinklab.operators.scoring import game_team_xg, score_shots
from rinklab.plans.games import game_features
from rinklab.sources.registry import find_model

DEFAULT_MODEL = "xg-logit-distance-angle"
BROADCAST_ROWS = 100_000


def game_team_expected_goals(
    game_files: DataFrame, registry: DataFrame, model_name: str = DEFAULT_MODEL, version: int | None = None
) -> DataFrame:
    """How many goals each team should have scored in each game, and how many it did."""
    model = find_model(registry, model_name, version)
    feats = game_features(game_files).filter(F.col("team_id").isNotNull())
    return game_team_xg(score_shots(feats, model))


def team_season_xg(scored: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season and team: games, shots, goals, expected goals and goals above expected.

    Team names come from the team dimension (a few dozen rows, joined by id); teams absent
    from it, such as all-star selections, keep null names.
    """
    per_team = (
        scored.filter(F.col("team_id").isNotNull())
        .groupBy("season", "team_id")
        .agg(
            F.countDistinct("game_id").alias("games"),
            F.count(F.lit(1)).alias("shots"),
            F.sum("is_goal").cast("bigint").alias("goals"),
            F.coalesce(F.sum("probability"), F.lit(0.0)).alias("xg"),
        )
        .withColumn("goals_above_expected", F.col("goals") - F.col("xg"))
    )
    names = teams.select("team_id", "abbrev", "city", "nickname")
    # The team dimension is tiny; broadcast it only after checking that it still is.
    if names.count() <= BROADCAST_ROWS:
        names = F.broadcast(names)
    return per_team.join(names, "team_id", "left").select(
        "season", "team_id", "abbrev", "city", "nickname", "games", "shots", "goals", "xg", "goals_above_expected"
    )


def goalie_goals_saved_above_expected(scored: DataFrame) -> DataFrame:
    """Per season and goalie in net: shots faced, goals against, expected goals against and
    goals saved above expected (expected minus actual)."""
    faced = scored.filter(F.col("goalie_id").isNotNull())
    return (
        faced.groupBy("season", "goalie_id")
        .agg(
            F.count(F.lit(1)).alias("shots_faced"),
            F.sum("is_goal").cast("bigint").alias("goals_against"),
            F.coalesce(F.sum("probability"), F.lit(0.0)).alias("expected_goals_against"),
        )
        .withColumn("goals_saved_above_expected", F.col("expected_goals_against") - F.col("goals_against"))
    )


def shooter_xg(scored: DataFrame) -> DataFrame:
    """Per season and shooter: shots, goals, expected goals and goals above expected."""
    return (
        scored.filter(F.col("shooter_id").isNotNull())
        .groupBy("season", "shooter_id")
        .agg(
            F.count(F.lit(1)).alias("shots"),
            F.sum("is_goal").cast("bigint").alias("goals"),
            F.coalesce(F.sum("probability"), F.lit(0.0)).alias("xg"),
        )
        .withColumn("goals_above_expected", F.col("goals") - F.col("xg"))
    )


def game_xg_timeline(scored: DataFrame) -> DataFrame:
    """Running expected goals and goals of each team through each game, in play order.

    The window is partitioned by game and team, so each group holds one team's shots of one
    game; null probabilities add nothing.
    """
    w = Window.partitionBy("game_id", "team_id").orderBy("play_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return scored.filter(F.col("team_id").isNotNull()).select(
        "game_id", "team_id", "play_idx", "period", "game_seconds", "is_goal", "probability",
        F.coalesce(F.sum("probability").over(w), F.lit(0.0)).alias("cum_xg"),
        F.sum("is_goal").over(w).cast("bigint").alias("cum_goals"),
    )
