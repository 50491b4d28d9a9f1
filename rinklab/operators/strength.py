"""Manpower of shots: power play, short-handed or even strength, from the penalties before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinklab.operators.features import game_clock
from rinklab.operators.plays import is_shot

PENALTY_SECONDS = 120


def shot_strength(plays: DataFrame, penalty_seconds: int = PENALTY_SECONDS) -> DataFrame:
    """``(game_id, play_idx, is_goal, strength, power_play)`` of every shot with a team and a period.

    A penalty runs for ``penalty_seconds`` from its own clock, and goals don't end it. The shot's team is on a power
    play if more penalties are running against others than against itself. Of penalties with the same event id, the first play counts.
    Without a clock the strength is unknown. A game's penalties are few, so each shot sees them as one list, on the exchange that brings the game together.
    """
    timed = game_clock(plays)
    given = (F.col("event_type") == "penalty") & F.col("team_id").isNotNull() & F.col("game_seconds").isNotNull()
    first = F.min(F.when(given, F.col("play_idx"))).over(Window.partitionBy("game_id", "event_id"))
    counts = given & (F.col("event_id").isNull() | (F.col("play_idx") == first))
    penalty = F.when(F.col("_counts"), F.struct("play_idx", "team_id", "game_seconds"))
    listed = timed.withColumn("_counts", counts).withColumn("_penalties", F.collect_list(penalty).over(Window.partitionBy("game_id")))
    shots = listed.filter(is_shot(F.col("event_type")) & F.col("team_id").isNotNull() & F.col("period").isNotNull())

    since = lambda p: F.col("game_seconds") - p["game_seconds"]
    running = F.filter("_penalties", lambda p: (p["play_idx"] < F.col("play_idx")) & (since(p) >= 0) & (since(p) < penalty_seconds))
    own = F.size(F.filter("_running", lambda p: p["team_id"] == F.col("team_id")))
    others = F.size("_running") - own
    strength = F.when(F.col("game_seconds").isNotNull(), F.when(others > own, "power_play").when(others < own, "short_handed").otherwise("even"))
    return shots.withColumn("_running", running).withColumn("strength", strength).select(
        "game_id", "play_idx", (F.col("event_type") == "goal").cast("int").alias("is_goal"), "strength",
        (F.col("strength") == "power_play").alias("power_play"),
    )
