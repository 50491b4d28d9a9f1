"""Compare live shots as first seen with the stored game documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ("event_type", "team_id", "x_coord", "y_coord", "shot_type")


def audit_live_shots(live: DataFrame, stored: DataFrame) -> DataFrame:
    """``(game_id, event_id, status, changed_fields)`` for each shot of the games that both sides have.

    ``live`` has one row per event, ``stored`` is a tidy shot table; of repeated event ids in a game the
    first play counts, and stored shots without an event id are left out. ``status`` is ``same``,
    ``changed``, ``live_only`` or ``stored_only``. Two nulls are equal; a null and a value differ.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("game_id", "event_id", "play_idx", F.lit(name).alias("side"), F.struct(*COMPARED).alias("shot"))

    both = side(live, "live").unionByName(side(stored.where("event_id IS NOT NULL"), "stored"))

    def first(name: str):
        of_side = F.col("side") == name
        return F.min_by(F.when(of_side, F.col("shot")), F.when(of_side, F.col("play_idx"))).alias(name)

    events = both.groupBy("game_id", "event_id").agg(first("live"), first("stored"))
    game = Window.partitionBy("game_id")
    events = events.withColumn("in_both", (F.count("live").over(game) > 0) & (F.count("stored").over(game) > 0))
    differing = F.filter(
        F.array(*[F.when(~F.col(f"live.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in COMPARED]),
        lambda name: name.isNotNull(),
    )
    events = events.where("in_both").withColumn(
        "changed_fields", F.when(F.col("live").isNotNull() & F.col("stored").isNotNull(), differing)
    )
    status = (
        F.when(F.col("stored").isNull(), "live_only").when(F.col("live").isNull(), "stored_only")
        .when(F.size("changed_fields") > 0, "changed").otherwise("same")
    )
    return events.select("game_id", "event_id", status.alias("status"), "changed_fields")
