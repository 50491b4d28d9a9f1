"""Shot features: clock, previous play, rebounds, attacked net and geometry.

All windows are partitioned by ``game_id`` (possibly with more keys), so the whole chain
runs on the single exchange that brought each game's rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.functions.clock import PERIOD_SECONDS, game_seconds_sql
from rinklab.functions.geometry import NET_X, NET_Y, angle_sql, distance_sql, net_sql
from rinklab.operators.plays import SHOT_EVENTS, TIDY_COLUMNS, shot_columns

FEATURE_COLUMNS = [
    "game_id", "play_idx", "season", "game_type", "event_id", "event_type", "period",
    "time_in_period", "time_remaining", "team_id", "x_coord", "y_coord", "shooter_id",
    "goalie_id", "shot_type", "empty_net", "zone_code", "distance_from_net", "angle_from_net",
    "is_goal", "net_x", "net_y", "game_seconds", "last_event_type", "last_x_coord",
    "last_y_coord", "time_from_last_event", "distance_from_last_event", "rebound",
    "change_in_shot_angle", "speed",
]

SIMPLE_COLUMNS = [
    "game_id", "play_idx", "event_id", "team_id", "period", "x_coord", "y_coord", "empty_net",
    "distance_from_net", "angle_from_net", "is_goal", "net_x", "net_y",
]


def game_clock(plays: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Add ``game_seconds`` = elapsed seconds since the start of the game."""
    return plays.selectExpr("*", f"{game_seconds_sql('period', 'time_in_period', period_seconds)} AS game_seconds")


def previous_event(plays: DataFrame, game_key: str = "game_id") -> DataFrame:
    """Type, coordinates and clock of the preceding play (any type, any team) in the same game.

    Order is array position only. Run this before any shot filter.
    """
    w = f"OVER (PARTITION BY `{game_key}` ORDER BY play_idx)"
    return plays.selectExpr(
        "*",
        f"lag(event_type) {w} AS last_event_type",
        f"lag(x_coord) {w} AS last_x_coord",
        f"lag(y_coord) {w} AS last_y_coord",
        f"lag(game_seconds) {w} AS last_game_seconds",
    )


_SHOT_TYPES = ", ".join(f"'{t}'" for t in SHOT_EVENTS)


def event_deltas(plays: DataFrame) -> DataFrame:
    """Seconds (at least 1) and distance since the previous play, and the rebound flag."""
    return plays.selectExpr(
        "*",
        "CASE WHEN game_seconds IS NOT NULL AND last_game_seconds IS NOT NULL "
        "THEN greatest(CAST(abs(CAST(game_seconds AS BIGINT) - last_game_seconds) AS DOUBLE), CAST(1 AS DOUBLE)) END AS time_from_last_event",
        "sqrt(pow(x_coord - last_x_coord, 2) + pow(y_coord - last_y_coord, 2)) AS distance_from_last_event",
        f"coalesce(last_event_type IN ({_SHOT_TYPES}), false) AS rebound",
    )


_DECIDING = "min(CASE WHEN zone_code IN ('O', 'D') THEN struct(play_idx, zone_code, x_coord) END)"


def attacking_net(shots: DataFrame, net_x: int = NET_X) -> DataFrame:
    """Attacked net per (game, team, period) from the segment's first O- or D-zone shot."""
    segs = shots.filter("game_id IS NOT NULL AND team_id IS NOT NULL AND period IS NOT NULL")
    decided = segs.groupBy("game_id", "team_id", "period").agg(F.expr(_DECIDING).alias("d"))
    return decided.selectExpr(
        "game_id", "team_id", "period", f"{net_sql('d.zone_code', 'd.x_coord', net_x)} AS net_x",
        "d.play_idx AS deciding_play_idx",
    )


def with_attacking_net(shots: DataFrame, net_x: int = NET_X, game_key: str = "game_id") -> DataFrame:
    """Shots with non-null team and period, with the segment's ``net_x`` and deciding index.

    A window over the segment keeps the rows where they are, instead of joining a
    per-segment table back.
    """
    segs = shots.filter("team_id IS NOT NULL AND period IS NOT NULL")
    over = f"OVER (PARTITION BY `{game_key}`, team_id, period)"
    cols = [f"`{c}`" for c in segs.columns]
    return segs.selectExpr(*cols, f"{_DECIDING} {over} AS _deciding").selectExpr(
        *cols, f"{net_sql('_deciding.zone_code', '_deciding.x_coord', net_x)} AS net_x",
        "_deciding.play_idx AS deciding_play_idx",
    )


def add_geometry(shots: DataFrame, net_y: int = NET_Y) -> DataFrame:
    """Distance, signed angle, label and net position for rows carrying ``net_x``."""
    return shots.selectExpr(
        "*",
        f"{distance_sql('x_coord', 'y_coord', 'net_x', str(net_y))} AS distance_from_net",
        f"{angle_sql('x_coord', 'y_coord', 'net_x')} AS angle_from_net",
        "CAST(event_type = 'goal' AS INT) AS is_goal",
        f"CAST({int(net_y)} AS INT) AS net_y",
    )


def simple_features(shots: DataFrame, net_x: int = NET_X, net_y: int = NET_Y) -> DataFrame:
    """Tidy shots with distance and signed angle to the attacked net, label and net position."""
    return add_geometry(with_attacking_net(shots, net_x), net_y)


def shot_distances(features: DataFrame) -> DataFrame:
    """Eight-column distance table; distance is null when the segment's net was not decided."""
    return features.selectExpr(
        "game_id", "play_idx", "team_id", "event_id",
        "CASE WHEN deciding_play_idx IS NOT NULL THEN distance_from_net END AS distance",
        "is_goal", "period AS period_number", "zone_code", "shot_type",
    )


def rebound_metrics(features: DataFrame) -> DataFrame:
    """Angle change and speed for rebound shots; null for every other shot."""
    prev_angle = angle_sql("last_x_coord", "last_y_coord", "net_x")
    cols = [f"`{c}`" for c in features.columns if c not in ("change_in_shot_angle", "speed")]
    return features.selectExpr(
        *cols,
        f"CASE WHEN rebound THEN angle_from_net - {prev_angle} END AS change_in_shot_angle",
        "CASE WHEN rebound THEN distance_from_last_event / time_from_last_event END AS speed",
    )


def play_features(plays: DataFrame, period_seconds: int = PERIOD_SECONDS, game_key: str = "game_id") -> DataFrame:
    """Clock, previous play and deltas on every play, before the shot filter."""
    return event_deltas(previous_event(game_clock(plays, period_seconds), game_key))


def complex_features(
    plays: DataFrame,
    net_x: int = NET_X,
    net_y: int = NET_Y,
    period_seconds: int = PERIOD_SECONDS,
    game_key: str = "game_id",
    keep: tuple[str, ...] = (),
    with_deciding: bool = False,
) -> DataFrame:
    """Exploded plays to the 31-column shot feature table keyed ``(game_id, play_idx)``.

    ``game_key`` names the column that identifies one document (``game_id`` for landed
    games, ``file_name`` for live snapshots); ``keep`` carries extra columns.
    """
    feats = play_features(plays, period_seconds, game_key)
    shots = shot_columns(feats.filter(f"event_type IN ({_SHOT_TYPES})"))
    geo = add_geometry(with_attacking_net(shots, net_x, game_key), net_y)
    cols = list(keep) + FEATURE_COLUMNS + (["deciding_play_idx"] if with_deciding else [])
    return rebound_metrics(geo).select(*cols)


def normalize_coordinates(features: DataFrame) -> DataFrame:
    """Negate both coordinates when the attacked net is at negative x, so play goes to +x."""
    flip = F.col("net_x") < 0
    return features.select(
        "game_id", "play_idx", "team_id",
        F.when(flip, -F.col("x_coord") + F.lit(0.0)).otherwise(F.col("x_coord")).alias("x_coord"),
        F.when(flip, -F.col("y_coord") + F.lit(0.0)).otherwise(F.col("y_coord")).alias("y_coord"),
        "event_type", "shot_type",
    )


__all__ = [
    "TIDY_COLUMNS", "FEATURE_COLUMNS", "SIMPLE_COLUMNS", "game_clock", "previous_event", "event_deltas",
    "attacking_net", "with_attacking_net", "simple_features", "shot_distances", "rebound_metrics",
    "complex_features", "normalize_coordinates", "play_features",
]
