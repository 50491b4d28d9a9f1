"""Play-level tables: every play, tidy shots, phases, per-game summaries and play lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinklab.sources.documents import game_type_of, season_of

SHOT_EVENTS = ("shot-on-goal", "goal")

PLAY_COLUMNS = [
    "game_id", "play_idx", "event_id", "event_type", "period", "period_type", "time_in_period",
    "time_remaining", "home_defending_side", "team_id", "x_coord", "y_coord", "zone_code",
    "shot_type", "shooting_player_id", "scoring_player_id", "goalie_id",
]

TIDY_COLUMNS = [
    "game_id", "play_idx", "event_id", "event_type", "period", "time_in_period", "time_remaining",
    "team_id", "x_coord", "y_coord", "shooter_id", "goalie_id", "shot_type", "empty_net",
    "zone_code", "season", "game_type",
]


_PLAY_FIELDS = [
    ("event_id", "p.eventId"),
    ("event_type", "p.typeDescKey"),
    ("period", "p.periodDescriptor.number"),
    ("period_type", "p.periodDescriptor.periodType"),
    ("time_in_period", "p.timeInPeriod"),
    ("time_remaining", "p.timeRemaining"),
    ("home_defending_side", "p.homeTeamDefendingSide"),
    ("team_id", "p.details.eventOwnerTeamId"),
    ("x_coord", "p.details.xCoord"),
    ("y_coord", "p.details.yCoord"),
    ("zone_code", "p.details.zoneCode"),
    ("shot_type", "p.details.shotType"),
    ("shooting_player_id", "p.details.shootingPlayerId"),
    ("scoring_player_id", "p.details.scoringPlayerId"),
    ("goalie_id", "p.details.goalieInNetId"),
]


def explode_plays(documents: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per element of each document's ``plays`` array, keyed ``(game_id, play_idx)``.

    ``documents`` carries ``game_id`` and the parsed ``doc``; ``keep`` names extra columns to
    carry along (for example a snapshot's ``file_name``). Absent fields are null.
    """
    keep = [f"`{k}`" for k in keep]
    return _flat_plays(documents.selectExpr("game_id", *keep, "posexplode(doc.plays) AS (play_idx, p)"), keep)


def explode_shot_plays(documents: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The rows of ``explode_plays`` that shot features look at: every shot and the play right before it.

    A null document, or one without plays, gives one row without ``play_idx``.
    """
    keep = [f"`{k}`" for k in keep]
    plays = documents.selectExpr("game_id", *keep, "doc.plays AS _plays")
    exploded = plays.selectExpr("game_id", *keep, "_plays", "posexplode_outer(_plays) AS (play_idx, p)")
    near_shot = is_shot(F.col("p.typeDescKey")) | is_shot(F.get("_plays", F.col("play_idx") + 1)["typeDescKey"])
    return _flat_plays(exploded.filter(F.col("play_idx").isNull() | near_shot), keep)


def _flat_plays(exploded: DataFrame, keep: list[str]) -> DataFrame:
    return exploded.selectExpr(
        "game_id", *keep, "CAST(play_idx AS INT) AS play_idx", *[f"{src} AS {name}" for name, src in _PLAY_FIELDS]
    )


def with_game_parts(df: DataFrame) -> DataFrame:
    """Add ``season`` and ``game_type`` derived from ``game_id``."""
    return df.withColumns({"season": season_of(F.col("game_id")), "game_type": game_type_of(F.col("game_id"))})


def shot_columns(plays: DataFrame) -> DataFrame:
    """Shooter fallback, empty-net flag and game parts on play rows (any subset of rows)."""
    return plays.selectExpr(
        "*",
        "CAST(floor(game_id / 1000000) AS INT) AS season",
        "CAST(pmod(floor(game_id / 10000), 100) AS INT) AS game_type",
        "CASE WHEN shooting_player_id IS NOT NULL AND shooting_player_id <> 0 THEN shooting_player_id "
        "ELSE scoring_player_id END AS shooter_id",
        "goalie_id IS NULL AS empty_net",
    )


def is_shot(event_type) -> object:
    return event_type.isin(*SHOT_EVENTS)


def tidy_shots(plays: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Shots on goal and goals as the tidy shot table (shooter fallback, empty-net flag)."""
    keep = list(keep)
    return shot_columns(plays.filter(is_shot(F.col("event_type")))).select(*keep, *TIDY_COLUMNS)


def filter_phase(shots: DataFrame, season: int, game_type: int) -> DataFrame:
    """Rows of one season and game type, by integer arithmetic on the game id."""
    return shots.filter(
        (season_of(F.col("game_id")) == season) & (game_type_of(F.col("game_id")) == game_type)
    )


def game_extract(features: DataFrame, game_ids: Iterable[int]) -> DataFrame:
    """Feature rows of the chosen games; repeated ids are ignored."""
    ids = sorted({int(g) for g in game_ids})
    return features.filter(F.col("game_id").isin(ids))


def write_extract(rows: DataFrame, table_path: str, json_path: str) -> None:
    """Write extracted rows once as Parquet and once as JSON records."""
    rows.write.mode("errorifexists").parquet(table_path)
    rows.write.mode("errorifexists").json(json_path)


def game_summary(games: DataFrame) -> DataFrame:
    """Start instant, teams, header score and shots on goal, and play count per game."""
    text = F.col("start_time_utc")
    start = F.coalesce(
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
               F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))),
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00$"),
               F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))),
    )
    return games.select(
        "game_id",
        start.alias("start_time"),
        "home_abbrev",
        "away_abbrev",
        "home_score",
        "away_score",
        "home_sog",
        "away_sog",
        "n_plays",
    )


def play_context(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """The i-th play (1-based) of each requested game and the end each team defends.

    ``requests`` has ``game_id`` and ``i``; distinct requests give one row each. The play is
    looked up by array position in the requested game's document, so no other game's plays
    are unpacked.
    """
    req = requests.select(F.col("game_id").cast("bigint"), F.col("i").cast("int")).dropDuplicates()
    docs = documents.select(
        "game_id",
        F.col("doc.homeTeam.abbrev").alias("home_abbrev"),
        F.col("doc.awayTeam.abbrev").alias("away_abbrev"),
        F.col("doc.plays").alias("_plays"),
    )
    joined = req.join(docs, "game_id", "left")
    in_range = (F.col("i") >= 1) & (F.col("i") <= F.size("_plays"))
    play = F.when(in_range, F.try_element_at(F.col("_plays"), F.col("i")))
    side = F.when(play["homeTeamDefendingSide"].isin("left", "right"), play["homeTeamDefendingSide"]).otherwise("right")
    found = play.isNotNull()
    return joined.select(
        "game_id", "i",
        play["eventId"].alias("event_id"),
        play["typeDescKey"].alias("event_type"),
        play["periodDescriptor"]["number"].alias("period"),
        play["timeInPeriod"].alias("time_in_period"),
        play["details"]["xCoord"].alias("x_coord"),
        play["details"]["yCoord"].alias("y_coord"),
        "home_abbrev", "away_abbrev",
        F.when(found, side).alias("home_side"),
        F.when(found, F.when(side == "left", "right").otherwise("left")).alias("away_side"),
    )


def game_catalog(games: DataFrame) -> DataFrame:
    """Each game's 1-based position in id order within its (season, game_type), and the group size."""
    w = Window.partitionBy("season", "game_type")
    return games.select(
        "game_id", "season", "game_type",
        F.row_number().over(w.orderBy("game_id")).cast("int").alias("position"),
        F.count(F.lit(1)).over(w).alias("games_in_group"),
    )
