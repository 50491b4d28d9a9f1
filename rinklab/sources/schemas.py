"""Declared schemas of the league feed's game document and of the landing tables.

The document schema lists only the fields the analytics use; the JSON parser skips
everything else (for example the long ``reason`` texts), so unknown fields cost nothing.
"""

from pyspark.sql import types as T

TEAM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("abbrev", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("sog", T.IntegerType()),
    ]
)

DETAILS = T.StructType(
    [
        T.StructField("eventOwnerTeamId", T.LongType()),
        T.StructField("xCoord", T.DoubleType()),
        T.StructField("yCoord", T.DoubleType()),
        T.StructField("zoneCode", T.StringType()),
        T.StructField("shotType", T.StringType()),
        T.StructField("shootingPlayerId", T.LongType()),
        T.StructField("scoringPlayerId", T.LongType()),
        T.StructField("goalieInNetId", T.LongType()),
    ]
)

PLAY = T.StructType(
    [
        T.StructField("eventId", T.LongType()),
        T.StructField(
            "periodDescriptor",
            T.StructType(
                [
                    T.StructField("number", T.IntegerType()),
                    T.StructField("periodType", T.StringType()),
                ]
            ),
        ),
        T.StructField("timeInPeriod", T.StringType()),
        T.StructField("timeRemaining", T.StringType()),
        T.StructField("homeTeamDefendingSide", T.StringType()),
        T.StructField("typeDescKey", T.StringType()),
        T.StructField("details", DETAILS),
    ]
)

CORRUPT_FIELD = "_corrupt_record"

GAME_DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("gameType", T.IntegerType()),
        T.StructField("gameState", T.StringType()),
        T.StructField("startTimeUTC", T.StringType()),
        T.StructField("homeTeam", TEAM),
        T.StructField("awayTeam", TEAM),
        T.StructField("plays", T.ArrayType(PLAY)),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

GAME_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

LIVE_SNAPSHOTS = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("game_id", T.LongType(), False),
        T.StructField("polled_at", T.TimestampType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("abbrev", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("first_season", T.IntegerType()),
        T.StructField("last_season", T.IntegerType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_ref", T.StringType()),
        T.StructField("workspace", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

# Declared schemas of the landing tables, so reads need not infer them from file footers.
TABLES = {
    "game_files": GAME_FILES,
    "live_snapshots": LIVE_SNAPSHOTS,
    "teams": TEAMS,
    "model_registry": MODEL_REGISTRY,
}
