import json
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ckpt = tmp_path_factory.mktemp("ckpt")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rinklab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def play(event_id, kind, period, clock, team=None, x=None, y=None, zone=None, **details):
    """One play of a made-up game document."""
    p = {
        "eventId": event_id,
        "periodDescriptor": {"number": period, "periodType": "REG"},
        "timeInPeriod": clock,
        "timeRemaining": "00:00",
        "typeDescKey": kind,
    }
    d = {}
    if team is not None:
        d["eventOwnerTeamId"] = team
    if x is not None:
        d["xCoord"] = x
    if y is not None:
        d["yCoord"] = y
    if zone is not None:
        d["zoneCode"] = zone
    d.update(details)
    if d:
        p["details"] = d
    return p


# A made-up game for the tests: event ids are out of order on purpose, and the plays
# exercise a later deciding shot, rebounds across periods, a bad clock and missing values.
WORKED_PLAYS = [
    play(51, "shot-on-goal", 1, "00:10", 2, -10, 0, "N", goalieInNetId=130, shootingPlayerId=201),
    play(8, "faceoff", 1, "00:20", 2, 69, 22, "D"),
    play(9, "shot-on-goal", 1, "00:25", 1, 60, 40, "O", goalieInNetId=230, shootingPlayerId=101),
    play(10, "goal", 1, "00:25", 1, 86, -3, "O", goalieInNetId=230, scoringPlayerId=102, shotType="wrist"),
    play(11, "stoppage", 1, "05:00"),
    play(12, "shot-on-goal", 1, "19:58", 2, 30, 35, "D", goalieInNetId=130, shootingPlayerId=0, scoringPlayerId=None),
    play(13, "goal", 2, "00:02", 1, -94, -3, "O", scoringPlayerId=103),
    play(14, "shot-on-goal", 2, "bad", 2, -10, 0, "N", goalieInNetId=130),
    play(15, "shot-on-goal", 3, "01:00", 1, None, None, "O", goalieInNetId=230),
    play(16, "shot-on-goal", 3, "02:00", None, 50, 0, "O"),
]

WORKED_GAME_ID = 2020020001


def worked_document(plays=None, game_id=WORKED_GAME_ID):
    return {
        "id": game_id,
        "season": 20202021,
        "gameType": 2,
        "gameState": "OFF",
        "startTimeUTC": "2020-12-01T00:30:00Z",
        "homeTeam": {"id": 1, "abbrev": "HBR", "score": 2, "sog": 5},
        "awayTeam": {"id": 2, "abbrev": "NVL", "score": 0, "sog": 4},
        "plays": WORKED_PLAYS if plays is None else plays,
    }


def game_files_frame(spark, docs):
    """A game_files-shaped DataFrame from (path, landed_at text, body text or dict) triples."""
    import datetime as dt

    rows = []
    for path, landed, body in docs:
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((path, dt.datetime.fromisoformat(landed), text))
    return spark.createDataFrame(rows, "path string, landed_at timestamp, body string")
