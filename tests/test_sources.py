import json

from pyspark.sql import functions as F

from rinklab.operators import schedule
from rinklab.sources import documents as docs
from rinklab.sources.ingest import build_shot_features, ingest_game_files, write_games_incremental
from rinklab.sources.shot_csv import read_shots_csv
from tests.conftest import game_files_frame, worked_document

GOOD = worked_document()
# Made-up broken landings for the test: each one should get its own status.
BROKEN = [
    ("raw/2020/game_1.json", "2024-01-01 00:00:00", json.dumps(GOOD)[:200]),
    ("raw/2020/game_2.json", "2024-01-01 00:00:00", "[" + json.dumps(GOOD) + "]"),
    ("raw/2020/game_3.json", "2024-01-01 00:00:00", json.dumps({k: v for k, v in GOOD.items() if k != "id"})),
    ("raw/2020/game_4.json", "2024-01-01 00:00:00", json.dumps({**GOOD, "id": 2020020002, "plays": []})),
    ("raw/2020/game_5.json", "2024-01-01 00:00:00", json.dumps({"error": "Not Found", "message": "no game"})),
    ("raw/2020/game_6.json", "2024-01-01 00:00:00", ""),
    ("raw/2020/game_7.json", "2024-01-01 00:00:00", json.dumps({**GOOD, "id": "2020020001"})),
    ("raw/2020/game_8.json", "2024-01-01 00:00:00", json.dumps({**GOOD, "id": 0})),
]
EXPECTED = ["unparsable", "not_object", "no_id", "no_plays", "error", "unparsable", "no_id", "no_id"]


def test_each_broken_document_gets_its_status(spark):
    df = game_files_frame(spark, BROKEN + [("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", GOOD)])
    got = {r.path: (r.status, r.game_id) for r in docs.validate_games(df).collect()}
    for (path, _, _), status in zip(BROKEN, EXPECTED):
        assert got[path][0] == status, path
    assert got["raw/2020/game_2020020001.json"] == ("ok", 2020020001)
    assert got["raw/2020/game_2.json"][1] is None  # an array around a game is not repaired
    assert got["raw/2020/game_4.json"][1] == 2020020002


def test_read_games_keeps_earliest_and_checks_name(spark):
    later = {**GOOD, "homeTeam": {**GOOD["homeTeam"], "score": 9}}
    df = game_files_frame(spark, [
        ("raw/2020/game_2020020001.json", "2024-01-02 00:00:00", later),
        ("raw/2020/refetch/game_2020020001.json", "2024-01-01 00:00:00", GOOD),
        ("raw/2020/game_2020020001 (1).json", "2024-01-01 00:00:00", GOOD),
        ("raw/2020/other_2020020001.json", "2023-01-01 00:00:00", later),
    ])
    rows = docs.read_games(df).collect()
    assert len(rows) == 1
    assert rows[0].source_path == "raw/2020/game_2020020001 (1).json" and rows[0].home_score == 2


def test_clock_forms(spark):
    from rinklab.functions.clock import game_seconds_sql

    clocks = [(2, "7:3"), (1, ""), (1, "bad"), (1, "20:00:00"), (3, " 05 : 10 "), (None, "01:00"), (1, "0000000007:3"), (1, "9" * 25 + ":1")]
    df = spark.createDataFrame(clocks, "period int, t string")
    got = [r[0] for r in df.selectExpr(game_seconds_sql("period", "t")).collect()]
    assert got == [1623, None, None, None, 2710, None, 423, None]


def test_text_after_the_document_is_unparsable(spark):
    good = json.dumps(GOOD)
    tails = {"": "ok", " \n": "ok", " xyz": "unparsable", good: "unparsable", "," + good: "unparsable", "}": "unparsable", "]": "unparsable", " 5": "unparsable"}
    df = game_files_frame(spark, [(f"raw/game_{i}.json", "2024-01-01 00:00:00", good + t) for i, t in enumerate(tails)])
    got = {r.path: r.status for r in docs.validate_games(df).collect()}
    assert [got[f"raw/game_{i}.json"] for i in range(len(tails))] == list(tails.values())


def test_ingest_is_incremental_and_rerun_safe(spark, tmp_path):
    root = str(tmp_path / "landing")
    first = game_files_frame(spark, [("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", GOOD)] + BROKEN[:2])
    out1 = {r.path: r.status for r in ingest_game_files(first, root).collect()}
    assert out1["raw/2020/game_2020020001.json"] == "accepted"
    more = first.unionByName(game_files_frame(spark, [
        ("raw/2020/refetch/game_2020020001.json", "2024-03-01 00:00:00", GOOD),
        ("raw/2021/game_2021020005.json", "2024-03-01 00:00:00", {**GOOD, "id": 2021020005}),
    ]))
    out2 = {r.path: (r.status, r.season) for r in ingest_game_files(more, root).collect()}
    assert out2["raw/2020/refetch/game_2020020001.json"] == ("duplicate", 2020)
    assert out2["raw/2021/game_2021020005.json"] == ("accepted", 2021)
    assert {k: v[0] for k, v in out2.items() if k in out1} == out1
    again = ingest_game_files(more, root)
    assert again.count() == 5
    games = spark.read.parquet(f"{root}/games").filter(F.col("run_id").isNotNull())
    assert games.select("game_id").distinct().count() == 2
    from rinklab.sources.ingest import accepted_games

    feats_root = str(tmp_path / "features")
    a = build_shot_features(accepted_games(spark, root), feats_root).count()
    b = build_shot_features(accepted_games(spark, root), feats_root).count()
    assert a == b == 14


def test_write_games_incremental_twice(spark, tmp_path):
    from rinklab.plans.games import game_features

    df = game_files_frame(spark, [
        ("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", GOOD),
        ("raw/2021/game_2021020005.json", "2024-01-01 00:00:00", {**GOOD, "id": 2021020005}),
    ])
    feats = game_features(df)
    target = str(tmp_path / "target")
    assert write_games_incremental(feats, target).count() == 14
    assert write_games_incremental(feats, target).count() == 0
    assert spark.read.parquet(target).count() == 14


def test_resolve_playoff_slots_example(spark):
    games = spark.createDataFrame(
        [(2016030000 + n, 2016, 3) for n in (111, 112, 113, 114, 121)], "game_id bigint, season int, game_type int"
    )
    got = {r.slot: r.resolved_game_id for r in schedule.resolve_playoff_games(spark, games, [2016], [4, 5, 8, 9, 300]).collect()}
    assert got == {4: 2016030114, 5: 2016030121, 8: 2016030121, 9: None}


def test_manifest_slot_numbers(spark):
    m = schedule.game_manifest(spark, [2016, 2021], [2, 3, 4])
    ids = {(r.season, r.game_type, r.slot): r.game_id for r in m.collect()}
    assert ids[(2016, 3, 1)] == 2016030111 and ids[(2016, 3, 10)] == 2016030123
    assert ids[(2016, 3, 224)] == 2016030487 and ids[(2016, 4, 1)] == 2016040001
    assert max(s for (se, t, s) in ids if se == 2016 and t == 2) == 1230
    assert max(s for (se, t, s) in ids if se == 2021 and t == 2) == 1353


def test_shot_csv_by_header_name(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "game_1.csv").write_text(",game_id,event_id,x_coord,empty_net\n0,1,5,3.5,False\n1,1,6,,True\n")
    (folder / "game_2.csv").write_text(",x_coord,game_id,event_id,rebound\n0,-2.0,2,9,True\n")
    rows = sorted(read_shots_csv(spark, str(folder)).collect(), key=lambda r: r.event_id)
    assert [(r.game_id, r.event_id, r.x_coord, r.empty_net) for r in rows] == [(1, 5, 3.5, False), (1, 6, None, True), (2, 9, -2.0, None)]


def test_shot_csv_with_quotes_line_breaks_and_many_columns(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    wide = ",".join(f"extra{i}" for i in range(70))
    (folder / "game_1.csv").write_text(f',{wide},game_id,shot_type\n0,{"," * 69},{2**53 + 1},"wr""ist\nor slap"\n')
    rows = read_shots_csv(spark, str(folder)).collect()
    assert [(r.game_id, r.shot_type) for r in rows] == [(2**53 + 1, 'wr"ist\nor slap')]


def test_csv_folders_may_have_any_name(spark, tmp_path):
    from rinklab.sources.shot_csv import read_shots_csv

    folder = tmp_path / "season 2020 + 50%"
    folder.mkdir()
    (folder / "game 1.csv").write_text(',game_id,event_id,shot_type\n0,1,2,"wrist,\n""hard"""\n1,1,3,\n')
    (folder / "b.csv").write_text("event_id,rebound,game_id\r\n7.0,True,5\r\n")
    (folder / "empty.csv").write_text("")
    got = {(r.game_id, r.event_id, r.shot_type) for r in read_shots_csv(spark, str(folder)).collect()}
    assert got == {(1, 2, 'wrist,\n"hard"'), (1, 3, None), (5, 7, None)}
