import datetime as dt
import json
import os
import random

import pytest

from rinklab.streaming import live
from tests.conftest import WORKED_PLAYS, worked_document

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def land(spark, folder, name, landed, plays, seq):
    """Write one made-up snapshot file into the landing folder, landed at ``landed``."""
    body = json.dumps(worked_document(plays))
    row = [(f"live/2020020001/p_{seq}.json", 2020020001, landed, landed, body)]
    df = spark.createDataFrame(row, "file_name string, game_id bigint, polled_at timestamp, landed_at timestamp, body string")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    target = f"{folder}/{name}.parquet"
    os.rename(f"{folder}/_tmp_{name}/{part}", target)
    stamp = (landed - dt.datetime(1970, 1, 1)).total_seconds()
    os.utime(target, (stamp, stamp))


@pytest.fixture()
def registry(spark, tmp_path):
    rows = [("t/xg-logit-distance-angle:1", "t", "xg-logit-distance-angle", 1, dt.datetime(2020, 1, 1), "production",
             ["distance_from_net", "angle_from_net"], [-0.04, -0.001], -0.5, None)]
    schema = ("model_ref string, workspace string, model_name string, version int, registered_at timestamp, stage string, "
              "features array<string>, weights array<double>, intercept double, note string")
    path = str(tmp_path / "registry")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def test_new_events_once_in_arrival_order_and_restart(spark, tmp_path, registry):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root = str(tmp_path / "out")
    land(spark, landing, "a", T0, WORKED_PLAYS[:4], 1)
    live.run_live(spark, landing, registry, root, max_files_per_trigger=1)
    land(spark, landing, "b", T0 + dt.timedelta(minutes=5), WORKED_PLAYS[:7], 2)
    scorer = live.run_live(spark, landing, registry, root, max_files_per_trigger=1)
    # A restart after more files land resumes from the checkpoint.
    land(spark, landing, "c", T0 + dt.timedelta(minutes=9), WORKED_PLAYS[:7], 3)
    scorer = live.run_live(spark, landing, registry, root, max_files_per_trigger=1)
    events = scorer.table("events").collect()
    by_batch = {}
    for e in events:
        by_batch.setdefault(e.batch_id, set()).add(e.event_id)
    assert sorted(by_batch.values(), key=min) == sorted([{51, 9, 10}, {12, 13}], key=min)
    assert len(events) == 5
    scored = {e.event_id: e for e in live.stream_score(scorer).collect()}
    # Event 51 was scored on the first snapshot, before its segment's deciding shot: default net.
    assert scored[51].net_x == 90
    totals = {r.team_id: r for r in live.stream_team_xg(scorer).collect()}
    assert totals[1].shots == 3 and totals[1].goals == 2 and totals[2].shots == 2


def test_stream_matches_batch_first_versions(spark, tmp_path, data_dir):
    folder = f"{data_dir}/sf0.01"
    scorer = live.run_live(spark, f"{folder}/live_snapshots*.parquet", f"{folder}/model_registry.parquet", str(tmp_path / "live"))
    got = {(r.game_id, r.event_id): r.first_file_name for r in live.stream_new_events(scorer).collect()}
    from rinklab.operators.plays import explode_plays, tidy_shots
    from rinklab.sources.documents import with_document

    snaps = spark.read.parquet(f"{folder}/live_snapshots.parquet")
    checked = with_document(snaps.select("file_name", "landed_at", "body"))
    used = checked.filter("status = 'ok'").select("game_id", "file_name", "landed_at", "doc")
    shots = tidy_shots(explode_plays(used, keep=("file_name", "landed_at")), keep=("file_name", "landed_at"))
    want = {(r.game_id, r.event_id): r.file_name for r in live.first_versions(shots).collect()}
    assert got == want and len(got) > 0


def test_trained_model_scores_live_shots_as_in_one_batch(spark, tmp_path, registry):
    from rinklab.plans import training as tr
    from rinklab.plans.games import game_features
    from tests.conftest import game_files_frame

    files = game_files_frame(spark, [("raw/game_2020020001.json", "2024-01-01 00:00:00", worked_document())])
    feats = game_features(files).cache()
    models = str(tmp_path / "models")
    store = tr.ModelStore(spark, models)
    tr.naive_bayes(feats, store)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    land(spark, landing, "a", T0, WORKED_PLAYS, 1)
    live.run_live(spark, landing, registry, root, trained=(models, "naive_bayes"))
    # The same plays again add nothing.
    land(spark, landing, "b", T0 + dt.timedelta(minutes=5), WORKED_PLAYS, 2)
    scorer = live.run_live(spark, landing, registry, root, trained=(models, "naive_bayes"))
    got = {r.event_id: r.probability for r in live.live_trained_xg(scorer).collect()}
    whole = store.load("naive_bayes").score(feats, keep=("event_id",))
    want = {r.event_id: r.probability for r in whole.collect()}
    assert live.live_trained_xg(scorer).count() == len(got) == 8
    assert {e: p for e, p in got.items() if p is not None} == pytest.approx(want)
    assert got[15] is None and got[16] is None and got[14] is not None


def finals(scorer):
    """Every final table of a run, in a comparable form."""
    tables = [live.stream_shots(scorer), live.stream_new_events(scorer), live.stream_score(scorer),
              live.stream_score_versioned(scorer), live.stream_team_xg(scorer), live.live_game_xg(scorer)]
    return [sorted(map(tuple, t.collect()), key=str) for t in tables]


def test_order_of_files_and_batches_does_not_matter(spark, tmp_path, registry):
    # Made-up snapshots: the restated shot comes from the latest poll, whose file is the oldest.
    restated = [WORKED_PLAYS[0] | {"typeDescKey": "goal"}, *WORKED_PLAYS[1:]]
    polls = {"a": (T0 + dt.timedelta(hours=3), restated), "b": (T0 + dt.timedelta(minutes=5), WORKED_PLAYS[:7]), "c": (T0, WORKED_PLAYS[:4])}
    results = []
    for order, files in (("abc", 1), ("cba", 1), ("abc", None)):
        landing = str(tmp_path / f"landing-{order}-{files}")
        os.makedirs(landing)
        for age, name in enumerate(order):
            land(spark, landing, name, *polls[name], "abc".index(name))
            os.utime(f"{landing}/{name}.parquet", (1_700_000_000 + age, 1_700_000_000 + age))
        results.append(finals(live.run_live(spark, landing, registry, str(tmp_path / f"out-{order}-{files}"), max_files_per_trigger=files)))
    assert results[0] == results[1] == results[2]
    events = {e[1]: e for e in results[0][1]}
    assert events[51][2:5] == ("live/2020020001/p_2.json", 0, "shot-on-goal") and len(events) == 8


def test_table_may_be_a_folder(spark, tmp_path, data_dir):
    from rinklab.plans import jobs

    tables = str(tmp_path / "tables")
    for name in ("live_snapshots", "model_registry"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    of_file = sorted(map(tuple, jobs.stream_shots(spark, f"{data_dir}/sf0.001").collect()), key=str)
    assert sorted(map(tuple, jobs.stream_shots(spark, tables).collect()), key=str) == of_file and of_file


def test_nothing_landed(spark, tmp_path, registry):
    (tmp_path / "landing").mkdir()
    scorer = live.run_live(spark, str(tmp_path / "landing"), registry, str(tmp_path / "out"))
    assert finals(scorer) == [[]] * 6


def test_batches_of_any_size_leave_memory_free(spark, tmp_path, registry, monkeypatch):
    batch = spark.createDataFrame(
        [("live/a.json", T0, json.dumps(worked_document())), ("live/b.json", T0, "{")], "file_name string, landed_at timestamp, body string"
    )
    held, write = [], live.LiveScorer._write
    before = {r.id() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    def watched(self, df, name, batch_id):
        write(self, df, name, batch_id)
        held.extend((r.memSize(), r.diskSize()) for r in spark.sparkContext._jsc.sc().getRDDStorageInfo() if r.id() not in before)

    monkeypatch.setattr(live.LiveScorer, "_write", watched)
    scorer = live.LiveScorer(spark, str(tmp_path / "out"), registry)
    scorer.process(batch, 0)
    assert {memory for memory, _ in held} == {0} and max(disk for _, disk in held) > 0
    assert [tuple(r) for r in scorer.table("quarantine").select("file_name", "status").collect()] == [("live/b.json", "unparsable")]


def test_plays_that_features_need(spark):
    from rinklab.operators.features import complex_features
    from rinklab.operators.plays import explode_plays, explode_shot_plays
    from rinklab.sources.documents import with_document

    # Made-up plays: three without a shot come first, and only the last of them precedes one.
    plays = [WORKED_PLAYS[1] | {"eventId": 90 + i} for i in range(3)] + WORKED_PLAYS
    documents = with_document(spark.createDataFrame([(json.dumps(worked_document(plays)),)], "body string"))
    few = explode_shot_plays(documents)
    assert {r.play_idx for r in explode_plays(documents).collect()} - {r.play_idx for r in few.collect()} == {0, 1}
    features = [sorted(map(tuple, complex_features(p).collect()), key=lambda r: r[1]) for p in (explode_plays(documents), few)]
    assert features[0] == features[1] and features[0]


def test_reader_holds_few_snapshots_at_once(spark, tmp_path, registry, monkeypatch):
    name, held = "spark.sql.parquet.columnarReaderBatchSize", []
    before, process = spark.conf.get(name), live.LiveScorer.process

    def watched(self, batch, batch_id):
        held.extend(int(session.conf.get(name)) for session in (spark, batch.sparkSession))
        process(self, batch, batch_id)

    monkeypatch.setattr(live.LiveScorer, "process", watched)
    (tmp_path / "landing").mkdir()
    land(spark, str(tmp_path / "landing"), "a", T0, WORKED_PLAYS, 1)
    scorer = live.run_live(spark, str(tmp_path / "landing"), registry, str(tmp_path / "out"))
    assert held and max(held) <= 100 and spark.conf.get(name) == before
    assert live.stream_new_events(scorer).count() == 8


def test_tasks_read_little_of_a_file(spark, tmp_path, registry, monkeypatch):
    # Made-up bodies that don't compress, so that one small file holds several tasks' worth of bytes.
    rows = [(f"live/{i}.json", 1, T0, T0, random.Random(i).randbytes(1 << 20).hex()) for i in range(2)]
    snapshots = spark.createDataFrame(rows, "file_name string, game_id bigint, polled_at timestamp, landed_at timestamp, body string")
    snapshots.coalesce(1).write.parquet(str(tmp_path / "landing"))
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before, tasks = [spark.conf.get(name) for name in names], []
    monkeypatch.setattr(live.LiveScorer, "process", lambda self, batch, batch_id: tasks.append(batch.rdd.getNumPartitions()))
    live.run_live(spark, str(tmp_path / "landing"), registry, str(tmp_path / "out"))
    assert len(tasks) == 1 and tasks[0] >= 4 and [spark.conf.get(name) for name in names] == before


def test_changes_of_a_batch_are_kept_on_disk(spark, tmp_path, registry, monkeypatch):
    scorer, held = live.LiveScorer(spark, str(tmp_path / "out"), registry), []
    monkeypatch.setattr(live.LiveScorer, "_write", lambda self, df, name, batch_id: held.append(changes.storageLevel))
    changes = spark.createDataFrame([], live.CHANGES)
    scorer.settle(changes, 0)
    assert held and not any(level.useMemory for level in held) and all(level.useDisk for level in held)
