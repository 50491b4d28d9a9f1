import pytest
from pyspark.sql import functions as F

from rinklab.plans import jobs
from rinklab.sources import ingest
from rinklab.sources.documents import naming_games
from rinklab.session import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def warehouse(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    jobs.build_shot_features(spark, folder, root).count()
    return root


def plan(df):
    return df._jdf.queryExecution().toString()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_read_their_own_season(spark, folder, warehouse):
    season = ingest.stored_features(spark, f"{warehouse}/features").groupBy("season").count().orderBy(F.desc("count")).first()["season"]
    shots = jobs.filter_phase(spark, folder, season, 2, warehouse)
    assert rows(shots) == rows(jobs.filter_phase(spark, folder, season, 2)) != []
    assert "season#" in plan(shots).split("PartitionFilters: [")[1].split("]")[0] and "from_json" not in plan(shots)
    rounded = lambda df: [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows(df)]
    assert rounded(jobs.holdout_report(spark, folder, season, warehouse=warehouse)) == rounded(jobs.holdout_report(spark, folder, season)) != []


def test_few_games_are_looked_up(spark, folder, warehouse):
    ids = [r[0] for r in ingest.stored_features(spark, f"{warehouse}/features").select("game_id").distinct().orderBy("game_id").limit(2).collect()]
    few = ingest.stored_features(spark, f"{warehouse}/features", game_ids=ids)
    assert "game_id" in plan(few).split("PushedFilters: [")[1].split("]")[0] and "season#" in plan(few).split("PartitionFilters: [")[1].split("]")[0]
    assert rows(jobs.game_extract(spark, folder, ids, warehouse=warehouse)) == rows(jobs.game_extract(spark, folder, ids)) != []
    asked = spark.createDataFrame([(g, i) for g in [*ids, 5] for i in (1, 40, 10_000)], "game_id bigint, i int")
    assert rows(jobs.play_context(spark, folder, asked, warehouse)) == rows(jobs.play_context(spark, folder, asked))
    files = read_table(spark, folder, "game_files")
    assert 0 < naming_games(files, ids).count() < files.count() / 3


def test_pending_games_parse_each_file_once(spark, folder):
    pending = jobs.pending_games(spark, folder)
    assert "from_json" not in plan(pending)
    shot_games = jobs.complex_features(spark, folder).select("game_id").distinct()
    assert rows(pending) == rows(jobs.pending_games(spark, folder, shot_games))
