import math

from rinklab.plans import training as tr


def test_grid_pivot_cross_product_with_absent_pairs(spark):
    rows = [(3, 0.1, -0.30), (3, 0.1, -0.34), (3, 0.2, -0.28), (4, 0.1, -0.25)]
    df = spark.createDataFrame(rows, "param_max_depth int, param_learning_rate double, mean_test_score double")
    got = {(r.v1, r.v2): r.score for r in tr.grid_score_pivot(df, "param_max_depth", "param_learning_rate").collect()}
    assert set(got) == {(3.0, 0.1), (3.0, 0.2), (4.0, 0.1), (4.0, 0.2)}
    assert math.isclose(got[(3.0, 0.1)], -0.32) and got[(4.0, 0.2)] is None


def test_logistic_matches_known_solution(spark):
    xs = [3 * i for i in range(1, 9)]
    ys = [1, 1, 0, 1, 0, 0, 1, 0]
    df = spark.createDataFrame(
        [(1, i, float(x), float(x), y, 0.0, 0.0) for i, (x, y) in enumerate(zip(xs, ys))],
        "game_id bigint, play_idx int, distance_from_net double, angle_from_net double, is_goal int, x_coord double, y_coord double",
    )
    model, _, n = tr.fit_logistic(df, "distance")
    lr = model.stages[-1]
    assert n == 8
    assert abs(lr.coefficients[0] - (-0.1422)) < 1e-3 and abs(lr.intercept - 1.9196) < 1e-3


def test_select_features_ranks(spark):
    from rinklab.operators import models as ml
    from rinklab.operators.prep import Preparation

    prep = ml.Prepared(Preparation("full", ["a", "b", "c", "d", "e", "f", "g", "h"], True))
    imp = spark.createDataFrame(
        [(n, w, g, c) for n, w, g, c in [("a", 9, 5.0, 10.0), ("b", 8, 4.0, 9.0), ("c", 7, 3.0, 8.0), ("d", 6, 2.0, 7.0),
                                         ("e", 5, 1.0, 6.0), ("f", 4, 0.5, 5.0), ("g", 3, 9.0, 1.0)]],
        "feature string, weight bigint, gain double, cover double",
    )
    out = {r.feature: r for r in tr.select_features(imp, prep).collect()}
    assert out["g"].rank_gain == 1 and out["g"].kept
    assert out["h"].rank_gain == 8 and not out["h"].kept
    assert out["f"].rank_weight == 6 and out["f"].kept


def test_stratified_folds_balance_each_class(spark):
    from rinklab.operators.models import stratified_folds

    df = spark.range(2000).selectExpr("id DIV 40 AS game_id", "CAST(id % 40 AS INT) AS play_idx",
                                      "CAST(id % 10 = 0 AS INT) AS is_goal")
    counts = {(r.is_goal, r.fold): r["count"] for r in stratified_folds(df, 5).groupBy("is_goal", "fold").count().collect()}
    assert all(counts[(1, f)] == 40 for f in range(5))
    assert all(counts[(0, f)] == 360 for f in range(5))


def test_random_baseline_laws(spark):
    from pyspark.sql import functions as F

    from rinklab.operators import evaluation as ev
    from rinklab.operators.scoring import random_baseline

    df = spark.range(20000).selectExpr("id DIV 50 AS game_id", "CAST(id % 50 AS INT) AS play_idx",
                                       "CAST(id % 7 = 0 AS INT) AS is_goal")
    scored = random_baseline(df, 42).join(df, ["game_id", "play_idx"])
    stats = scored.agg(F.min("score"), F.max("score"), F.avg("score")).collect()[0]
    assert stats[0] >= 0 and stats[1] < 1 and abs(stats[2] - 0.5) < 0.02
    auc = ev.roc_auc(ev.labelled(scored, score="score")).collect()[0].auc
    assert abs(auc - 0.5) < 0.05
    again = {(r.game_id, r.play_idx): r.score for r in random_baseline(df.repartition(5), 42).collect()}
    first = {(r.game_id, r.play_idx): r.score for r in random_baseline(df, 42).collect()}
    assert again == first


def test_saved_model_reloads_and_scores_the_same(spark, tmp_path):
    from rinklab.plans.games import game_features
    from tests.conftest import game_files_frame, worked_document

    files = game_files_frame(spark, [
        ("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", worked_document()),
        ("raw/2021/game_2021020005.json", "2024-01-01 00:00:00", worked_document(game_id=2021020005)),
    ])
    feats = game_features(files).cache()
    store = tr.ModelStore(spark, str(tmp_path / "models"))
    _, model, prepared = tr.naive_bayes(feats, store)
    fresh = {(r.game_id, r.play_idx): r.probability for r in tr.scored_validation(model, feats, prepared).collect()}
    again = {(r.game_id, r.play_idx): r.probability for r in store.score(feats, "naive_bayes", 1).collect()}
    assert fresh and fresh == again
    assert all(0.0 <= p <= 1.0 for p in again.values())
    _, model2, _ = tr.naive_bayes(feats, store)
    assert store.next_version("naive_bayes") == 3


def test_boosting_rounds_are_the_same_in_one_step_or_two(spark):
    from rinklab.operators import models as ml
    from rinklab.operators.models import rounds_until_patience

    df = spark.range(400).selectExpr(
        "id DIV 40 AS game_id", "CAST(id % 40 AS INT) AS play_idx", "CAST(id * 7 % 60 AS DOUBLE) AS distance_from_net",
        "CAST(id * 11 % 90 AS DOUBLE) AS angle_from_net", "CAST(id * 7 % 60 + id % 13 < 20 AS INT) AS is_goal",
        "0.0D AS x_coord", "0.0D AS y_coord",
    ).cache()
    prepared = ml.prepare(df, "distance_angle")
    settings = {"maxDepth": 2, "subsamplingRate": 0.8}
    once, twice = (ml.boosted_rounds(df, prepared, 2, 6, 10, settings, first) for first in (6, 3))
    assert [r[0] for r in once] == [1, 2, 3, 4, 5, 6] and sum(r[2] for r in once) == 1
    assert [r[0::2] for r in once] == [r[0::2] for r in twice]
    assert all(math.isclose(a[1], b[1], rel_tol=1e-9) for a, b in zip(once, twice))
    assert rounds_until_patience([3, 2, 2.5, 2.6, 1], 2) == (1, 3)
    assert rounds_until_patience([3, 2, 2.5], 2) == (1, None)


def test_all_rows_are_fitted_beside_the_folds(spark, tmp_path, monkeypatch):
    from rinklab.operators import models as ml
    from rinklab.plans import training as tr

    df = spark.range(400).selectExpr(
        "id DIV 40 AS game_id", "CAST(id % 40 AS INT) AS play_idx", "CAST(id * 7 % 60 AS DOUBLE) AS distance_from_net",
        "CAST(id * 11 % 90 AS DOUBLE) AS angle_from_net", "CAST(id * 7 % 60 + id % 13 < 20 AS INT) AS is_goal",
        "0.0D AS x_coord", "0.0D AS y_coord",
    ).cache()
    prepared = ml.prepare(df, "distance_angle")
    expected = ml.fit_pipeline(prepared, df, ml.boosted(maxIter=3, **ml.BOOSTED_CV))

    def rounds(train, prepared, beside):
        beside(ml.packed(ml.assembled_folds(train, prepared, 5)), 5)
        return [(3, 0.5, True)]

    monkeypatch.setattr(ml, "boosted_rounds", rounds)
    monkeypatch.setattr(ml, "fit_pipeline", None)  # no further fit
    store = tr.ModelStore(spark, str(tmp_path / "models"))
    _, model, _ = tr.boosted_cv(df, "distance_angle", store)
    assert model.stages[-1].getNumTrees == 3 == model.stages[-1].getMaxIter()
    assert model.stages[-1].toDebugString.split("\n")[1:] == expected.stages[-1].toDebugString.split("\n")[1:]
    wanted = {r[:2]: r.probability for r in ml.goal_probability(expected, df).select(*ml.KEY, "probability").collect()}
    for got in (model, store.load("boosted_cv").pipeline):
        assert {r[:2]: r.probability for r in ml.goal_probability(got, df).select(*ml.KEY, "probability").collect()} == wanted


def test_held_out_season_needs_both_labels_and_its_own_season(spark, tmp_path):
    import pytest

    from rinklab.plans.games import game_features
    from rinklab.plans.reports import holdout_trained_models
    from tests.conftest import game_files_frame, worked_document

    feats = game_features(game_files_frame(spark, [("raw/game_2020020001.json", "2024-01-01 00:00:00", worked_document())]))
    assert holdout_trained_models(feats, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError):
        holdout_trained_models(feats, str(tmp_path / "same"), (2019, 2020), 2020)


def test_fits_take_few_tasks_and_leave_the_plan_behind(spark):
    from rinklab.operators import models as ml

    df = spark.range(400).selectExpr("id DIV 40 AS game_id", "CAST(id % 40 AS INT) AS play_idx").repartition(30)
    rows = ml.packed(df)
    assert rows.rdd.getNumPartitions() == 1 and "Range" not in rows._jdf.queryExecution().toString()
    assert [tuple(r) for r in rows.collect()] == [(i // 40, i % 40) for i in range(400)]


def test_folds_are_fitted_once_if_patience_ends_soon(spark, monkeypatch):
    from rinklab.operators import models as ml

    fitted = []

    class Fit:
        def __init__(self, maxIter, **settings):
            self.rounds = maxIter

        def fit(self, rows):
            fitted.append(self.rounds)
            return self

    # Made-up losses that are lowest after 43 rounds.
    monkeypatch.setattr(ml, "boosted", Fit)
    monkeypatch.setattr(ml, "log_losses", lambda model, rows: [abs(r - 42) / 100 for r in range(model.rounds)])
    monkeypatch.setattr(ml, "assembled_folds", lambda train, prepared, k: train)
    rows = spark.createDataFrame([(1, i, i % 5) for i in range(10)], "game_id bigint, play_idx int, fold int")
    rounds = ml.boosted_rounds(rows, None)
    assert len(fitted) == 5 and [r for r, _, chosen in rounds if chosen] == [43] and len(rounds) == 53


def test_models_saved_side_by_side_get_their_own_versions(spark, tmp_path, monkeypatch):
    from concurrent.futures import ThreadPoolExecutor
    from types import SimpleNamespace

    from rinklab.operators import models as ml
    from rinklab.plans.training import ModelStore

    monkeypatch.setattr(ml, "save_model", lambda *args: None)
    store, prepared = ModelStore(spark, str(tmp_path / "models")), SimpleNamespace(prep=SimpleNamespace(feature_set="full"))
    with ThreadPoolExecutor(4) as pool:
        saved = list(pool.map(lambda _: store.save("tree", None, prepared)[0], range(4)))
    assert sorted(saved) == [1, 2, 3, 4] == sorted(r.version for r in store.versions().collect())
