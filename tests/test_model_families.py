"""Laws of the trained models and of the reports on them, on the shots of real-sized games."""

import pytest
from pyspark.sql import functions as F

from rinklab.operators import models as ml
from rinklab.plans import reports
from rinklab.plans import training as tr
from rinklab.plans.games import game_features
from rinklab.session import read_table


@pytest.fixture(scope="module")
def shots(spark, data_dir):
    features = game_features(read_table(spark, f"{data_dir}/sf0.1", "game_files")).cache()
    yield features
    features.unpersist()


@pytest.fixture(scope="module")
def split(shots):
    return [part.cache() for part in tr.split_rows(shots)]


def test_stopped_grid_search_goes_on(spark, split, tmp_path, monkeypatch):
    grid = {"max_depth": [2, 1], "learning_rate": [0.3], "n_estimators": [1, 3, 3], "subsample": [1.0], "colsample": [1.0, 0.6]}
    fitted = []
    real = ml.fold_log_losses

    def counted(assembled, fold, *setting):
        if len(fitted) == 3:
            raise KeyboardInterrupt("stopped by the test")
        fitted.append((fold, *setting))
        return real(assembled, fold, *setting)

    monkeypatch.setattr(ml, "fold_log_losses", counted)
    search = tr.GridSearch(split[0], str(tmp_path / "search"), grid, k=2)
    with pytest.raises(KeyboardInterrupt):
        search.run(parallelism=1)
    monkeypatch.setattr(ml, "fold_log_losses", lambda *a: fitted.append(a[1:]) or real(*a))
    assert search.run(max_fits=2) == 3 and search.results().count() < 8
    rows = tr.boosted_grid_search(split[0], str(tmp_path / "search"), grid, k=2).collect()
    assert len(fitted) == len(set(fitted)) == 8 and len(rows) == 8
    scores = [r.mean_test_score for r in rows]
    assert all(s <= 0 and r.rank == 1 + sum(t > s for t in scores) for r, s in zip(rows, scores))
    # A shorter search gives the same scores, and repeats no fit.
    alone = tr.boosted_grid_search(split[0], str(tmp_path / "search"), grid | {"max_depth": [1], "n_estimators": [1]}, k=2).collect()
    assert {r[:-1] for r in alone} <= {r[:-1] for r in rows} and len(alone) == 2 and len(fitted) == 8
    other = tr.boosted_grid_search(split[0], str(tmp_path / "anew"), grid | {"max_depth": [1], "n_estimators": [1]}, k=2).collect()
    assert {r[:-2] for r in other} == {r[:-2] for r in alone}
    assert sorted(r.mean_test_score for r in other) == pytest.approx(sorted(r.mean_test_score for r in alone))


@pytest.mark.parametrize("max_features", ["sqrt", "all"])
def test_depths_read_off_one_tree_score_like_trees_of_their_own(split, max_features):
    training, held_out = ml.fold_split(ml.packed(ml.assembled_folds(split[0], ml.prepare(split[0], "full"), 2)), 0)
    found = ml.depth_accuracies(training, held_out, "gini", max_features, (2, 4, 9))
    alone = []
    for depth in (2, 4, 9):
        scored = ml.tree("gini", max_features, depth).fit(training).transform(held_out)
        alone.append(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0])
    assert found == pytest.approx(alone, abs=1e-12)


def test_tree_search_marks_its_best(split, monkeypatch):
    monkeypatch.setattr(ml, "TREE_FEATURES", ("all",))
    monkeypatch.setattr(ml, "TREE_DEPTHS", (2, 5))
    rows, best = ml.decision_tree_search(split[0], ml.prepare(split[0], "full"), k=2)
    assert [r[:3] for r in rows] == [(c, "all", d) for c in ("gini", "entropy") for d in (2, 5)]
    assert all(0 <= r[3] <= 1 for r in rows) and [r[:4] for r in rows if r[4]] == [best]
    assert best[3] == max(r[3] for r in rows)


def test_boosted_model_and_importance(spark, split, tmp_path):
    train, valid = split
    store = tr.ModelStore(spark, str(tmp_path / "models"))
    model, prepared = tr.boosted_baseline(train, store)
    scored = {(r.game_id, r.play_idx): r.probability for r in tr.scored_validation(model, valid, prepared).collect()}
    assert len(scored) == prepared.rows(valid).count() > 0 and all(0 <= p <= 1 for p in scored.values())
    again = {(r.game_id, r.play_idx): r.probability for r in store.score(valid, "boosted_baseline").collect()}
    assert again == scored
    found = tr.importance(spark, model, prepared, str(tmp_path / "nodes")).collect()
    splits = sum(1 for t in model.stages[-1].trees for line in t.toDebugString.splitlines() if line.strip().startswith("If"))
    assert {r.feature for r in found} <= {"distance_from_net", "angle_from_net"}
    assert sum(r.weight for r in found) == splits and all(r.gain > 0 and r.cover > 0 for r in found)


def test_network_is_saved_with_its_metrics(spark, split, tmp_path, monkeypatch):
    train, valid = split
    full = ml.neural_network
    monkeypatch.setattr(ml, "neural_network", lambda n: full(n, max_iter=5))
    store = tr.ModelStore(spark, str(tmp_path / "models"))
    model, prepared = tr.neural_network(train, store, valid)
    assert list(model.stages[-1].getLayers()) == [len(prepared.prep.features), 128, 64, 32, 2]
    (metrics,) = spark.read.parquet(f"{store.latest_path('neural_network')}/validation_metrics").collect()
    assert metrics.n_validation == prepared.rows(valid).count() and metrics.log_loss > 0 and 0 <= metrics.auc <= 1


def test_reports_compare_the_same_shots(spark, shots, data_dir):
    registry = read_table(spark, f"{data_dir}/sf0.1", "model_registry")
    rows = reports.compare_models(shots, registry).collect()
    assert len(rows) == registry.count() and len({r.n for r in rows}) == 1
    season = shots.where("game_type IN (2, 3)").groupBy("season").count().orderBy(F.desc("count")).first()["season"]
    held = reports.holdout_report(shots, registry, season).collect()
    assert {r.model_ref for r in held} == {r.model_ref for r in registry.where("stage = 'production'").collect()}
    assert all(r.goals <= r.n for r in held)


def test_reports_without_models_are_empty(shots, data_dir, spark):
    none = read_table(spark, f"{data_dir}/sf0.1", "model_registry").limit(0)
    assert reports.compare_models(shots, none).collect() == []
    assert reports.holdout_report(shots, none).collect() == []


def test_recalibration_follows_its_definition(spark, tmp_path):
    from rinklab.plans.recalibration import recalibrate_scores

    learned = [(2001, 0.1, 0), (2002, 0.2, 1), (2001, 0.3, 0), (2002, 0.4, 1), (2001, None, 1)]
    season = [(2003, p, 1) for p in (0.05, 0.1, 0.25, 0.35, 0.9, None)]
    rows = [(1, i, s, g, p) for i, (s, p, g) in enumerate(learned + season)]
    scored = spark.createDataFrame(rows, "game_id bigint, play_idx int, season int, is_goal int, probability double")
    got = {r.probability: r.calibrated for r in recalibrate_scores(scored, str(tmp_path / "a")).collect()}
    assert got == {0.05: 0.0, 0.1: 0.0, 0.25: 0.5, 0.35: pytest.approx(0.75), 0.9: 1.0, None: None}
    assert {r.stage for r in spark.read.parquet(str(tmp_path / "a/calibration")).collect()} == {"before", "after"}
    first = recalibrate_scores(scored, str(tmp_path / "b"), 2001).collect()
    assert len(first) == 3 and all(r.calibrated is None for r in first)


def test_missing_values_are_kept_apart(spark, split, tmp_path, monkeypatch):
    train, valid = split
    monkeypatch.setattr(ml, "boosted_rounds", lambda *a, **k: [(3, 0.5, True)])
    store = tr.ModelStore(spark, str(tmp_path / "models"))
    rows = tr.boosted_missing_values(train, valid, store).collect()
    assert len(rows) == valid.count() and all(0 <= r.probability <= 1 for r in rows)
    assert {c for r in rows for c in r.missing_inputs} <= set(tr.OFTEN_MISSING) and any(r.missing_inputs for r in rows)
    saved = store.load("boosted_missing_values")
    assert {f"{c}_missing" for c in tr.OFTEN_MISSING} < set(saved.prepared.prep.features)
    assert {(r.game_id, r.play_idx): r.probability for r in saved.score(valid).collect()} == {(r.game_id, r.play_idx): r.probability for r in rows}


def test_support_vector_machine(spark, split, tmp_path):
    train, valid = split
    store = tr.ModelStore(spark, str(tmp_path / "models"))
    rows = tr.support_vector_machine(train, valid, store).collect()
    assert len(rows) == ml.prepare(train, "compact").rows(valid).count()
    assert all(r.prediction == (r.decision > 0) for r in rows) and len({r.prediction for r in rows}) == 2
    saved = store.load("support_vector_machine")
    again = {(r.game_id, r.play_idx): r.decision for r in tr.margin_scores(saved.pipeline, saved.prepared.rows(valid)).collect()}
    assert again == {(r.game_id, r.play_idx): r.decision for r in rows}
    (metrics,) = spark.read.parquet(f"{store.latest_path('support_vector_machine')}/validation_metrics").collect()
    assert metrics.n == len(rows) and metrics.auc > 0.5
