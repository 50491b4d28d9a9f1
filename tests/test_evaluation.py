import math

import numpy as np
import pytest

from rinklab.operators import evaluation as ev

SCORES = [0.1, 0.1, 0.1, 0.2, 0.5, 0.5, 0.8, 0.9]
LABELS = [0, 0, 1, 0, 0, 1, 1, 1]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, i, y, s) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(data, "game_id bigint, play_idx int, label int, score double")


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_example(rows):
    r = ev.roc_auc(rows).collect()[0]
    assert math.isclose(r.auc, 0.78125) and (r.n_pos, r.n_neg) == (4, 4)


def test_auc_matches_pair_count_with_many_buckets(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(3000), 2)
    labels = (rng.random(3000) < scores).astype(int)
    df = spark.createDataFrame(
        [(int(i), int(y), float(s)) for i, (s, y) in enumerate(zip(scores, labels))], "play_idx int, label int, score double"
    )
    # Small buckets force several ranges and offsets.
    from rinklab.functions import ranking

    counts = ev.score_counts(df)
    ranked = ranking.running_totals(counts, [("score", False)], ["pos", "neg"], rows_per_range=10)
    got = {r.score: (r._cum_pos, r._cum_neg) for r in ranked.collect()}
    order = sorted(set(scores), reverse=True)
    cp = cn = 0
    for s in order:
        cp += int(((scores == s) & (labels == 1)).sum())
        cn += int(((scores == s) & (labels == 0)).sum())
        assert got[s] == (cp, cn)
    auc = ev.roc_auc(df).collect()[0].auc
    assert math.isclose(auc, brute_auc(list(scores), list(labels)), rel_tol=1e-12)


def test_roc_curve_starts_at_origin_and_ends_at_one(rows):
    pts = ev.roc_curve(rows).collect()
    origin = [p for p in pts if p.threshold is None]
    assert len(origin) == 1 and origin[0].fpr == 0 and origin[0].tpr == 0
    last = min((p for p in pts if p.threshold is not None), key=lambda p: p.threshold)
    assert last.fpr == 1 and last.tpr == 1
    ordered = sorted((p for p in pts if p.threshold is not None), key=lambda p: -p.threshold)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(ordered, ordered[1:]))


def test_classification_metrics_example(rows):
    r = ev.classification_metrics(rows).collect()[0]
    assert math.isclose(r.accuracy, 0.75) and math.isclose(r.log_loss, 0.556406, abs_tol=1e-6)
    assert math.isclose(r.precision, 0.75) and math.isclose(r.recall, 0.75) and math.isclose(r.f1, 0.75)


def test_quantile_edges_and_buckets(rows):
    edges = ev.quantile_edges(rows, 4)
    assert np.allclose(edges, [0.1, 0.35, 0.575, 0.9])
    buckets = {r.bucket: r.shots for r in ev.goal_rate_by_edges(rows, edges).collect()}
    assert buckets == {1: 4, 2: 2, 3: 2}
    assert np.allclose(ev.quantile_edges(rows, 100), sorted(set(np.percentile(SCORES, np.arange(101)))))


def test_cumulative_goals_ranks_ties_by_key(rows):
    out = sorted(ev.cumulative_goals(rows).collect(), key=lambda r: r["rank"])
    assert [r.play_idx for r in out[:2]] == [7, 6]
    assert [r.play_idx for r in out[-3:]] == [0, 1, 2]
    assert out[0].percentile == 100 and out[-1].percentile == 0
    assert out[-1].cum_goal_share == 1


def test_calibration_bins(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 0.1), (0, 0.1000001), (1, 0.3), (1, 1.0)], "label int, score double")
    got = {r.bin: r.shots for r in ev.calibration_curve(df, 10).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 10: 1}


def test_grouped_percentile_matches_per_group(spark):
    rng = np.random.default_rng(11)
    data = [(g, int(i), int(rng.random() < 0.3), float(np.round(rng.random(), 3))) for g in ("a", "b") for i in range(400)]
    df = spark.createDataFrame(data, "model_ref string, play_idx int, label int, score double")
    grouped = {(r.model_ref, r.bucket): (r.shots, r.goals) for r in ev.goal_rate_by_percentile(df, 100, ["model_ref"]).collect()}
    for g in ("a", "b"):
        part = df.filter(df.model_ref == g)
        single = {(g, r.bucket): (r.shots, r.goals) for r in ev.goal_rate_by_percentile(part).collect()}
        assert {k: v for k, v in grouped.items() if k[0] == g} == single
        scores = np.array([d[3] for d in data if d[0] == g])
        assert np.allclose(ev.quantile_edges(part, 100), sorted(set(np.percentile(scores, np.arange(101)))))


def test_approximate_percentiles_partition_rows(spark):
    rng = np.random.default_rng(21)
    n = 20000
    data = [(int(i), int(y), float(s)) for i, (s, y) in enumerate(zip(rng.random(n), rng.random(n) < 0.1))]
    df = spark.createDataFrame(data, "play_idx int, label int, score double")
    approx = {r.bucket: r.shots for r in ev.goal_rate_by_percentile_approx(df).collect()}
    exact = {r.bucket: r.shots for r in ev.goal_rate_by_percentile(df).collect()}
    assert sum(approx.values()) == n
    assert set(approx) == set(exact)
    assert all(abs(approx[b] - exact[b]) <= 0.002 * n + 1 for b in exact)
