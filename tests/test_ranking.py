import numpy as np
import pandas as pd
import pytest

from rinklab.functions.ranking import running_totals


@pytest.mark.parametrize("rows_per_range", [7, 50, 100_000])
def test_grouped_running_totals_match_pandas(spark, rows_per_range):
    rng = np.random.default_rng(rows_per_range)
    n = 900
    pdf = pd.DataFrame({
        "g": rng.choice(["a", "b", "c"], n, p=[0.6, 0.3, 0.1]),
        "score": np.round(rng.random(n), 1),  # many ties on the score
        "k": np.arange(n),
        "v": rng.integers(0, 3, n),
    })
    df = spark.createDataFrame(pdf)
    got = running_totals(df, [("score", False), ("k", True)], ["v"], group=["g"], rows_per_range=rows_per_range)
    got = got.toPandas().set_index("k").sort_index()
    want = pdf.sort_values(["g", "score", "k"], ascending=[True, False, True]).copy()
    want["rank"] = want.groupby("g").cumcount() + 1
    want["cum"] = want.groupby("g")["v"].cumsum()
    want = want.set_index("k").sort_index()
    assert (got["_rank"] == want["rank"]).all()
    assert (got["_cum_v"] == want["cum"]).all()


def test_ungrouped_ranks_with_a_hot_score(spark):
    # A third of the rows share one score; ranges of the full key still split them.
    n = 600
    pdf = pd.DataFrame({"score": np.where(np.arange(n) % 3 == 0, 0.5, np.arange(n) / n), "k": np.arange(n), "v": 1})
    df = spark.createDataFrame(pdf)
    got = running_totals(df, [("score", False), ("k", True)], ["v"], rows_per_range=20).toPandas()
    assert sorted(got["_rank"]) == list(range(1, n + 1))
    assert (got["_rank"] == got["_cum_v"]).all()


def test_ranges_follow_the_rows(spark):
    # 700 ranges: their number has no upper limit, and null groups count as a group.
    n = 1_400
    rows = [(None if k % 3 else "g", 1.0 if k % 2 else k / n, k) for k in range(n)]
    df = spark.createDataFrame(rows, "g string, score double, k int")
    got = running_totals(df, [("score", True), ("k", True)], group=["g"], rows_per_range=2).collect()
    for g in (None, "g"):
        want = [k for _, _, k in sorted((r for r in rows if r[0] == g), key=lambda r: r[1:])]
        assert [r.k for r in sorted((r for r in got if r.g == g), key=lambda r: r._rank)] == want
        assert sorted(r._rank for r in got if r.g == g) == list(range(1, len(want) + 1))
