import random

import numpy as np
import pytest

from rinklab.llm import repeated_bytes as rb


def brute(rows, window):
    rows = sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0] is None, r[0] or 0))
    first = {}
    for i, data in rows:
        for k in range(len(data) - window + 1):
            first.setdefault(data[k : k + window], i)
    out = []
    for i, data in rows:
        gone = [False] * len(data)
        for k in range(len(data) - window + 1):
            if first[data[k : k + window]] != i:
                gone[k : k + window] = [True] * window
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,seed,group_bytes", [(50, 10, 900), (12, 4, 100_000), (7, 7, 400)])
def test_matches_brute_force(spark, window, seed, group_bytes):
    rng = random.Random(window)
    passages = ["".join(rng.choice("abcé 日\n") for _ in range(rng.choice([30, 49, 60, 200]))) for _ in range(8)]
    rows = [(i * 3, "".join(rng.choice([rng.choice(passages), "".join(rng.choices("abcdefgh ", k=25))]) for _ in range(rng.choice([1, 4, 9])))) for i in range(100)]
    rows += [(1, None), (2, ""), (4, "short"), (None, passages[0] * 2), (5, "a" * 500), (7, "a" * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as part").repartition(5)
    got = sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in rb.without_repeats(docs, window, seed, group_bytes).collect()), key=str)
    assert got == brute(rows, window)


def test_texts_cut_together_send_a_shared_passage_once():
    rng = random.Random(8)
    passage = bytes(rng.choices(range(97, 123), k=600))
    texts = [bytes(rng.choices(range(65, 91), k=30)) + passage for _ in range(200)]
    ids = np.arange(200)[::-1].copy()
    (text, place, size, _, _), (later, later_place) = rb.cut(texts, ids, 50, 10)
    windows = [(t, p + k) for t, p, n in zip(text.tolist(), place.tolist(), size.tolist()) for k in range(n - 49)]
    assert sorted(windows + list(zip(later.tolist(), later_place.tolist()))) == [(t, k) for t in range(200) for k in range(581)]
    assert {t for t, k in windows if k >= 30} == {199}


def test_empty_table(spark):
    assert rb.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
