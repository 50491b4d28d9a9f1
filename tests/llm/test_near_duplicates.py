import random

import numpy as np
import pytest

import corpus_pipeline
from rinklab.llm import near_duplicates as nd


def shingles(text, length=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set())


def brute(rows, length=3, percent=85):
    sets = {i: shingles(t, length) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def top(x):
        return x if root[x] == x else top(root[x])

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i)) for i in ids}


@pytest.mark.parametrize("block,length,percent", [(400, 3, 85), (2_000_000, 3, 85), (400, 5, 80)])
def test_matches_brute_force(spark, block, length, percent):
    rng = random.Random(9)
    rows = []
    for g in range(25):
        base = [f"{'W' if rng.random() < 0.1 else 'w'}{rng.randrange(3000)}" for _ in range(rng.choice([2, 20, 80, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n "), (2003, "one"), (2004, "ONE"), (2005, "one two"), (None, "one"), (2003, "one")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as rep", "2 as band").repartition(4)
    got = nd.near_duplicates(docs, block, length, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == brute(rows, length, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_corpus_stage_takes_five_words_and_80_percent(spark):
    words = [f"w{i}" for i in range(200)]
    scattered = ["edit" if i in (40, 80, 120, 160, 190) else w for i, w in enumerate(words)]  # 3 words: 86% alike, 5 words: 78%
    other = [f"v{i}" for i in range(200)]
    longer = other + [f"new{i}" for i in range(44)]  # 82% alike by either length
    rows = [(1, " ".join(words)), (2, " ".join(scattered)), (3, " ".join(other)), (4, " ".join(longer))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {1, 2, 3}
    assert {r.doc_id for r in nd.keep_one_of_each(docs).collect()} == {1, 3, 4}


def test_sketches_estimate_jaccard():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([common, rng.integers(0, 2**63, 100).astype(np.uint64)])) for _ in range(40)] + [common[:1]]
    got = nd.sketch(np.concatenate(sets), np.array([len(s) for s in sets]))
    assert (got != nd.EMPTY).all()
    agree = [(got[i] == got[i + 1]).mean() for i in range(0, 40, 2)]
    assert abs(np.mean(agree) - 0.6) < 0.04


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert nd.near_duplicates(docs).count() == 0 and nd.keep_one_of_each(docs).count() == 0
