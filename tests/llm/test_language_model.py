import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rinklab.llm import language_model as lm


def test_gradients():
    rng = np.random.default_rng(2)
    w = lm.start_weights(np.arange(20, 0, -1.0), hidden=4, classes=5) | {"end": 3}
    w = {k: v.astype(np.float64) + rng.normal(0, 0.3, v.shape) if isinstance(v, np.ndarray) and v.dtype == np.float32 else v for k, v in w.items()}
    tokens = rng.integers(0, 20, (6, 3))
    before = np.vstack([np.full((1, 3), 3), tokens[:-1]])

    def total(w):
        h, out = np.zeros((4, 3)), 0.0
        for t in range(6):
            h = lm._gates(w, before[t], h * (before[t] != 3))[0]
            out += lm._log_p(w, h.T, tokens[t]).sum()
        return out

    # With a huge memory the update is the gradient times a known factor.
    stepped = {k: v.copy() if isinstance(v, np.ndarray) else v for k, v in w.items()}
    lm.train_window(stepped, {k: np.full_like(w[k], 1e12) for k in ("x", "u", "wc", "bc", "wo", "bo")}, tokens, before, np.zeros((3, 4)), rate=1e6)
    for name in ("x", "u", "wc", "bc", "wo", "bo"):
        at = tuple(int(rng.integers(0, s)) for s in w[name].shape) if name != "x" else (int(before[2, 1]), 5)
        up = {k: v.copy() if isinstance(v, np.ndarray) else v for k, v in w.items()}
        up[name][at] += 1e-5
        assert math.isclose((total(up) - total(w)) / 1e-5, (stepped[name][at] - w[name][at]) * tokens.size, rel_tol=1e-2, abs_tol=1e-3), name


def test_probabilities_sum_to_one():
    w = lm.start_weights(np.arange(50, 0, -1.0), hidden=4, classes=7)
    h = np.ones((50, 4), np.float32)
    assert math.isclose(np.exp(lm._log_p(w, h, np.arange(50))).sum(), 1, rel_tol=1e-4)


def test_scores(spark):
    rng = random.Random(6)
    languages = [[f"{c}{i}" for i in range(60)] for c in "abcd"]
    rows = [(i, " ".join(rng.choices(rng.choice(languages), k=60))) for i in range(1_500)]
    rows += [(2_000, None), (2_001, ""), (2_002, "unheard OF"), (None, "a1 a2"), (3, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as word", "2 as n").repartition(2)
    got = lm.score(docs, F.col("doc_id") % 7 == 2, vocabulary=200).collect()
    assert len(got) == len(rows)
    counts = Counter(w for i, t in rows if i is None or i % 7 != 2 for w in [*(t or "").lower().split(), None])
    total, text = sum(counts.values()), dict(rows)
    for r in got:
        tokens = [*(text[r.doc_id] or "").lower().split(), None]
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)


def test_empty_table(spark):
    assert lm.score(spark.createDataFrame([], "doc_id bigint, text string"), F.lit(False)).count() == 0
