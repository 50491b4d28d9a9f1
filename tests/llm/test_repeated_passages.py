import random
import re

import numpy as np
import pytest

from rinklab.llm import repeated_passages as rp
from rinklab.llm.hashing import word_hashes


def brute(rows, window):
    rows = sorted((r for r in rows), key=lambda r: (r[0] is None, r[0]))
    first, out = {}, []
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    for i, words in texts:
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] != i for j in range(window)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,group_bytes", [(13, 500), (2, 100_000), (5, 300)])
def test_matches_brute_force(spark, window, group_bytes):
    rng = random.Random(window)
    vocabulary = ["the", "of", "a", "é", "Ü"] + [f"w{i}" for i in range(40)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.choice([8, 14, 40]))) for _ in range(8)]
    rows = [(i * 3, rng.choice([" ", "\n", "  "]).join(rng.choice([rng.choice(passages), " ".join(rng.choices(vocabulary, k=9))]) for _ in range(rng.choice([1, 4, 9])))) for i in range(120)]
    rows += [(1, None), (2, ""), (4, " \n"), (None, passages[0]), (5, "the of " * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as part").repartition(5)
    got = sorted((tuple(r) for r in rp.without_repeats(docs, window, group_bytes).collect()), key=str)
    assert got == brute(rows, window)


def test_no_prefix_outgrows_its_group(spark):
    """More groups make prefixes longer, so that the suffixes of one prefix fit in a group."""
    rng = random.Random(1)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(200_000)]
    rows = spark.createDataFrame([(i, " ".join(words[i : i + 2_000])) for i in range(0, len(words), 2_000)], "doc_id bigint, text string")
    hashes, _ = word_hashes([" ".join(words).encode()])
    for groups in (10, 4_000):
        share = rp.common_share(groups)
        counts = np.unique(rp._prefixes(hashes, rp.common_words(rows, share), rp.WINDOW), return_counts=True)[1]
        assert counts.max() <= 1.5 * share * len(words)
    assert share == 1 / 4_000 and rp.common_share(10**9) == rp.LEAST_SHARE


def test_hashes_follow_words():
    texts = [b"", b" a b\t a", b"A", "é é".encode(), b"x" * 3_000_000 + b" a", b"a " * 1_500_000]
    hashes, counts = word_hashes(texts)
    assert counts.tolist() == [len(t.split()) for t in texts]
    words = [w for t in texts for w in t.split()]
    assert len(np.unique(hashes)) == len(set(words)) and hashes[0] == hashes[2] == hashes[-1]
    assert word_hashes([b"ABC z"], lower=True)[0].tolist() == word_hashes([b"abc z"])[0].tolist()


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
