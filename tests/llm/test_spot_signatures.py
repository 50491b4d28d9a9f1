import re

from pyspark.sql import functions as F

from rinklab.llm import spot_signatures as spots

COMMON = {w for line in spots.COMMON_WORDS for w in line.split()}


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(r"""[.,;:!?"'()]+""", " ", text or "").lower())
    content = [i for i, w in enumerate(words) if w not in COMMON]
    chains = {(words[i - 1] if i else "", words[i], words[content[k + 1]] if k + 1 < len(content) else None) for k, i in enumerate(content)}
    return {c for c in chains if c[0] in COMMON} or chains or ({tuple(words)} if words else set())


def test_likeness_is_the_jaccard_index_of_the_chains(spark):
    texts = ["The cat sat on the mat, and the dog ran to the old house.", "The cat sat on the mat, and a dog ran to the old barn.",
             "the of", "the of", "of the", "Zebra quagga", "Zebra, quagga", "", None, "x", "The cat. " * 500]
    pairs = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    rows = spark.createDataFrame(pairs, "i int, j int, text string, other string")
    got = {(r.i, r.j): r for r in spots.compare_texts(rows, "text", {"other": "other"}).collect()}
    for i, j, a, b in pairs:
        x, y = brute(a), brute(b)
        assert abs(got[i, j].near_other - (len(x & y) / len(x | y) if x | y else 1.0)) < 1e-9, (a, b)
        assert (got[i, j].fingerprint == got[i, j].other_fingerprint) == (x == y)


def test_lengths_prune(spark):
    row = spark.range(1).select(F.array(F.lit(1), F.lit(2), F.lit(3), F.lit(4)).alias("a"), F.array(F.lit(1)).alias("b"))
    assert row.select(spots.likeness(F.col("a"), F.col("b")), spots.likeness(F.col("a"), F.col("b"), 0.5)).first()[:] == (0.25, 0.0)
