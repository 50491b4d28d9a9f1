import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rinklab.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and the siblings of every node from the bottom up, straight from the definition."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    paths[i].append("".join(nodes[j] for j in run if j != k))
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def brute(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(by_source[s])]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    out = []
    for s, top in zip(order, tops):
        for (known, doc_id, leaf), path in zip(sorted(by_source[s]), trees[s][1]):
            out.append((doc_id if known else None, s, leaf, trees[s][0], root, digest(*path, *top)))
    return sorted(out, key=str)


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    return docs.selectExpr("*", "'x' as node", "1 as size").repartition(3)


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_matches_definition(spark, levels):
    # Small blocks make trees of several blocks, of which the last may hold one leaf.
    rng = random.Random(levels)
    sizes = {None: 1, "": 16, "a": 17, "b": 273, "é": 2, "Z": 40, **{f"s{i:02}": 1 for i in range(14)}}
    rows = [(rng.randrange(10**6), s, rng.choice(["en", None]), i, rng.choice(["", None, f"Text {i} é"])) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, None), (5, "a", "en", 1, "twice"), (5, "a", "en", 1, "twice"), (5, "a", "en", 1, "other")]
    out = merkle.manifest(documents(spark, rows), levels=levels).withColumn("proof", merkle.witness_digest())
    got = [tuple(r) for r in out.select("doc_id", "source", "leaf", "subroot", "root", "proof").collect()]
    assert sorted(got, key=str) == brute(rows)
    assert out.where(merkle.folded(F.col("leaf")) != F.col("root")).count() == 0


def test_witness_tells_changes(spark):
    rows = [(i, "s", "en", 1, f"Text {i}") for i in range(50)]
    docs = documents(spark, rows).withColumn("now", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    docs = docs.withColumn("now", merkle.leaf_digest(["doc_id", "source", "lang", "n_chars", "now"]))
    out = merkle.manifest(docs, carry=["now"]).where(merkle.folded(F.col("now")) != F.col("root"))
    assert sorted(r.doc_id for r in out.collect()) == list(range(0, 50, 7))


def test_one_document_and_none(spark):
    (row,) = merkle.manifest(documents(spark, [(1, "s", "en", 1, "x")])).collect()
    assert row.leaf == row.subroot == row.root and row.before == row.after == []
    assert merkle.manifest(documents(spark, [])).count() == 0
