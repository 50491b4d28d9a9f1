import random
import re

import pytest

from rinklab.llm import benchmark_overlap as bo

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            length = min(window, len(own))
            for a in range(len(own) - length + 1 if own else 0):
                for k in range(len(words) - length + 1):
                    if words[k : k + length] == own[a : a + length]:
                        hit.update(range(k, k + length))
                        found |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(words), sorted(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,gram", [(10, 5), (4, 2), (3, 3)])
def test_matches_brute_force(spark, window, gram):
    rng = random.Random(window)
    vocabulary = ["the", "The", "é", "É", "2", "x9"] + [f"w{i}" for i in range(30)]
    text = lambda n: rng.choice([" ", ", ", "\n-- ", "\x00"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([2, 3, 9, 10, 14, 30]))) for i in range(25)]
    items += [(3, items[4][1]), (100, items[4][1].upper()), (None, text(20)), (7, None), (8, " .\n"), (9, "w1")]
    piece = lambda: text(8) if rng.random() < 0.5 else " ".join(words_of(rng.choice(items)[1])[rng.randrange(6) :][: rng.choice([9, 10, 40])])
    docs = [(i, " ".join(piece() for _ in range(rng.choice([1, 5, 12])))) for i in range(60)]
    docs += [(1, docs[1][1]), (2, None), (None, items[5][1]), (70, ""), (71, "! ?"), (72, items[5][1] * 40)]
    table = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 as row", "2 as items").repartition(3)
    got = bo.overlaps(table, spark.createDataFrame(items, "item_id bigint, text string"), window, gram).collect()
    got = [(r.doc_id, r.n_words, [k for a, b in r.spans for k in range(a, b)], r["items"]) for r in got]
    assert sorted(got, key=str) == brute(docs, items, window)


def test_spans_are_apart(spark):
    item = " ".join(f"a{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"x {item} y {item}")], "doc_id bigint, text string")
    (row,) = bo.overlaps(docs, spark.createDataFrame([(5, item)], "item_id bigint, text string")).collect()
    assert [tuple(s) for s in row.spans] == [(1, 31), (32, 62)] and row["items"] == ["5"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in bo.overlaps(docs, items).collect()] == [(1, 2, [], [])]
    assert bo.overlaps(docs.limit(0), items).count() == 0


def test_filter_may_be_full(spark, monkeypatch):
    # With far more fingerprints than bits, the bitmap lets everything through and the join decides.
    monkeypatch.setattr(bo, "MAX_BITS", 1 << 15)
    rows = [(i, " ".join(f"{i}-{j}" for j in range(60))) for i in range(2_000)]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    docs = spark.createDataFrame([(i, t.replace("-", " ")) for i, t in rows[:50]] + [(-1, "q " * 500)], "doc_id bigint, text string")
    got = {r.doc_id: (r.spans, r["items"]) for r in bo.overlaps(docs, items).collect()}
    assert got.pop(-1) == ([], []) and all(items == [str(i)] and len(spans) == 1 for i, (spans, items) in got.items())
