import random

import pytest

from rinklab.llm import line_runs


def brute(rows, m, min_words):
    """Delete lines covered by a run of m lines, or a shorter one of min_words words, that begins earlier in document order, too."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        gone = set()
        for n in range(1, m + 1):
            for i in range(len(lines) - n + 1):
                run = tuple(lines[i : i + n])
                if run in seen and len(" ".join(run).split()) >= (min_words if n < m else 1):
                    gone |= set(range(i, i + n))
                seen.add(run)
        out[doc_id] = text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


@pytest.mark.parametrize("m,min_words", [(1, 50), (2, 50), (3, 50), (5, 50), (3, 2), (5, 3)])
def test_matches_brute_force(spark, m, min_words):
    rng = random.Random(m)
    passages = [[rng.choice("abcdefgh") * 3 for _ in range(rng.choice([2, 4, 7]))] for _ in range(5)]
    rows = []
    for i in range(80):
        parts = [rng.choice([rng.choice(passages), [f"own {i} {rng.random()}"], ["", " "]]) for _ in range(rng.choice([1, 3, 6]))]
        rows.append((i, "\n".join(x for p in parts for x in p)))
    rows += [(90, None), (91, ""), (92, rows[3][1])]
    docs = spark.createDataFrame([(i, t, "s", 0, 7) for i, t in rows], "doc_id bigint, text string, source string, i int, name int")
    got = line_runs.without_repeats(docs, m, min_words).collect()
    assert {r.doc_id: r.text for r in got} == brute(rows, m, min_words)
    for r in got:
        assert r.text is None or r.n_lines - r.n_removed_lines == (len(r.text.split("\n")) if r.text or r.n_removed_lines < r.n_lines else 0)


def test_long_passage_on_one_line_goes(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(49))
    rows = [(1, f"{long}\n{short}"), (2, f"own\n{long}\nend"), (3, f"{short}\nlast")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, source string")
    assert {r.doc_id: r.text for r in line_runs.remove_repeats(docs).collect()} == {1: rows[0][1], 2: "own\nend", 3: rows[2][1]}


def test_stage_keeps_columns_and_clean_rows(spark):
    block = "one line\ntwo line\nthree line"
    rows = [(1, block, None, 5), (2, block + "\nfour", "s", 5), (3, block, "s", 5), (None, "alone", "s", None), (4, None, "s", 1), (4, None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    got = line_runs.remove_repeats(docs)
    assert got.schema == docs.schema
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted([(1, block), (2, "four"), (None, "alone"), (4, None), (4, None)], key=str)
    assert line_runs.remove_repeats(docs.limit(0)).count() == 0
