import random
from hashlib import sha256

import numpy as np
import pytest

from rinklab.llm import conversation_trie as ct


def brute(conversations):
    """Nodes from the definition; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(of), len(node), parent, len(of), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


# Made-up chat turns.
def chats(rng, n, turns):
    openings = [[("user", rng.choice(["Hi", "é", "", "How?"])) for _ in range(rng.choice([0, 1, 2, 20]))] for _ in range(6)]
    return {i * 7: (rng.choice(openings) + [(rng.choice(["user", "bot"]), rng.choice(["a", "bb"])) for _ in range(rng.choice(turns))]) for i in range(n)}


@pytest.mark.parametrize("turns_per_task", [1, 40, 100_000])
def test_matches_brute_force(spark, turns_per_task):
    rng = random.Random(turns_per_task)
    made = chats(rng, 70, [0, 0, 1, 3, 18])
    made |= {-5: made[7], 10**12: made[7], 3: [("user", "x" * 50)] * 40, 4: [("user", "x" * 50)] * 41}
    rows = [(c, k if k else None, r or None, t or None) for c, turns in made.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id bigint, turn int, role string, text string")
    turns = turns.selectExpr("*", "1 as ids", "2 as range").repartition(3)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id bigint")
    got = [tuple(r) for r in ct.prefix_trie(turns, ids, turns_per_task).collect()]
    assert sorted(got, key=str) == brute(made)


def test_order_and_ties(spark):
    # Equal turn numbers have one order in every conversation, whatever the order of the rows.
    rows = [(c, k, "user", t) for c in (1, 2) for k, t in [(2, "z"), (1, "b"), (1, "a"), (None, "first")][:: 1 if c == 1 else -1]]
    nodes = ct.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in sorted(nodes, key=lambda r: r.depth)] == [(1, d, 2) for d in range(5)]


def test_sorted_rows():
    rng = np.random.default_rng(0)
    found = {tuple(rng.integers(-1, 2, rng.choice([0, 3, 16, 17, 40])).tolist()) for _ in range(300)}
    found |= {(1,) * n for n in (15, 16, 17, 31, 32, 33, 100)}
    rows = list(found)
    lengths = np.array([len(r) for r in rows])
    turns = np.array([[x, x] for r in rows for x in r])
    order, shared = ct.sorted_rows(turns, np.cumsum(lengths) - lengths, lengths)
    assert [rows[i] for i in order] == sorted(rows)
    for i in range(1, len(order)):
        a, b = rows[order[i - 1]], rows[order[i]]
        same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[i] == same


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert ct.prefix_trie(turns).count() == 0
    (root,) = ct.prefix_trie(turns, spark.createDataFrame([(5,)], "conv_id bigint")).collect()
    assert tuple(root) == (5, 0, None, 1, 0, 1, 0, sha256(b"5").hexdigest())
