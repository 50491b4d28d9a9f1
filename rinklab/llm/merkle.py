"""A Merkle manifest of a document table: one digest that stands for every row, and a witness for each row.

Each document's leaf is the hash of its columns. Per source, leaves ascend by id; every 16 consecutive
nodes become the hash of their digests, level by level, until one node is left. The sources' nodes,
ordered by source, are joined into the root in the same way. A witness lists the siblings on the way up, so
that anyone who has the root can check one document without the others.

Trees grow by appending. A task appends an aligned block of leaves in order and keeps the open run of each
level. A leaf's witness begins empty; whenever a run above it is complete, the siblings found there extend
it. The blocks' roots are appended to trees of their own in the same way, and what they find extends the
witnesses of all their leaves. No task ever holds more than one block.

Documents without an id come first, and rows with equal ids follow the order of their leaves. A null column has
a mark of its own, so it differs from an empty text. Null sources form one source, the first. An empty table
has no rows and no root. Of the table's columns, only the named ones are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinklab.functions.ranking import running_totals
from rinklab.llm.texts import stored

BRANCHES = 16
BLOCK_LEVELS = 3
PATH = "before array<string>, after array<string>"


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns' texts in order, each with its length in bytes; ``-`` stands for null."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column) -> Column:
    """The root that follows from a leaf and the witness in the columns ``before`` and ``after``."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def witness_digest() -> Column:
    """SHA-256 of all siblings in the columns ``before`` and ``after``, from the leaf's level up."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda before, after: F.concat(before, after)), ""), 256)


def append_all(leaves: Sequence[str], levels: int) -> tuple[str, list[list[str]], list[list[str]]]:
    """The root ``levels`` above the leaves, and the siblings before and after each leaf's ancestors."""
    before: list[list[str]] = [[] for _ in leaves]
    after: list[list[str]] = [[] for _ in leaves]
    # The last list gets the root. A node is its digest and the range of leaves below it.
    runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def close(level: int) -> None:
        run = runs[level]
        digests = "".join(digest for digest, _, _ in run)
        for k, (digest, first, end) in enumerate(run):
            left, right = digests[: k * len(digest)], digests[(k + 1) * len(digest) :]
            for leaf in range(first, end):
                before[leaf].append(left)
                after[leaf].append(right)
        parent = (sha256(digests.encode()).hexdigest(), run[0][1], run[-1][2])
        run.clear()
        append(parent, level + 1)

    def append(node: tuple[str, int, int], level: int) -> None:
        runs[level].append(node)
        if level < levels and len(runs[level]) == BRANCHES:
            close(level)

    for i, leaf in enumerate(leaves):
        append((leaf, i, i + 1), 0)
    for level in range(levels):
        if runs[level]:
            close(level)
    return runs[levels][0][0], before, after


def _grown(block: pa.Table, most: int) -> tuple[pa.Table, str, list[list[str]], list[list[str]]]:
    """A block's nodes in order, its root, and the witnesses inside it. Blocks are ``most`` levels high, smaller trees end below."""
    block = block.sort_by("position")
    size = block["size"][0].as_py()
    levels = next((n for n in range(most) if BRANCHES**n >= size), most)
    return block, *append_all(block["node"].to_pylist(), levels)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``(tree, position, size, node)`` of the blocks that the same columns of ``nodes`` form."""

    def root(key: tuple, block: pa.Table) -> pa.Table:
        size = -(-block["size"][0].as_py() // BRANCHES**levels)
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "size": [size], "node": [_grown(block, levels)[1]]})

    rows = nodes.select("tree", F.expr(f"position div {BRANCHES**levels}").alias("block"), "position", "size", "node")
    return stored(rows.groupBy("tree", "block").applyInArrow(root, "tree bigint, position bigint, size bigint, node string"), "merkle-blocks")


def _extended(nodes: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their witnesses, which go on with the one of their block ``(tree, block, before, after)``.

    All further columns of ``blocks`` are added as they are.
    """
    own = nodes.drop("size").schema
    added = blocks.drop("tree", "block", "before", "after").schema
    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in [*own, *added]], PATH])

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, _, before, after = _grown(block, levels)
        (up,) = above.to_pylist()
        out = block.select(own.names)
        for name in added.names:
            out = out.append_column(name, pa.array([up[name]] * len(out)))
        for name, paths in (("before", before), ("after", after)):
            out = out.append_column(name, pa.array([path + up[name] for path in paths], pa.list_(pa.string())))
        return out

    rows = nodes.withColumn("block", F.expr(f"position div {BRANCHES**levels}"))
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(extend, schema)


def _above(nodes: DataFrame, levels: int) -> DataFrame:
    """``(tree, block, root, before, after)`` of the blocks that ``nodes`` form: each block's way to the top of its tree."""
    blocks = _blocks(nodes, levels)
    if blocks.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return blocks.select("tree", F.col("position").alias("block"), F.col("node").alias("root"), none.alias("before"), none.alias("after"))
    return _extended(blocks, _above(blocks, levels), levels).select("tree", F.col("position").alias("block"), "root", "before", "after")


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), carry: Sequence[str] = (),
             levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(doc_id, source, leaf, subroot, root, before, after)`` of every document, and its columns ``carry``.

    ``columns`` are those that the leaf covers; ``subroot`` is the node of the document's source. ``carry`` may
    hold digests of other versions of a document, to fold them with the same witness. A task appends blocks of ``16**levels`` leaves.
    """
    carried = F.struct(*carry) if carry else F.struct(F.lit(0).alias("none"))
    leaves = stored(docs.select("doc_id", "source", leaf_digest(columns).alias("node"), carried.alias("carried")), "merkle-leaves")
    sources = running_totals(leaves.groupBy("source").agg(F.count(F.lit(1)).alias("size")), [("source", True)])
    sources = stored(sources.select(F.col("source").alias("name"), "size", F.col("_rank").alias("tree")), "merkle-sources")
    placed = running_totals(leaves, [("doc_id", True), ("node", True)], group=["source"], materialize=False)
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("_rank") - 1).alias("position"), "size", "node", "doc_id", "source", "carried"
    )
    placed = stored(placed, "merkle-leaves")

    within = stored(_above(placed, levels), "merkle-paths")
    count = sources.count()
    subroots = within.groupBy("tree").agg(F.first("root").alias("node")).select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("position"), F.lit(count).cast("bigint").alias("size"), "node"
    )
    subroots = stored(subroots, "merkle-subroots")
    top = _extended(subroots, _above(subroots, levels), levels).select((F.col("position") + 1).alias("tree"), F.struct("root", "before", "after").alias("top"))
    above = within.join(top, "tree").select(
        "tree", "block", F.col("root").alias("subroot"), "top.root",
        F.concat("before", "top.before").alias("before"), F.concat("after", "top.after").alias("after"),
    )
    return _extended(placed, above, levels).select(
        "doc_id", "source", F.col("node").alias("leaf"), "subroot", "root", "before", "after", *[f"carried.{c}" for c in carry]
    )
