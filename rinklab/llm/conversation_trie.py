"""The prefix trie of a set of conversations: how many share each beginning, and what sharing it saves.

Every different sequence of first turns is a node; conversations that begin with it are its members. Turns are told
apart by role and text, of which null counts as empty, and follow their turn number: null first, equal numbers in the order
of the turns' hashes. A turn travels as a hash of 128 bits and its length, so that texts are read once.

Equal conversations are counted and then treated as one. Spark deals the different ones into ranges of their turn
sequences, however many share a beginning. A task lays the turn ids of its range out in padded matrices, sorts the rows
with ``lexsort`` and marks where rows depart from the row above: that is where nodes begin, at each depth. Sums over
the stretches between the marks describe the nodes. Nodes whose members lie in several ranges are added up afterwards.

One conversation's turn ids must fit in a task. Conversations without turns are members of the root alone; rows without a
conversation id are left out. An empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinklab.llm.hashing import mix
from rinklab.llm.texts import stored

STRIP = 16
TURNS_PER_TASK = 200_000
PAD = np.iinfo(np.int64).min
NODES = (
    "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, open_node bigint, open_parent bigint"
)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, ids, sizes)``: two hashes and the length of each turn, in order. ``conversations`` may add some without turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).alias("size"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        all_ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        rows = rows.unionByName(all_ids, allowMissingColumns=True)
    # Nulls, of conversations without turns, aren't collected.
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"), F.col("turns.size").alias("sizes"))


def different_sequences(sequences: DataFrame) -> DataFrame:
    """``(ids, sizes, conv_id, copies, ends_sha256)``: each sequence once, with its first conversation and a hash of all their ids.

    Equal sequences follow each other in the order of their ids, so their hash grows while they pass by.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, key, copies, digest = None, None, 0, sha256()

        def rows(heads: list[pa.RecordBatch], counts: list[int], digests: list[str]) -> pa.RecordBatch:
            (out,) = pa.Table.from_batches(heads).combine_chunks().to_batches()
            columns = [*out.select(["ids", "sizes", "conv_id"]).columns, pa.array(counts, pa.int64()), pa.array(digests, pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "conv_id", "copies", "ends_sha256"])

        for batch in batches:
            if not len(batch):
                continue
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            heads, counts, digests = [], [], []
            for start, end in zip(starts, [*starts[1:], len(a)]):
                listed = ",".join(map(str, ids[start:end].tolist())).encode()
                if key == (a[start], b[start]):
                    digest.update(b"," + listed)
                else:
                    if last is not None:
                        heads.append(last)
                        counts.append(copies)
                        digests.append(digest.hexdigest())
                    last, key, copies, digest = batch.slice(start, 1), (a[start], b[start]), 0, sha256(listed)
                copies += int(end - start)
            if heads:
                yield rows(heads, counts, digests)
        if last is not None:
            yield rows([last], [copies], [digest.hexdigest()])

    keyed = sequences.select("*", F.xxhash64("ids").alias("a"), F.xxhash64(F.lit(1), F.size("ids"), "ids").alias("b"))
    keyed = keyed.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return keyed.mapInArrow(merged, "ids array<bigint>, sizes array<int>, conv_id bigint, copies bigint, ends_sha256 string")


def sorted_rows(turns: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of different sequences, and how many turns each shares with the one before it.

    Row ``i`` is ``turns[first[i] : first[i] + lengths[i]]``. Matrices are ``STRIP`` turns wide; only rows that go on and
    are still equal to a neighbour are looked at again in the next one.
    """
    order = np.argsort(lengths > 0, kind="stable")
    shared = np.zeros(len(order), dtype=np.int64)
    group = np.zeros(len(order), dtype=np.int64)
    at = np.flatnonzero(lengths[order] > 0)
    done = 0
    while len(at):
        rows = order[at]
        column = done + np.arange(STRIP)
        inside = column < lengths[rows][:, None]
        matrix = np.where(inside[..., None], turns[np.where(inside, first[rows][:, None] + column, 0)], PAD)
        ranked = np.lexsort((lengths[rows], *matrix.reshape(len(rows), -1).T[::-1], group[at]))
        rows, matrix = rows[ranked], matrix[ranked]
        order[at] = rows
        together = group[at][1:] == group[at][:-1]
        departed = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(axis=2), axis=1)
        equal = STRIP - departed.sum(axis=1)
        both = np.minimum(lengths[rows][1:], lengths[rows][:-1])
        shared[at[1:]] = np.where(together, np.minimum(done + equal, both), shared[at[1:]])
        apart = ~together | (equal < STRIP)
        group[at] = np.concatenate([[0], np.cumsum(apart)])
        done += STRIP
        company = np.concatenate([[False], ~apart]) | np.concatenate([~apart, [False]])
        at = at[company & (lengths[rows] > done)]
    return order, shared


def _prefix_names(turns: np.ndarray) -> np.ndarray:
    """A hash of the first ``d`` turns for every ``d`` from 0 on."""
    steps = np.arange(1, len(turns) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = turns.astype(np.int64).view(np.uint64).reshape(-1, 2).T
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(a + mix(b + steps)))]).view(np.int64)


def range_nodes(rows: pa.Table, before: int, after: int) -> pa.Table:
    """All nodes of one range of sequences, whose first and last share ``before`` and ``after`` turns with the next range's.

    These numbers are -1 at the ends. Nodes that go on in another range have a name in ``open_node``, and nodes below such
    a node have its name in ``open_parent``; ``parent_conv_id`` isn't known there.
    """
    rows = rows.combine_chunks()
    lengths = np.diff(rows["ids"].chunk(0).offsets.to_numpy().astype(np.int64)) // 2
    turns = np.concatenate([rows["ids"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, 2), np.zeros((1, 2), np.int64)])
    total = np.concatenate([[0], np.cumsum(rows["sizes"].chunk(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64))])
    first = np.cumsum(lengths) - lengths
    order, shared = sorted_rows(turns, first, lengths)
    first, length = first[order], lengths[order]
    conv, copies = rows["conv_id"].to_numpy()[order], rows["copies"].to_numpy()[order]
    ends = rows["ends_sha256"].to_numpy()[order]
    shared[0] = before
    following = np.append(shared[1:], after)
    most = np.maximum(shared, following)
    names = {0: _prefix_names(turns[first[0] : first[0] + length[0]]), len(order) - 1: _prefix_names(turns[first[-1] : first[-1] + length[-1]])}

    def size(of: np.ndarray, depth: np.ndarray | int, last: np.ndarray) -> np.ndarray:
        """Characters of the turns ``depth`` to ``last``; the root has none."""
        begin = np.maximum(depth, 1) - 1
        return total[first[of] + np.maximum(last, begin)] - total[first[of] + begin]

    parts: list[list[np.ndarray]] = []

    def add(*columns: np.ndarray) -> None:
        parts.append(list(columns))

    # Nodes of several rows, or of several ranges, depth by depth.
    owner = np.full(len(order), -1, dtype=np.int64)
    owner_name = np.zeros(len(order), dtype=object)
    owner_name[:] = None
    at = np.flatnonzero(most >= 0)
    depth = 0
    while len(at):
        begins = shared[at] < depth
        begins[0] = True
        start = np.flatnonzero(begins)
        top = at[start]
        children = (shared[at] <= depth) & (length[at] > depth)
        saved = (copies[at] - 1) * size(at, depth, length[at]) + size(at, depth, shared[at])
        least = np.minimum.reduceat(conv[at], start)
        name = np.full(len(start), None, dtype=object)
        if at[0] == 0 and before >= depth:
            name[0] = int(names[0][depth])
        if at[-1] == len(order) - 1 and after >= depth:
            name[-1] = int(names[len(order) - 1][depth])
        add(least, np.full(len(start), depth), owner[top], np.add.reduceat(copies[at], start), np.add.reduceat(children.astype(np.int64), start),
            np.add.reduceat((following[at] < length[at]).astype(np.int64), start), np.add.reduceat(saved, start),
            np.where(length[top] == depth, ends[top], None), name, owner_name[top])
        members = np.diff(np.append(start, len(at)))
        owner[at], owner_name[at] = np.repeat(least, members), np.repeat(name, members)
        depth += 1
        at = at[most[at] >= depth]

    # Below them, each row goes on alone.
    alone = length - most
    row = np.repeat(np.arange(len(order)), alone)
    depths = np.arange(len(row)) - np.repeat(np.cumsum(alone) - alone, alone) + most[row] + 1
    highest, lowest = depths == most[row] + 1, depths == length[row]
    add(conv[row], depths, np.where(highest, owner[row], conv[row]), copies[row], (~lowest).astype(np.int64), np.ones(len(row), np.int64),
        (copies[row] - 1) * size(row, depths, length[row]), np.where(lowest, ends[row], None), np.full(len(row), None, dtype=object),
        np.where(highest, owner_name[row], None))

    columns = [np.concatenate(c) for c in zip(*parts)]
    schema = [("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
              ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("open_node", pa.int64()), ("open_parent", pa.int64())]
    rootless = columns[1] == 0
    return pa.table({
        name: pa.array(c if c.dtype == object else c.astype(kind.to_pandas_dtype()), kind, mask=rootless if name == "parent_conv_id" else None)
        for (name, kind), c in zip(schema, columns)
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per node of the trie of ``turns (conv_id, turn, role, text)``; ``conversations`` may add some without turns.

    ``conv_id`` is the smallest member and ``depth`` the number of shared turns; both together name a node. ``n_convs``,
    ``n_children`` and ``n_leaves`` count members, children and the childless nodes below. ``saved_tokens`` is what one copy of each shared
    turn saves at the node and below it, in characters. ``ends_sha256`` hashes the ids of the members that end here.
    """
    rows = stored(different_sequences(turn_sequences(turns, conversations)), "trie-sequences")
    count = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    placed = rows.repartitionByRange(count // turns_per_task + 1, "ids").withColumn("range", F.spark_partition_id())
    placed = stored(placed, "trie-ranges")

    def common(a: str, b: str):
        equal = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        return F.coalesce(F.floor((F.array_position(equal, F.lit(False)) - 1) / 2), F.lit(-1)).cast("bigint")

    # One row per range.
    in_order = Window.orderBy("range")
    edges = placed.groupBy("range").agg(F.min("ids").alias("least"), F.max("ids").alias("most"))
    edges = edges.withColumns({"earlier": F.lag("most").over(in_order), "later": F.lead("least").over(in_order)})
    edges = edges.select("range", common("earlier", "least").alias("before"), common("most", "later").alias("after"))

    def nodes(part: pa.Table, edge: pa.Table) -> pa.Table:
        return range_nodes(part, edge["before"][0].as_py(), edge["after"][0].as_py())

    found = stored(placed.groupBy("range").cogroup(edges.groupBy("range")).applyInArrow(nodes, NODES), "trie-nodes")
    joined = found.where("open_node IS NOT NULL").groupBy("depth", "open_node").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.max("open_parent").alias("open_parent"),
    )
    joined = stored(joined, "trie-joined-nodes")
    every = found.where("open_node IS NULL").unionByName(joined)
    parents = joined.select((F.col("depth") + 1).alias("depth"), F.col("open_node").alias("open_parent"), F.col("conv_id").alias("parent"))
    return every.join(parents, ["depth", "open_parent"], "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
