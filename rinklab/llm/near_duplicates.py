"""Find near-duplicate documents by similarity sketches, banding and a check on whole shingle sets.

A document is its set of ``shingle``-word shingles. *Fast similarity sketching* fills the ``t``
coordinates of a sketch in rounds: in each round every shingle is thrown into one bin by a new hash, and
a bin keeps the smallest value of the first round that reaches it. Large sets fill all bins in the
first round; from round ``t`` on every shingle goes to one given bin, so all bins are full after
``2 t`` rounds. Two sketches agree in a coordinate with a probability equal to the sets' Jaccard index.

Documents with equal sets are one class and go on as one representative. Sketches are cut into bands;
representatives that share a band are candidates. There are as many bands of 5 coordinates as it takes
for a pair at the threshold to miss all of them with a probability below one in a million: 24 for a
likeness of 85%, 35 for 80%.

No pairs are listed within a band. Candidates first form loose groups. Each group's best-connected
member is compared with all others on whole sets, which links nearly every true copy. Members that
it doesn't link are then compared with their whole group, in blocks of bounded size, so groups with a
third of all rows are spread over many tasks and no link is lost.

Null and wordless texts have an empty set and stand alone. Rows without an id stand alone as well, with
a null component, and are kept. Rows with equal ids count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.llm.components import components
from rinklab.llm.hashing import mix, sequence_hashes, texts_of, word_hashes
from rinklab.llm.texts import beside, stored
from rinklab.session import read_table

SHINGLE = 3
THRESHOLD_PERCENT = 85
ROWS = 5
MISSED = 1e-6
BLOCK_SHINGLES = 2_000_000
EMPTY = np.uint64(2**64 - 1)


def n_bands(percent: int) -> int:
    """Bands that a pair of ``percent`` likeness misses altogether with a probability of ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS))) if percent < 100 else 1


def shingle_sets(texts: list[bytes], length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and the size of each set."""
    words, counts = word_hashes(texts, lower=True)
    stops = np.cumsum(counts)
    windows = sequence_hashes(words, length)
    sets = []
    for start, stop in zip((stops - counts).tolist(), stops.tolist()):
        if stop - start >= length:
            found = np.sort(windows[start : stop - length + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(sequence_hashes(words[start:stop], stop - start) if stop > start else words[:0])
    return np.concatenate([words[:0], *sets]), np.array([len(s) for s in sets], dtype=np.int64)


def sketch(shingles: np.ndarray, sizes: np.ndarray, t: int = n_bands(THRESHOLD_PERCENT) * ROWS) -> np.ndarray:
    """One row of ``t`` coordinates for each set; empty sets have no values."""
    bins = np.full(len(sizes) * t, EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for i in range(2 * t):
        thrown = mix(shingles + np.uint64(i + 1) * np.uint64(0x9E3779B97F4A7C15))
        place = (thrown >> np.uint64(32)) % np.uint64(t) if i < t else np.full(len(thrown), i - t, dtype=np.uint64)
        value = np.uint64(i << 32) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, owner * t + place.astype(np.int64), value)
        unfilled = (bins.reshape(-1, t) == EMPTY).any(axis=1)
        left = unfilled[owner]
        shingles, owner = shingles[left], owner[left]
        if not len(owner):
            break
    return bins.reshape(-1, t)


def _features(batches: Iterator[pa.RecordBatch], shingle: int, n: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "key1", "key2", "bands"]
    for batch in batches:
        shingles, sizes = shingle_sets(texts_of(batch.column("text")), shingle)
        coordinates = sketch(shingles, sizes, n * ROWS)
        bands = np.zeros((len(sizes), n), dtype=np.uint64)
        for k in range(ROWS):
            bands = mix(bands * np.uint64(31) + coordinates[:, k::ROWS]) + np.arange(n, dtype=np.uint64)
        total = np.concatenate([[0], np.cumsum(mix(shingles), dtype=np.uint64)]).astype(np.uint64)
        other = np.concatenate([[0], np.cumsum(mix(shingles ^ EMPTY), dtype=np.uint64)]).astype(np.uint64)
        stops = np.cumsum(sizes)
        keys = [pa.array((x[stops] - x[stops - sizes]).view(np.int64)) for x in (total, other)]
        lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * n, bands.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *keys, lists], names)


def linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common elements are at least ``percent`` alike."""
    return 100 * shared >= percent * (a + b - shared)


def _compare_with_pivot(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, sizes = shingle_sets(texts_of(batch.column("text")), shingle)
        pivots = batch.column("pivot").to_numpy()
        _, first, which = np.unique(pivots, return_index=True, return_inverse=True)
        theirs, their_sizes = shingle_sets(texts_of(batch.column("pivot_text").take(pa.array(first))), shingle)
        sets = np.split(theirs, np.cumsum(their_sizes)[:-1])
        shared = np.array([np.isin(mine, sets[w], assume_unique=True).sum() for mine, w in zip(np.split(own, np.cumsum(sizes)[:-1]), which)])
        found = pa.array(linked(shared, sizes, their_sizes[which], percent))
        yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("pivot"), batch.column("grp"), found], ["rep", "pivot", "grp", "linked"])


def links_in_block(
    rest_ids: np.ndarray, rest_texts: list[bytes], ids: np.ndarray, texts: list[bytes], shingle: int, percent: int
) -> list[tuple[int, int]]:
    """Links between unsettled documents and those of one block, leaving out links that others imply."""
    shingles, sizes = shingle_sets(texts, shingle)
    order = np.argsort(shingles, kind="stable")
    owner, values = np.repeat(np.arange(len(sizes)), sizes)[order], shingles[order]
    own, own_sizes = shingle_sets(rest_texts, shingle)
    root = {int(i): int(i) for i in [*ids, *rest_ids]}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    found = []
    for doc_id, mine in zip(rest_ids.tolist(), np.split(own, np.cumsum(own_sizes)[:-1])):
        start, stop = np.searchsorted(values, mine), np.searchsorted(values, mine, "right")
        n = stop - start
        hits = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owner[hits], minlength=len(sizes))
        for other in ids[linked(shared, len(mine), sizes, percent) & (shared > 0)].tolist():
            a, b = top(doc_id), top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((doc_id, other))
    return found


def _verified_links(docs: DataFrame, candidates: DataFrame, block_shingles: int, shingle: int, percent: int) -> DataFrame:
    """True links ``(a, b)`` that connect what is connected, from candidate edges ``(rep, hub, weight, n_shingles)``."""
    groups = components(candidates.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    fame = candidates.groupBy("rep").agg(F.sum("weight").alias("fame"), F.first("n_shingles").alias("n_shingles"))
    members = groups.select(F.col("node").alias("rep"), F.col("component").alias("grp")).join(fame, "rep")
    leaders = members.groupBy("grp").agg(
        F.max_by("rep", F.struct("fame", -F.col("rep"))).alias("pivot"), F.count(F.lit(1)).alias("n_members"), F.sum("n_shingles").alias("n_total")
    )
    members = stored(members.join(leaders, "grp").drop("fame", "n_shingles"), "near-members")
    texts = beside(docs.select("doc_id", "text"), F.col("doc_id"), members.withColumn("key", F.col("rep"))).where("found IS NOT NULL")
    texts = stored(texts.select("row.text", "found.*"), "near-texts")
    pivots = texts.where("rep = pivot").select("grp", F.col("text").alias("pivot_text")).dropDuplicates(["grp"])
    pairs = texts.where("rep != pivot").select("rep", "pivot", "grp", "text").join(pivots, "grp")
    compared = stored(pairs.mapInArrow(lambda batches: _compare_with_pivot(batches, shingle, percent), "rep bigint, pivot bigint, grp bigint, linked boolean"), "near-links")
    links = compared.where("linked").select(F.col("rep").alias("a"), F.col("pivot").alias("b"))

    # Members that the pivot doesn't link meet every block of their group.
    rest = compared.where("not linked").select("rep", F.lit(True).alias("open")).distinct()
    unsettled = compared.where("not linked").select("grp").distinct()
    rows = texts.where("n_members > 2").join(unsettled, "grp", "left_semi").join(rest, "rep", "left")
    blocks = F.ceil(F.col("n_total") / block_shingles).cast("int")
    rows = rows.select("grp", "rep", "text", "open", blocks.alias("n"), F.pmod(F.xxhash64("rep"), blocks).cast("int").alias("own"))
    rows = rows.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    held = rows.select("grp", F.col("k").alias("i"), F.col("own").alias("j"), "rep", "text", F.lit(False).alias("asks"))
    asking = rows.where("open").select("grp", F.col("own").alias("i"), F.col("k").alias("j"), "rep", "text", F.lit(True).alias("asks"))

    def link_blocks(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in frame.groupby(["grp", "i", "j"]):
            asks = block["asks"].to_numpy(dtype=bool)
            texts = [(t or "").encode() for t in block["text"]]
            ids = block["rep"].to_numpy()
            if asks.any() and not asks.all():
                asking, held = [t for t, x in zip(texts, asks) if x], [t for t, x in zip(texts, asks) if not x]
                found += links_in_block(ids[asks], asking, ids[~asks], held, shingle, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    total = members.agg(F.coalesce(F.count(F.lit(1)), F.lit(0))).first()[0]
    part = F.pmod(F.xxhash64("grp", "i", "j"), F.lit(total // 500 + 1))
    more = held.union(asking).groupBy(part.alias("part")).applyInPandas(link_blocks, "a bigint, b bigint")
    return links.union(more)


def near_duplicates(
    docs: DataFrame, block_shingles: int = BLOCK_SHINGLES, shingle: int = SHINGLE, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are near duplicates if their sets of ``shingle``-word shingles are at least ``percent`` alike.
    """
    n = n_bands(percent)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    features = stored(rows.mapInArrow(lambda batches: _features(batches, shingle, n), "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, bands array<bigint>"), "near-sketches")
    classes = features.where("n_shingles > 0 and doc_id is not null").groupBy("key1", "key2").agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")
    )
    bands = classes.select("rep", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = stored(
        bands.join(shared, "band").groupBy("rep", "hub").agg(F.sum("n").alias("weight"), F.first("n_shingles").alias("n_shingles")), "near-candidates"
    )
    links = components(_verified_links(rows, candidates, block_shingles, shingle, percent))
    named = classes.select("key1", "key2", "rep").join(links, F.col("rep") == F.col("node"), "left")
    named = named.select(F.col("key1").alias("k1"), F.col("key2").alias("k2"), F.coalesce("component", "rep").alias("component"))
    found = features.join(named, (F.col("key1") == F.col("k1")) & (F.col("key2") == F.col("k2")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates of documents with smaller ids."""
    gone = stored(near_duplicates(docs, shingle=shingle, percent=percent).where("not kept").select(F.col("doc_id").alias("key")).distinct(), "near-gone")
    return beside(docs, F.col("doc_id").cast("bigint"), gone.withColumn("gone", F.lit(True))).where("found IS NULL").select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))
