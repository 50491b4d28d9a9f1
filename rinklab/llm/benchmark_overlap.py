"""Find the passages of benchmark items that stand in the documents of a corpus.

A document word is hit if it lies in ``window`` consecutive words that an item has, too; an item of fewer words
must stand there as a whole. Words are runs of letters and digits, whatever their case or what stands between them.

Documents and items are compared by winnowing. Every window is represented by the smallest hash of its
``gram``-word sequences, so neighbouring windows mostly share one fingerprint, and equal windows always have
equal ones: no shared window can be missed. The fingerprints of the items fill a bitmap of bounded size, by which a
task passes over windows of documents that no item can have. What remains is joined with the items' fingerprints
by Spark, extended to the whole window and merged with its neighbours into spans.

A null text has no words and is never hit. Repeated rows get equal results, rows without an id as well. Items
without an id count for the spans, but aren't listed. Without documents the result is empty; without items nothing is hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinklab.llm.hashing import NO_LETTER, sequence_hashes, texts_of, word_hashes
from rinklab.llm.texts import stored
from rinklab.session import read_table

WINDOW = 10
GRAM = 5
MAX_BITS = 1 << 28
TASK_BYTES = 4_000_000
PLACES = "array<struct<first:int,length:int,fingerprint:bigint,passage:bigint>>"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of about ``TASK_BYTES`` of text, of one row at least."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // TASK_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(size)]):
            yield batch.slice(a, b - a)


def passages(hashes: np.ndarray, counts: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of all ``length``-word windows that lie inside one text.

    Windows no longer than ``gram`` are their own fingerprints.
    """
    whole = sequence_hashes(hashes, length)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    first = np.flatnonzero(left[: len(whole)] >= length)
    if length <= gram:
        return first, whole[first], whole[first]
    grams = sequence_hashes(hashes, gram)
    least = grams[: len(whole)].copy()
    for k in range(1, length - gram + 1):
        np.minimum(least, grams[k : k + len(whole)], out=least)
    return first, least[first], whole[first]


def item_passages(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``(length, fingerprint, passage, items)``: each different window of the items, and the ids of those that have it."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes, counts = word_hashes(texts_of(batch.column("text")), lower=True, between=NO_LETTER)
            size = np.repeat(np.minimum(counts, window), counts)
            item = np.repeat(np.arange(len(counts)), counts)
            for length in np.unique(size):
                first, prints, whole = passages(hashes, counts, int(length), gram if length == window else window)
                own = size[first] == length
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(item[first[own]])), pa.array(np.full(own.sum(), length, np.int32)),
                     pa.array(prints[own].view(np.int64)), pa.array(whole[own].view(np.int64))],
                    ["item", "length", "fingerprint", "passage"],
                )

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    found = items.mapInArrow(windows, "item string, length int, fingerprint bigint, passage bigint")
    return stored(found.groupBy("length", "fingerprint", "passage").agg(F.collect_set("item").alias("items")), "item-passages")


def bitmap(prints: DataFrame, count: int) -> np.ndarray:
    """Bits of the ``count`` fingerprints' lowest digits, 32 for each of them, ``MAX_BITS`` at most."""
    bits = min(MAX_BITS, max(1 << 15, 1 << (32 * count).bit_length()))
    slot = F.col("fingerprint").bitwiseAND(F.lit(bits - 1)) + 1
    parts = prints.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((bits >> 15, 1 << 12), dtype=np.uint8)
    for row in parts.collect():
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``(doc_id, n_words, spans, items)``: the document's words ``first`` to ``end`` (exclusive) that items have, and their ids."""
    items = item_passages(benchmark, window, gram)
    known = bitmap(items, items.count())
    lengths = [r.length for r in items.select("length").distinct().collect()]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes, counts = word_hashes(texts_of(batch.column("text")), lower=True, between=NO_LETTER)
            begins = np.cumsum(counts) - counts
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
            for length in lengths:
                first, prints, whole = passages(hashes, counts, length, gram if length == window else window)
                slot = (prints & np.uint64(8 * len(known) - 1)).astype(np.int64)
                at = np.flatnonzero(known[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                found.append((first[at], np.full(len(at), length, np.int32), prints[at], whole[at]))
            first, length, prints, whole = map(np.concatenate, zip(*found))
            order = np.argsort(first, kind="stable")
            first = first[order]
            text = np.searchsorted(begins, first, "right") - 1
            places = pa.StructArray.from_arrays(
                [pa.array((first - begins[text]).astype(np.int32)), pa.array(length[order]),
                 pa.array(prints[order].view(np.int64)), pa.array(whole[order].view(np.int64))],
                ["first", "length", "fingerprint", "passage"],
            )
            ends = np.searchsorted(first, np.cumsum(counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), places)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), lists], ["doc_id", "n_words", "places"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(candidates, f"doc_id {id_type}, n_words bigint, places {PLACES}")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "overlap-candidates")

    hits = rows.select("row", F.inline("places")).join(items, ["length", "fingerprint", "passage"])
    hits = hits.select("row", "first", (F.col("first") + F.col("length")).alias("end"), "items")
    in_order = Window.partitionBy("row").orderBy("first", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    hits = hits.withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    hits = hits.withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = hits.groupBy("row", "span").agg(
        F.struct(F.min("first").alias("first"), F.max("end").alias("end")).alias("words"), F.flatten(F.collect_set("items")).alias("items")
    )
    found = spans.groupBy("row").agg(
        F.array_sort(F.collect_list("words")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    none = F.array()
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", none.cast("array<struct<first:int,end:int>>")).alias("spans"),
        F.coalesce("items", none.cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and a digest of the items' ids."""
    found = overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
