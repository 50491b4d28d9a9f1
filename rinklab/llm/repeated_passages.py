"""Delete passages of ``window`` words or more that a document with a smaller id has already.

The suffixes of all texts (one begins at each word) are split by variable-length prefixes into groups
that fit in memory: a suffix's prefix ends at its first word that isn't common in the corpus, so a
frequent beginning is split further by what follows. A word is common if the suffixes that begin with it
could fill a group of their own, so the larger the corpus, the longer the prefixes. Suffixes that share ``window`` words share this
prefix too and meet in one group. There, the suffix tree is cut at a depth of ``window`` words: its
nodes at that depth that several documents reach are the tops of all longer repeats, and every word
of a longer repeat lies in some window of it, so nothing below the cut can change the result.

A suffix travels as one 64-bit hash of its first ``window`` words and its position, packed by group.
Repeats inside one task are settled there, so a passage that a third of all documents share costs
each group one entry per task. Positions to delete go back to the texts in the same packed form.

Documents without an id come last and count as one document; rows with equal ids do, too. Null texts
have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.llm.hashing import mix, sequence_hashes, texts_of, word_hashes
from rinklab.session import read_table

WINDOW = 13
GROUP_BYTES = 12_000_000
COMMON_SHARE = 0.001
# At most 2 / LEAST_SHARE common words (16 MB of hashes) reach the tasks.
LEAST_SHARE = 1e-6
NO_ID = 2**63 - 1
PACK = "part int, ids binary, counts binary, hashes binary, places binary"


def _windows(hashes: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every window that lies inside one text."""
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    first = np.arange(len(hashes), dtype=np.int64) - np.repeat(np.cumsum(counts) - counts, counts)
    all_of = sequence_hashes(hashes, window)
    inside = text[: len(all_of)] == text[window - 1 :] if len(all_of) else np.zeros(0, dtype=bool)
    return all_of[inside], text[: len(all_of)][inside], first[: len(all_of)][inside]


def _prefixes(hashes: np.ndarray, common: np.ndarray, window: int) -> np.ndarray:
    """For each word, a hash of the words from it to the first one that isn't common, ``window`` words at most."""
    rare = ~np.isin(hashes, common)
    out = hashes.copy()
    open_ = ~rare
    for i in range(1, window):
        at = np.flatnonzero(open_[: len(hashes) - i])
        if not len(at):
            break
        out[at] = out[at] * np.uint64(0xD1342543DE82EF95) + hashes[at + i]
        open_[:] = False
        open_[at] = ~rare[at + i]
    return mix(out)


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have an equal hash in a document with a smaller id."""
    order = np.lexsort((ids, hashes))
    begins = _changes(hashes[order])
    ids = ids[order]
    later = np.zeros(len(order), dtype=bool)
    later[order] = ids > np.repeat(ids[begins], np.diff(begins, append=len(order)))
    return later


def _changes(x: np.ndarray) -> np.ndarray:
    """Where a new value begins."""
    return np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])[: len(x)])


def _pack(part: np.ndarray, ids: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per part: the documents, how many entries each has, and the entries' hashes and places."""
    order = np.argsort(part, kind="stable")
    bounds = [*_changes(part[order]), len(order)]
    rows = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        at = order[a:b]
        of = ids[at]
        changes = _changes(of)
        counts = np.diff(changes, append=len(of)).astype(np.uint32)
        # Small steps between places compress well; the first place of a document is its own.
        steps = np.diff(places[at], prepend=0)
        steps[changes] = places[at][changes]
        steps = steps.astype(np.uint16 if len(steps) and steps.max() < 2**16 and steps.min() >= 0 else np.int64)
        rows.append((int(part[at[0]]), of[changes].tobytes(), counts.tobytes(), b"" if hashes is None else hashes[at].tobytes(), steps.tobytes()))
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], ["part", "ids", "counts", "hashes", "places"]
    )


def _unpack(packs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, hashes, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row in packs.itertuples():
        counts = np.frombuffer(row.counts, np.uint32).astype(np.int64)
        n = int(counts.sum())
        steps = np.frombuffer(row.places, np.uint16 if len(row.places) == 2 * n else np.int64).astype(np.int64)
        total = np.cumsum(steps)
        first = np.cumsum(counts) - counts
        ids.append(np.repeat(np.frombuffer(row.ids, np.int64), counts))
        places.append(total - np.repeat(total[first] - steps[first], counts))
        hashes.append(np.frombuffer(row.hashes, np.uint64))
    return np.concatenate(ids), np.concatenate(hashes), np.concatenate(places)


def common_share(groups: int) -> float:
    """The share of the corpus from which on a word can't end a prefix: what one of ``groups`` groups holds."""
    return max(LEAST_SHARE, min(COMMON_SHARE, 1 / groups))


def common_words(rows: DataFrame, share: float) -> np.ndarray:
    """Hashes of words that make up more than ``share`` of some stretch of the corpus and ``share / 2`` of all of it.

    There are at most ``2 / share`` such words, and no other word makes up more than ``1.5 * share`` of the corpus.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _ = word_hashes(texts_of(batch.column("text")))
            words, counts = np.unique(hashes, return_counts=True)
            often = counts > share * len(hashes)
            words, counts = np.append(words[often], np.uint64(0)), np.append(counts[often], len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    found = rows.select("text").mapInArrow(frequent, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    total = found.where("word = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = found.where((F.col("n") > total * share / 2) & (F.col("word") != 0)).select("word").collect()
    return np.array(sorted(r.word for r in often), dtype=np.int64).view(np.uint64)


def without_repeats(docs: DataFrame, window: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``; the kept words are joined by single spaces."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    groups = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes) + 1
    common = common_words(rows, common_share(groups))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = word_hashes(texts_of(batch.column("text")))
            base = np.cumsum(counts) - counts
            windows, text, first = _windows(hashes, counts, window)
            group = (_prefixes(hashes, common, window)[base[text] + first] % np.uint64(groups)).astype(np.int32)
            ids = batch.column("doc_id").to_numpy()[text]
            # Each array is as large as the texts, so none outlives its use.
            del hashes, text
            later = _later(windows, ids)
            settled = ids[later], first[later]
            group, ids, first, windows = group[~later], ids[~later], first[~later], windows[~later]
            yield _pack(group, ids, first, windows)
            del group, ids, first, windows
            yield _pack(home(settled[0]), *settled)

    def home(ids: np.ndarray) -> np.ndarray:
        """Where a document's text meets the places to delete; below zero, to tell it from the groups."""
        return -1 - (mix(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int32)

    def subtree(packs: pd.DataFrame) -> pd.DataFrame:
        if packs["part"].iloc[0] < 0:
            return packs
        ids, hashes, places = _unpack(packs)
        later = _later(hashes, ids)
        ids, places = ids[later], places[later]
        order = np.lexsort((places, ids))
        return _pack(home(ids[order]), ids[order], places[order]).to_pandas()

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = pa.array(home(batch.column("doc_id").to_numpy()), pa.int32())
            yield pa.RecordBatch.from_arrays([part, *batch.columns], ["part", *batch.schema.names])

    def delete(texts: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        ids, _, places = _unpack(packs)
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        out = []
        for doc_id, text in zip(texts["doc_id"].to_numpy(), texts["text"]):
            words = (text or "").encode().split()
            at = places[np.searchsorted(ids, doc_id) : np.searchsorted(ids, doc_id, "right")]
            if len(at):
                edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)[: len(words) + 1]
                kept = [w for w, gone in zip(words, np.cumsum(edges)) if not gone]
            else:
                kept = words
            out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    found = rows.mapInArrow(suffixes, PACK).groupBy("part").applyInPandas(subtree, PACK)
    texts = rows.mapInArrow(homes, "part int, doc_id bigint, text string")
    done = texts.groupBy("part").cogroup(found.groupBy("part")).applyInPandas(
        delete, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier documents, with a digest of what is left."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
