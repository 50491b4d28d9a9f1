"""Delete every byte that lies in a 50-byte string which a document with a smaller id has, too.

Texts are cut into overlapping segments where their own bytes say so: the smallest hash of a
``SEED``-byte string inside each window names the group that the window belongs to, and neighbouring
windows with the same name travel together as one segment of the text. Equal windows have equal names,
whichever document they stand in, so each group can find its repeats alone. A window thus costs a few
bytes instead of fifty, and no group needs another group's text.

Repeats inside one slice of a task's texts are settled there: later copies only send their positions,
straight to where their text goes. A passage that a third of all documents share thus costs its group
one copy for each slice of ``SLICE_BYTES``, not one for each document.

Segments are compressed by group. Inside a group, windows are hashed again from the bytes and compared
by document. The positions to delete meet the texts again, both in packed form; a place where they meet
holds ``TEXT_GROUPS`` times the text of a group, so that more texts are compressed together.

Documents without an id come last and count as one document; rows with equal ids do, too. Null texts
are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.llm.hashing import mix, texts_of
from rinklab.llm.repeated_passages import NO_ID, PACK, _changes, _later, _pack, _unpack
from rinklab.session import read_table

WINDOW = 50
SEED = 10
GROUP_BYTES = 3_000_000
SLICE_BYTES = 4_000_000
TEXT_GROUPS = 4
BLOCK = 1 << 15
TEXT_PACK = "part int, ids binary, lengths binary, content binary"
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each ``length`` consecutive bytes, in blocks that fit in a processor's cache."""
    out = np.empty(max(0, len(data) - length + 1), dtype=np.uint64)
    for at in range(0, len(out), BLOCK):
        out[at : at + BLOCK] = _block_hashes(data[at : at + BLOCK + length - 1], length)
    return out


def _block_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The same for one block, joined from hashes of halves."""
    whole, done, power, size = None, 0, _CODES[data], 1
    n = len(data) - length + 1
    while True:
        if length & size:
            part = power[done : done + n]
            whole = part if whole is None else _join(whole, part)
            done += size
        if done == length:
            return whole
        power = _join(power[:-size], power[size:])
        size *= 2


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    joined = a * np.uint64(0x9E3779B97F4A7C15) + b
    joined ^= joined >> np.uint64(32)
    return joined * np.uint64(0xD6E8FEB86659FD93)


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive elements."""
    out = np.empty(max(0, len(x) - width + 1), dtype=x.dtype)
    for at in range(0, len(out), BLOCK):
        least, size = x[at : at + BLOCK + width - 1], 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = width - size
        out[at : at + BLOCK] = np.minimum(least[: len(least) - rest], least[rest:])
    return out


def repeats(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have an equal hash in a document with a smaller id."""
    ordered = np.sort(hashes)
    # Only entries that begin like a hash found twice are compared by document; sorting values alone is much faster.
    begins = np.zeros(2**24, dtype=bool)
    begins[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(40)] = True
    at = np.flatnonzero(begins[hashes >> np.uint64(40)])
    later = np.zeros(len(hashes), dtype=bool)
    later[at] = _later(hashes[at], ids[at])
    return later


def cut(texts: list[bytes], ids: np.ndarray, window: int, seed: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Segments of the joined texts, and the windows that an earlier one of these texts has.

    Segments have a text number, first byte in the text, length, seed hash and start in the join. They hold
    every window but the repeated ones, which have a text number and first byte.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    none = np.zeros(0, dtype=np.int64)
    nothing = (none, none, none, none.view(np.uint64), none), (none, none)
    if len(data) < window:
        return nothing
    owner = np.repeat(np.arange(len(texts)), lengths)
    begin = np.cumsum(lengths) - lengths
    starts = np.flatnonzero(owner[: len(data) - window + 1] == owner[window - 1 :])
    if not len(starts):
        return nothing
    later = repeats(string_hashes(data, window)[starts], ids[owner[starts]])
    gone, starts = starts[later], starts[~later]
    names = _smallest(string_hashes(data, seed), window - seed + 1)[starts]
    # The text with the smallest id keeps all its windows, so there is at least one.
    new = np.concatenate([[True], (names[1:] != names[:-1]) | (np.diff(starts) > 1) | (np.diff(owner[starts]) > 0)])
    first = np.flatnonzero(new)
    at = starts[first]
    sizes = np.diff(first, append=len(starts)) + window - 1
    return (owner[at], at - begin[owner[at]], sizes, names[first], at), (owner[gone], gone - begin[owner[gone]])


def without_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept binary)`` for every row of ``docs``."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    groups = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes) + 1

    def home(ids: np.ndarray) -> np.ndarray:
        """Where a document's text meets the places to delete; below zero, to tell it from the groups."""
        return -1 - (mix(ids.view(np.uint64)) % np.uint64(groups // TEXT_GROUPS + 1)).astype(np.int32)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = texts_of(batch.column("text")), batch.column("doc_id").to_numpy()
            stops = np.cumsum([len(t) for t in texts])
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(stops // SLICE_BYTES)) + 1):
                own = [texts[i] for i in part]
                joined = b"".join(own)
                (text, place, size, name, at), (later, later_place) = cut(own, ids[part], window, seed)
                yield _pack(home(ids[part][later]), ids[part][later], later_place)
                group = (mix(name) % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                out = []
                for of in np.split(order, _changes(group[order])[1:]) if len(order) else []:
                    content = b"".join([joined[a : a + n] for a, n in zip(at[of].tolist(), size[of].tolist())])
                    out.append((int(group[of[0]]), *[zstandard.compress(x) for x in (
                        ids[part][text[of]].tobytes(), size[of].astype(np.uint32).tobytes(), content, place[of].tobytes())]))
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], ["part", "ids", "counts", "hashes", "places"]
                )

    def compare(packs: pd.DataFrame) -> pd.DataFrame:
        if packs["part"].iloc[0] < 0:
            return packs

        def column(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(zstandard.decompress(x), kind) for x in packs[name]])

        sizes = column("counts", np.uint32).astype(np.int64)
        data = column("hashes", np.uint8)
        n = sizes - window + 1
        first = np.repeat(np.cumsum(sizes) - sizes, n)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hashes = string_hashes(data, window)[first + step]
        segment = np.repeat(np.arange(len(n), dtype=np.int32), n)
        later = repeats(hashes, column("ids", np.int64)[segment])
        segment = segment[later]
        ids, places = column("ids", np.int64)[segment], column("places", np.int64)[segment] + step[later]
        order = np.lexsort((places, ids))
        return _pack(home(ids[order]), ids[order], places[order]).to_pandas()

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = texts_of(batch.column("text")), batch.column("doc_id").to_numpy()
            part = home(ids)
            order = np.argsort(part, kind="stable")
            out = []
            for at in np.split(order, _changes(part[order])[1:]) if len(order) else []:
                own = [texts[i] for i in at]
                lengths = np.array([len(t) for t in own], dtype=np.int64)
                out.append((int(part[at[0]]), ids[at].tobytes(), lengths.tobytes(), zstandard.compress(b"".join(own))))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], ["part", "ids", "lengths", "content"]
            )

    def delete(texts: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        ids, _, places = _unpack(packs)
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        out = []
        for row in texts.itertuples():
            lengths = np.frombuffer(row.lengths, np.int64)
            content = np.frombuffer(zstandard.decompress(row.content), dtype=np.uint8)
            for doc_id, data in zip(np.frombuffer(row.ids, np.int64).tolist(), np.split(content, np.cumsum(lengths)[:-1])):
                at = places[np.searchsorted(ids, doc_id) : np.searchsorted(ids, doc_id, "right")]
                edges = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + window, minlength=len(data) + 1)
                gone = np.cumsum(edges)[: len(data)] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.mapInArrow(segments, PACK).groupBy("part").applyInPandas(compare, PACK)
    texts = rows.mapInArrow(homes, TEXT_PACK)
    done = texts.groupBy("part").cogroup(found.groupBy("part")).applyInPandas(
        delete, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat earlier documents, with a digest of what is left."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
