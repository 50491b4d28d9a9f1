"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

Short texts are encoded where they are read, without a shuffle. A text longer than
``chunk_chars`` becomes overlapping chunks that are pre-tokenised and encoded in parallel,
possibly on different executors. Two neighbouring chunks are stitched at the first position
in their overlap where both have a pre-token boundary: the split pattern never looks back,
so from a shared boundary on both see the same pre-tokens. If an overlap has no shared
boundary (one pre-token longer than the overlap), that text is put together again from the
chunks' own bytes and encoded whole, so the ids are exact in every case.

Null texts count as empty and give no ids. Rows keep their id as it is, null and repeated ids
included. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.session import read_table

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# A match that ends this close to the end of a cut text may be cut itself.
UNSURE_CHARS = 3
MAX_RANKS_BYTES = 16 * 2**20
ROWS_BYTES = 2 * 2**20


def load_ranks(folder: str | None = None) -> bytes:
    """The rank file's bytes, read once by the driver and sent along with the tasks (under 16 MB)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as f:
        data = f.read(MAX_RANKS_BYTES + 1)
    if len(data) > MAX_RANKS_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANKS_BYTES} bytes")
    return data


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_vocabulary(ranks), special_tokens={})


def _encode_batches(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            ids, start, size = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                ids.append(np.array(encode(text.as_py() or ""), dtype=np.int32))
                size += ids[-1].nbytes
                if size > ROWS_BYTES or i == batch.num_rows - 1:
                    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(ids)), lists], ["id", "ids"])
                    ids, start, size = [], i + 1, 0

    return run


def _boundaries(text: str, start: int, stop: int) -> list[int]:
    """Ends of the pre-tokens matched from ``start`` on, up to the first at or after ``stop``."""
    ends = [start]
    for match in regex.compile(SPLIT_PATTERN).finditer(text, start):
        ends.append(match.end())
        if match.end() >= stop:
            break
    return ends


def encode_chunk(text: str, overlap: int, first: bool, last: bool, ranks: bytes) -> dict:
    """Ids of one chunk, with the pre-token boundaries in the overlaps and the ids before each.

    ``head`` and ``tail`` hold ``[position, number of ids before it]`` for boundaries in the
    first and last ``overlap`` characters that other chunks also see.
    """
    encode = _encoding(ranks).encode_ordinary
    ids: list[int] = []
    head: list[list[int]] = []
    tail: list[list[int]] = []
    at = 0
    if not first:
        for end in _boundaries(text, 0, min(overlap, len(text))):
            ids += encode(text[at:end])
            head.append([end, len(ids)])
            at = end
    if last:
        return {"ids": ids + encode(text[at:]), "head": head, "tail": tail}
    tail_start = len(text) - overlap
    ends = _boundaries(text, at, len(text))
    inside = [e for e in ends if e >= tail_start and e <= len(text) - UNSURE_CHARS]
    for end in inside:
        ids += encode(text[at:end])
        tail.append([end, len(ids)])
        at = end
    return {"ids": ids + encode(text[at:]), "head": head, "tail": tail}


def stitch(chunks: list[dict], step: int, ranks: bytes) -> list[int]:
    """The ids of a text from its chunks in order; chunk ``k`` starts at character ``k * step``."""
    out: list[int] = []
    begin = 0
    for k, chunk in enumerate(chunks[:-1]):
        mine = {int(p) - step: int(n) for p, n in chunk["tail"] if int(n) >= begin}
        shared = next(((int(p), int(n)) for p, n in chunks[k + 1]["head"] if int(p) in mine), None)
        if shared is None:
            return _whole(chunks, step, ranks)
        out += list(chunk["ids"][begin : mine[shared[0]]])
        begin = shared[1]
    return out + list(chunks[-1]["ids"][begin:])


def _whole(chunks: list[dict], step: int, ranks: bytes) -> list[int]:
    encoding = _encoding(ranks)
    texts = [encoding.decode_bytes([int(i) for i in c["ids"]]).decode("utf-8", "surrogatepass") for c in chunks]
    return encoding.encode_ordinary("".join(t[:step] for t in texts[:-1]) + texts[-1])


def encode(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 32_768,
    overlap: int = 1_024,
) -> DataFrame:
    """``(id, ids array<int>)`` for every row of ``docs``, as the tiktoken library encodes each whole text."""
    if not UNSURE_CHARS < overlap < chunk_chars:
        raise ValueError("overlap must be shorter than a chunk and longer than the unsure end")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = rows.where(~long).mapInArrow(_encode_batches(ranks), f"id {id_type}, ids array<int>")

    # Equal ids may name different long texts, so every row gets a number of its own. One pass cuts a text into pieces;
    # a chunk is a piece and the beginning of the next one.
    n_chunks = F.ceil((F.length("text") - overlap) / F.lit(chunk_chars)).cast("int")
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    chunks = rows.where(long).select("id", F.monotonically_increasing_id().alias("copy"), n_chunks.alias("n"), pieces.alias("pieces"))

    def chunk(piece: Column, k: Column) -> Column:
        following = F.coalesce(F.get("pieces", k + 1), F.lit(""))
        return F.struct(k.alias("k"), F.concat(piece, F.substr(following, F.lit(1), F.lit(overlap))).alias("text"))

    chunks = chunks.select("id", "copy", "n", F.inline(F.transform(F.slice("pieces", F.lit(1), F.col("n")), chunk)))

    def encode_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 16):
                part = frame.iloc[at : at + 16]
                done = [encode_chunk(t, overlap, k == 0, k == n - 1, ranks) for t, k, n in zip(part["text"], part["k"], part["n"])]
                yield part[["id", "copy", "k"]].assign(**{c: [d[c] for d in done] for c in ("ids", "head", "tail")})

    def join_chunks(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("k")
        return pd.DataFrame({"id": frame["id"].iloc[:1], "ids": [stitch(frame.to_dict("records"), chunk_chars, ranks)]})

    encoded = chunks.mapInPandas(
        encode_chunks, f"id {id_type}, copy bigint, k int, ids array<int>, head array<array<int>>, tail array<array<int>>"
    )
    stitched = encoded.groupBy("copy").applyInPandas(join_chunks, f"id {id_type}, ids array<int>")
    return short.unionByName(stitched).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded binary``: the raw bytes of each row's ids, one after the other. Null ids give no bytes."""

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        token = {rank: piece for piece, rank in _vocabulary(ranks).items()}.__getitem__
        return ids.map(lambda row: b"" if row is None else b"".join(map(token, row.tolist())))

    return encoded.withColumn("decoded", joined(ids_col))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes for every document.

    The digests let two tokeniser set-ups be compared, and the round trip be proved, without
    storing the ids twice.
    """
    ranks = load_ranks()
    return digests(encode(read_table(spark, folder, "documents"), ranks), ranks)


def digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of encoded documents."""
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
