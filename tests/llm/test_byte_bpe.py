import hashlib
import random

import pytest

from rinklab.llm import byte_bpe as bpe

PIECES = ["hello", " world", "  ", "\n\n", " 12345", "'re", "'s", "é", "日本語", " %%%", "\t", "x" * 60, " ", "'", "🙂", " "]


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.mark.parametrize("seed", range(30))
def test_stitched_chunks_equal_the_whole_text(ranks, seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(PIECES) for _ in range(400))
    step, overlap = rng.choice([(100, 30), (64, 20), (300, 80)])
    n = max(1, -(-(len(text) - overlap) // step))
    chunks = [
        bpe.encode_chunk(text[k * step : (k + 1) * step + overlap], overlap, k == 0, k == n - 1, ranks) for k in range(n)
    ]
    assert bpe.stitch(chunks, step, ranks) == bpe._encoding(ranks).encode_ordinary(text)


def test_encode_and_decode_round_trip(spark, ranks):
    long_text = "".join(random.Random(5).choice(PIECES) for _ in range(2_000))
    rows = [(1, "A short text.", "x"), (2, None, None), (3, "", "x"), (4, long_text, "x"), (4, long_text, "x"),
            (None, "y" * 3_000, "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    encoded = bpe.encode(docs, ranks, chunk_chars=500, overlap=50)
    got = sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=str)
    whole = bpe._encoding(ranks).encode_ordinary
    assert got == sorted(((i, whole(t or "")) for i, t, _ in rows), key=str)
    digests = {(r.doc_id, r.decoded_sha256, r.n_tokens) for r in bpe.digests(encoded, ranks).collect()}
    assert digests == {(i, hashlib.sha256((t or "").encode()).hexdigest(), len(whole(t or ""))) for i, t, _ in rows}


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.digests(bpe.encode(docs, ranks), ranks).count() == 0
