import base64
import random
import re

from pyspark.sql import functions as F

from rinklab.llm import secrets

# All keys and passwords below are made up for the tests.
ASSIGN = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["password", "PassWd", "token", "api_key", "ApiKey", "secret", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "é🙂", "\n", "abc", "short", "a1b2c3d4", "K", "-", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([3, 20, 120]))) for _ in range(300)]
    rows = list(enumerate([*texts, None, "", "token=secret: abcdefghijklmnop", "token = secret : abcdefghijklmnop"]))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = secrets.find_secrets(docs, [0.0] * len(secrets.ALPHABET) ** 2)
    got = {r[0]: r[1] for r in found.select("doc_id", secrets.span_text(secrets.KINDS[:3])).collect()}
    assert got == {i: brute_spans(t) for i, t in rows}


def test_models_tell_random_from_ordinary_on_held_out_strings(spark):
    rng = random.Random(2)
    stems = ["read", "write", "file", "index", "table", "count", "merge", "value", "stream", "batch", "partition", "result", "window", "column"]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(stems, k=50)), "s") for i in range(50)], "doc_id int, text string, source string")
    ratios = secrets.train(secrets.labelled_tokens(docs))
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    names = ["_".join(rng.choices(stems, k=4)) for _ in range(100)] + ["".join(w.title() for w in rng.choices(stems, k=4)) for _ in range(100)]
    texts = [(i, f"see {t} here") for i, t in enumerate(keys + names)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id int, text string"), ratios)
    flagged = {r.doc_id for r in found.where(F.size("random") > 0).collect()}
    assert len(flagged & set(range(200))) >= 196
    assert len(flagged & set(range(200, 400))) <= 2


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, source string")
    ratios = secrets.train(secrets.labelled_tokens(empty))
    assert secrets.find_secrets(empty, ratios).count() == 0
    odd = spark.createDataFrame([(None, None, 1), (1, "x" * 200_000, 1), (1, "x" * 200_000, 1)], "doc_id int, text string, tokens int")
    assert [r.random for r in secrets.find_secrets(odd, ratios).collect()] == [[], [], []]
