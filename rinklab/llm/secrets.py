"""Find credentials in whole texts, by fixed patterns and by character Markov models.

Three patterns find assigned values, access keys and long hexadecimal runs. Other secrets have no
fixed form, but their characters follow each other at random. Two first-order Markov models of
characters, one trained on random strings and one on ordinary identifiers, score every long token
that no pattern has covered; the token is reported if its mean log-likelihood ratio per character
pair is above a threshold.

Everything runs in Spark's own functions, inside each row. The models are a table of at most
``len(ALPHABET) ** 2`` ratios, which travels with the plan.

A null or empty text has no spans. Every row gets its own result, whatever its id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.llm.texts import row_key, words
from rinklab.session import read_table

# Kinds in report order. Matches are leftmost and never overlap within a kind; those whose value is shorter than
# the limit are dropped after matching, because they may hide a later keyword.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_CHARS = 12
ACCESS = r"(AKIA[A-Z0-9]{14,})"
HEX = r"([0-9a-f]{16,})"
TOKEN = r"([A-Za-z0-9+/_-]{20,})"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
MIN_DISTINCT_CHARS = 8


def spans(text: Column, pattern: str, value_group: int, min_value: int = 0) -> Column:
    """``array<struct<start int, end int, value string>>`` of a pattern's matches, in code points from 0.

    The text between the matches comes from a split by the same pattern, so positions are sums of lengths.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    kind = "array<struct<start:int,end:int,value:string>>"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        long_enough = F.coalesce(F.length(piece["value"]) >= min_value, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["found"], found)).otherwise(state["found"]).cast(kind).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(F.array().cast(kind))


def labelled_tokens(docs: DataFrame, sample_docs: int = 2_000, random_strings: int = 3_000) -> DataFrame:
    """``(token, is_random)`` to train on: digests in common encodings, and identifiers made of the corpus's words.

    About ``sample_docs`` documents, chosen by hash, give the words. Neighbouring words are also joined
    the way code joins them, with an underscore and in camel case.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    drawn = spark.range(random_strings).select(
        F.explode(F.array(F.translate(coded, "=", ""), F.translate(F.upper(coded), "=+/", ""), digest)).alias("token")
    )
    share = min(1.0, sample_docs / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64(row_key(docs)), F.lit(2**31)) < share * 2**31).select(words(F.col("text")).alias("w"))
    firsts, seconds = F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.size("w"))
    pairs = F.zip_with(firsts, seconds, lambda a, b: F.concat(a, F.lit("_"), b))
    camel = F.zip_with(firsts, seconds, lambda a, b: F.concat(a, F.initcap(b)))
    plain = some.select(F.explode(F.concat("w", pairs, camel)).alias("token")).where(F.col("token").rlike("^[A-Za-z_]{4,60}$"))
    return drawn.withColumn("is_random", F.lit(True)).unionByName(plain.withColumn("is_random", F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random against ordinary, of each character after each other one.

    Each model is smoothed towards how often the character follows any other, so a pair never seen is
    possible, but unlikely if its second character is rare. With no samples all ratios are 0.
    """
    n = len(ALPHABET)
    chars = samples.where("length(token) > 1").select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2))
    )).alias("pair"))
    counts = chars.groupBy("is_random", "pair").count().where(F.length(F.translate("pair", ALPHABET, "")) == 0).collect()
    seen = {(r["is_random"], r["pair"]): r["count"] for r in counts}
    after = {(kind, a): sum(seen.get((kind, a + b), 0) for b in ALPHABET) for kind in (True, False) for a in ALPHABET}
    before = {(kind, b): sum(seen.get((kind, a + b), 0) for a in ALPHABET) for kind in (True, False) for b in ALPHABET}
    total = {kind: sum(before[kind, b] for b in ALPHABET) for kind in (True, False)}

    def log_p(kind: bool, a: str, b: str) -> float:
        alone = (before[kind, b] + 1) / (total[kind] + n)
        return math.log((seen.get((kind, a + b), 0) + n * alone) / (after[kind, a] + n))

    return [round(log_p(True, a, b) - log_p(False, a, b), 4) for a in ALPHABET for b in ALPHABET]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs; above 0, random is likelier."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * len(ALPHABET) + b)
    return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.element_at(table, p + 1)) / F.size(pairs)


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = 0.5) -> DataFrame:
    """``(doc_id, assign, access, hex, random)``: each row's spans by kind, as arrays of ``(start, end, value)``.

    Random tokens that lie inside a pattern's span are left out, as that span reports them already.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        spans(F.col("text"), ASSIGN, 2, ASSIGN_VALUE_CHARS).alias("assign"),
        spans(F.col("text"), ACCESS, 1).alias("access"),
        spans(F.col("text"), HEX, 1).alias("hex"),
        spans(F.col("text"), TOKEN, 1).alias("tokens"),
    )
    covered = F.concat("assign", "access", "hex")

    def is_secret(x: Column) -> Column:
        varied = F.size(F.array_distinct(F.split(x["value"], ""))) >= MIN_DISTINCT_CHARS
        return varied & (randomness(x["value"], ratios) > threshold) & ~F.exists(covered, lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"]))

    return rows.withColumn("random", F.filter("tokens", is_secret)).drop("tokens")


def span_text(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans, by start and then by kind, joined by commas."""

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("kind"), x["end"].alias("end")))

    everything = F.concat(*[ranked(i, k) for i, k in enumerate(kinds)])
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.array_sort(everything), lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern and all spans, to redact them before a corpus is shared."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, train(labelled_tokens(docs)))
    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(span_text(KINDS[:3]), 256).alias("base_sha256"),
        span_text(KINDS).alias("spans"),
    )
