"""Quality rules for documents, with boilerplate found by line frequency across documents.

Two kinds of rules apply. The text's own rules reject documents of few words and documents that
repeat themselves. The cross-document rule hashes every normalised line, counts in how many
distinct documents of the same host (the ``source`` column) it stands, and treats lines above the
limit as boilerplate. Numbers in sentences and menus may
differ between copies of a line. Lines without letters never are boilerplate, so tables keep their numbers. The limit is a number of documents, whatever the size of the host: a line that
hundreds of pages share is no page's own text, however many other pages there are. A document that keeps too little text without its boilerplate is rejected.
Copies of one text count as one document, so a page that was fetched many times doesn't turn its
own sentences into boilerplate.

Everything runs in Spark's own functions. Only line hashes are shuffled; the counts are
aggregated before the shuffle, so a line that stands in a third of all documents costs one row
per task. Boilerplate meets the documents line by line, in a join that can split such a line, and is
summed up per distinct text, so no row holds more than one document's lines.

A null text has no words and is rejected. Null hosts count as one host. Rows with equal or null
ids are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklab.llm.texts import beside, row_key, stored, words
from rinklab.session import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 5-word windows that occur twice or more, the first one included.

    ``windows`` holds a hash for each window. Only texts with a repeated window are sorted. Every array
    that is read more than once is a column of its own, so that it is computed once.
    """
    size = F.size("windows")
    repeats = F.size(F.array_distinct("windows")) < size
    by_hash = F.sort_array(F.zip_with("windows", F.sequence(F.lit(1), size), lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, by_hash))
    # Neighbours in the sorted order share a hash if the window is repeated.
    after = F.zip_with(F.slice("placed", 1, F.size("placed") - 1), F.slice("placed", 2, F.size("placed")), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(after, lambda x: x.isNotNull()))))
    rows = rows.withColumn("starts", F.when(F.col("placed").isNotNull(), starts))
    # A window covers five words, or fewer if the next repeated one begins earlier.
    covered = F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(F.lit(REPEAT_WINDOW), F.coalesce(b - a, F.lit(REPEAT_WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint"))


def normalised(line: Column) -> Column:
    """A line in lower case with single spaces; if it holds three words or more, its numbers don't count."""
    plain = F.regexp_replace(F.lower(F.trim(line)), r"[\x20\x09-\x0D]+", " ")
    return F.when(plain.rlike(r"\p{L}\P{L}+\p{L}+\P{L}+\p{L}"), F.regexp_replace(plain, "[ 0-9]+", " ")).otherwise(plain)


def text_measures(docs: DataFrame) -> DataFrame:
    """``(row_key, doc_id, page, measures..., lines)``.

    ``page`` names the text on its host. ``lines`` has the hash of each line on its host, its length and its place.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(row_key(docs).alias("row_key"), "doc_id", F.col("source").alias("host"), text.alias("text"))
    rows = rows.select("*", words(F.col("text")).alias("words"), F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("i"), x.alias("line"))), lambda x: F.trim(F.translate(x["line"], "\t\r\v\f", "    ")) != ""
    ).alias("line_texts"))
    n_windows = F.greatest(F.size("words") - (REPEAT_WINDOW - 1), F.lit(0))
    stretches = F.arrays_zip(*[F.slice("words", i + 1, n_windows).alias(f"w{i}") for i in range(REPEAT_WINDOW)])
    rows = rows.withColumn("windows", F.transform(stretches, lambda x: F.xxhash64(x)))
    return with_repeated_words(rows).select(
        "row_key", "doc_id", F.xxhash64("host", "text").alias("page"),
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
        (F.size("line_texts") - F.size(F.array_distinct(F.col("line_texts")["line"]))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform("line_texts", lambda x: F.struct(
            F.when(x["line"].rlike(r"\p{L}"), F.xxhash64("host", normalised(x["line"]))).alias("line"), F.length(x["line"]).alias("chars"), x["i"].alias("i"),
        )).alias("lines"),
    )


def page_boilerplate(measured: DataFrame, min_docs: int) -> DataFrame:
    """``(of_page, removed, boilerplate)``: characters and places of lines that stand in more than ``min_docs`` distinct documents of the host."""
    pages = stored(measured.select("page", "lines").dropDuplicates(["page"]), "page-lines")
    counts = pages.select(F.explode(F.array_distinct(F.col("lines")["line"])).alias("line")).where("line IS NOT NULL").groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"))
    common = counts.where(F.col("n_docs") > min_docs).select("line")
    lines = pages.select(F.col("page").alias("of_page"), F.explode("lines").alias("x")).select("of_page", "x.*")
    return lines.join(common, "line").groupBy("of_page").agg(F.sum("chars").alias("removed"), F.collect_list("i").alias("boilerplate"))


def judge(docs: DataFrame, min_docs: int = 20, min_left: float = 0.3) -> DataFrame:
    """Measures and verdicts for every row of ``docs``, and the places of its boilerplate lines.

    A line is boilerplate if it stands in more than ``min_docs`` distinct documents of its host.
    ``kept`` needs both the text's own rules and at least ``min_left`` of the line characters left
    without boilerplate.
    """
    measured = stored(text_measures(docs), "line-hashes")
    found = page_boilerplate(measured, min_docs)
    rows = measured.join(found, F.col("page") == F.col("of_page"), "left")
    removed = F.coalesce("removed", F.lit(0))
    chars = F.aggregate("lines", F.lit(0), lambda total, x: total + x["chars"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select(
        "row_key", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), removed.cast("bigint").alias("boilerplate_chars"),
        (~base_failed & (removed <= chars * (1 - min_left))).alias("kept"), "boilerplate",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, in its own columns and without boilerplate lines."""
    judged = judge(docs).where("not kept or boilerplate is not null").select(F.col("row_key").alias("key"), "kept", "boilerplate")
    judged = stored(judged.dropDuplicates(["key"]), "judged-rows")
    rows = beside(docs, row_key(docs), judged).where(F.coalesce(F.col("found.kept"), F.lit(True)))
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("found.boilerplate"))
    rows = rows.withColumn("cleaned", F.when(F.col("found.boilerplate").isNotNull(), F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")))
    new = {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[F.coalesce(new[c], F.col(f"row.{c}")).alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and keep-or-reject verdicts for every document, to clean a crawl before training."""
    return judge(read_table(spark, folder, "documents")).drop("row_key", "boilerplate")
