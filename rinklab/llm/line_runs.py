"""Remove runs of lines that an earlier document, or the same text further up, has already.

Every document is a sequence of line ids. Prefix doubling names the runs that start at each line: the
name of a run of ``2 k`` lines is made from the names of the two runs of ``k`` lines it consists of.
After each doubling, lines whose run occurs only once are settled and leave the race, as in the
construction of a suffix array, so only repeated runs are named further. Lines with the same name
after the last step form an interval of suffixes with a common prefix of ``min_lines`` lines or more.
The interval's first line in document order stays; from every later one on, ``min_lines`` lines go.
Longer repeats are chains of such runs, so whole maximal repeats go.

A shorter run counts as well if it holds ``min_words`` words or more: a long passage may stand on one
line. Runs of every length up to ``min_lines`` are named for this, each from two runs that overlap.

Only line hashes and positions are shuffled. Counting happens before the shuffle, and the join that
follows can split a run that stands in a third of all documents.

Order is by ``doc_id``, null last. Equal rows (id, source and text) are one document and get equal
results. Null and empty texts stay as they are. Runs of blank lines alone don't count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinklab.llm.texts import beside, row_key, stored, words
from rinklab.session import read_table

MIN_LINES = 3
MIN_WORDS = 50


def line_positions(docs: DataFrame) -> DataFrame:
    """``(row_key, doc_id, i, name, n_words)`` for each line; ``name`` is the line's hash."""
    lines = docs.select(row_key(docs).alias("row_key"), "doc_id", F.posexplode(F.split("text", "\n")).alias("i", "line"))
    return lines.select("row_key", "doc_id", "i", F.xxhash64("line").alias("name"), F.size(words(F.col("line"))).alias("n_words")).distinct()


def repeated(runs: DataFrame) -> DataFrame:
    """The runs whose name occurs more than once, with the first of them in document order."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "i")
    named = runs.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    return runs.drop("first").join(named.drop("n"), "name")


def name_runs(runs: DataFrame, have: int, want: int) -> DataFrame:
    """Name runs of ``want`` lines from the names of runs of ``have`` lines, ``want <= 2 * have``."""
    in_text = Window.partitionBy("row_key").orderBy("i").rangeBetween(want - have, want - have)
    longer = runs.withColumn("next", F.first(F.struct("name", "before", "n_words")).over(in_text))
    n_words = F.col("next.before") + F.col("next.n_words") - F.col("before")
    return longer.where(F.col("next").isNotNull()).select(
        "row_key", "doc_id", "i", "before", F.xxhash64("name", "next.name").alias("name"), n_words.alias("n_words")
    )


def later_copies(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``(row_key, copies)``: first line and length of repeated runs that count and aren't the first of their kind."""

    def later(runs: DataFrame, length: int) -> DataFrame:
        first = (F.col("first.row_key") == F.col("row_key")) & (F.col("first.i") == F.col("i"))
        return runs.where(~first).select("row_key", F.struct("i", F.lit(length).alias("length")).alias("copy"))

    def counts(length: int) -> Column:
        return F.col("n_words") >= (min_words if length < min_lines else 1)

    runs, have = stored(repeated(line_positions(docs)).drop("first"), "repeated-lines"), 1
    found = [later(repeated(runs.where(counts(1))), 1)]
    # Every line of a repeated run is in the table, so this gives the words between two lines of a run.
    above = Window.partitionBy("row_key").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n_words").over(above), F.lit(0)))
    while have < min_lines:
        reach = min(2 * have, min_lines)
        named = [repeated(name_runs(runs, have, want)) for want in range(have + 1, reach + 1)]
        found += [later(x.where(counts(have + k)), have + k) for k, x in enumerate(named, 1)]
        runs, have = named[-1], reach
    return reduce(DataFrame.union, found).groupBy("row_key").agg(F.sort_array(F.collect_set("copy")).alias("copies"))


def without_repeats(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, plus ``n_lines`` and ``n_removed_lines``."""
    copies = stored(later_copies(docs, min_lines, min_words), "line-copies").withColumnRenamed("row_key", "key")
    rows = beside(docs, row_key(docs), copies)
    lines = F.split("row.text", "\n")
    gone = F.flatten(F.transform("found.copies", lambda x: F.sequence(x["i"], x["i"] + x["length"] - 1)))
    rows = rows.withColumn("kept_lines", F.when(F.col("found").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)))
    cleaned = F.when(F.col("kept_lines").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform("kept_lines", lambda i: F.get(lines, i)), "\n"))
    n = F.coalesce(F.size(lines), F.lit(0))
    return rows.select(
        *[cleaned.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        n.alias("n_lines"), (n - F.coalesce(F.size("kept_lines"), n)).alias("n_removed_lines"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` in its own columns without later copies; rows that lose all their words leave the table."""
    cleaned = without_repeats(docs)
    cleaned = cleaned.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that earlier documents have, with counts of lines and deletions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return without_repeats(docs).drop("source")
