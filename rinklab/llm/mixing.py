"""Mix sources to target weights by weighted sampling without replacement within each epoch.

Each source gets a share of the total budget in words. Documents are put in Efraimidis-Spirakis
order inside their source: a document with quality weight ``w`` gets the key ``-ln(u) / w`` with
``u`` uniform in (0, 1) from a hash, so better documents tend to come first and every rerun
agrees. A source takes as many complete epochs as its target holds, then the first documents in
key order whose sizes add up to what is left.

A hot source is never sorted in one task. Its documents are cut into ranges of the key that hold
about ``rows_per_range`` rows each, the ranges' sizes are summed first, and only the documents
of one range are sorted together. The share of documents below a key follows from the source's
weights alone, so the ranges are even whatever the quality of its texts.

Null sources form one source, which comes last. Null texts have size 0. Rows with equal or null
ids are separate documents; equal rows tie, and either order gives the same totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinklab.llm.texts import row_key, stored, words
from rinklab.session import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2


def text_quality(text: Column, size: Column) -> Column:
    """A weight in (0, 1]: one minus the share of markup symbols, which prose rarely holds."""
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>{}\[\]\\]", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - symbols / F.greatest(size, F.lit(1))), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size, ...)``, one row per source.

    Sources in code-point order, null last, take the weights in turn. The budget is shared by
    weight; no source gets more than ``max_epochs`` times its size, and what it can't take is
    shared again by weight among the others. Sorting sources by size per weight gives that fixed
    point in one pass: the first sources are capped, all others get ``level * weight``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * float(max_epochs)
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    here_on = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * float(total_share)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", cap)
        .withColumn("level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(here_on))
        # The level of the first source that isn't capped holds for all sources after it.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .drop("weight", "cap", "level")
    )


def order_key(row: Column, quality: Column, seed: int = 0) -> Column:
    """A document's place in the sampling order, from the hash that names its row."""
    # u is uniform in (0, 1); the order of -ln(u) / w descends with u ** (1 / w).
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 11) + 0.5) / float(2**53)
    return -F.log(u) / quality


def quality_band(quality: Column) -> Column:
    """Weights in bands of a quarter of an octave; see :func:`key_range`."""
    return F.floor(4 * F.log2(quality)).cast("int")


def key_range(key: Column, bands: Column, n_rows: Column, rows_per_range: int) -> Column:
    """The number of a key's range, ascending with the key.

    A document of weight ``w`` has a key above ``k`` with probability ``exp(-k * w)``. Summed over the
    source's documents, as counted in ``bands``, that is the share of documents above ``k``.
    """

    def expected(total: Column, b: Column) -> Column:
        return total + b["n"] * F.exp(-key * F.pow(F.lit(2.0), (b["band"] + 0.5) / 4))

    above = F.aggregate(bands, F.lit(0.0), expected)
    return F.floor((1 - above / n_rows) * F.ceil(n_rows / rows_per_range)).cast("int")


def mix(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    rows_per_range: int = 20_000,
) -> DataFrame:
    """``(row_key, doc_id, source, size, source_size, target, key, copies)`` for every document.

    ``copies`` says how often the mix takes the document. ``row_key`` is a hash of id, source and
    text that leads back to the row, ``key`` its place in the order of its source.
    """
    rows = docs.select(row_key(docs).alias("row_key"), "doc_id", "source", size.cast("bigint").alias("size"), quality.alias("quality"))
    # Three passes follow; they read these narrow rows, not the texts.
    rows = rows.withColumns({"key": order_key(F.col("row_key"), F.col("quality"), seed), "band": quality_band(F.col("quality"))})
    rows = stored(rows.drop("quality"), "mix-keys")
    banded = rows.groupBy("source", "band").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    # sort_array makes the sums of a rerun agree to the last bit.
    sizes = banded.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("n").alias("n_rows"), F.sort_array(F.collect_list(F.struct("band", "n"))).alias("bands")
    )
    targets = source_targets(sizes, weights, total_share, max_epochs).withColumnRenamed("source", "of_source")
    rows = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("slot", key_range(F.col("key"), F.col("bands"), F.col("n_rows"), rows_per_range))
        .drop("of_source", "n_rows", "bands", "band")
    )
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(
        F.col("source").alias("of_source"), F.col("slot").alias("of_slot"),
        F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("before"),
    )
    rows = rows.join(slots, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slot") == F.col("of_slot")))
    within = Window.partitionBy("source", "slot").orderBy("key", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    # A document is in the last, partial epoch if more than half of it fits.
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    return rows.select(
        "row_key", "doc_id", "source", "size", "source_size", "target", "key",
        (epochs + F.when((middle < left) & (epochs < max_epochs), 1).otherwise(0)).cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` by their word counts and text quality; see :func:`mix`."""
    size = F.size(words(F.col("text")))
    return mix(docs, size, text_quality(F.col("text"), size))


def apply_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: some not at all, some more than once.

    A source's last, partial epoch takes the documents up to some place in its order. These places, one per source, go to
    the documents, so no text is shuffled.
    """
    place = F.struct("key", "row_key")
    limits = mix_documents(docs).groupBy("source").agg(F.min("copies").alias("least"), F.max("copies").alias("most"), F.max(F.struct("copies", place.alias("last"))).alias("top"))
    limits = stored(limits.select(F.col("source").alias("of_source"), "least", "most", "top.last"), "mix-limits")
    text = F.col("row.text")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), row_key(docs).alias("row_key"))
    rows = rows.withColumn("key", order_key(F.col("row_key"), text_quality(text, F.size(words(text)))))
    rows = rows.join(limits, F.col("row.source").eqNullSafe(F.col("of_source")))
    copies = F.when(place <= F.col("last"), F.col("most")).otherwise(F.col("least"))
    return rows.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document, with its source's size and target."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
