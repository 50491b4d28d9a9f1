import pytest
from pyspark.sql import functions as F

from rinklab.llm import mixing


def water_fill(sizes, weights, share, epochs):
    """Share the budget by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        rest = budget - sum(capped.values())
        target = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: epochs * sizes[s] for s in free if target[s] > epochs * sizes[s]}
        if not over:
            return target | capped
        capped |= over


@pytest.mark.parametrize("rows_per_range", [7, 10_000])
def test_targets_and_taken_words(spark, rows_per_range):
    rows = [(i, "w " * (1 + i * 7 % 90), [None, "a", "b", "ü", "Z", "big"][min(5, i % 17)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    size = F.size(mixing.words(F.col("text")))
    got = mixing.mix(docs, size, F.lit(1.0), rows_per_range=rows_per_range).toPandas()
    again = mixing.mix(docs.repartition(5), size, F.lit(1.0), rows_per_range=rows_per_range).toPandas()
    assert got.set_index("doc_id")["copies"].sort_index().equals(again.set_index("doc_id")["copies"].sort_index())
    assert len(got) == len(rows) and got["copies"].between(0, 2).all()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = water_fill(sizes, mixing.WEIGHTS, 1.5, 2)
    for source, part in got.groupby(got["source"].where(got["source"].notna(), None), dropna=False):
        source = source if isinstance(source, str) else None
        assert part["target"].iloc[0] == pytest.approx(want[source])
        assert abs((part["size"] * part["copies"]).sum() - want[source]) <= 90


def test_better_documents_come_first(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"))
    quality = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.2)
    got = mixing.mix(docs, F.lit(2), quality, total_share=0.3).groupBy(F.col("doc_id") % 2 == 0).agg(F.sum("copies")).collect()
    taken = {r[0]: r[1] for r in got}
    assert taken[True] > 2.5 * taken[False]


@pytest.mark.parametrize("weights", [[1.0], [0.05], [1.0, 0.3, 0.05]])
def test_ranges_are_even_for_any_quality(spark, weights):
    rows = spark.range(40_000).withColumn("quality", F.element_at(F.array(*map(F.lit, weights)), (F.col("id") % len(weights) + 1).cast("int")))
    rows = rows.select(mixing.order_key(F.col("id"), F.col("quality")).alias("key"), mixing.quality_band(F.col("quality")).alias("band"))
    bands = F.array(*[F.struct(F.lit(r[0]).alias("band"), F.lit(r[1]).alias("n")) for r in rows.groupBy("band").count().collect()])
    ranges = rows.select("key", mixing.key_range(F.col("key"), bands, F.lit(40_000), 1_000).alias("range"))
    got = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
    assert len(got) == 40 and max(r.n for r in got) < 1_500
    assert all(a.high <= b.low for a, b in zip(got, got[1:]))


def test_odd_rows(spark):
    rows = [(1, None, None, 5), (1, None, None, 5), (None, "", "a", 5), (2, "x y", "a", None), (2, "x y", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    got = mixing.mix_documents(docs)
    assert got.count() == 5
    assert mixing.apply_mix(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    only_empty = mixing.mix_documents(docs.where("text is null")).collect()
    assert all(r.target == 0 and r.copies in (0, 1, 2) for r in only_empty)
