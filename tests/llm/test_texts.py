from pyspark.sql import functions as F

from rinklab.llm import texts


def test_rows_beside_what_was_found(spark, monkeypatch):
    docs = spark.createDataFrame([(i if i % 50 else None, f"t{i}") for i in range(3_000)], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "1 as key", "2 as found", "3 as part", "4 as bits")
    found = docs.where("doc_id % 7 = 0").select(F.col("doc_id").alias("key"), (F.col("doc_id") * 2).alias("twice"))
    for most in (1 << 27, 1 << 15):
        monkeypatch.setattr(texts, "MAX_MAP_BITS", most)
        rows = texts.beside(docs, F.col("doc_id"), found)
        got = {(r.row.text, r.found and r.found.twice) for r in rows.collect()}
        assert got == {(f"t{i}", 2 * i if i % 50 and i % 7 == 0 else None) for i in range(3_000)}
    assert texts.beside(docs, F.col("doc_id"), found.limit(0)).where("found IS NULL").count() == 3_000
    assert texts.beside(docs.limit(0), F.col("doc_id"), found).count() == 0
