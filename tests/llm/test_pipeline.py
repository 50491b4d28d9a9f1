import corpus_pipeline


def test_stages_follow_each_other(spark, tmp_path):
    letters = str.maketrans("0123456789", "abcdefghij")
    words = lambda i: " ".join(str(i * k % 997 + 1000).translate(letters) for k in range(1, 60))
    rows = [(i, words(i), "en", "ab"[i % 2], 1) for i in range(1, 60)] + [(99, words(3), "en", "a", 1), (98, "too short", "en", "a", 1), (97, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.selectExpr("*", "1 as copies", "2 as text_lines", "3 as mix_copy").write.parquet(f"{tmp_path}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids <= set(range(1, 60)) and len(ids) > 30
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
