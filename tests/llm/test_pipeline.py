import corpus_pipeline
from helpers_llm import ODD_TEXTS, documents, prose


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    clean = [prose(i, 120) for i in range(20)]
    quoted = prose(50, 60)
    near = clean[3].replace(" ", "  ")
    texts = clean + [clean[0], near, quoted, None, "HOME | NEWS | SHOP\n" * 40] + ODD_TEXTS
    documents(spark, texts).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs = spark.read.parquet(scratch + "/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{stage.__name__}")
        docs = spark.read.parquet(f"{scratch}/{stage.__name__}")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(d for r in packed for d in r.doc_ids) == list(range(20))


def test_kept_documents_lose_the_lines_that_fail_the_rules(spark):
    texts = [prose(1, 120), prose(2, 120) + "\nHome | About us | Contact\nAll rights reserved.", "HOME | NEWS | SHOP\n" * 40]
    rows = corpus_pipeline.quality_rules(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.n_chars, r.row) for r in rows] == [(i, prose(i + 1, 120), len(prose(i + 1, 120)), "x") for i in range(2)]


def test_null_and_repeated_ids_go_by_their_text(spark, scratch):
    quoted = prose(9, 60)
    ids = [None, None, 7, 7, 7, 8, None, 7]
    texts = [prose(1, 120), prose(2, 120), prose(3, 120), prose(4, 120), prose(3, 120), prose(1, 120), quoted, quoted + " more"]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    left = corpus_pipeline.simhash_dedup(spark, docs.limit(6), scratch).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted((i or 0, t) for i, t in zip(ids[:4], texts))
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    left = corpus_pipeline.decontamination(spark, docs, scratch).collect()
    assert sorted(r.text for r in left) == sorted(texts[:6])


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
