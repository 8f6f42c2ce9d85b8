import pytest


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    before = spark.read.parquet(f"{small_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, small_dir)
    assert after.columns == [*before.columns, "token_ids"]
    assert before.count() * 0.6 < after.count() < before.count()


def test_one_copy_of_repeated_rows_leaves_the_pipeline(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up texts, long enough for repeated passages to be cut.
    a, b, c = (" ".join(f"{name}{i}" for i in range(80)) for name in ("north", "south", "west"))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (None, c), (None, None), (None, None)]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, n_chars int")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    found = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert found == sorted([(1, a), (None, b), (2, c), (None, None), (None, None)], key=str)
