"""Stages of the corpus pipeline on documents without ids and with repeated ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = " ".join(f"p{i}" for i in range(30))


@pytest.fixture
def documents(spark):
    """Makes a table of made-up documents from ids and texts."""
    return lambda rows: spark.createDataFrame([(i, "en", "web", t, len(t)) for i, t in rows], "doc_id long, lang string, source string, text string, n_chars int")


def test_near_copies_of_documents_without_own_ids(spark, documents):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = corpus_pipeline.drop_near_copies(spark, documents(rows), "").collect()
    assert sorted(r.text for r in kept) == texts
    assert {r.text: r.doc_id for r in kept}[texts[3]] == 7


def test_passages_leave_documents_without_own_ids(spark, documents, tmp_path):
    spark.createDataFrame([("item", PASSAGE)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = documents([(None, f"one {PASSAGE}"), (None, "two"), (7, f"three {PASSAGE}"), (7, "four"), (8, PASSAGE)])
    clean = corpus_pipeline.drop_benchmark_passages(spark, rows, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.text.strip(), r.n_chars == len(r.text)) for r in clean) == [
        ("7", "four", True), ("7", "three", True), ("None", "one", True), ("None", "two", True)
    ]
    once = corpus_pipeline.drop_repeated_passages(spark, rows, "").collect()
    assert sorted(r.text for r in once) == ["four", f"one {PASSAGE}", "three", "two"]


def test_columns_of_any_name_pass_through_every_stage(spark, documents, tmp_path):
    # Made-up documents whose columns are named like those that the stages work with.
    names = ("row", "score", "kept_text", "new_text", "clean_text", "doc", "id", "_metadata")
    rows = documents([(1, "a b c"), (2, PASSAGE), (3, f"x {PASSAGE}"), (4, "none"), (5, "")])
    rows = rows.withColumn("text", F.when(F.col("doc_id") != 4, F.col("text")))
    for name in names:
        rows = rows.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    spark.createDataFrame([("item", "q r s")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, rows, str(tmp_path))
        found = out.collect()
        assert out.columns == rows.columns and len(found) >= 3
        assert all(r[name] == f"{name}{r.doc_id}" for r in found for name in names)


def test_the_whole_pipeline_cleans_and_encodes(spark, documents, tmp_path):
    base = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]
    texts = [*base, base[0] + " more", f"{base[1][:60]} {PASSAGE} then", f"own words {PASSAGE}", "the quick brown fox jumps over a lazy dog by night"]
    documents(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", "quick brown fox jumps over a lazy dog by night")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # One of the near copies stays, the repeated passage stays once, and the test item leaves its document.
    assert len({0, 6} & set(found)) == 1 and set(range(1, 6)) <= set(found)
    assert abs(found[7] - found[8]) > 30 and found.get(9, 0) <= 2
