"""The stages one after the other over the smallest tables."""

import corpus_pipeline
from medmatch.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        counts.append(docs.count())
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        docs = stage(spark, docs, small_dir)
    rows = docs.collect()
    assert all(r["restored"] and r["token_ids"] is not None for r in rows)
    assert len(rows) >= counts[3] > 0 and counts[3] <= counts[2] < counts[1] <= counts[0]


def test_documents_stay_when_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a", 10), (2, "né", None, "a", 2), (3, None, None, "a", None), (4, "12 !", None, "a", 4)], SCHEMA)
    rows = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in rows} == {(1, None), (2, None)}


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "some words", "en", "a", 10), (1, "some words", "en", "a", 10), (2, "other words", "en", "a", 11)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept)) == rows[1:]


def test_mixed_documents_come_in_reading_order(spark, out_dir):
    """Also once they are written: file by file, and row by row."""
    rows = [(i, "word " * (1 + i % 7), "en", "large" if i % 5 else "small", 5) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    planned = [r["id"] for r in sorted(mix_sources(docs).collect(), key=lambda r: (r["position"], r["id"]))]
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert len(planned) > 200 and [r["doc_id"] for r in mixed.collect()] == planned
    mixed.write.parquet(f"{out_dir}/mixed")
    stored = spark.read.parquet(f"{out_dir}/mixed").select("doc_id", "_metadata.file_name", "_metadata.row_index")
    assert [r["doc_id"] for r in stored.orderBy("file_name", "row_index").collect()] == planned


def test_stages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
