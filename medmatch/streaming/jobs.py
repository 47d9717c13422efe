"""Structured Streaming versions of the cleaning, rating, segmentation and
similarity jobs.

Sources are file streams over line tables, so new Parquet files arriving in
a folder are picked up incrementally.  Progress lives in a checkpoint folder
below the job's output folder; running a job again with the same output
folder resumes where it stopped.

* Stateless jobs (clean orders, ratings) write with Spark's file sink, whose
  commit log makes each batch appear exactly once.
* Jobs that regroup tokens per document or rank per query run the batch
  pipeline inside ``foreachBatch``.  Each micro-batch writes its own
  ``batch=<id>`` folder in overwrite mode, so a batch replayed after a failure
  replaces its earlier partial output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from medmatch.operators import ids, records, similarity, text, tfidf
from medmatch.plans import inputs
from medmatch.plans.text import segment_corpus_lines
from medmatch.session import new_run_dir
from medmatch.sources import exports
from medmatch.sources.tables import read_table, stage, table_path, write_table

LINE_SCHEMA = "line_no long, line string"
TEXT_SCHEMA = "text_id long, text string"

# Bytes of new files that one micro-batch takes.  Every batch joins or scores its rows against whole stored tables, so many
# small batches would read those again and again.
BATCH_BYTES = 1_000_000_000


def line_stream(spark: SparkSession, path: str, schema: str = LINE_SCHEMA, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of the rows of the Parquet files at ``path``.

    ``path`` is a folder that receives new files, or a single file; a single
    file is watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All per-batch folders below ``path`` as one table; empty when no batch ran."""
    try:
        return spark.read.parquet(path).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where no file of it has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def extend_index(
    docs: DataFrame, token_lists: Callable[[DataFrame], DataFrame], path: str
) -> tuple[DataFrame, DataFrame, int]:
    """The TF-IDF index stored at ``path``, extended by documents that it lacks: idf, weights, number of documents.

    Only new rows of ``docs`` (by ``line_no``) pass through ``token_lists``; their tokens are appended to those
    stored.  If an append is interrupted, the files that it finished count and the next call adds the rest.  New
    documents change every idf, so they make a new version of the weights.  Documents are never taken out, so their
    number names a version, and it is listed once it is complete.  Without new documents nothing is written.
    """
    spark = docs.sparkSession
    documents, versions = os.path.join(path, "documents"), os.path.join(path, "versions")
    tokens = _stored(spark, documents)
    if tokens is not None:
        known = tokens.select(F.col("line_no").alias("_known"))
        docs = docs.join(known, F.col("line_no").eqNullSafe(F.col("_known")), "left_anti")
    if tokens is None or not docs.isEmpty():
        token_lists(docs).write.mode("append").parquet(documents)
        tokens = spark.read.parquet(documents)
    n_docs = tokens.count()
    idf_path, weights_path = (os.path.join(path, f"{name}-{n_docs}") for name in ("idf", "weights"))
    complete = _stored(spark, versions)
    if complete is None or complete.where(F.col("n_docs") == n_docs).isEmpty():
        idf = write_table(tfidf.fit_idf(tokens, n_docs), idf_path)
        write_table(tfidf.tfidf_weights(tfidf.term_frequencies(tokens), idf), weights_path)
        spark.range(1).select(F.lit(n_docs).cast("long").alias("n_docs")).write.mode("append").parquet(versions)
    return spark.read.parquet(idf_path), spark.read.parquet(weights_path), n_docs


def extend_dictionary(keys: DataFrame, path: str) -> DataFrame:
    """The id dictionary stored at ``path``, with keys that it lacks numbered after those it has.

    Ids that ratings were written with keep their meaning when a stream resumes after doctors were added.
    """
    spark = keys.sparkSession
    stored = _stored(spark, path)
    if stored is None:
        return write_table(ids.id_dictionary(keys), path)
    known = stored.select(F.col("doctor_key").alias("_known"))
    added = ids.id_dictionary(keys.join(known, F.col("doctor_key").eqNullSafe(F.col("_known")), "left_anti"))
    numbered = added.withColumn("idx", (F.col("idx") + F.lit(stored.count())).cast(stored.schema["idx"].dataType))
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def stream_clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Keep the table of valid orders up to date from arriving order lines."""
    out_dir = out_dir or new_run_dir(spark, "stream-clean-orders")
    lines = line_stream(spark, source or table_path(data_dir, inputs.ORDER_LINES))
    valid = records.valid_orders(exports.read_order_export(lines))
    table = os.path.join(out_dir, "valid_orders")
    query = (
        valid.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(table)
    )
    _run(query)
    return spark.read.parquet(table)


def stream_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Rating triples from arriving feedback lines against the current orders and dictionary."""
    out_dir = out_dir or new_run_dir(spark, "stream-ratings")
    doctors = ids.distinct_doctor_ids(read_table(spark, data_dir, inputs.DOCTOR_LINES))
    dictionary = extend_dictionary(doctors, os.path.join(out_dir, "id_dictionary"))
    pairs = write_table(
        records.order_expert_pairs(inputs.valid_orders(spark, data_dir)), os.path.join(out_dir, "order_experts")
    )
    lines = line_stream(spark, source or table_path(data_dir, inputs.FEEDBACK_LINES))
    feedback = records.valid_feedback(exports.read_feedback_export(lines))
    triples = records.feedback_triples(records.requester_feedback(feedback))
    ratings = ids.encode_ids(ids.feedback_with_expert(triples, pairs), dictionary)
    table = os.path.join(out_dir, "ratings")
    query = (
        ratings.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(table)
    )
    _run(query)
    return spark.read.parquet(table)


def stream_segment_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Segment arriving raw texts and append their token lines to the output folder."""
    out_dir = out_dir or new_run_dir(spark, "stream-segment")
    lexicon = write_table(inputs.lexicon(spark, data_dir), os.path.join(out_dir, "lexicon"))
    rows_dir = os.path.join(out_dir, "rows")
    lines_dir = os.path.join(out_dir, "lines")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = segment_corpus_lines(batch, lexicon).persist(StorageLevel.MEMORY_AND_DISK)
        lines.write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch={batch_id}"))
        lines.select("line").write.mode("overwrite").text(os.path.join(lines_dir, f"batch={batch_id}"))
        lines.unpersist()

    texts = line_stream(spark, source or table_path(data_dir, inputs.CORPUS_TEXTS), TEXT_SCHEMA)
    query = (
        texts.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _read_batches(spark, rows_dir, "text_id long, line string")


def stream_similar_orders(
    spark: SparkSession, data_dir: str, k: int = 4, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Score arriving valid orders against the stored TF-IDF index of all valid orders.

    A resumed stream reads the index of the earlier run, and adds only the orders that came since.
    """
    out_dir = out_dir or new_run_dir(spark, "stream-similar")
    lexicon = write_table(inputs.lexicon(spark, data_dir), os.path.join(out_dir, "lexicon"))
    stops = write_table(inputs.stopwords(spark, data_dir), os.path.join(out_dir, "stopwords"))
    token_lists = lambda orders: text.filtered_token_lists(orders, lexicon, stops, ["line_no", "order_id"])
    all_orders = records.order_text(inputs.valid_orders(spark, data_dir))
    idf, weights, n_docs = extend_index(all_orders, token_lists, os.path.join(out_dir, "index"))
    results_dir = os.path.join(out_dir, "results")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arriving = records.order_text(records.valid_orders(exports.read_order_export(batch)))
        lists = token_lists(arriving)
        # Terms that the index lacks match nothing, but count towards the length of the arriving order.
        counts = tfidf.term_frequencies(lists).join(idf.select("term", "idf"), "term", "left")
        weight = F.col("tf") * F.coalesce("idf", F.lit(tfidf.unseen_idf(n_docs)))
        # Stored, as scoring counts the arriving orders before it compares them.
        query_w = stage(counts.select("line_no", "term", weight.alias("weight")), "arriving-weights")
        best = similarity.top_k_cosine(query_w, weights, k, exclude_self=True)
        out = best.select(F.col("q").alias("query_line_no"), "rank", F.col("d").alias("line_no"), "score")
        out.write.mode("overwrite").parquet(os.path.join(results_dir, f"batch={batch_id}"))

    lines = line_stream(spark, source or table_path(data_dir, inputs.ORDER_LINES))
    query = (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _read_batches(spark, results_dir, "query_line_no long, rank int, line_no long, score double")
