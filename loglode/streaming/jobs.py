"""Streaming jobs over collector files.

* :func:`ingest` — de-duplicate by ``line_id`` across batches, parse
  headers, append clean records and quarantine the rest;
* :func:`events_per_minute` — lines per host and one-minute event-time
  window, late lines accepted up to a lateness bound;
* :func:`first_seen_hosts` — first event and arrival time per host;
* :func:`score_lines` — nearest fixed centroid of each arriving line.

Each returns the started ``StreamingQuery``; results are read back with the
matching ``read_*`` helper.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglode.functions import hashing, text
from loglode.functions.syslog import parse_header, valid_headers
from loglode.operators import centroids, features
from loglode.streaming.sinks import batch_writer, latest_per_key, read_batches

RECORD_SCHEMA = ("line_id bigint, event_time timestamp, host string, message string, line string, "
                 "received_at timestamp")
QUARANTINE_SCHEMA = "line_id bigint, line string, received_at timestamp, reason string"
LATENESS = "4 days"
# Ids of all lines seen are kept for as long as a stream runs, so they live on disk, not on the heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, writer, checkpoint: str, mode: str, once: bool,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; its state is split into ``state_partitions`` parts (default: the cluster's cores).

    Spark fixes the number of state partitions when a query first starts and
    keeps it in the checkpoint, so the session settings are changed only while
    starting and then restored.
    """
    spark = df.sparkSession
    parts = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    wanted = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    previous = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        return w.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _parsed(stream: DataFrame, as_of: str) -> DataFrame:
    return stream.withColumn("_h", parse_header("line", as_of))


def ingest(stream: DataFrame, as_of: str, output_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append clean records to ``output_dir/records`` and bad lines to ``output_dir/quarantine``, however late they come."""
    unique = stream.dropDuplicates(["line_id"])
    parsed = _parsed(unique, as_of)
    reason = (F.when(F.col("line").isNull(), F.lit("null"))
              .when(F.trim(F.col("line"), F.lit(text.WHITESPACE_CHARS)) == "", F.lit("empty"))
              .when(F.col("_h.event_time").isNull(), F.lit("header")))
    tagged = parsed.withColumn("reason", reason)

    def clean(b: DataFrame) -> DataFrame:
        return b.where(F.col("reason").isNull()).select(
            "line_id", F.col("_h.event_time").alias("event_time"), F.col("_h.host").alias("host"),
            text.message_text("line").alias("message"), "line", "received_at")

    def bad(b: DataFrame) -> DataFrame:
        return b.where(F.col("reason").isNotNull()).select("line_id", "line", "received_at", "reason")

    writer = batch_writer({os.path.join(output_dir, "records"): clean,
                           os.path.join(output_dir, "quarantine"): bad})
    return _start(tagged, writer, checkpoint, "append", once)


def read_records(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(output_dir, "records"), RECORD_SCHEMA).drop("batch_id")


def _valid_events(stream: DataFrame, as_of: str, lateness: str | None = None) -> DataFrame:
    good = stream.where(F.col("line").isNotNull()).select("line_id", "received_at", F.inline(valid_headers("line", as_of)))
    if lateness is None:
        return good.dropDuplicates(["line_id"])
    # Copies of a line share its header time, so one event-time watermark
    # serves both the de-duplication and the aggregation after it.
    return good.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["line_id"])


def events_per_minute(stream: DataFrame, as_of: str, output_dir: str, checkpoint: str, once: bool = True,
                      lateness: str = LATENESS) -> StreamingQuery:
    """Update-mode counts per host and one-minute window, folded per batch into ``output_dir``."""
    counts = _valid_events(stream, as_of, lateness).groupBy("host", F.window("event_time", "1 minute")).agg(
        F.count(F.lit(1)).alias("n_lines"))
    rows = counts.select("host", F.col("window.start").alias("window_start"), "n_lines")
    return _start(rows, batch_writer({output_dir: lambda b: b}), checkpoint, "update", once)


def read_events_per_minute(spark: SparkSession, output_dir: str) -> DataFrame:
    updates = read_batches(spark, output_dir, "host string, window_start timestamp, n_lines bigint")
    return latest_per_key(updates, ["host", "window_start"], ["n_lines"])


def first_seen_hosts(stream: DataFrame, as_of: str, output_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Update-mode first event, first arrival and line count per host."""
    agg = _valid_events(stream, as_of).groupBy("host").agg(
        F.min("event_time").alias("first_event"), F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("n_lines"))
    return _start(agg, batch_writer({output_dir: lambda b: b}), checkpoint, "update", once)


def read_first_seen_hosts(spark: SparkSession, output_dir: str) -> DataFrame:
    updates = read_batches(spark, output_dir,
                           "host string, first_event timestamp, first_received timestamp, n_lines bigint")
    return latest_per_key(updates, ["host"], ["first_event", "first_received", "n_lines"])


def score_lines(stream: DataFrame, idf: Sequence[float], cents: np.ndarray, output_dir: str, checkpoint: str,
                once: bool = True) -> StreamingQuery:
    """Append each arriving line's nearest centroid (training IDF, digits-only tokens dropped)."""
    unique = stream.where(F.col("line").isNotNull()).dropDuplicates(["line_id"])
    tokens = text.drop_numeric(text.message_tokens("line"))
    tf = unique.select("line_id", tokens.alias("_t")).select(
        "line_id", hashing.hashed_term_counts(F.col("_t"), len(idf)).alias("tf"))
    scored = tf.select("line_id", centroids.nearest_centroid(features.apply_idf(F.col("tf"), idf), cents)
                       .alias("_c")).select("line_id", F.col("_c.cluster_id").alias("cluster_id"))
    return _start(scored, batch_writer({output_dir: lambda b: b}), checkpoint, "append", once)


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, output_dir, "line_id bigint, cluster_id int").drop("batch_id")
