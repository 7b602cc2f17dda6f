"""Named streaming queries over a data folder.

Each function starts a Structured Streaming query over the folder's
``log_lines.parquet`` (or ``holdout_lines.parquet``) files, runs it until
the available input is consumed, and returns the resulting table as a batch
DataFrame.  ``work_dir`` holds the sink and the checkpoint; calling again
with the same ``work_dir`` resumes from the checkpoint and adds nothing for
input already processed.  Without one, a fresh folder under the session's
checkpoint folder is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loglode.operators import centroids, features
from loglode.plans import log_queries
from loglode.session import scratch_path
from loglode.streaming import jobs
from loglode.streaming.sources import log_stream


# A batch is dealt to a fixed number of tasks, so its size, not that of the backlog, bounds what one of them reads.
INGEST_BATCH_BYTES = 512 * 1024 ** 2


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    root = work_dir or scratch_path(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_ingest_log_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            as_of: str = log_queries.COLLECTED_AT) -> DataFrame:
    """Clean records of arriving lines, once per line_id, bad lines quarantined."""
    out, ckpt = _dirs(spark, "stream-ingest", work_dir)
    lines = log_stream(spark, f"{data_dir}/log_lines.parquet", max_bytes_per_trigger=INGEST_BATCH_BYTES)
    jobs.ingest(lines, as_of, out, ckpt).awaitTermination()
    return jobs.read_records(spark, out).select("line_id", "event_time", "host", "message", "received_at")


def stream_events_per_minute(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             as_of: str = log_queries.COLLECTED_AT) -> DataFrame:
    """Lines per host and one-minute event-time window, late lines included."""
    out, ckpt = _dirs(spark, "stream-minutes", work_dir)
    jobs.events_per_minute(log_stream(spark, f"{data_dir}/log_lines.parquet"), as_of, out, ckpt).awaitTermination()
    return jobs.read_events_per_minute(spark, out)


def stream_first_seen_hosts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            as_of: str = log_queries.COLLECTED_AT) -> DataFrame:
    """First event time, first arrival time and line count of each host."""
    out, ckpt = _dirs(spark, "stream-hosts", work_dir)
    jobs.first_seen_hosts(log_stream(spark, f"{data_dir}/log_lines.parquet"), as_of, out, ckpt).awaitTermination()
    return jobs.read_first_seen_hosts(spark, out)


def stream_score_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Nearest stand-in centroid of each arriving held-out line, with the training IDF."""
    vectors, idf = features.tfidf_vectors(log_queries.long_lines(spark, data_dir))
    cents = centroids.first_distinct_vectors(features.distinct_vectors(vectors), log_queries.STAND_IN_CENTROIDS)
    out, ckpt = _dirs(spark, "stream-score", work_dir)
    jobs.score_lines(log_stream(spark, f"{data_dir}/holdout_lines.parquet"), idf, cents, out, ckpt).awaitTermination()
    return jobs.read_scores(spark, out)
