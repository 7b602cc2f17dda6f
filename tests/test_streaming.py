"""Streaming jobs: batches, re-deliveries across batches, and restarts from a checkpoint."""

import datetime as dt
import os

from loglode.streaming import jobs
from loglode.streaming.sources import log_stream

AS_OF = "2026-01-05 00:00:00"


# The collector rows below (hosts, users, messages) are made up for the tests.


def _write_batch(spark, folder, name, rows):
    df = spark.createDataFrame(rows, "line_id long, file_path string, received_at timestamp, line string")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _ts(day, hour, minute=0):
    return dt.datetime(2026 if day < 10 else 2025, 1 if day < 10 else 12, day, hour, minute, tzinfo=dt.timezone.utc)


def test_ingest_drops_redeliveries_and_resumes(spark, scratch):
    src = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _write_batch(spark, src, "part1", [
        (1, "f", _ts(28, 1), "Dec 28 00:59:00 host-a sshd[1]: Accepted key for root"),
        (2, "f", _ts(28, 1), "Feb 30 00:00:00 host-a bad header"),
        (3, "f", _ts(28, 2), None),
        (4, "f", _ts(28, 2), "   ")])
    jobs.ingest(log_stream(spark, src), AS_OF, out, ckpt).awaitTermination()
    assert sorted(r["line_id"] for r in jobs.read_records(spark, out).collect()) == [1]
    # A later batch re-delivers line 1 and brings a line three days late.
    _write_batch(spark, src, "part2", [
        (1, "f", _ts(29, 3), "Dec 28 00:59:00 host-a sshd[1]: Accepted key for root"),
        (5, "f", _ts(31, 3), "Dec 28 01:00:00 host-b kernel: eth0 link is down")])
    jobs.ingest(log_stream(spark, src), AS_OF, out, ckpt).awaitTermination()
    records = jobs.read_records(spark, out).collect()
    assert sorted(r["line_id"] for r in records) == [1, 5]
    # Running again with nothing new adds nothing.
    jobs.ingest(log_stream(spark, src), AS_OF, out, ckpt).awaitTermination()
    assert jobs.read_records(spark, out).count() == 2
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((r["line_id"], r["reason"]) for r in quarantine) == [(2, "header"), (3, "null"), (4, "empty")]


def test_minute_counts_accept_late_lines(spark, scratch):
    src = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _write_batch(spark, src, "part1", [(i, "f", _ts(30, 0), f"Dec 30 00:00:{i:02d} h1 m x") for i in range(5)])
    jobs.events_per_minute(log_stream(spark, src), AS_OF, out, ckpt).awaitTermination()
    _write_batch(spark, src, "part2", [(10, "f", _ts(2, 0), "Jan  2 00:00:00 h1 m x"),
                                       (11, "f", _ts(2, 1), "Dec 30 00:00:59 h1 m late"),
                                       (0, "f", _ts(2, 1), "Dec 30 00:00:00 h1 m x")])
    jobs.events_per_minute(log_stream(spark, src), AS_OF, out, ckpt).awaitTermination()
    got = {(r["host"], r["window_start"].strftime("%m-%d %H:%M")): r["n_lines"]
           for r in jobs.read_events_per_minute(spark, out).collect()}
    assert got == {("h1", "12-30 00:00"): 6, ("h1", "01-02 00:00"): 1}


def test_named_streams_read_tables_saved_as_folders(spark, data_root, scratch):
    from loglode.plans import stream_queries

    lines = spark.read.parquet(f"{data_root}/sf0.001/log_lines.parquet")
    early = spark.createDataFrame([(-5, "f", _ts(18, 1), "Dec 18 00:59:00 early-host sshd[1]: long before all others")],
                                  lines.schema)
    lines.repartition(3).write.parquet(os.path.join(scratch, "log_lines.parquet"))
    early.write.mode("append").parquet(os.path.join(scratch, "log_lines.parquet"))
    got = {r["line_id"] for r in stream_queries.stream_ingest_log_lines(spark, scratch).collect()}
    file = {r["line_id"] for r in stream_queries.stream_ingest_log_lines(spark, f"{data_root}/sf0.001").collect()}
    assert got == file | {-5} and len(file) > 1000
    assert "early-host" in {r["host"] for r in stream_queries.stream_first_seen_hosts(spark, scratch).collect()}


def test_ingest_takes_a_backlog_in_batches_of_bounded_size(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    for i in range(3):
        _write_batch(spark, src, f"part{i}", [(i, "f", _ts(28, 1), "Dec 28 00:59:00 host-a sshd[1]: Accepted key for root"),
                                              (9, "f", _ts(28, 1), "Dec 28 00:59:30 host-a sshd[1]: delivered three times")])
    jobs.ingest(log_stream(spark, src, max_bytes_per_trigger=1), AS_OF, out, ckpt).awaitTermination()
    assert sorted(r["line_id"] for r in jobs.read_records(spark, out).collect()) == [0, 1, 2, 9]
    assert len([name for name in os.listdir(os.path.join(out, "records")) if name.startswith("batch_id=")]) == 3
