"""Jobs that write outputs, and the plain-text readers."""

import os

from pyspark.sql import functions as F

from loglode.plans import log_queries, point_queries
from loglode.sources import logs, points

# The log lines written below are made up for the tests.


def test_ingest_and_export_write_their_folders(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    clean = log_queries.ingest_log_lines(spark, folder, output_dir=os.path.join(scratch, "ingest"))
    quarantine = spark.read.parquet(os.path.join(scratch, "ingest", "quarantine"))
    raw_ids = spark.read.parquet(f"{folder}/log_lines.parquet").select("line_id").distinct().count()
    n_clean = clean.count()
    assert n_clean + quarantine.count() == raw_ids
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {"null", "empty", "header"}
    # Running again (as after a stop) leaves the same table, with no row twice.
    again = log_queries.ingest_log_lines(spark, folder, output_dir=os.path.join(scratch, "ingest"))
    assert again.count() == again.select("line_id").distinct().count() == n_clean

    out = os.path.join(scratch, "export")
    events = log_queries.export_labelled_events(spark, folder, output_dir=out).persist()
    ts = spark.read.text(os.path.join(out, "TS")).collect()
    with_log = spark.read.text(os.path.join(out, "TSPlusLog")).collect()
    assert len(ts) == len(with_log) == events.count()
    first = events.orderBy("unique_id").first()
    assert ts[0][0] == (f"logs {first['epoch']} 1 clusterId={first['label']} ip={first['host']} "
                        f"uniqueId={first['unique_id']}")
    assert with_log[0][0] == ts[0][0] + " log=" + first["line"]
    origin = spark.read.text(os.path.join(out, "origin")).first()[0]
    assert origin.startswith("(") and origin.endswith(")")


def test_point_jobs_write_csv(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    clustered = point_queries.cluster_points_csv(spark, folder, output_dir=scratch)
    lines = spark.read.text(os.path.join(scratch, "clusters")).collect()
    assert len(lines) == clustered.count()
    assert all(len(r[0].split(",")) == 3 for r in lines)
    hist = point_queries.nn_distance_histogram_csv(spark, folder, output_dir=os.path.join(scratch, "hist"))
    rows = [r[0].split(",") for r in spark.read.text(os.path.join(scratch, "hist")).collect()]
    assert sum(int(r[2]) for r in rows) == hist.agg(F.sum("count")).first()[0] == clustered.count()


def test_text_readers(spark, scratch):
    text_dir = os.path.join(scratch, "logs")
    os.makedirs(text_dir)
    with open(os.path.join(text_dir, "a.log"), "w") as fh:
        fh.write("Jul  6 04:02:01 h1 a first\nJul  6 04:02:02 h1 a second\n")
    with open(os.path.join(text_dir, "b.log"), "w") as fh:
        fh.write("Jul  6 04:02:03 h2 b third\n")
    from loglode.operators.indexing import dense_index

    raw = logs.read_log_files(spark, text_dir)
    numbered = dense_index(raw, ["file_path", "block_start", "split_position"], "line_id")
    got = [r["line"] for r in numbered.orderBy("line_id").collect()]
    assert got == ["Jul  6 04:02:01 h1 a first", "Jul  6 04:02:02 h1 a second", "Jul  6 04:02:03 h2 b third"]

    csv_dir = os.path.join(scratch, "points")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "p.csv"), "w") as fh:
        fh.write("1.0,2.0\n3,4\nx,y\n")
    parsed = points.read_points_csv_files(spark, csv_dir).orderBy("point_id").collect()
    assert [(r["point_id"], r["features"], r["reason"]) for r in parsed] == [
        (0, [1.0, 2.0], None), (1, [3.0, 4.0], None), (2, None, "number")]

    stop_file = os.path.join(scratch, "stop.txt")
    with open(stop_file, "w") as fh:
        fh.write("  |the a\nan\n")
    assert sorted(r[0] for r in logs.read_stop_word_file(spark, stop_file).collect()) == ["a", "an", "the"]


def test_log_files_are_numbered_in_file_order(spark, scratch):
    texts = {"a/1.log": ["first", "", "third"], "a/2.log": [f"line {i}" for i in range(500)], "b/1.log": ["last"]}
    for name, lines in texts.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    rows = log_queries.log_file_lines(spark, [f"{scratch}/b", f"{scratch}/a"]).orderBy("row_index").collect()
    assert [r["row_index"] for r in rows] == list(range(504))
    assert [r["line"] for r in rows] == [line for lines in texts.values() for line in lines]
