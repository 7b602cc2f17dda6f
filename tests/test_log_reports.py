"""Reports over log lines read each line once and leave large groups of lines spread."""

from pyspark.sql import functions as F

from loglode.operators import labels, precursors
from loglode.plans import log_queries
from loglode.sources import logs


def test_events_are_read_once_to_find_precursors(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(kind):
        read.add(1)
        return kind

    events = spark.createDataFrame([("h", k, "ab"[k % 2]) for k in range(40)], "place string, epoch long, kind string")
    found = precursors.precursors(events.select("place", "epoch", counted("kind").alias("kind")))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "a", 20, 19, 19), ("a", "b", 20, 19, 20), ("b", "a", 20, 20, 19), ("b", "b", 20, 19, 19)]
    assert read.value == 40


def test_lines_of_one_large_cluster_stay_spread(spark):
    lines = spark.range(400, numPartitions=4).select(F.col("id").alias("line_id"), F.lit("cron").alias("program"))
    names = spark.createDataFrame([(0, "cron", "started_job"), (1, "sshd", "closed")], "cluster_id int, program string, label string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")       # as for tables whose size Spark cannot tell
    try:
        joined = labels.label_lines(labels.attach_cluster_ids(lines, names), names)
        parts = joined.groupBy(F.spark_partition_id().alias("part"), "cluster_id", "label").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(tuple(r)[1:] for r in parts) == [(0, "started_job", 100)] * 4


def test_reports_read_the_header_of_each_line_once(spark, scratch):
    # Made-up lines: two with a header, one without, and one with nothing after its host.
    lines = ["Jan  3 10:00:00 web cron[7]: started", "Jan  3 11:00:00 web cron[7]: started", "no header here at all", "Jan  3 12:00:00 web "]
    spark.createDataFrame([(k, "f", None, s) for k, s in enumerate(lines)], logs.LOG_SCHEMA).write.parquet(f"{scratch}/log_lines.parquet")
    activity = log_queries.host_activity_summary(spark, scratch)
    assert [(r["host"], r["n_lines"], r["n_programs"]) for r in activity.collect()] == [("web", 3, 1)]
    assert [(r["message"], r["n_lines"]) for r in log_queries.repeated_messages(spark, scratch).collect()] == [("cron[7]: started", 2)]
    for report in (activity, log_queries.repeated_messages(spark, scratch), log_queries.approx_distinct_messages(spark, scratch)):
        assert report._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1
