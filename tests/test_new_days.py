"""Precursors, log files by position, and labels that a later run takes from a saved model; log lines are made up here."""

import glob
import random
from collections import Counter

from pyspark.sql import functions as F

from loglode.operators.precursors import precursors
from loglode.plans import log_queries


def test_precursors_equal_a_comparison_of_all_events(spark):
    rng = random.Random(2)
    events = [(rng.choice("xyz"), rng.randint(-200, 900), rng.choice(["a", "b", "c", ""])) for _ in range(400)]
    events += [("x", 60, "edge"), ("x", 120, "late"), ("y", 60, "edge"), ("y", 121, "late"), ("z", 5000, "alone")]
    got = {(r.kind, r.other): tuple(r[2:]) for r in
           precursors(spark.createDataFrame(events, "place string, epoch long, kind string")).collect()}
    kinds, want = Counter(k for _, _, k in events), {}
    for kind in kinds:
        for other in kinds:
            n = [sum(any(q == p and k == other and 1 <= sign * (t - u) <= 60 for q, u, k in events)
                     for p, t, own in events if own == kind) for sign in (1, -1)]
            if any(n):
                want[kind, other] = (kinds[kind], *n)
    assert got == want
    assert got["late", "edge"][1] == 1            # 60 seconds count, 61 do not


def test_lines_have_a_position_in_their_file_however_files_are_split(spark, scratch):
    texts = {"b": [f"line {i} " + "x" * 50 for i in range(2000)], "a": ["first", "", " last\t"]}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}.log", "w") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = log_queries.log_file_positions(spark, scratch).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in rows] == texts["a"] + texts["b"]
    assert [(r.position, r.file_line) for r in rows] == [*((i, i) for i in range(3)), *((i + 3, i) for i in range(2000))]


def test_files_of_one_name_follow_each_other_line_by_line(spark, scratch):
    for i in range(3):
        spark.createDataFrame([(f"line {i}.{j}",) for j in range(4)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/day={i % 2}")
    numbered = log_queries.log_file_positions(spark, scratch, F.col("day").cast("string"))
    rows = numbered.orderBy("position").collect()
    assert [(r.position, r.file_path, r.file_line) for r in rows] == [(i, "0" if i < 8 else "1", i % 8) for i in range(12)]
    assert {tuple(r.line for r in rows[i:i + 4]) for i in (0, 4, 8)} == {tuple(f"line {i}.{j}" for j in range(4)) for i in range(3)}
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()      # lines stay where they are
