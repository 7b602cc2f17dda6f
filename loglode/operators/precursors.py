"""Which kinds of event tend to come shortly before or after which others in the same place.

Time is cut into buckets as long as the window.  An event at second s of a
bucket has another kind within the window before it exactly if that kind's
first event in the bucket is earlier than s, or its last one in the bucket
before is not earlier than s.  So one row for each kind, place and bucket
tells all, however many events a busy place has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def precursors(events: DataFrame, window: int = 60) -> DataFrame:
    """``kind, other, n_events, n_before, n_after`` from ``place, epoch, kind``, epochs in whole seconds.

    ``n_before`` counts the events of ``kind`` with some event of ``other`` in
    the same place 1 to ``window`` seconds earlier, ``n_after`` those with one
    as much later; pairs of kinds without either are left out.  The events are
    read once; their counts by second are kept, since three steps need them.
    """
    seconds = events.groupBy("place", "kind", "epoch").agg(F.count("*").alias("n")) \
        .withColumn("bucket", F.floor(F.col("epoch") / window)).withColumn("s", F.col("epoch") - F.col("bucket") * window) \
        .persist()
    spans = seconds.groupBy("place", "bucket", F.col("kind").alias("other")).agg(F.min("s").alias("first"), F.max("s").alias("last"))
    # Each bucket also learns the last second of the bucket before it, and the first of the next.
    shifts = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    around = spans.withColumn("shift", shifts).groupBy("place", (F.col("bucket") + F.col("shift")).alias("bucket"), "other").agg(
        F.min(F.when(F.col("shift") == 0, F.col("first"))).alias("first"), F.max(F.when(F.col("shift") == 0, F.col("last"))).alias("last"),
        F.max(F.when(F.col("shift") == 1, F.col("last"))).alias("last_before"),
        F.min(F.when(F.col("shift") == -1, F.col("first"))).alias("first_after"))
    before = F.coalesce(F.col("first") < F.col("s"), F.lit(False)) | F.coalesce(F.col("last_before") >= F.col("s"), F.lit(False))
    after = F.coalesce(F.col("last") > F.col("s"), F.lit(False)) | F.coalesce(F.col("first_after") <= F.col("s"), F.lit(False))
    pairs = seconds.join(around, ["place", "bucket"]).groupBy("kind", "other").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("n_before"), F.sum(F.when(after, F.col("n")).otherwise(0)).alias("n_after"))
    totals = seconds.groupBy("kind").agg(F.sum("n").alias("n_events"))
    return pairs.where("n_before > 0 or n_after > 0").join(totals, "kind").select("kind", "other", "n_events", "n_before", "n_after")
