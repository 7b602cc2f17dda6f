"""Equal-width histograms, used to choose line-length, eps and minPts thresholds."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16


def equal_width(df: DataFrame, value_col: str, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``bucket, lower, upper, count`` over ``value_col``.

    Bucket i covers ``[min + i·w, min + (i+1)·w)`` with ``w = (max − min) / n``;
    the last bucket is closed and empty buckets are kept.  A value on an inner
    edge belongs to the upper bucket.  If every value is equal there is one
    bucket ``[min, min]``.  Empty input, NaN or infinity is an error.

    The only driver round trip is the one-row min/max/count summary.
    """
    if num_buckets < 1:
        num_buckets = DEFAULT_BUCKETS
    v = F.col(value_col).cast("double")
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n"),
                   F.sum(F.when(F.isnan(v) | (F.abs(v) == float("inf")), 1).otherwise(0)).alias("bad")).first()
    if stats is None or not stats["n"]:
        raise ValueError("histogram of an empty input")
    if stats["bad"]:
        raise ValueError("histogram input holds NaN or infinity")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    spark = df.sparkSession
    if lo == hi:
        single = df.agg(F.count(v).alias("count"))
        return single.select(F.lit(0).alias("bucket"), F.lit(lo).alias("lower"), F.lit(lo).alias("upper"), "count")
    n = num_buckets
    width = (hi - lo) / n
    lo_c, w_c = F.lit(lo), F.lit(width)
    guess = F.least(F.greatest(F.floor((v - lo_c) / w_c).cast("int"), F.lit(0)), F.lit(n - 1))
    # Move a value that rounding put on the wrong side of an edge, so the
    # bucket always agrees with the printed edges min + i·w.
    bucket = (F.when((guess < n - 1) & (v >= lo_c + (guess + 1) * w_c), guess + 1)
              .when((guess > 0) & (v < lo_c + guess * w_c), guess - 1)
              .otherwise(guess))
    counts = df.where(v.isNotNull()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    skeleton = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    edges = skeleton.select("bucket", (lo_c + F.col("bucket") * w_c).alias("lower"),
                            (lo_c + (F.col("bucket") + 1) * w_c).alias("upper"))
    return (edges.join(counts, "bucket", "left")
            .select("bucket", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count")))
