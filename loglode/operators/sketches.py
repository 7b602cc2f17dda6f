"""Approximate aggregates with stated error bounds.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* heavy hitters: mergeable Misra–Gries summaries, one per partition, merged
  with a grouped sum, so only a bounded number of rows per partition is
  shuffled;
* quantiles: Greenwald–Khanna (``percentile_approx``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group_col: str, value_col: str,
                       relative_error: float = 0.01) -> DataFrame:
    """``group, n_lines, est_distinct``: exact row count and an HLL++ distinct estimate."""
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(value_col, rsd=relative_error).alias("est_distinct"))


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    summary = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        terms = batch["term"].dropna()
        total += len(terms)
        summary = summary.add(terms.value_counts(), fill_value=0).astype("int64")
        if len(summary) > capacity:
            # Merge step of a mergeable Misra–Gries summary: subtract the
            # (capacity+1)-th largest count and drop what is not positive.
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary - cut
            summary = summary[summary > 0]
    out = pd.DataFrame({"term": summary.index.astype(str), "count": summary.to_numpy(dtype="int64"),
                        "is_total": False})
    yield pd.concat([out, pd.DataFrame({"term": [None], "count": [total], "is_total": [True]})],
                    ignore_index=True)


def heavy_terms(words: DataFrame, support: float = 0.001, error: float = 0.0005,
                words_col: str = "words") -> DataFrame:
    """``term, est_count`` for every term above ``support`` of all tokens.

    Each estimate undercounts by at most ``error`` × T (T = all tokens); no
    term whose true count is below ``(support − error)`` × T is returned.
    """
    capacity = int(math.ceil(1.0 / error))
    tokens = words.select(F.explode(words_col).alias("term"))
    summaries = tokens.mapInPandas(lambda it: _misra_gries(it, capacity),
                                   "term string, count bigint, is_total boolean")
    merged = summaries.groupBy("term", "is_total").agg(F.sum("count").alias("est_count")).persist()
    total = merged.where("is_total").agg(F.coalesce(F.sum("est_count"), F.lit(0))).first()[0]
    threshold = (support - error) * total
    return (merged.where(~F.col("is_total") & (F.col("est_count") >= F.lit(threshold)))
            .select("term", F.col("est_count").cast("bigint")))


def approx_quantiles(df: DataFrame, value_col: str, probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``p, value``: approximate quantiles with rank error about 1/accuracy of N."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(value_col, probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value")
