"""Idempotent micro-batch sinks.

``foreachBatch`` writes each batch to a folder named after its batch id with
``overwrite``; when a batch is replayed after a failure its folder is simply
rewritten.  Update-mode results are folded to the latest value per key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(outputs: dict[str, object]):
    """A ``foreachBatch`` function writing ``name -> (DataFrame -> DataFrame)`` outputs per batch."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for folder, select in outputs.items():
            select(batch).write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
        batch.unpersist()

    return _write


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by :func:`batch_writer` to ``folder`` (empty when nothing was written)."""
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(folder)


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key (update-mode results folded to final values)."""
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
