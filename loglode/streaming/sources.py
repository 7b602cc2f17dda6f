"""Streaming readers of collector files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglode.sources.logs import LOG_SCHEMA


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Collector rows arriving as Parquet files anywhere under ``path``, oldest files first; a single file will do.

    A batch takes files up to the given number, or else, if given, up to so many bytes but at least one.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return (spark.readStream.schema(LOG_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option(*limit)
            .option("latestFirst", "false")
            .parquet(path))
