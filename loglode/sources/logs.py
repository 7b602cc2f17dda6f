"""Readers for collector log tables, plain log files and stop-word files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.text import WHITESPACE_RUN

# Collector table: one row per delivered line; re-deliveries repeat the line_id.
LOG_SCHEMA = "line_id bigint, file_path string, received_at timestamp, line string"
STOP_WORD_SCHEMA = "line_no int, line string"

# Lines of this length or shorter are too short to describe an event.
MIN_LINE_LENGTH = 50


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a collector log table (Parquet) with its fixed schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_files(spark: SparkSession, paths: str | Sequence[str], file_name: Column | None = None) -> DataFrame:
    """Read plain-text log files or folders, one document per line.

    Returns ``file_path, source, block_start, split_position, line``.  Files
    are read in blocks, and ``split_position`` counts up by one from line to
    line of a block of one ``source``, the path.
    ``file_name`` may name files otherwise than by path, such as by a column that their folders give.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        (F.col("_metadata.file_path") if file_name is None else file_name).alias("file_path"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("split_position"),
        F.col("value").alias("line"))


def unique_lines(logs: DataFrame, min_length: int | None = None,
                 extra: Sequence[str] = ()) -> DataFrame:
    """Non-null lines, once per ``line_id``; optionally only those longer than ``min_length``.

    Re-delivered rows are exact copies, so keeping any one is exact.  The
    length filter runs before the de-duplicating shuffle, and the shuffle is
    partially aggregated on the map side, so a heavily repeated line costs
    one row per map task.
    """
    kept = logs.where(F.col("line").isNotNull())
    if min_length is not None:
        kept = kept.where(F.length("line") > F.lit(min_length))
    return kept.select("line_id", "line", *extra).dropDuplicates(["line_id"])


def stop_word_table(stop_lines: DataFrame) -> DataFrame:
    """Distinct stop words from the lines of a stop-word file.

    A margin (blanks or tabs, then ``|``) is removed first; the rest is split
    at whitespace.  Case is kept and comment lines are not special.
    """
    body = F.regexp_replace(F.col("line"), r"^[ \t]*\|", "")
    words = stop_lines.where(F.col("line").isNotNull()).select(
        F.explode(F.split(body, WHITESPACE_RUN)).alias("word"))
    return words.where(F.col("word") != "").distinct()


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word table (Parquet with ``line_no, line``)."""
    return stop_word_table(spark.read.schema(STOP_WORD_SCHEMA).parquet(path))


def read_stop_word_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read stop words from plain-text files."""
    return stop_word_table(spark.read.text(paths).select(F.col("value").alias("line")))


def collect_stop_words(stop_words: DataFrame, max_words: int = 100_000) -> list[str]:
    """Bring a stop-word table to the driver, refusing one larger than ``max_words``.

    Stop-word lists are small and fixed; the bound keeps a wrong input from
    being pulled into driver memory.
    """
    rows = stop_words.select("word").limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"stop-word list has more than {max_words} words")
    return sorted(r["word"] for r in rows)
