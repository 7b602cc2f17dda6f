"""Readers for point data: headerless CSV rows and coordinate arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_ROW_SCHEMA = "point_id bigint, csv string"

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, infinity and text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BLANKS = " \t"


def parse_point_csv(rows: DataFrame, dim: int = 2, id_col: str = "point_id", text_col: str = "csv") -> DataFrame:
    """``point_id, features, reason`` for each distinct id.

    Valid rows (exactly ``dim`` comma-separated finite decimals, blanks
    trimmed) get ``features`` and a null reason; others get null features
    and reason ``null``, ``width`` or ``number``.  Rows sharing an id are
    copies, so one is kept.
    """
    unique = rows.select(id_col, text_col).dropDuplicates([id_col])
    fields = F.transform(F.split(F.col(text_col), ",", -1), lambda f: F.trim(f, F.lit(BLANKS)))
    numbers = F.transform(fields, lambda f: F.when(f.rlike(DECIMAL_PATTERN), f.cast("double")))
    finite = F.forall(numbers, lambda v: v.isNotNull() & (F.abs(v) != float("inf")))
    reason = (F.when(F.col(text_col).isNull(), F.lit("null"))
              .when(F.size(fields) != dim, F.lit("width"))
              .when(~finite, F.lit("number")))
    parsed = unique.select(id_col, numbers.alias("_numbers"), reason.alias("reason"))
    return parsed.select(id_col, F.when(F.col("reason").isNull(), F.col("_numbers")).alias("features"), "reason")


def valid_points(parsed: DataFrame) -> DataFrame:
    """Only the rows that parsed: ``point_id, features``."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def read_point_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POINT_ROW_SCHEMA).parquet(path)


def read_points_csv_files(spark: SparkSession, paths, dim: int = 2) -> DataFrame:
    """Read plain CSV text files of points; ids are dense positions in file order."""
    from loglode.operators.indexing import dense_index

    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("csv"))
    numbered = dense_index(raw, ["_file", "_block", "_pos"], "point_id")
    return parse_point_csv(numbered.select("point_id", "csv"), dim)


def probe_reason(features: str = "features", dim: int = 2):
    """Why a probe array is unusable (``null``, ``width``, ``element``), or null when valid."""
    f = F.col(features)
    return (F.when(f.isNull(), F.lit("null"))
            .when(F.size(f) != dim, F.lit("width"))
            .when(~F.forall(f, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))),
                  F.lit("element")))
