"""Corpus preparation: five stages that turn a table of documents into a training mixture.

Each stage is a function of (spark, docs, folder of tables) that returns the
documents for the next one.  Stages are written and read again in between,
so a failed run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import stored
from loglode.llm.decontamination import drop_contaminated
from loglode.llm.line_dedup import drop_repeated_lines
from loglode.llm.mixing import mix_sources
from loglode.llm.near_duplicates import near_duplicates
from loglode.llm.quality_rules import quality


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns, with the character count of the changed text where there is one."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed them."""
    return _with_text(quality(docs).where("kept").withColumn("text", F.col("clean_text")), docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those with nothing else are gone."""
    return _with_text(drop_repeated_lines(docs).where("n_dropped = 0 or text rlike '[^ \\t\\n\\r]'"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(stored(others, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: documents repeated to their source's share, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", keep_first_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_unseen_by_benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
