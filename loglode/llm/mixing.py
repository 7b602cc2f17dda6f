"""Mixing sources to target weights by Poisson replication, with built-in functions only.

A source that should make up more of the mixture than of the corpus has its
documents repeated, one that should make up less loses some.  Each document
draws its number of copies from a Poisson distribution whose mean is its
source's repetition rate.  The draw inverts the distribution at a hash of the
document's id, so it needs no state, is the same in every run and on any
number of machines, and a retried task repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import stored

#: Exponent applied to source sizes when no weights are given: 1 keeps the corpus shares, 0 makes all equal.
TEMPERATURE = 0.7


def repetition_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict[str, float] | None = None,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """``source, chars, rate, cdf``: for each source the mean number of copies and the Poisson distribution.

    The mixture is as large as the corpus.  ``weights`` are relative; sources
    that it leaves out get none.  A null source is a source of its own, named
    by the key ``""``.
    """
    size = docs.groupBy(F.coalesce(F.col(source_col), F.lit("")).alias("source")) \
        .agg(F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("double").alias("chars"))
    if weights is None:
        size = size.withColumn("weight", F.pow("chars", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        size = size.join(F.broadcast(given), "source", "left").fillna(0.0, ["weight"])
    size = stored(size, "source-sizes")              # the corpus is read once for both the sums and the rates
    chars, weight = size.agg(F.sum("chars"), F.sum("weight")).first()
    rate = F.col("weight") * F.lit(chars / weight if weight else 0.0) / F.col("chars")
    # Cumulative probabilities of 0, 1, 2, ... copies, far enough that the rest is below double precision.
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    return (size.withColumn("rate", rate).withColumn("last", last)
            .withColumn("cdf", F.expr("""aggregate(sequence(1, last),
                struct(-rate as log_p, exp(-rate) as sum, array(exp(-rate)) as cdf),
                (s, k) -> struct(s.log_p + ln(rate) - ln(k) as log_p,
                                 s.sum + exp(s.log_p + ln(rate) - ln(k)) as sum,
                                 array_append(s.cdf, s.sum + exp(s.log_p + ln(rate) - ln(k))) as cdf),
                s -> s.cdf)"""))
            .withColumn("cdf", F.when(F.col("rate") > 0, F.col("cdf")).otherwise(F.array(F.lit(1.0))))
            .select("source", "chars", "rate", "cdf"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", temperature: float = TEMPERATURE,
                seed: int = 17) -> DataFrame:
    """The mixture: input rows, each as often as it was drawn, with its ``copy`` number, in global random order.

    Copies are dealt to partitions and sorted within them by hashes of id and
    copy number, so any stretch of the output mixes all sources.  Rows that
    repeat an id are drawn alike.  An input column named ``copy`` is replaced.
    """
    # Stored, so that Spark knows its size and moves this table to the documents rather than texts to their source.
    rates = stored(repetition_rates(docs, source_col, text_col, weights, temperature), "repetition-rates") \
        .select(F.col("source").alias("_source"), F.col("cdf").alias("_cdf"))
    chance = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11).cast("double") / F.lit(float(2**53)))
    drawn = docs.withColumn("_source", F.coalesce(F.col(source_col), F.lit(""))).withColumn("_chance", chance) \
        .join(rates, "_source")
    copies = F.size(F.filter("_cdf", lambda c: c <= F.col("_chance")))
    return (drawn.withColumn("_n", copies).where("_n > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
            .drop("_source", "_cdf", "_chance", "_n")
            .repartition(F.xxhash64(F.col(id_col), F.col("copy"), F.lit(seed + 1)))
            .sortWithinPartitions(F.xxhash64(F.col(id_col), F.col("copy"), F.lit(seed + 2))))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their share of the text."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
