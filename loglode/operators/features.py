"""Text features of log lines: hashed TF-IDF, words, vocabulary and counts.

Vectors stay as plain arrays (``array<bigint>`` counts, ``array<double>``
weights) so that they can be grouped, joined and compared with built-in
functions; ``pyspark.ml`` vectors appear only where a fit needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglode.functions import hashing, text
from loglode.operators.indexing import dense_index

NUM_BUCKETS = 10
VOCABULARY_SIZE = 10_000
# Vocabularies up to this many terms are broadcast to the joins that use them.
BROADCAST_VOCABULARY_LIMIT = 1_000_000


# ---------------------------------------------------------------- hashed TF-IDF

def term_frequencies(lines: DataFrame, num_buckets: int = NUM_BUCKETS, numeric_tokens: bool = True,
                     keep: Sequence[str] = ()) -> DataFrame:
    """``line_id, tf``: message tokens counted per hash bucket.

    With ``numeric_tokens=False`` tokens made only of digits are dropped
    first, as when scoring new lines.
    """
    tokens = text.message_tokens("line")
    if not numeric_tokens:
        tokens = text.drop_numeric(tokens)
    with_tokens = lines.select("line_id", *keep, tokens.alias("_tokens"))
    return with_tokens.select("line_id", *keep,
                              hashing.hashed_term_counts(F.col("_tokens"), num_buckets).alias("tf"))


def idf_table(tf: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """``bucket, df, idf`` with ``idf = ln((N + 1) / (df + 1))`` over the lines of ``tf``."""
    stats = tf.agg(F.count(F.lit(1)).alias("n"),
                   F.array(*[F.sum(F.when(F.col("tf")[b] > 0, 1).otherwise(0)).cast("bigint")
                             for b in range(num_buckets)]).alias("dfs"))
    per_bucket = stats.select("n", F.posexplode("dfs").alias("bucket", "df"))
    return per_bucket.select(
        F.col("bucket").cast("int"), "df",
        F.ln((F.col("n") + 1) / (F.col("df") + 1)).alias("idf"))


def fit_idf(tf: DataFrame, num_buckets: int = NUM_BUCKETS) -> list[float]:
    """The IDF weights as a list (one number per bucket) — the fitted model."""
    rows = idf_table(tf, num_buckets).collect()
    weights = [0.0] * num_buckets
    for r in rows:
        weights[r["bucket"]] = float(r["idf"])
    return weights


def apply_idf(tf: Column, idf: Sequence[float]) -> Column:
    """Element-wise product of a count array with fixed IDF weights."""
    weights = F.array(*[F.lit(float(w)) for w in idf])
    return F.zip_with(tf, weights, lambda c, w: c.cast("double") * w)


def tfidf_vectors(lines: DataFrame, num_buckets: int = NUM_BUCKETS,
                  keep: Sequence[str] = ()) -> tuple[DataFrame, list[float]]:
    """``(line_id, tf, tfidf)`` for the lines, and the IDF fitted on them."""
    tf = term_frequencies(lines, num_buckets, keep=keep).persist()
    idf = fit_idf(tf, num_buckets)
    return tf.withColumn("tfidf", apply_idf(F.col("tf"), idf)), idf


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Collapse equal count vectors: ``vec_id`` (smallest line_id), ``tf``, ``tfidf``, ``n_lines``.

    Equal counts give equal TF-IDF, so grouping on the integer counts is
    exact.  Logs repeat heavily, so this is the size clustering really faces;
    the grouping is partially aggregated before its shuffle.
    """
    return vectors.groupBy("tf").agg(
        F.min("line_id").alias("vec_id"), F.first("tfidf").alias("tfidf"),
        F.count(F.lit(1)).alias("n_lines"))


# ---------------------------------------------------------------- words

def line_words(lines: DataFrame, stop_words: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """``line_id, words``: lower-case letter words of the whole line, minus stop words."""
    words = text.without_words(text.letter_words("line"), stop_words)
    return lines.select("line_id", *keep, words.alias("words"))


def distinct_word_lists(words: DataFrame) -> DataFrame:
    """Collapse equal ``words``: ``words``, ``line_id`` (the smallest), ``n_lines``.  Sort them first if order is of no account."""
    return words.groupBy("words").agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("n_lines"))


def word_counts(words: DataFrame, weight: str | None = None) -> DataFrame:
    """``term, count`` over all lines, repeats within a line included; a row counts as often as ``weight`` says."""
    times = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return words.select(F.explode("words").alias("term"), *([weight] if weight else [])).groupBy("term").agg(times.alias("count"))


def vocabulary(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """``term, term_id, term_count``: the ``size`` most frequent terms (all for ``size < 0``).

    Ranked by count, then term in code-point order; ``term_id`` is the rank.
    """
    order = [F.col("count").desc(), F.col("term").asc()]
    if size >= 0:
        top = counts.orderBy(*order).limit(size)
        # At most ``size`` rows: the numbering window is bounded by the limit.
        ranked = top.withColumn("term_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    else:
        ranked = dense_index(counts.withColumn("neg", -F.col("count")), ["neg", "term"], "term_id") \
            .withColumn("term_id", F.col("term_id").cast("int")).drop("neg")
    return ranked.select("term", "term_id", F.col("count").alias("term_count"))


def _vocab_side(vocab: DataFrame, size: int) -> DataFrame:
    if 0 <= size <= BROADCAST_VOCABULARY_LIMIT:
        return F.broadcast(vocab)
    return vocab


def count_vectors(words: DataFrame, vocab: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Long-form sparse counts ``line_id, term_id, count``; unknown words are ignored.

    ``words`` has one row for each line, so words are counted there, as runs
    of the sorted list, and no task has to hold the counts of many lines.
    """
    runs = words.select("line_id", F.array_sort("words").alias("_w")).withColumn("_starts", F.filter(
        F.when(F.size("_w") > 0, F.sequence(F.lit(0), F.size("_w") - 1)), lambda i: (i == 0) | (F.get("_w", i) != F.get("_w", i - 1))))
    counted = F.transform("_starts", lambda start, i: F.struct(
        F.get("_w", start).alias("term"),
        (F.coalesce(F.get("_starts", i + 1), F.size("_w")) - start).cast("bigint").alias("count")))
    # The outer form adds no filter on the list, which would extract the words once more; the join drops its empty rows.
    joined = runs.select("line_id", F.inline_outer(counted)).join(_vocab_side(vocab.select("term", "term_id"), size), "term")
    return joined.select("line_id", "term_id", "count")


def corpus_summary(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: ``n_documents, n_terms, n_tokens`` (tokens within the vocabulary)."""
    docs = lines.select(F.lit(1).alias("doc"), F.lit(None).cast("bigint").alias("term_count"))
    terms = vocab.select(F.lit(0).alias("doc"), F.col("term_count").cast("bigint"))
    both = docs.unionByName(terms)
    return both.agg(F.sum("doc").cast("bigint").alias("n_documents"),
                    F.count("term_count").alias("n_terms"),
                    F.coalesce(F.sum("term_count"), F.lit(0)).cast("bigint").alias("n_tokens"))


def term_vectors_by_rank(counts: DataFrame, min_count: int) -> DataFrame:
    """``term, rank``: terms seen at least ``min_count`` times, ranked by count then term."""
    frequent = counts.where(F.col("count") >= min_count).withColumn("neg", -F.col("count"))
    return dense_index(frequent, ["neg", "term"], "rank").select("term", "rank", "count")


def summed_embeddings(words: DataFrame, vectors: DataFrame, dim: int,
                      vector_col: str = "vector") -> DataFrame:
    """``line_id, embedding``: sum of the vectors of a line's known words, repeats included.

    Works against any word-vector table ``term, <vector_col>``.  Lines with
    no known word get a zero vector.  The per-line sum is a grouped
    aggregate of element-wise sums, so no line's words are collected.
    """
    exploded = words.select("line_id", F.explode_outer("words").alias("term"))
    known = exploded.join(vectors.select("term", F.col(vector_col).alias("_v")), "term", "left")
    sums = known.groupBy("line_id").agg(
        *[F.coalesce(F.sum(F.col("_v")[j]), F.lit(0.0)).alias(f"_e{j}") for j in range(dim)])
    return sums.select("line_id", F.array(*[F.col(f"_e{j}").cast("double") for j in range(dim)])
                       .alias("embedding"))
