"""Named queries over collector log tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``log_lines.parquet`` (and, where used, ``stop_words.parquet`` and
``holdout_lines.parquet``), and returns a DataFrame.

Shared definitions:

* *long lines*: non-null lines, once per ``line_id``, longer than 50 characters;
* *tokens*: whitespace pieces after the four syslog header pieces;
* *words*: lower-case letter-only words of the whole line, minus stop words;
* *program*: the fifth piece cut before ``[`` or ``:``, used as a stand-in
  clustering wherever a job needs clusters without fitting a model;
* header times get the latest year not after :data:`COLLECTED_AT`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglode.functions import text
from loglode.functions.syslog import parse_header, valid_headers
from loglode.operators import centroids, features, histogram, labels, precursors, sketches
from loglode.operators.indexing import dense_index
from loglode.session import scratch_path
from loglode.sources import logs

# The instant the log was collected: a header time is placed in the latest
# year that does not put it after this moment (UTC).
COLLECTED_AT = "2026-01-05 00:00:00"
# Stand-in clusterings use this many first distinct vectors as centroids.
STAND_IN_CENTROIDS = 100
STAND_IN_TOPICS = 100


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def raw_logs(spark: SparkSession, data_dir: str, name: str = "log_lines") -> DataFrame:
    return logs.read_log_table(spark, table_path(data_dir, name))


def long_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null lines, once per line_id, longer than 50 characters."""
    return logs.unique_lines(raw_logs(spark, data_dir), logs.MIN_LINE_LENGTH)


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return logs.collect_stop_words(logs.read_stop_words(spark, table_path(data_dir, "stop_words")))


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.line_words(long_lines(spark, data_dir), stop_words(spark, data_dir))


# ------------------------------------------------------------ lines and tokens

def filter_long_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines longer than 50 characters (header included), with their length."""
    return long_lines(spark, data_dir).select("line_id", "line", F.length("line").cast("int").alias("length"))


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based positions of the long lines in line_id order."""
    return dense_index(long_lines(spark, data_dir).select("line_id"), ["line_id"], "row_index")


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each long line after the four header pieces."""
    return long_lines(spark, data_dir).select("line_id", text.message_tokens("line").alias("tokens"))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message tokens without all-digit tokens, and also without tokens lacking an ASCII letter."""
    toks = message_tokens(spark, data_dir)
    no_digits = toks.select("line_id", text.drop_numeric(F.col("tokens")).alias("no_digits"))
    return no_digits.select("line_id", "no_digits",
                            text.keep_with_ascii_letter(F.col("no_digits")).alias("with_letters"))


def parse_syslog(spark: SparkSession, data_dir: str, as_of: str = COLLECTED_AT) -> DataFrame:
    """Event time (epoch seconds) and host of every non-null line; null when the header is bad."""
    lines = logs.unique_lines(raw_logs(spark, data_dir))
    h = parse_header("line", as_of)
    return lines.select("line_id", h.alias("_h")).select(
        "line_id", F.col("_h.epoch").alias("epoch"), F.col("_h.host").alias("host"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case letter-only words of each long line."""
    return long_lines(spark, data_dir).select("line_id", text.letter_words("line").alias("words"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each long line minus stop words, order and repeats kept."""
    return _words(spark, data_dir)


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct words of the stop-word file."""
    return logs.read_stop_words(spark, table_path(data_dir, "stop_words"))


# ------------------------------------------------------------ hashed TF-IDF

def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each long line in ten hash buckets."""
    return features.term_frequencies(long_lines(spark, data_dir))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of each hash bucket over the long lines."""
    return features.idf_table(features.term_frequencies(long_lines(spark, data_dir)))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised hashed TF-IDF vector of each long line."""
    vectors, _ = features.tfidf_vectors(long_lines(spark, data_dir))
    return vectors.select("line_id", "tfidf")


def distinct_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct TF-IDF vectors with their smallest line_id and multiplicity."""
    vectors, _ = features.tfidf_vectors(long_lines(spark, data_dir))
    return features.distinct_vectors(vectors).select("vec_id", "tfidf", "n_lines")


def _stand_in_model(spark: SparkSession, data_dir: str, keep=("line",)):
    vectors, idf = features.tfidf_vectors(long_lines(spark, data_dir), keep=keep)
    distinct = features.distinct_vectors(vectors)
    cents = centroids.first_distinct_vectors(distinct, STAND_IN_CENTROIDS)
    return vectors, idf, cents


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the first 100 distinct vectors (stand-in centroids) for each long line."""
    vectors, _, cents = _stand_in_model(spark, data_dir, keep=())
    return vectors.select("line_id", centroids.nearest_centroid(F.col("tfidf"), cents).alias("_c")) \
        .select("line_id", "_c.cluster_id", "_c.sq_distance")


def score_held_out_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines assigned with the training IDF to the stand-in centroids."""
    _, idf, cents = _stand_in_model(spark, data_dir, keep=())
    held = logs.unique_lines(raw_logs(spark, data_dir, "holdout_lines"))
    tf = features.term_frequencies(held, numeric_tokens=False, keep=("line",))
    scored = tf.select("line_id", "line",
                       centroids.nearest_centroid(features.apply_idf(F.col("tf"), idf), cents).alias("_c"))
    return scored.select("line_id", F.col("_c.cluster_id").alias("cluster_id"), "line")


def unseen_vectors_in_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines whose hashed token counts match no training line's."""
    train = features.term_frequencies(long_lines(spark, data_dir)).select("tf").distinct()
    held = logs.unique_lines(raw_logs(spark, data_dir, "holdout_lines"))
    tf = features.term_frequencies(held, numeric_tokens=False, keep=("line",))
    return tf.join(train, "tf", "left_anti").select("line_id", "line", "tf")


# ------------------------------------------------------------ words and vocabulary

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the long lines, after stop-word removal."""
    return features.word_counts(_words(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 most frequent words with dense ids by rank."""
    return features.vocabulary(word_counts(spark, data_dir))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form sparse word counts per line over the vocabulary."""
    words = _words(spark, data_dir)
    return features.count_vectors(words, features.vocabulary(features.word_counts(words)))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, vocabulary size and in-vocabulary tokens, as one row."""
    words = _words(spark, data_dir)
    return features.corpus_summary(words, features.vocabulary(features.word_counts(words)))


def stand_in_topic_weights(vocab: DataFrame, k: int = STAND_IN_TOPICS) -> DataFrame:
    """``term, weights``: stand-in weight of term_id t in topic z is ((t + 1)(z + 3)) mod 17."""
    weights = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                          lambda z: F.pmod((F.col("term_id") + 1) * (z + 3), F.lit(17)).cast("double"))
    return vocab.select("term", weights.alias("weights"))


def score_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic with the largest Σ count × weight per long line, under stand-in weights."""
    from loglode.operators.topics import score_by_weights

    words = _words(spark, data_dir)
    vocab = features.vocabulary(features.word_counts(words))
    scored = score_by_weights(words, stand_in_topic_weights(vocab), STAND_IN_TOPICS,
                              terms_hint=features.VOCABULARY_SIZE)
    return scored.select("line_id", "topic", F.col("score").cast("bigint").alias("score"))


def line_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of stand-in word vectors over each long line's known words (seen ≥ 5 times)."""
    words = _words(spark, data_dir).persist()
    ranked = features.term_vectors_by_rank(features.word_counts(words), 5)
    vec = F.transform(F.sequence(F.lit(0), F.lit(3)),
                      lambda j: (F.pmod(3 * F.col("rank") + 5 * j, F.lit(7)) - 3).cast("double"))
    return features.summed_embeddings(words, ranked.select("term", vec.alias("vector")), 4)


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy words of the long lines with bounded count error, in one pass."""
    return sketches.heavy_terms(_words(spark, data_dir), support=0.001, error=0.0005)


# ------------------------------------------------------------ stand-in program clusters

def _program_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = labels.program_clusters(long_lines(spark, data_dir)).persist()
    ids = labels.dense_cluster_ids(lines)
    return labels.attach_cluster_ids(lines, ids)


def dense_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct programs numbered 0 … n−1 in code-point order, with line counts."""
    return labels.dense_cluster_ids(labels.program_clusters(long_lines(spark, data_dir)))


def sample_per_cluster(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Up to five lines per program cluster, reproducible for a seed."""
    sample = labels.sample_per_cluster(_program_lines(spark, data_dir), seed=seed)
    return sample.select("cluster_id", "line_id")


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each program cluster from the tokens its five smallest lines share."""
    return labels.cluster_labels(_program_lines(spark, data_dir), stop_words(spark, data_dir),
                                 keep=("program",))


def label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each long line with its program cluster's label."""
    lines = _program_lines(spark, data_dir)
    named = labels.cluster_labels(lines, stop_words(spark, data_dir))
    return labels.label_lines(lines, named).select("line_id", "cluster_id", "label", "line")


def metric_events(spark: SparkSession, data_dir: str, as_of: str = COLLECTED_AT) -> DataFrame:
    """Value-1 events of the long lines numbered in time order."""
    events, _ = labels.metric_events(_program_lines(spark, data_dir), as_of, keep=("cluster_id",))
    return events.select("unique_id", "epoch", "value", "cluster_id", "host", "line_id")


def export_labelled_events(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           as_of: str = COLLECTED_AT, metric: str = "logs") -> DataFrame:
    """Label program clusters and export time-ordered events (to a new scratch folder unless ``output_dir`` is given)."""
    from loglode.plans.jobs import export_labelled

    return export_labelled(_program_lines(spark, data_dir), stop_words(spark, data_dir), as_of,
                           output_dir=output_dir, metric=metric)


def top_terms_per_cluster(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent words of each program's long lines."""
    lines = labels.program_clusters(long_lines(spark, data_dir))
    words = features.line_words(lines, stop_words(spark, data_dir), keep=("program",))
    counts = (words.select("program", F.explode("words").alias("term"))
              .groupBy("program", "term").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("program").orderBy(F.col("count").desc(), F.col("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("program", "rank", "term", "count")


def label_counts_per_hour(spark: SparkSession, data_dir: str, as_of: str = COLLECTED_AT) -> DataFrame:
    """Lines and distinct hosts per program and UTC hour (valid headers only)."""
    lines = labels.program_clusters(long_lines(spark, data_dir))
    h = lines.select("program", F.inline(valid_headers("line", as_of)))
    # Truncate on epoch seconds so the hour is a UTC hour whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    hourly = h.select("program", hour.alias("hour"), "host")
    return hourly.groupBy("program", "hour").agg(F.count(F.lit(1)).alias("n_lines"),
                                                 F.countDistinct("host").alias("n_hosts"))


# ------------------------------------------------------------ parsed-record reports

def _parsed(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    lines = logs.unique_lines(raw_logs(spark, data_dir), extra=("received_at",))
    return lines.select("line_id", "line", "received_at", F.inline(valid_headers("line", as_of)))


def host_activity_summary(spark: SparkSession, data_dir: str, as_of: str = COLLECTED_AT) -> DataFrame:
    """Per host: lines, first and last event, distinct programs, lines over an hour late."""
    p = _parsed(spark, data_dir, as_of).withColumn("program", text.program("line", missing=None))
    late = F.col("received_at") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    return p.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"), F.countDistinct("program").alias("n_programs"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"))


def repeated_messages(spark: SparkSession, data_dir: str, as_of: str = COLLECTED_AT) -> DataFrame:
    """Message texts seen on at least two lines, with hosts and time span."""
    p = _parsed(spark, data_dir, as_of).withColumn("message", text.message_text("line"))
    agg = p.groupBy("message").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("host").alias("n_hosts"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    return agg.where(F.col("n_lines") >= 2)


def approx_distinct_messages(spark: SparkSession, data_dir: str, as_of: str = COLLECTED_AT) -> DataFrame:
    """Per host: exact line count and a HyperLogLog++ estimate of distinct messages."""
    p = _parsed(spark, data_dir, as_of).withColumn("message", text.message_text("line"))
    return sketches.distinct_per_group(p, "host", "message", relative_error=0.01)


def line_length_histogram(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Equal-width histogram of raw line lengths (no length filter)."""
    lines = logs.unique_lines(raw_logs(spark, data_dir))
    return histogram.equal_width(lines.select(F.length("line").cast("double").alias("value")), "value", buckets)


def log_file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of plain-text log files or folders, numbered from 0 over all files in order of path."""
    return log_file_positions(spark, paths).select(F.col("position").alias("row_index"), "file_path", "line")


def log_file_positions(spark: SparkSession, paths: str | list[str], file_name: Column | None = None) -> DataFrame:
    """``position, file_path, file_line, line``: lines of plain-text log files, numbered over all files and in each.

    Files follow each other in order of ``file_name``, their path unless given.
    Only the blocks in which files are read are sorted; lines stay where they are.
    """
    # Saved, so that lines have the same blocks when they are counted and when they are numbered.
    folder = scratch_path(spark, "log-file-lines")
    logs.read_log_files(spark, paths, file_name).write.parquet(folder)
    lines = spark.read.parquet(folder)
    block = ["file_path", "source", "block_start"]
    blocks = lines.groupBy(*block).agg(F.min("split_position").alias("first"), F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy("file_path", "block_start", "first").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
    in_file = F.min("before").over(Window.partitionBy("file_path"))
    numbered = labels.join_clusters(lines, blocks.select(*block, "first", "before", in_file.alias("file_start")), block) \
        .withColumn("position", F.col("before") + F.col("split_position") - F.col("first"))
    return numbered.select("position", "file_path", (F.col("position") - F.col("file_start")).alias("file_line"), "line")


def message_precursors(spark: SparkSession, data_dir: str, window: int = 60, as_of: str = COLLECTED_AT) -> DataFrame:
    """For each pair of programs, the lines of one with a line of the other shortly before or after on the same host."""
    lines = logs.unique_lines(raw_logs(spark, data_dir)).select("line", F.inline(valid_headers("line", as_of)))
    events = lines.select(F.col("host").alias("place"), F.unix_seconds("event_time").alias("epoch"), text.program("line").alias("kind"))
    return precursors.precursors(events, window).select(F.col("kind").alias("program"), "other", F.col("n_events").alias("n_lines"),
                                                        "n_before", "n_after")


def ingest_log_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     as_of: str = COLLECTED_AT) -> DataFrame:
    """Clean log records (valid headers), collapsed by line_id; bad lines quarantined."""
    from loglode.plans.jobs import ingest_logs

    return ingest_logs(spark, table_path(data_dir, "log_lines"), as_of, output_dir=output_dir)


def message_kinds(spark: SparkSession, data_dir: str, k: int = centroids.NUM_CLUSTERS, seed: int = 1) -> DataFrame:
    """Which kinds of message are in the log, and how many lines of each.

    Long lines → hashed TF-IDF → k-means (fitted on distinct vectors) →
    labels from the tokens each cluster's lines share → lines per label.
    """
    lines = long_lines(spark, data_dir)
    vectors, _ = features.tfidf_vectors(lines, keep=("line",))
    distinct = features.distinct_vectors(vectors).persist()
    model = centroids.fit_kmeans(distinct, k=k, seed=seed)
    assigned = centroids.assign_with_model(distinct, model).select("tf", "cluster_id")
    clustered = vectors.join(assigned, "tf").select("line_id", "line", "cluster_id")
    named = labels.cluster_labels(clustered, stop_words(spark, data_dir))
    counts = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.join(named, "cluster_id").select("cluster_id", "label", "n_lines")
