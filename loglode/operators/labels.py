"""Naming clusters of log lines and turning labelled lines into metric events.

A cluster is named after the tokens its sampled lines share: the multiset
intersection of their message tokens, in the first line's order, cut into
lower-case words and joined with ``_``.  Samples are at most a few lines per
cluster and are taken with a per-group limit that Spark applies before the
shuffle, so a huge cluster never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglode.functions import text
from loglode.functions.syslog import parse_header
from loglode.operators.indexing import dense_index

SAMPLE_SIZE = 5
LABEL_TOKENS = 20
FALLBACK_LABEL = "unidentified group"
# Tables with a row for each of up to this many clusters are broadcast to the lines.
BROADCAST_CLUSTERS = 100_000


def program_clusters(lines: DataFrame) -> DataFrame:
    """Add ``program``: the fifth piece of the line cut before ``[`` or ``:`` ('' if missing)."""
    return lines.withColumn("program", text.program("line"))


def dense_cluster_ids(clustered: DataFrame, key: str = "program", id_col: str = "cluster_id") -> DataFrame:
    """``key, cluster_id, n_lines``: distinct keys numbered 0 … n−1 in ascending key order."""
    counts = clustered.groupBy(key).agg(F.count(F.lit(1)).alias("n_lines"))
    numbered = dense_index(counts, [key], id_col)
    return numbered.select(key, F.col(id_col).cast("int").alias(id_col), "n_lines")


def join_clusters(lines: DataFrame, clusters: DataFrame, key: str | list[str]) -> DataFrame:
    """Join a table of one row per cluster to the lines, which stay where they are unless there are very many clusters.

    A shuffle by cluster would bring all lines of a large one to one task.
    """
    clusters = clusters.persist()
    return lines.join(F.broadcast(clusters) if clusters.count() <= BROADCAST_CLUSTERS else clusters, key)


def attach_cluster_ids(clustered: DataFrame, ids: DataFrame, key: str = "program") -> DataFrame:
    """Join the dense ids back to every row (the id table is one row per cluster)."""
    return join_clusters(clustered, ids.select(key, "cluster_id"), key)


def sample_per_cluster(clustered: DataFrame, n: int = SAMPLE_SIZE, seed: int | None = None,
                       cluster_col: str = "cluster_id", id_col: str = "line_id") -> DataFrame:
    """Up to ``n`` rows per cluster, without replacement.

    With a seed, rows are ordered by a hash of (seed, id), so the sample is
    reproducible whatever the partitioning; without one, the ``n`` smallest
    ids are taken.  Spark pushes the per-cluster limit below the shuffle.
    """
    order = [F.col(id_col)] if seed is None else [F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col)]
    w = Window.partitionBy(cluster_col).orderBy(*order)
    return clustered.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def _shared_tokens(first: Column, others: Column) -> Column:
    """Tokens of ``first`` kept while their occurrence number is within every other list's count."""
    indexed = F.transform(first, lambda t, i: F.struct(
        t.alias("t"), F.size(F.filter(F.slice(first, 1, i + 1), lambda x: x == t)).alias("occ")))
    kept = F.filter(indexed, lambda s: F.forall(
        others, lambda o: F.size(F.filter(o, lambda x: x == s["t"])) >= s["occ"]))
    return F.transform(kept, lambda s: s["t"])


def label_expression(sample_tokens: Column, stop_words: Sequence[str],
                     max_tokens: int = LABEL_TOKENS) -> Column:
    """Label from an array of token lists ordered by line (first list = first line)."""
    first = F.element_at(sample_tokens, 1)
    others = F.slice(sample_tokens, 2, F.greatest(F.size(sample_tokens) - 1, F.lit(0)))
    shared = F.slice(_shared_tokens(first, others), 1, max_tokens)
    chosen = F.when(F.size(shared) > 0, shared).otherwise(F.array(F.lit(FALLBACK_LABEL)))
    words = F.flatten(F.transform(chosen, lambda t: text.letter_words(t)))
    return F.array_join(text.without_words(words, stop_words), "_")


def label_tokens(line: Column | str) -> Column:
    """Message tokens usable in a label: not all digits, with an ASCII letter."""
    return text.keep_with_ascii_letter(text.drop_numeric(text.message_tokens(line)))


def cluster_labels(clustered: DataFrame, stop_words: Sequence[str], n: int = SAMPLE_SIZE,
                   seed: int | None = None, cluster_col: str = "cluster_id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """``cluster_col, *keep, label``: one label per cluster from its sampled lines."""
    sample = sample_per_cluster(clustered, n, seed, cluster_col)
    per_line = sample.select(cluster_col, *keep, "line_id", label_tokens("line").alias("tokens"))
    grouped = per_line.groupBy(cluster_col, *keep).agg(
        F.array_sort(F.collect_list(F.struct("line_id", "tokens"))).alias("_sample"))
    return grouped.select(cluster_col, *keep,
                          label_expression(F.col("_sample.tokens"), stop_words).alias("label"))


def label_lines(clustered: DataFrame, labels: DataFrame, cluster_col: str = "cluster_id") -> DataFrame:
    """Attach each line's cluster label (one label row per cluster)."""
    return join_clusters(clustered, labels.select(cluster_col, "label"), cluster_col)


def with_header(lines: DataFrame, as_of: str) -> DataFrame:
    """Add ``header``: the ``epoch`` and ``host`` of each line, both null if its header does not parse."""
    h = parse_header("line", as_of)
    return lines.withColumn("header", F.struct(h["epoch"].alias("epoch"), h["host"].alias("host")))


def metric_events(lines: DataFrame, as_of: str, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Value-1 events numbered in time order, and the lines whose header does not parse.

    Returns ``(events, quarantine)``.  ``events`` has ``unique_id`` (0-based
    rank by ``(epoch, line_id)``), ``epoch``, ``value``, ``host`` and ``keep``.
    ``line_id`` is unique; only it and the epoch are sorted and checkpointed.
    """
    return number_events(with_header(lines.select("line_id", "line", *(c for c in keep if c != "line")), as_of).persist(), keep)


def number_events(parsed: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """:func:`metric_events` of lines :func:`with_header`; they are read several times, so persist them."""
    good = parsed.where(F.col("header.epoch").isNotNull()).select(
        "line_id", *keep, F.col("header.epoch").alias("epoch"), F.lit(1).alias("value"),
        F.col("header.host").alias("host"))
    bad = parsed.where(F.col("header.epoch").isNull()).select(
        "line_id", "line", F.lit("header").alias("reason"))
    numbered = dense_index(good.select("epoch", "line_id"), ["epoch", "line_id"], "unique_id")
    return good.join(numbered.select("line_id", "unique_id"), "line_id"), bad


def metric_line(metric: str, with_log: bool) -> Column:
    """``<metric> <epoch> 1 clusterId=<label> ip=<host> uniqueId=<n>`` (plus `` log=<line>``)."""
    parts = [F.lit(metric), F.col("epoch").cast("string"), F.col("value").cast("string"),
             F.concat(F.lit("clusterId="), F.col("label")),
             F.concat(F.lit("ip="), F.col("host")),
             F.concat(F.lit("uniqueId="), F.col("unique_id").cast("string"))]
    if with_log:
        parts.append(F.concat(F.lit("log="), F.col("line")))
    return F.concat_ws(" ", *parts)
