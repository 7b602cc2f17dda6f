"""Named queries and jobs that cluster log lines with fitted or graph models.

Each function takes ``(spark, data_dir)`` (plus optional output folders)
over ``log_lines.parquet`` and ``stop_words.parquet``.  Lines are the long
lines of :mod:`loglode.plans.log_queries`.  Where lines repeat, models are
fitted and neighbours searched on distinct vectors weighted by their line
counts, then joined back to the lines.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.operators import balls, centroids, dbscan, features, labels, leader, linkage, neighbors, topics
from loglode.plans import log_queries
from loglode.plans.jobs import export_labelled, label_with_saved_kinds, save_message_kinds
from loglode.session import cut_lineage, scratch_path
from loglode.sources import sinks
from loglode.sources.logs import unique_lines

TFIDF_DIM = features.NUM_BUCKETS
LINK_THRESHOLD = 20.0          # squared Euclidean distance for leader clustering and linkage
LOG_DBSCAN_EPS = 1e-4
LOG_DBSCAN_MIN_PTS = 3
WORD2VEC_SIZE = 100
WORD2VEC_MIN_COUNT = 5
SEED = 7


def _tfidf_lines(spark: SparkSession, data_dir: str):
    vectors, idf = features.tfidf_vectors(log_queries.long_lines(spark, data_dir), keep=("line",))
    return vectors, idf


def _distinct(spark: SparkSession, data_dir: str):
    vectors, _ = _tfidf_lines(spark, data_dir)
    return vectors, features.distinct_vectors(vectors).persist()


def _write_sorted(df: DataFrame, output_dir: str | None, folder: str, key: str = "cluster_id") -> None:
    """Write to ``folder`` in the output folder, or else in a new one under the checkpoint folder."""
    output_dir = output_dir or scratch_path(df.sparkSession, "line-clusters")
    sinks.write_clustered_lines(df, os.path.join(output_dir, folder), key=key)


# ------------------------------------------------------------ neighbour graphs of TF-IDF vectors

def sparse_distance_pairs(spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Pairs of distinct TF-IDF vectors with squared distance below the threshold, with multiplicities."""
    _, distinct = _distinct(spark, data_dir)
    dims = neighbors.widest_dims(distinct, TFIDF_DIM, "tfidf")
    a = distinct.select(F.col("vec_id").alias("vec_a"), F.col("tfidf").alias("features"), F.col("n_lines").alias("n_a"))
    b = distinct.select(F.col("vec_id").alias("vec_b"), F.col("tfidf").alias("features"), F.col("n_lines").alias("n_b"))
    pairs = neighbors.distance_pairs(a, b, threshold, "sq_euclidean", TFIDF_DIM, "vec_a", "vec_b", strict=True,
                                     same_table=True, dims=dims, left_keep=("n_a",), right_keep=("n_b",))
    return pairs.select("vec_a", "vec_b", "n_a", "n_b", F.col("distance").alias("sq_distance"))


def tfidf_vector_neighbors(spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """For each distinct TF-IDF vector, the lines at a squared distance below each threshold, to choose one for leaders."""
    vectors, _ = _tfidf_lines(spark, data_dir)
    distinct = cut_lineage(vectors.groupBy(F.col("tfidf").alias("features")).agg(F.min("line_id").alias("id"), F.count("*").alias("weight")))
    if distinct.isEmpty():
        return distinct.select(F.col("id").alias("vec_id"), F.col("weight").alias("n_lines"),
                               *[F.col("weight").alias(f"within_{t}") for t in thresholds])
    blocks = balls.in_blocks(distinct)
    counts = balls.counts_within(blocks, [t ** 0.5 for t in thresholds], strict=True)
    return blocks.join(counts, "id").select(F.col("id").alias("vec_id"), F.col("weight").alias("n_lines"),
                                            *[F.col("within")[k].alias(f"within_{t}") for k, t in enumerate(thresholds)])


def tfidf_linkage_components(spark: SparkSession, data_dir: str, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Single-linkage groups of lines (squared distance below the threshold), named by smallest line_id."""
    vectors, distinct = _distinct(spark, data_dir)
    nodes = distinct.select(F.col("vec_id").alias("node"), F.col("tfidf").alias("features"))
    comps = linkage.linkage_components(nodes, threshold, TFIDF_DIM)
    per_vec = distinct.select(F.col("vec_id").alias("node"), "tf").join(comps, "node").select(
        "tf", F.col("component").alias("component_id"))
    return vectors.join(per_vec, "tf").select("line_id", "component_id")


def logs_tfidf_leader(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Leader clustering of lines on TF-IDF vectors; writes ``(cluster_id,line)`` to ``clusters-leader``."""
    vectors, distinct = _distinct(spark, data_dir)
    nodes = distinct.select(F.col("vec_id").alias("node"), F.col("tfidf").alias("features"))
    lead = leader.leader_clusters_by_distance(nodes, threshold, TFIDF_DIM)
    per_vec = distinct.select(F.col("vec_id").alias("node"), "tf").join(lead, "node")
    out = vectors.join(per_vec, "tf").select(
        "line_id", F.col("cluster_id").cast("bigint"), (F.col("line_id") == F.col("leader")).alias("is_leader"), "line").persist()
    _write_sorted(out, output_dir, "clusters-leader")
    return out


def _line_dbscan(spark: SparkSession, data_dir: str, eps: float = LOG_DBSCAN_EPS,
                 min_pts: int = LOG_DBSCAN_MIN_PTS) -> DataFrame:
    """``line_id, line, n_neighbors, cluster_id``: each line with what its vector got."""
    vectors, distinct = _distinct(spark, data_dir)
    points = distinct.select("tf", F.col("vec_id").alias("point_id"), F.col("tfidf").alias("features"), "n_lines")
    dims = neighbors.widest_dims(points, TFIDF_DIM)
    fitted = dbscan.fit(points, eps, min_pts, "euclidean", TFIDF_DIM, grid_dims=dims, weight="n_lines")
    per_vector = cut_lineage(points.select("tf", "point_id").join(fitted, "point_id").select("tf", "n_neighbors", "cluster_id"))
    return labels.join_clusters(vectors.select("line_id", "line", "tf"), per_vector, "tf").drop("tf")


def logs_tfidf_dbscan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """DBSCAN of lines on TF-IDF (eps 1e-4, minPts 3); writes ``(cluster_id,line)`` to ``clusters-tfidf``."""
    out = _line_dbscan(spark, data_dir).select("line_id", "cluster_id", "line").persist()
    _write_sorted(out, output_dir, "clusters-tfidf")
    return out


def anomalous_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare lines: noise of the TF-IDF DBSCAN, with how many lines share their vector."""
    fitted = _line_dbscan(spark, data_dir)
    return fitted.where(F.col("cluster_id") == dbscan.NOISE).select(
        "line_id", "line", F.col("n_neighbors").alias("n_similar"))


def export_tfidf_dbscan_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Label the TF-IDF DBSCAN clusters by shared tokens and export time-ordered events."""
    fitted = _line_dbscan(spark, data_dir).select("line_id", "line", "cluster_id")
    return export_labelled(fitted, log_queries.stop_words(spark, data_dir), log_queries.COLLECTED_AT,
                           output_dir=output_dir, metric="logs.tfidf")


def label_new_day(spark: SparkSession, data_dir: str, model_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Learn the kinds of message from the log, save them, and export a later day's lines with these labels."""
    model_dir = model_dir or scratch_path(spark, "message-kinds")
    save_message_kinds(log_queries.long_lines(spark, data_dir), log_queries.stop_words(spark, data_dir), model_dir)
    new = unique_lines(log_queries.raw_logs(spark, data_dir, "holdout_lines"))
    return label_with_saved_kinds(new, model_dir, log_queries.COLLECTED_AT, output_dir).select(
        "unique_id", "epoch", "cluster_id", "label", "host", "line_id", "line")


# ------------------------------------------------------------ k-means

def kmeans_fit(spark: SparkSession, data_dir: str, k: int = centroids.NUM_CLUSTERS) -> DataFrame:
    """Centroids of k-means (k = 100, 20 iterations) on the lines' TF-IDF vectors."""
    _, distinct = _distinct(spark, data_dir)
    model = centroids.fit_kmeans(distinct, k=k, seed=SEED)
    return centroids.centroid_table(model, spark)


def logs_tfidf_kmeans(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      k: int = centroids.NUM_CLUSTERS) -> DataFrame:
    """k-means of lines on TF-IDF; writes ``(cluster_id,line)`` to ``clusters-tfidf`` in cluster order."""
    vectors, distinct = _distinct(spark, data_dir)
    model = centroids.fit_kmeans(distinct, k=k, seed=SEED)
    assigned = centroids.assign_with_model(distinct, model).select("tf", "cluster_id")
    out = vectors.join(assigned, "tf").select("line_id", "cluster_id", "line").persist()
    _write_sorted(out, output_dir, "clusters-tfidf")
    return out


# ------------------------------------------------------------ Word2Vec

def _words(spark: SparkSession, data_dir: str, keep=("line",)) -> DataFrame:
    return features.line_words(log_queries.long_lines(spark, data_dir), log_queries.stop_words(spark, data_dir),
                               keep=keep)


def fit_word_vectors(words: DataFrame, size: int = WORD2VEC_SIZE, min_count: int = WORD2VEC_MIN_COUNT,
                     seed: int = SEED, num_partitions: int | None = None) -> DataFrame:
    """``term, vector``: skip-gram word vectors, one per word seen at least ``min_count`` times."""
    parts = num_partitions or max(1, words.sparkSession.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=size, minCount=min_count, maxIter=1, seed=seed, inputCol="words",
                   outputCol="_w2v", numPartitions=parts)
    model = w2v.fit(words.select("words"))
    return model.getVectors().select(F.col("word").alias("term"),
                                     centroids.as_array("vector").alias("vector"))


def word2vec_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-dimensional word vectors trained on the lines' words."""
    return fit_word_vectors(_words(spark, data_dir, keep=()))


def _embedded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``line_id, line, words`` (sorted), and ``words, line_id, n_lines, embedding`` once for all lines of the same words."""
    words = _words(spark, data_dir).persist()
    vectors = fit_word_vectors(words.select("line_id", "words")).persist()
    lines = words.withColumn("words", F.array_sort("words"))
    kinds = features.distinct_word_lists(lines).persist()
    return lines, features.summed_embeddings(kinds, vectors, WORD2VEC_SIZE).join(kinds, "line_id").persist()


def logs_word2vec_kmeans(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         k: int = 50) -> DataFrame:
    """Summed word vectors → k-means → labelled, time-ordered events (``origin``, ``TS``, ``TSPlusLog``)."""
    lines, emb = _embedded(spark, data_dir)
    distinct = emb.groupBy("embedding").agg(F.sum("n_lines").alias("n_lines")).persist()
    model = centroids.fit_kmeans(distinct, k=k, seed=SEED, vector_col="embedding")
    assigned = centroids.assign_with_model(emb, model, "embedding").select("words", "cluster_id")
    clustered = labels.join_clusters(lines, assigned, "words").select("line_id", "line", "cluster_id")
    out = None if output_dir is None else os.path.join(output_dir, "clusters-word2Vec")
    return export_labelled(clustered, log_queries.stop_words(spark, data_dir), log_queries.COLLECTED_AT,
                           output_dir=out, metric="logs.word2vec")


def logs_word2vec_dbscan(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         eps: float = LOG_DBSCAN_EPS, min_pts: int = LOG_DBSCAN_MIN_PTS) -> DataFrame:
    """Summed word vectors grouped by DBSCAN (eps 1e-4, minPts 3), labelled and exported as events."""
    lines, emb = _embedded(spark, data_dir)
    pts = emb.select("words", F.col("line_id").alias("point_id"), F.col("embedding").alias("features"), "n_lines")
    dims = neighbors.widest_dims(pts, WORD2VEC_SIZE)
    fitted = dbscan.fit(pts, eps, min_pts, "euclidean", WORD2VEC_SIZE, grid_dims=dims, weight="n_lines")
    assigned = cut_lineage(pts.select("words", "point_id").join(fitted, "point_id").select("words", "cluster_id"))
    clustered = labels.join_clusters(lines, assigned, "words").select("line_id", "line", "cluster_id")
    out = None if output_dir is None else os.path.join(output_dir, "clusters-word2Vec-dbscan")
    return export_labelled(clustered, log_queries.stop_words(spark, data_dir), log_queries.COLLECTED_AT,
                           output_dir=out, metric="logs.word2vec")


# ------------------------------------------------------------ topic models

def _lda_corpus(spark: SparkSession, data_dir: str, keep=("line",), vocab_size: int = features.VOCABULARY_SIZE):
    """The lines with their ``words`` (sorted), the vocabulary, its terms, ``bag`` for each list of words, and the distinct bags."""
    lines = _words(spark, data_dir, keep).withColumn("words", F.array_sort("words"))
    if keep:
        lines = lines.persist()                  # read again when lines get their topics
    kinds = features.distinct_word_lists(lines).persist()
    vocab = features.vocabulary(features.word_counts(kinds, "n_lines"), vocab_size).persist()
    terms = [r["term"] for r in vocab.orderBy("term_id").select("term").collect()]  # model-sized
    bags = topics.count_features(kinds, terms)
    return lines, vocab, terms, bags, topics.distinct_documents(bags).persist()


def _lines_with_topics(lines: DataFrame, bags: DataFrame, scored: DataFrame) -> DataFrame:
    """``line_id, line, cluster_id``: each line with the ``topic`` that ``scored`` gives to its ``bag``."""
    per_list = cut_lineage(bags.select("words", "bag").join(scored, "bag").select("words", F.col("topic").alias("cluster_id")))
    return labels.join_clusters(lines, per_list, "words").select("line_id", "line", "cluster_id")


def describe_topics(spark: SparkSession, data_dir: str, k: int = topics.NUM_TOPICS) -> DataFrame:
    """Every fitted topic's terms with weights (summing to 1) and rank, over the whole vocabulary."""
    _, _, terms, _, distinct = _lda_corpus(spark, data_dir, keep=())
    model = topics.fit_lda(distinct, len(terms), k=k, optimizer="online", seed=SEED)
    return topics.describe_topics(model, terms, spark)


def lda_log_likelihood(spark: SparkSession, data_dir: str, k: int = topics.NUM_TOPICS) -> DataFrame:
    """Training log-likelihood of the EM topic model per document, as one row."""
    _, _, terms, _, distinct = _lda_corpus(spark, data_dir, keep=())
    model = topics.fit_lda(distinct, len(terms), k=k, optimizer="em", seed=SEED)
    return _likelihood(distinct, model).select("n_documents", "log_likelihood_per_document")


def _likelihood(distinct: DataFrame, model: topics.TopicModel) -> DataFrame:
    fit = distinct.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_documents")).withColumn("log_likelihood", F.lit(model.log_likelihood))
    return fit.withColumn("log_likelihood_per_document", F.try_divide("log_likelihood", "n_documents"))


def _report_topics(model: topics.TopicModel, lines: DataFrame, vocab: DataFrame, terms: list[str], output_dir: str) -> None:
    """Write the size of the corpus (``corpus``) and every topic's terms (``topics``)."""
    features.corpus_summary(lines, vocab).write.mode("overwrite").parquet(os.path.join(output_dir, "corpus"))
    topics.describe_topics(model, terms, lines.sparkSession).write.mode("overwrite").parquet(os.path.join(output_dir, "topics"))


def _export_topics(spark: SparkSession, data_dir: str, clustered: DataFrame, output_dir: str) -> DataFrame:
    return export_labelled(clustered, log_queries.stop_words(spark, data_dir), log_queries.COLLECTED_AT,
                           output_dir=os.path.join(output_dir, "clusters-lda"), metric="logs.lda")


def logs_lda_em(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                k: int = topics.NUM_TOPICS) -> DataFrame:
    """EM topic model: each line's dominant topic as labelled events.

    Writes ``corpus``, ``topics``, ``fit`` (log-likelihood, whole and per
    document) and ``clusters-lda`` to ``output_dir``, or else to a new folder
    under the checkpoint folder.
    """
    output_dir = output_dir or scratch_path(spark, "topics-em")
    lines, vocab, terms, bags, distinct = _lda_corpus(spark, data_dir)
    model = topics.fit_lda(distinct, len(terms), k=k, optimizer="em", seed=SEED)
    clustered = _lines_with_topics(lines, bags, topics.topic_of_distribution(distinct, model).select("bag", "topic"))
    _report_topics(model, lines, vocab, terms, output_dir)
    _likelihood(distinct, model).write.mode("overwrite").parquet(os.path.join(output_dir, "fit"))
    return _export_topics(spark, data_dir, clustered, output_dir)


def logs_lda_online(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    k: int = topics.NUM_TOPICS) -> DataFrame:
    """Online topic model: lines scored by counts times topic weights, as labelled events.

    Writes ``corpus``, ``topics`` and ``clusters-lda`` to ``output_dir``, or
    else to a new folder under the checkpoint folder.
    """
    output_dir = output_dir or scratch_path(spark, "topics-online")
    lines, vocab, terms, bags, distinct = _lda_corpus(spark, data_dir)
    model = topics.fit_lda(distinct, len(terms), k=k, optimizer="online", seed=SEED)
    weights = topics.topic_term_weights(model, terms, spark)
    scored = topics.score_by_weights(distinct, weights, k, terms_hint=len(terms))
    clustered = _lines_with_topics(lines, bags, distinct.join(scored, "line_id").select("bag", "topic"))
    _report_topics(model, lines, vocab, terms, output_dir)
    return _export_topics(spark, data_dir, clustered, output_dir)
