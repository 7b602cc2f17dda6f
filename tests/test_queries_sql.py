"""Every query with reference SQL equals it at the smallest scale and on the odd tables."""

import os

import pytest

from loglode.plans import (log_queries, log_queries_sql, model_queries, model_queries_sql, point_queries,
                           point_queries_sql, stream_queries, stream_queries_sql)
from tests.helpers import assert_same, duck_connection

CASES = [
    (log_queries.filter_long_lines, log_queries_sql.LONG_LINES),
    (log_queries.index_rows, log_queries_sql.LINE_POSITIONS),
    (log_queries.message_tokens, log_queries_sql.MESSAGE_TOKENS),
    (log_queries.filter_tokens, log_queries_sql.FILTERED_TOKENS),
    (log_queries.parse_syslog, log_queries_sql.SYSLOG_HEADERS),
    (log_queries.tokenize_words, log_queries_sql.LETTER_WORDS),
    (log_queries.remove_stopwords, log_queries_sql.WORDS_WITHOUT_STOP_WORDS),
    (log_queries.read_stopwords, log_queries_sql.STOP_WORDS),
    (log_queries.hashing_tf, log_queries_sql.HASHED_TERM_COUNTS),
    (log_queries.idf_weights, log_queries_sql.BUCKET_IDF),
    (log_queries.tfidf_vectors, log_queries_sql.TFIDF),
    (log_queries.distinct_tfidf_vectors, log_queries_sql.DISTINCT_TFIDF),
    (log_queries.kmeans_assign, log_queries_sql.NEAREST_STAND_IN_CENTROID),
    (log_queries.score_held_out_logs, log_queries_sql.HELD_OUT_ASSIGNMENT),
    (log_queries.unseen_vectors_in_holdout, log_queries_sql.UNSEEN_HELD_OUT_VECTORS),
    (log_queries.word_counts, log_queries_sql.WORD_COUNTS),
    (log_queries.build_vocabulary, log_queries_sql.VOCABULARY),
    (log_queries.count_vectors, log_queries_sql.LINE_TERM_COUNTS),
    (log_queries.corpus_summary, log_queries_sql.CORPUS_SUMMARY),
    (log_queries.score_topics, log_queries_sql.STAND_IN_TOPIC_SCORES),
    (log_queries.line_embeddings, log_queries_sql.STAND_IN_LINE_EMBEDDINGS),
    (log_queries.dense_cluster_ids, log_queries_sql.PROGRAM_IDS),
    (log_queries.cluster_labels, log_queries_sql.PROGRAM_LABELS),
    (log_queries.label_lines, log_queries_sql.LABELLED_LINES),
    (log_queries.metric_events, log_queries_sql.METRIC_EVENTS),
    (log_queries.export_labelled_events, log_queries_sql.LABELLED_EVENTS),
    (log_queries.top_terms_per_cluster, log_queries_sql.TOP_TERMS_PER_PROGRAM),
    (log_queries.label_counts_per_hour, log_queries_sql.PROGRAM_HOURLY_COUNTS),
    (log_queries.host_activity_summary, log_queries_sql.HOST_ACTIVITY),
    (log_queries.repeated_messages, log_queries_sql.REPEATED_MESSAGES),
    (log_queries.line_length_histogram, log_queries_sql.LINE_LENGTH_HISTOGRAM),
    (log_queries.ingest_log_lines, stream_queries_sql.INGESTED_RECORDS),
    (point_queries.parse_points_csv, point_queries_sql.PARSED_POINTS),
    (point_queries.bounding_box, point_queries_sql.POINT_BOUNDS),
    (point_queries.eps_neighbors, point_queries_sql.POINT_PAIRS_WITHIN_EPS),
    (point_queries.probe_neighbors, point_queries_sql.PROBE_PAIRS_WITHIN_EPS),
    (point_queries.nearest_neighbor_distance, point_queries_sql.NEAREST_NEIGHBORS),
    (point_queries.neighbor_counts, point_queries_sql.NEIGHBOR_COUNTS),
    (point_queries.neighbor_counts_by_measure, point_queries_sql.NEIGHBOR_COUNTS_BY_MEASURE),
    (point_queries.cluster_points_csv, point_queries_sql.DBSCAN_POINTS),
    (point_queries.dbscan_core_only, point_queries_sql.DBSCAN_CORE_ONLY),
    (point_queries.noise_points, point_queries_sql.DBSCAN_NOISE),
    (point_queries.clustered_points, point_queries_sql.DBSCAN_CLUSTERED),
    (point_queries.dbscan_cluster_summary, point_queries_sql.DBSCAN_SUMMARY),
    (point_queries.nn_distance_histogram_csv, point_queries_sql.NN_DISTANCE_HISTOGRAM),
    (point_queries.neighbor_count_histogram_csv, point_queries_sql.NEIGHBOR_COUNT_HISTOGRAM),
    (model_queries.logs_tfidf_dbscan, model_queries_sql.LINE_DBSCAN),
    (model_queries.anomalous_log_lines, model_queries_sql.ANOMALOUS_LINES),
    (stream_queries.stream_ingest_log_lines, stream_queries_sql.STREAM_RECORDS),
    (stream_queries.stream_events_per_minute, stream_queries_sql.EVENTS_PER_MINUTE),
    (stream_queries.stream_first_seen_hosts, stream_queries_sql.FIRST_SEEN_HOSTS),
    (stream_queries.stream_score_lines, stream_queries_sql.STREAM_SCORES),
]


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(os.path.normpath(root)), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.exists(os.path.join(odd, "point_rows.parquet")):
        out.append(odd)
    return out


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_reference_sql(spark, data_root, query, sql):
    for folder in _folders(data_root):
        assert_same(query(spark, folder), duck_connection(folder), sql)
