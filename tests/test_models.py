"""Fitted models: invariants that hold whatever the random start."""

import os

import numpy as np
from pyspark.sql import functions as F

from loglode.operators import features
from loglode.plans import log_queries, model_queries


def test_kmeans_job_invariants(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = model_queries.logs_tfidf_kmeans(spark, folder, k=20).persist()
    vectors, _ = features.tfidf_vectors(log_queries.long_lines(spark, folder))
    assert out.count() == log_queries.long_lines(spark, folder).count()
    assert out.where((F.col("cluster_id") < 0) | (F.col("cluster_id") >= 20)).count() == 0
    shared = out.join(vectors.select("line_id", "tf"), "line_id").groupBy("tf").agg(
        F.countDistinct("cluster_id").alias("n"))
    assert shared.where("n > 1").count() == 0


def test_topic_descriptions_are_distributions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    described = model_queries.describe_topics(spark, folder, k=5).persist()
    sums = described.groupBy("topic").agg(F.sum("weight").alias("s"), F.count("term").alias("n"),
                                          F.countDistinct("term").alias("d")).collect()
    n_terms = log_queries.build_vocabulary(spark, folder).count()
    assert len(sums) == 5
    for r in sums:
        assert abs(r["s"] - 1.0) < 1e-6 and r["n"] == r["d"] == n_terms


def test_word_vectors_cover_frequent_words(spark, data_root):
    folder = f"{data_root}/sf0.001"
    vectors = model_queries.word2vec_vectors(spark, folder)
    frequent = log_queries.word_counts(spark, folder).where("count >= 5").select("term")
    assert sorted(r[0] for r in vectors.select("term").collect()) == sorted(r[0] for r in frequent.collect())
    assert vectors.where(F.size("vector") != 100).count() == 0


def test_topic_jobs_leave_their_reports(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    size = log_queries.corpus_summary(spark, folder).first()
    for job, reports in ((model_queries.logs_lda_em, 3), (model_queries.logs_lda_online, 2)):
        out = os.path.join(scratch, job.__name__)
        events = job(spark, folder, output_dir=out, k=3)
        written = [spark.read.parquet(os.path.join(out, name)) for name in ("corpus", "topics", "fit")[:reports]]
        assert written[0].first() == size
        assert written[1].groupBy("topic").agg(F.sum("weight").alias("s")).where("abs(s - 1) < 1e-6").count() == 3
        if reports == 3:
            fit = written[2].first()
            assert fit["log_likelihood"] < 0
            assert abs(fit["log_likelihood_per_document"] * size["n_documents"] - fit["log_likelihood"]) < 1e-3
        assert spark.read.text(os.path.join(out, "clusters-lda", "TS")).count() == events.count()
