"""Tokenising, hashing and header parsing on hand-written lines."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglode.functions import hashing, syslog, text
from loglode.sources import logs


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hash_buckets_match_known_values(spark):
    words = ["failed", "password", "Über", "a", "root", "sshd[2211]:", "", "😀x"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = {r["t"]: (r["h"], r["b"]) for r in df.select(
        "t", hashing.java_string_hash(F.col("t")).alias("h"), hashing.hash_bucket(F.col("t"), 10).alias("b")).collect()}
    assert got["failed"][1] == 7 and got["password"][1] == 5 and got["Über"][1] == 3
    assert got["a"][1] == 7 and got["root"][1] == 2 and got["sshd[2211]:"][1] == 0
    assert got["failed"][0] < 0
    for w in words:
        assert got[w][0] == java_hash(w)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(min_size=0, max_size=12), max_size=6), min_size=1, max_size=30))
def test_vectorised_bucket_counts_equal_column_version(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id long, toks array<string>")
    rows = df.select("id", hashing.hashed_term_counts(F.col("toks"), 10).alias("a"),
                     hashing.bucket_counts(F.col("toks"), 10).alias("b")).collect()
    for r in rows:
        assert list(r["a"]) == list(r["b"])
        expected = [0] * 10
        for t in docs[r["id"]]:
            expected[java_hash(t) % 10] += 1
        assert list(r["a"]) == expected


def test_letter_words_example(spark):
    line = ("pam_unix(sshd:session): can't open /var/log/messages foo.bar re-try eth0 Über a=b user@host")
    df = spark.createDataFrame([(line,), ("a--b x_y 3d ok.",)], "line string")
    got = [r[0] for r in df.select(text.letter_words("line")).collect()]
    assert got[0] == "sshd session open var log messages über a b user host".split()
    assert got[1] == ["a", "b", "ok"]


# The log lines, hosts and addresses in these tests are made up for the tests.


def test_pieces_and_message_tokens(spark):
    rows = [("Jul  6 04:02:01 10.0.0.1 sshd[101]: Failed  x  ",), ("  Jul 6 04:02:01 host msg",),
            ("Dec\t28\t00:03:53 h k",), ("",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r for r in df.select(text.pieces("line").alias("p"), text.message_tokens("line").alias("t")).collect()]
    assert got[0]["t"] == ["sshd[101]:", "Failed", "x"]
    assert got[1]["p"][0] == "" and got[1]["t"] == ["host", "msg"]
    assert got[2]["t"] == ["k"]
    assert got[3]["t"] == []


def test_token_filters(spark):
    df = spark.createDataFrame([(["0042", "-5", "1.2", "٣", "abc", "12a", "::"],)], "t array<string>")
    r = df.select(text.drop_numeric(F.col("t")).alias("a"),
                  text.keep_with_ascii_letter(text.drop_numeric(F.col("t"))).alias("b")).first()
    assert r["a"] == ["-5", "1.2", "٣", "abc", "12a", "::"]
    assert r["b"] == ["abc", "12a"]


def test_stop_word_file_and_removal(spark):
    lines = spark.createDataFrame([(1, "   |and or"), (2, "a  b"), (3, "\t|The"), (4, ""), (5, "# x y"), (6, "a")],
                                  "line_no int, line string")
    words = sorted(r[0] for r in logs.stop_word_table(lines).collect())
    assert words == ["#", "The", "a", "and", "b", "or", "x", "y"]
    df = spark.createDataFrame([(["the", "a", "cat", "and", "cat", "the"],)], "w array<string>")
    assert df.select(text.without_words(F.col("w"), words)).first()[0] == ["the", "cat", "cat", "the"]


def test_syslog_header(spark):
    lines = ["Jul  6 04:02:01 10.0.0.1 sshd[101]: Failed password",
             "Jul 16 23:59:59 10.0.0.3 kernel: eth1",
             "Foo 32 25:54:21 web-a07 x", "July 31 12:00:00 h x", "Feb 30 12:00:00 h x",
             "Jul  6 25:00:00 h x", "  Jul  6 04:02:01 h x", "Jul 6 04:02:01"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, line string")
    got = {r["id"]: r for r in df.select("id", syslog.parse_header("line", "2015-12-31 23:59:59").alias("h"))
           .select("id", "h.*").collect()}
    assert got[0]["epoch"] == 1436155321 and got[0]["host"] == "10.0.0.1"
    assert got[1]["epoch"] == 1437091199
    for i in (2, 3, 4, 5, 6, 7):
        assert got[i]["epoch"] is None and got[i]["host"] is None


def test_year_is_the_latest_not_after_collection(spark):
    df = spark.createDataFrame([("Dec 31 23:00:00 h m",), ("Jan  4 10:00:00 h m",), ("Jan  5 00:00:01 h m",)],
                               "line string")
    times = [r[0] for r in df.select(syslog.parse_header("line", "2026-01-05 00:00:00")["event_time"]).collect()]
    years = [t.astimezone(dt.timezone.utc).year if t.tzinfo else t.year for t in times]
    assert years == [2025, 2026, 2025]


def test_message_text(spark):
    df = spark.createDataFrame([("Dec 28 00:00:13 db-p03 app:  job  done \r",), ("Dec 28 00:00:13 db-p03",)],
                               "line string")
    assert [r[0] for r in df.select(text.message_text("line")).collect()] == ["app:  job  done", ""]


@pytest.mark.parametrize("n,kept", [(50, False), (51, True)])
def test_length_boundary(spark, n, kept):
    line = "Jul  6 04:02:01 h " + "x" * (n - 18)
    assert len(line) == n
    df = spark.createDataFrame([(1, line), (2, None)], "line_id long, line string")
    assert logs.unique_lines(df, logs.MIN_LINE_LENGTH).count() == (1 if kept else 0)


def test_header_splits_each_line_once(spark):
    lines = spark.createDataFrame([("Feb 29 10:00:00 web x",), ("Dec 31 23:59:59 web ",), ("Jan 5 00:00:00 ",), ("",), (None,)], "line string")
    epochs = lines.select(syslog.parse_header("line", "2026-01-05 00:00:00")["epoch"].alias("epoch"))
    assert [r["epoch"] for r in epochs.collect()] == [None, 1767225599, None, None, None]
    assert epochs._jdf.queryExecution().optimizedPlan().toString().count("split(") <= 1


def test_words_are_counted_within_their_line(spark):
    from loglode.operators import features

    lines = spark.createDataFrame([(1, ["b", "a", "b", "x", "b"]), (2, ["a"]), (3, []), (4, None)], "line_id long, words array<string>")
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "term string, term_id int")
    counts = features.count_vectors(lines, vocab)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 0, 1), (1, 1, 3), (2, 0, 1)]
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
