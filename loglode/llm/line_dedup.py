"""Lines that repeat across documents, also with one word changed, added or left out.

The first occurrence of a line stays, in order of document id and line
number; later ones go.  Near copies are found by a deletion-neighbourhood
join: a line emits the hashes of all variants with one word deleted, and
lines that are one edit apart meet in one of them.  The join covers only
lines that can have such a partner, since one edit leaves the first or the
second half of a line as it was: lines whose halves occur in no other line
are set aside beforehand.

An unchanged half also tells that the edit lies in the other one, so only its
words are deleted.  Hashes of variants come from running sums over all words of a batch, so a
variant costs a few array operations, not a new string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import bounded, maybe_member, membership_bits, mix, stored, word_hashes

#: Shorter lines may repeat: marks, numbers, one-word answers.
MIN_BYTES = 10
#: In shorter lines a changed word changes too much to call them copies.
MIN_NEAR_WORDS = 10
_BASE = np.uint64(0x9E3779B97F4A7C15)


#: How a line came to a variant: both sides with a word left out at one place, one side with it, or as it stands.
_CHANGED, _SHORTENED, _WHOLE = range(3)


def line_keys(texts: list[bytes | None], min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Text's position, line number and word count of every line long enough, and six keys of each.

    Two keys identify the line's words.  The others are those of its first
    and last half, rounded down and up, one of which survives any single edit.
    """
    short, long_ = xxhash.xxh3_64_digest, xxhash.xxh3_128_digest
    place, keys = [], []
    for r, text in enumerate(texts):
        for k, line in enumerate(text.split(b"\n") if text else ()):
            words = line.split()
            n, whole = len(words), b" ".join(words)
            if len(whole) < min_bytes:
                continue
            half = n // 2
            first, last = b" ".join(words[:half]), b" ".join(words[n - half:])
            more, rest = (first + b" " + words[half], words[half] + b" " + last) if n % 2 else (first, last)
            place.append((r, k, n))
            keys += long_(whole), short(first), short(last, 1), short(more), short(rest, 1)
    return np.array(place, np.int64).reshape(-1, 3), np.frombuffer(b"".join(keys), np.int64).reshape(-1, 6)


class Lines:
    """Word hashes of some lines, with the hash of each line and of its variants."""

    def __init__(self, lines: list[bytes]):
        words = [line.split() for line in lines]
        self.count = np.fromiter(map(len, words), np.int64, len(words))
        self.end = np.cumsum(self.count)
        self.start = self.end - self.count
        ids = word_hashes([w for line in words for w in line])
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(ids), np.uint64(pow(int(_BASE), -1, 2**64)))])
        power = np.cumprod(np.r_[np.uint64(1), np.full(len(ids), _BASE)])
        self.sums = np.r_[np.uint64(0), np.cumsum(ids * power[:-1])]

    def whole(self) -> np.ndarray:
        """A key for the words of each line."""
        return mix((self.sums[self.end] - self.sums[self.start]) * self.inverse[self.start])

    def variants(self, late: np.ndarray, early: np.ndarray, wholes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys under which lines one edit apart meet, the line of each, and how it came to it.

        Words are left out of the second half of ``late`` lines and the first
        half of ``early`` ones.  Two lines that differ in word p are equal
        without it: the key holds p.  A line with one word less equals the
        other without that word: a second key, without p, meets the key of the
        whole line, and is made only if ``wholes`` may hold such a line.
        """
        line = np.repeat(np.arange(len(self.count)), self.count)
        p = np.arange(len(line)) - self.start[line]
        at = np.flatnonzero(np.where(p >= self.count[line] // 2, late[line], early[line]))
        line, p, start, end = line[at], p[at].astype(np.uint64), self.start[line[at]], self.end[line[at]]
        sums = self.sums
        left = (sums[at] - sums[start] + (sums[end] - sums[at + 1]) * self.inverse[1]) * self.inverse[start]
        shorter = mix(left)
        met = np.flatnonzero(maybe_member(wholes, shorter))
        return (np.r_[mix(left ^ mix(p + np.uint64(1))), shorter[met], self.whole()],
                np.r_[line, line[met], np.arange(len(self.count))],
                np.repeat(np.array([_CHANGED, _SHORTENED, _WHOLE], np.int8), [len(line), len(met), len(self.count)]))


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def one_edit_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word must be changed, added or deleted to turn ``a`` into ``b``."""
    short, long_ = sorted((a, b), key=len)
    if len(long_) - len(short) > 1:
        return False
    same = 0
    while same < len(short) and short[same] == long_[same]:
        same += 1
    return short[same + (len(short) == len(long_)):] == long_[same + 1:]


def _near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``hash_a, hash_b`` of the lines that are one edit from an earlier line."""
    spark = docs.sparkSession
    shared = stored(lines.where(F.col("n_words") >= MIN_NEAR_WORDS - 1)
                    .select("hash_a", F.explode(F.array_distinct("halves")).alias("half"))
                    .groupBy("half").agg(F.min("hash_a").alias("low"), F.max("hash_a").alias("high"))
                    .where("low <> high").select("half"), "shared-halves")
    halves = spark.sparkContext.broadcast(membership_bits(shared, "half"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("halves").flatten().to_numpy().reshape(-1, 4)
            same = maybe_member(halves.value, keys)
            yield batch.drop_columns("halves").append_column("late", pa.array(same[:, 0])) \
                .append_column("early", pa.array(same[:, 1])).filter(pa.array(same.any(axis=1)))

    firsts = stored(lines.where(F.col("n_words") >= MIN_NEAR_WORDS - 1).select("hash_a", "hash_b", "id", "line", "halves")
                    .mapInArrow(candidates, "hash_a long, hash_b long, id long, line int, late boolean, early boolean")
                    .groupBy("hash_a", "hash_b")
                    .agg(F.min(F.struct("id", "line")).alias("first"), F.max("late").alias("late"), F.max("early").alias("early"))
                    .select("*", F.col("first.id").bitwiseXOR(F.shiftleft(F.col("first.line").cast("long"), 17)).alias("place")),
                    "near-candidates")
    halves.destroy()
    places = spark.sparkContext.broadcast(membership_bits(firsts, "place"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts = [t.split(b"\n") if t else [] for t in batch.column("text").cast(pa.binary()).to_pylist()]
            count = np.array([len(t) for t in texts], np.int64)
            row = np.repeat(np.arange(len(texts)), count)
            line = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = np.flatnonzero(maybe_member(places.value, batch.column("id").to_numpy()[row] ^ (line << 17)))
            picked = [texts[row[k]][line[k]] for k in at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[at])), pa.array(line[at].astype(np.int32)), pa.array(picked, pa.binary()),
                 _long(Lines(picked).whole())], names=["id", "line", "text", "whole"])

    picked = docs.mapInArrow(pick, "id long, line int, text binary, whole long").dropDuplicates(["id", "line"])
    near = stored(firsts.drop("place").withColumn("id", F.col("first.id")).withColumn("line", F.col("first.line"))
                  .join(picked, ["id", "line"]).drop("id", "line"), "near-texts")

    places.destroy()
    wholes = spark.sparkContext.broadcast(membership_bits(near, "whole"))

    def emit(wanted=None):
        def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches, "text", 1 << 20):
                late, early = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("late", "early"))
                key, line, kind = Lines(batch.column("text").to_pylist()).variants(late, early, wholes.value)
                if wanted:
                    keep = maybe_member(wanted.value, key)
                    key, line, kind = key[keep], line[keep], kind[keep]
                    kept = batch.select(["hash_a", "hash_b", "first"]).take(pa.array(line))
                    yield pa.RecordBatch.from_arrays([_long(key), pa.array(kind), *kept.columns],
                                                     names=["variant", "kind", *kept.schema.names])
                else:
                    yield pa.RecordBatch.from_arrays([_long(key)], names=["variant"])
        details = ", kind byte, hash_a long, hash_b long, first struct<id: long, line: int>" if wanted else ""
        return near.mapInArrow(variants, "variant long" + details)

    # Most variants are met by nothing: count bare keys first, then look at the lines behind those that meet.
    met = stored(emit().groupBy("variant").count().where("count > 1").select("variant"), "equal-variants")
    wanted = spark.sparkContext.broadcast(membership_bits(met, "variant"))
    meeting = stored(emit(wanted), "meeting-lines")
    wholes.destroy()
    wanted.destroy()
    whole = F.col("kind") == _WHOLE
    earliest = meeting.groupBy("variant").agg(F.min(F.when(whole, F.col("first"))).alias("as_it_is"),
                                              F.min(F.when(~whole, F.col("first"))).alias("without_word"))
    # Two lines that each lack a word of their own may be two edits apart: a shortened line is held against a whole one.
    partner = F.when(F.col("kind") == _SHORTENED, F.col("as_it_is")).otherwise(F.col("without_word"))
    pairs = meeting.join(earliest, "variant").withColumn("earliest", partner).where("earliest < first") \
        .select("hash_a", "hash_b", "earliest").distinct()

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([max(len(x := p.split()), len(y := q.split())) >= MIN_NEAR_WORDS and one_edit_apart(x, y)
                          for p, q in zip(a, b)], dtype=bool)

    texts = near.select("hash_a", "hash_b", F.col("text").alias("own"))
    earlier = near.select(F.col("first").alias("earliest"), F.col("text").alias("other"))
    return pairs.join(texts, ["hash_a", "hash_b"]).join(earlier, "earliest").where(close("own", "other")) \
        .select("hash_a", "hash_b").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, dropped``: for each document with repeated lines, their numbers, counted from 0."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            place, keys = line_keys(batch.column("text").cast(pa.binary()).to_pylist(), MIN_BYTES)
            halves = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * 4), _long(keys[:, 2:].reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(place[:, 0])), *(pa.array(place[:, k].astype(np.int32)) for k in (1, 2)),
                 *(_long(keys[:, k]) for k in (0, 1)), halves],
                names=["id", "line", "n_words", "hash_a", "hash_b", "halves"])

    lines = stored(docs.mapInArrow(
        hashes, "id long, line int, n_words int, hash_a long, hash_b long, halves array<long>"), "lines")
    again = lines.groupBy("hash_a", "hash_b").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")) \
        .where("n > 1").select("hash_a", "hash_b", "first")
    near = _near_lines(docs, lines).withColumn("first", F.lit(None).cast("struct<id: long, line: int>"))
    # Stored, so that the join reads it by a plain shuffle: only then can Spark spread the rows of a very common line.
    marked = stored(again.unionByName(near).groupBy("hash_a", "hash_b")
                    .agg(F.max("first").alias("first"), F.max(F.col("first").isNull()).alias("near")), "repeated-lines")
    return (lines.select("id", "line", "hash_a", "hash_b").join(marked, ["hash_a", "hash_b"])
            .where(F.col("near") | (F.struct("id", "line") != F.col("first")))
            .groupBy("id").agg(F.collect_set("line").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with repeated lines cut from ``text_col``, and ``n_dropped`` (long), the number of lines cut.

    Lines of fewer than ``MIN_BYTES`` bytes always stay; lines of
    ``MIN_NEAR_WORDS`` words or more also go when one word tells them from an
    earlier line, itself kept or not.  Lines are compared as sequences of words, so white
    space does not count.  Rows that repeat an id count as the same document.
    Null texts stay null, and documents without an id stay as they are and
    make no other line a repetition.  An input column ``n_dropped`` is replaced.
    """
    @F.pandas_udf("string")
    def without(text: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([t if d is None or t is None else
                          "\n".join(x for k, x in enumerate(t.split("\n")) if k not in d)
                          for t, d in zip(text, (None if d is None else set(d) for d in dropped))], dtype=object)

    dropped = repeated_lines(docs, id_col, text_col).select(F.col("id").alias("_id"), F.col("dropped").alias("_dropped"))
    joined = docs.join(dropped, F.col(id_col) == F.col("_id"), "left")
    return (joined.withColumn(text_col, F.coalesce(
                without(F.when(F.col("_dropped").isNotNull(), F.col(text_col)), F.col("_dropped")), F.col(text_col)))
            .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")).drop("_id", "_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after line deduplication over the whole table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
