"""Helpers shared by the text operators: stored intermediate tables, membership bits, word ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.session import scratch_path

#: Words remembered by one Python worker before its table is emptied.
CACHED_WORDS = 100_000
#: Longer words are hashed each time instead of remembered.
CACHED_WORD_BYTES = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and return it as a plain scan.

    Unlike a checkpoint this computes ``df`` a single time, which matters when
    it runs Python over whole texts, and it survives lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership_bits(keys: DataFrame, column: str, most_log2: int = 27, least_log2: int = 16) -> np.ndarray:
    """A bit table over the low bits of the long ``column``: a key whose bit is 0 is surely absent.

    The table has about 16 bits for each key and never more than
    ``2 ** most_log2`` (16 MB) or fewer than ``2 ** least_log2``, so it may be sent to every worker whatever the
    number of keys.  Beyond that size it lets more keys through; the exact
    join that follows decides.
    """
    n = keys.count()
    log2 = int(min(most_log2, max(least_log2, np.ceil(np.log2(16 * max(n, 1))))))
    low = F.col(column).bitwiseAND(F.lit((1 << log2) - 1))
    words = (keys.where(F.col(column).isNotNull())
             .select(F.shiftright(low, 6).alias("word"),
                     F.expr(f"shiftleft(1L, int({column} & 63L))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (log2 - 6), dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def maybe_member(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` have their bit set in a table of ``membership_bits``."""
    low = keys.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1


def bounded(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of ``column``, for work that needs many times a text's memory."""
    for batch in batches:
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches the high and the low bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_ids(words: list[bytes], cache: dict[bytes, int]) -> np.ndarray:
    """64-bit ids of ``words``; ``cache`` is extended in place and emptied at ``CACHED_WORDS``."""
    new = set(words).difference(cache)
    if new:
        if len(cache) > CACHED_WORDS:
            cache.clear()
            new = set(words)
        cache.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
    ids = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    for w in new:
        if len(w) > CACHED_WORD_BYTES:
            del cache[w]
    return ids


#: A random number for each byte, and the factor from one byte of a word to the next.
_BYTES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of many non-empty words at once, without remembering any."""
    if not words:
        return np.empty(0, np.uint64)
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(start, length)
    power = np.cumprod(np.r_[np.uint64(1), np.full(int(length.max()) - 1, _NEXT)])
    return mix(np.add.reduceat(_BYTES[np.frombuffer(b"".join(words), np.uint8)] * power[place], start))
