"""Term hashing compatible with ``java.lang.String.hashCode``.

Hashed term frequencies bucket each token by the non-negative remainder of
its Java string hash.  Spark's own ``hash`` (Murmur3) differs, so the hash is
computed here with built-in array functions: a base-31 fold over the
string's UTF-16 code units, wrapped to 32 bits and read as signed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD32 = 1 << 32
_SIGN = 1 << 31


def _fold(acc: Column, cp: Column) -> Column:
    # A code point above the basic plane is two UTF-16 units (a surrogate pair).
    hi = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
    lo = F.lit(0xDC00) + (cp - F.lit(0x10000)).bitwiseAND(F.lit(0x3FF))
    single = F.pmod(acc * 31 + cp, F.lit(_MOD32))
    pair = F.pmod(F.pmod(acc * 31 + hi, F.lit(_MOD32)) * 31 + lo, F.lit(_MOD32))
    return F.when(cp < 0x10000, single).otherwise(pair)


def java_string_hash(s: Column) -> Column:
    """Signed 32-bit ``String.hashCode`` of a string column, as bigint."""
    n = F.length(s)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    unsigned = F.aggregate(
        positions, F.lit(0).cast("bigint"),
        lambda acc, i: F.when(i <= n, _fold(acc, F.ascii(F.substr(s, i, F.lit(1))).cast("bigint")))
        .otherwise(acc))
    return F.when(unsigned >= _SIGN, unsigned - F.lit(_MOD32)).otherwise(unsigned)


def hash_bucket(s: Column, num_buckets: int) -> Column:
    """Non-negative remainder of the Java string hash, as int."""
    return F.pmod(java_string_hash(s), F.lit(num_buckets)).cast("int")


def bucket_counts(tokens: Column, num_buckets: int) -> Column:
    """``array<bigint>`` of length ``num_buckets``: tokens (repeats included) per bucket."""
    buckets = F.transform(tokens, lambda t: hash_bucket(t, num_buckets))
    return F.transform(F.sequence(F.lit(0), F.lit(num_buckets - 1)),
                       lambda b: F.size(F.filter(buckets, lambda x: x == b)).cast("bigint"))


def _java_hashes(tokens: list[str]):
    """Vectorised ``String.hashCode`` of many strings, as int32 numpy array."""
    import numpy as np

    n = len(tokens)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    units_per = np.fromiter((len(t.encode("utf-16-le")) // 2 for t in tokens), dtype=np.int64, count=n)
    units = np.frombuffer("".join(tokens).encode("utf-16-le"), dtype="<u2").astype(np.uint32)
    ends = np.cumsum(units_per)
    starts = ends - units_per
    hashes = np.zeros(n, dtype=np.uint32)
    if units.size:
        # Unit i of a token of length L is weighted by 31^(L-1-i); uint32 wraps mod 2^32.
        owner = np.repeat(np.arange(n), units_per)
        exponent = ends[owner] - 1 - np.arange(units.size)
        powers = np.ones(int(units_per.max()), dtype=np.uint32)
        powers[1:] = np.cumprod(np.full(powers.size - 1, 31, dtype=np.uint32), dtype=np.uint32)
        weighted = units * powers[exponent]
        nonempty = units_per > 0
        hashes[nonempty] = np.add.reduceat(weighted, starts[nonempty]).astype(np.uint32)
    return hashes.view(np.int32)


def _bucket_counts_batch(token_lists, num_buckets: int):
    import numpy as np

    lengths = np.fromiter((0 if t is None else len(t) for t in token_lists), dtype=np.int64,
                          count=len(token_lists))
    flat = [str(tok) for t in token_lists if t is not None for tok in t]
    buckets = np.mod(_java_hashes(flat).astype(np.int64), num_buckets)
    owner = np.repeat(np.arange(len(token_lists)), lengths)
    counts = np.bincount(owner * num_buckets + buckets,
                         minlength=len(token_lists) * num_buckets).reshape(-1, num_buckets)
    out = pd.Series(list(counts.astype(np.int64)))
    out[[t is None for t in token_lists]] = None
    return out


def hashed_term_counts(tokens: Column, num_buckets: int) -> Column:
    """Arrow-batched version of :func:`bucket_counts`, for large inputs.

    Tokens are hashed in bulk with NumPy (one pass over the UTF-16 units of a
    whole batch), which is far cheaper than per-character array lambdas.
    Null token arrays give null.
    """
    def _counts(token_lists: pd.Series) -> pd.Series:
        return _bucket_counts_batch(token_lists, num_buckets)

    return F.pandas_udf(_counts, "array<bigint>")(tokens)
