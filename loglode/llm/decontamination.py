"""Documents that hold benchmark items, also with other numbers, names or units.

Benchmark items leak into corpora as templates: the same question with new
values.  Texts are therefore reduced to templates first, with a typed
placeholder for every number, every capitalised word and every unit after a number.
Windows of template tokens are hashed and joined.  What stood in the
placeholders must then agree: where the item repeats a value, the document
must repeat its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import CACHED_WORD_BYTES, maybe_member, membership_bits, mix, stored

#: Template tokens in a window; items with fewer tokens are one window, down to MIN_WINDOW.
WINDOW = 8
MIN_WINDOW = 3
#: Least share of a window's tokens that are no placeholders; other windows must agree word for word.
LITERAL = 0.5
#: Least share of an item's windows that a document must hold.
MIN_SHARE = 0.5
#: Tokens remembered by one Python worker before its table is emptied.
CACHED_TOKENS = 400_000
#: Words that count as units when they follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters
    kilometre kilometres kilometer kilometers g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces
    ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks
    month months year years cent cents dollar dollars euro euros percent degrees mph kmh""".split())

_NUMBER = re.compile(r"[$€£]?[-+]?\d[\d.,:/]*%?")
_EDGES = "\"'“”‘’«»()[]{}<>.,;:!?…*_-–—|"
_WORD, _TITLE, _NUM, _UNIT, _NONE = range(5)
_PLACE = {k: xxhash.xxh3_64_intdigest(name) for k, name in ((_TITLE, b"\0name"), (_NUM, b"\0number"), (_UNIT, b"\0unit"))}


def _analyse(token: str) -> tuple[bytes, int]:
    """Lower-cased core of a blank-separated token, and its kind."""
    core = token.strip(_EDGES)
    if not core:
        return b"", _NONE
    if _NUMBER.fullmatch(core):
        return core.encode(), _NUM
    kind = _TITLE if core[0].isupper() and core[1:] == core[1:].lower() else _UNIT if core.lower() in UNITS else _WORD
    return core.lower().encode(), kind


class Template:
    """Template tokens of one text: ids, which of them are placeholders, and the words themselves."""

    def __init__(self, text: str | None, known: dict[str, int]):
        parts = text.split() if text else []
        new = set(parts).difference(known)
        if new:
            if len(known) > CACHED_TOKENS:
                known.clear()
                new = set(parts)
            for t in new:                        # a word's hash, with its kind in the last three bits
                core, kind = _analyse(t)
                known[t] = xxhash.xxh3_64_intdigest(core) & ~7 | kind
        own = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
        for t in new:
            if len(t) > CACHED_WORD_BYTES:
                del known[t]
        kind = (own & np.uint64(7)).astype(np.int8)
        self.parts, self.kept = parts, np.flatnonzero(kind != _NONE)
        kind, self.words = kind[self.kept], own[self.kept] >> np.uint64(3)
        self.ids = self.words.copy()
        after_number = np.r_[False, kind[:-1] == _NUM][:len(kind)]
        kind[(kind == _UNIT) & ~after_number] = _WORD
        for k, name in _PLACE.items():
            self.ids[kind == k] = name
        self.slot = kind != _WORD

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Hash and position of every window, and how many of them, listed first, have enough literal tokens.

        The others, mostly placeholders, are hashed by their words as they stand.
        """
        n = len(self.ids) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64), 0
        h = np.full(n, size, np.uint64)
        for k in range(size):
            h = mix(h) + self.ids[k:k + n]
        sums = np.r_[0, np.cumsum(self.slot)]
        literal = sums[size:] - sums[:n] <= (1 - LITERAL) * size
        at, rest = np.flatnonzero(literal), np.flatnonzero(~literal)
        exact = np.full(len(rest), size + WINDOW, np.uint64)
        for k in range(size if len(rest) else 0):
            exact = mix(exact) + self.words[rest + k]
        return np.r_[mix(h[at]), mix(exact)], np.r_[at, rest], len(at)

    def values(self, start: int, size: int) -> list[bytes]:
        return [_analyse(self.parts[self.kept[k]])[0] for k in range(start, start + size) if self.slot[k]]


class KnownWindows:
    """Two small bit tables over different bits of some window hashes; a window in neither or one is surely another."""

    def __init__(self, windows: DataFrame):
        self.low = membership_bits(windows, "window", least_log2=22)
        self.high = membership_bits(windows.select(F.shiftright("window", 27).alias("high")), "high", least_log2=22)

    def __contains__(self, windows: np.ndarray) -> bool:
        return bool(self.find(windows).any())

    def find(self, windows: np.ndarray) -> np.ndarray:
        found = maybe_member(self.low, windows)
        found[found] = maybe_member(self.high, windows[found].view(np.int64) >> 27)
        return found


def _windows(texts: DataFrame, sizes: list[int] | None, wanted=None) -> DataFrame:
    """``id, window, at, size, slots`` of texts; without ``sizes``, a text's own size up to ``WINDOW``.

    ``wanted`` are the known windows to return, and those of which a text must have one to be of interest.
    """
    sc = texts.sparkSession.sparkContext
    known = sc.broadcast({})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r, text in enumerate(batch.column("text").to_pylist()):
                t = Template(text, known.value)
                cuts = [(size, *t.windows(size)) for size in sizes or [min(WINDOW, max(len(t.ids), MIN_WINDOW))]]
                if wanted and not any(window in wanted.value[1] for _, window, _, _ in cuts):
                    continue
                for size, window, at, n_template in cuts:
                    if not sizes and n_template:          # an item with template windows is told by them alone
                        window, at = window[:n_template], at[:n_template]
                    if wanted:
                        keep = wanted.value[0].find(window)
                        window, at = window[keep], at[keep]
                    rows += [(r, w, a, size, t.values(a, size)) for w, a in zip(window.view(np.int64).tolist(), at.tolist())]
            r, window, at, size, slots = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(r, pa.int64())), pa.array(window, pa.int64()), pa.array(at, pa.int32()),
                 pa.array(size, pa.int32()), pa.array(slots, pa.list_(pa.binary()))],
                names=["id", "window", "at", "size", "slots"])

    return texts.mapInArrow(cut, "id long, window long, at int, size int, slots array<binary>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """``id_col, item_col, share, verbatim``: documents that hold an item, by its smallest id if items have equal texts.

    ``share`` is the part of the item's template windows found in the
    document, at least ``min_share``; ``verbatim`` tells whether all values in
    them are the item's own.  Items of fewer than ``MIN_WINDOW`` words, and
    null or empty texts on either side, match nothing.  Rows that repeat a
    document id count as one document; rows without an id are not searched.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text_col).isNotNull()).groupBy(F.col(item_text_col).alias("text")) \
        .agg(F.min(F.col(item_col).cast("long")).alias("id")).where("id is not null")
    own = stored(_windows(items, None), "benchmark-windows")
    sizes = [r[0] for r in own.select("size").distinct().collect()]      # at most WINDOW values
    total = own.groupBy(F.col("id").alias("item")).agg(F.countDistinct("at").alias("n_windows"))
    # A document with enough of an item's windows has one of its rarest: only those look for items, so that a
    # phrase which many items share is not paired with all of them, and documents without any are left at once.
    spread = own.groupBy("window").agg(F.count("*").alias("uses"))
    rarest = stored(own.select("window", F.col("id").alias("item"), "at").join(spread, "window").groupBy("item")
                    .agg(F.sort_array(F.collect_list(F.struct("uses", "at", "window"))).alias("by_use")).join(total, "item")
                    .select("item", F.explode(F.slice("by_use", F.lit(1), F.greatest(F.lit(1), (
                        F.col("n_windows") - F.ceil(F.col("n_windows") * min_share - 1e-9) + 1).cast("int")))).alias("w"))
                    .select("item", "w.window").distinct(), "rare-windows")
    wanted = spark.sparkContext.broadcast((KnownWindows(own), KnownWindows(rarest)))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    found = stored(_windows(texts, sizes or [WINDOW], wanted), "document-windows")
    wanted.destroy()
    candidates = found.select("id", "window").distinct().join(rarest, "window").select("id", "item").distinct()
    item = own.select("window", F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    # Windows of one copy of an item lie at one distance from the item's own positions.
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    runs = (candidates.join(item, "item").join(found, ["id", "window"]).withColumn("shift", F.col("at") - F.col("item_at"))
            .groupBy("id", "item", "shift")
            .agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item")))
    verbatim = F.forall("pairs", lambda p: p["item"] == p["doc"])
    return (runs.where(consistent).groupBy("id", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"), F.min(verbatim).alias("verbatim"))
            .join(total, "item").withColumn("share", F.col("n") / F.col("n_windows")).where(F.col("share") >= min_share)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "verbatim"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found; rows without an id stay."""
    leaks = benchmark_matches(docs, benchmark, id_col, **options).select(id_col).distinct()
    return docs.join(stored(leaks, "contaminated"), id_col, "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
