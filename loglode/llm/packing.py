"""Documents packed into as few training sequences of fixed length as possible.

How many pieces there are of each length is all that the search needs, and
that histogram does not grow with the data.  Its configuration linear program
(which ways to fill a sequence, and how often each) is solved by
multiplicative weights: a knapsack by dynamic programming finds the fillings
of most weight, and lengths lose weight as they are covered.  The solution is
rounded to whole sequences, and best fit packs what rounding leaves.  Then
every piece looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import bounded, stored
from loglode.llm.token_counts import cuts_at_blanks
from loglode.operators.indexing import dense_index

#: Rounds of the linear program, the share of its open demand that a filling takes in a round, and how fast weights fall.
ROUNDS = 30
STEP = 0.5
RATE = 0.05
#: Texts with longer runs without a blank, or of blanks, go through the slower of two equal tokenizers.
_LONG_RUN = re.compile(r"\S{2000}|\s{2000}")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Function from a text to its token ids, without begin, end or padding tokens, for a vocabulary in a ``.json`` file.

    Byte-level vocabularies that number their tokens in merge order are read
    by a faster library that gives the same ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(path)

    def by_file(text: str) -> list[int]:
        return exact.encode(text, add_special_tokens=False).ids

    if not cuts_at_blanks(path):
        return by_file
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    vocabulary = {t: n for t, n in spec["model"]["vocab"].items() if t not in added}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merged = [vocabulary["".join(m)] for m in merges]
    if merged != sorted(set(merged)) or (merged and merged[0] < 256):
        return by_file
    import tiktoken
    letters = _byte_letters()
    fast = tiktoken.Encoding("file", pat_str=_SPLIT, special_tokens=added,
                             mergeable_ranks={bytes(map(letters.__getitem__, t)): n for t, n in vocabulary.items()})

    def encode(text: str) -> list[int]:
        return by_file(text) if _LONG_RUN.search(text) else fast.encode(text, allowed_special="all")
    return encode


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id, piece, start, length, ids_crc32``: each text's ids and ``end_id``, cut from the end into full sequences."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        for batch in bounded(batches, "text"):
            rows = []
            for r, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text), end_id], dtype="<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((r, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            r, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(r)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                names=["id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fillings(lengths: np.ndarray, weight: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the last piece of the heaviest filling; 0 if one token less holds as much."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    value = np.full(capacity + 1, -1.0)
    value[lengths] = weight
    for room in range(1, capacity + 1):
        total = best[room - 1::-1] + value[1:room + 1]
        k = room - 1 - int(total[::-1].argmax())          # the longest piece in a tie
        best[room] = best[room - 1]
        if total[k] > best[room] + 1e-12:
            best[room], last[room] = total[k], k + 1
    return last


def fractional_fillings(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """How often to use each filling, in fractions, so that pieces of every length are covered.

    A round prices once and takes, for every length still open, the heaviest
    filling that holds it, as a share of what its lengths still need.
    """
    lengths = np.flatnonzero(counts)
    need = counts[lengths].astype(float)
    place = np.zeros(capacity + 1, np.int64)
    place[lengths] = np.arange(len(lengths))
    covered, used = np.zeros(len(lengths)), Counter()
    for n in range(ROUNDS):
        left = covered < need * (1 - 1e-6)
        if not left.any():
            break
        last = best_fillings(lengths[left], (lengths / capacity * np.exp(-RATE * covered / need))[left], capacity)
        for length in lengths[left][::-1].tolist():
            filling, room = [length], capacity - length
            while room > 0:
                piece = int(last[room])
                filling += [piece] if piece else []
                room -= piece or 1
            at, times = np.unique(place[filling], return_counts=True)
            share = (STEP if n + 1 < ROUNDS else 1) * float(((need[at] - covered[at]) / times).min())
            if share > 1e-9:
                covered[at] += share * times
                used[tuple(sorted(filling, reverse=True))] += share
    return used


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences take each; together they hold ``counts[l]`` pieces of every length ``l``."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(filling: tuple[int, ...], most: float = math.inf) -> None:
        held = Counter(filling)
        times = min(most, *(int(left[l]) // k for l, k in held.items()))
        if times > 0:
            for l, k in held.items():
                left[l] -= k * times
            plan.append((filling, times))

    for filling, share in sorted(fractional_fillings(left, capacity).items(), key=lambda x: (-x[1], x[0])):
        use(filling, math.ceil(share))
    while left.any():                # best fit, longest pieces first, as often as there are pieces for the same filling
        filling, room, length = [], capacity, capacity
        while room > 0 and length > 0:
            length = min(length, room)
            open_lengths = np.flatnonzero(left[:length + 1])
            length = int(open_lengths[-1]) if len(open_lengths) else 0
            if length:
                times = min(int(left[length]), room // length)
                filling += [length] * times
                room -= length * times
                length -= 1
        use(tuple(filling))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], counts: np.ndarray) -> np.ndarray:
    """Rows ``first, sequence, each, offset, length``, by ``first``.

    Pieces sorted by length have positions; from position ``first`` on, every
    ``each`` pieces go to the next sequence, starting with ``sequence``, side by side from ``offset``.
    """
    position, sequence, rows = np.cumsum(counts) - counts, 0, []
    for filling, times in plan:
        offset = 0
        for length, each in sorted(Counter(filling).items(), reverse=True):
            rows.append((position[length], sequence, each, offset, length))
            position[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids_crc32, sequence_id, offset``: one row for each piece of a document.

    A document is its token ids and ``end_id``.  Only one longer than
    ``capacity`` is cut; its first piece may be shorter than the others.
    ``start`` is where the piece begins in its document, ``offset`` where in
    its sequence; pieces of a sequence follow each other without a gap.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.

    A null text counts as empty, which leaves one token.  Repeated rows are
    packed each; other columns are ignored; an empty table gives an empty result.
    ``tokenizer_file`` must be readable on every machine.
    """
    cut = stored(pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for r in cut.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity), counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, each, offset, length = places.value.T
        for batch in batches:
            position = batch.column("position").to_numpy()
            k = np.searchsorted(first, position, side="right") - 1
            nth = position - first[k]
            yield batch.drop_columns("position") \
                .append_column("sequence_id", pa.array(sequence[k] + nth // each[k])) \
                .append_column("offset", pa.array(offset[k] + nth % each[k] * length[k]))

    ranked = dense_index(cut, ["length", "id", "piece"], "position")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    return ranked.mapInArrow(place, f"{columns}, sequence_id long, offset long").withColumnRenamed("id", id_col)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens of the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
