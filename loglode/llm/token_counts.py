"""Token counts of whole texts for a published vocabulary, without moving any word between machines.

Byte-level vocabularies cut a text at white space before they merge bytes, so
its token count is the sum over pieces that a single blank separates.  Those
counts come from two tiers: a table of the most frequent pieces, counted once
on the driver and broadcast, and what each worker adds to its copy when it
meets a new piece.  The tables only save work; every count is the one that
the tokenizer library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces read from the first documents to find frequent ones, and how many of these are broadcast.
SAMPLED_PIECES = 200_000
BROADCAST_PIECES = 20_000
#: Pieces that a worker remembers before it starts again; longer ones are not remembered.
WORKER_PIECES = 500_000
PIECE_CHARS = 100
#: Count given to pieces with white space at an end, where cutting at the blank would be wrong.
_UNSAFE = 1 << 40
_SAFE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def load_tokenizer(path: str):
    """Function from a list of texts to their token counts, for a ``.json`` or ``.model`` file."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path)
    return lambda texts: [len(x) for x in model.encode_batch(texts, add_special_tokens=False)]


def cuts_at_blanks(path: str) -> bool:
    """Whether counts add up over pieces between single blanks: byte-level splitting and nothing before it."""
    if not path.endswith(".json"):
        return False
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    plain = all(not any(t[k] for k in ("lstrip", "rstrip", "single_word")) and not re.search(r"\s", t["content"])
                for t in spec.get("added_tokens", []))
    return (spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and spec["model"]["type"] == "BPE" and plain)


def piece_counts(pieces: set[str], encode) -> dict[str, int]:
    """Tokens of each piece with the blank before it; unsafe pieces are marked."""
    safe = [p for p in pieces if p and not p[0].isspace() and not p[-1].isspace()]
    counts = dict.fromkeys(pieces, _UNSAFE)
    counts.update(zip(safe, encode([" " + p for p in safe])))
    return counts


def count_tokens(text: str, table: dict[str, int], encode) -> int:
    """Token count of one text; ``table`` is extended with the pieces that it lacked."""
    if not text:
        return 0
    first, *pieces = text.split(" ")
    for cut in (None, _SAFE_BLANK.split):
        if cut:                              # blanks next to other white space: keep such runs whole
            first, *pieces = cut(text)
        new = set(pieces).difference(table)
        if new:
            if len(table) > WORKER_PIECES:
                table.clear()
                new = set(pieces)
            table.update(piece_counts(new, encode))
        total = sum(map(table.__getitem__, pieces))
        for p in new:
            if len(p) > PIECE_CHARS:
                del table[p]
        if total < _UNSAFE and (cut or not first[-1:].isspace() and first):
            return total + encode([first])[0]
    return encode([text])[0]                 # white space at the end of the text


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit``: one row per input row, in UTF-8 bytes and tokens.

    Begin, end and padding tokens are not counted; strings of special tokens
    inside a text count as the library handles them by default.  A null text
    counts as empty.  ``tokenizer_file`` must be readable on every machine.
    Repeated rows give repeated results; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    additive = cuts_at_blanks(tokenizer_file)
    frequent = {}
    if additive:
        sample = docs.select(F.explode(F.split("text", " ")).alias("piece")) \
            .where(F.length("piece") <= PIECE_CHARS).take(SAMPLED_PIECES)
        common = Counter(r[0] for r in sample).most_common(BROADCAST_PIECES)
        frequent = piece_counts({p for p, _ in common}, load_tokenizer(tokenizer_file))
    table = spark.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n = [count_tokens(t, table.value, encode) for t in texts] if additive else encode(texts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(np.array(n, np.int64))],
                                             names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.select("id", "text", F.octet_length("text").cast("long").alias("n_bytes")) \
        .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary of 50,257 entries in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
