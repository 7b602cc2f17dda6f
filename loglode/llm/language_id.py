"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over fixed-length windows of a text, their
highest response in each window feeds a softmax over the languages, and the
windows of a text vote.  Training runs in numpy on a bounded, hashed sample
of labelled rows; prediction covers every window of every text in Arrow
batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes in a window; filters per width; widths in bytes.
WINDOW = 256
FILTERS = 16
WIDTHS = (2, 3, 4)
#: Labelled texts sampled for training in all, and characters taken from each.
TRAINING_TEXTS = 6000
TRAINING_CHARS = 2000
STEPS = 900
BATCH = 128
#: Windows scored at once, which bounds memory whatever the length of a text.
BLOCK = 256
UNDETERMINED = "und"

#: Classes of bytes: 0 for anything but letters, 1-26 for a-z, then lead and continuation bytes of longer characters.
_CLASSES = 64
_FOLD = bytes(b - 96 if 97 <= b <= 122 else 27 + b % 32 if 128 <= b < 192 else 59 + b % 5 if b >= 192 else 0
              for b in range(256))


def encode(text: str) -> np.ndarray:
    """A text's lower-cased bytes as classes, cut into windows; the last one is filled up with blanks."""
    folded = text.lower().encode("utf-8", "replace").translate(_FOLD)
    n = max(1, -(-len(folded) // WINDOW))
    return np.frombuffer(folded.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


@dataclass
class ByteNetwork:
    """Filter weights by width (width, class, filter), and the layer from filter maxima to languages."""
    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[tuple[np.ndarray, ...]]:
        """Filters as tables over pairs of neighbouring classes, so that a width of 4 takes two look-ups."""
        out = []
        for f in self.filters:
            pairs = [(f[k][:, None] + f[k + 1][None]).reshape(-1, FILTERS) for k in range(0, len(f) - 1, 2)]
            out.append((*pairs, *([f[-1]] if len(f) % 2 else [])))
        return out

    def log_odds(self, windows: np.ndarray, tables) -> np.ndarray:
        """Unnormalised log-probabilities (windows, languages)."""
        out = []
        for k in range(0, len(windows), BLOCK):
            x = windows[k:k + BLOCK].astype(np.int32)
            pair, peaks = x[:, :-1] * _CLASSES + x[:, 1:], []
            for width, parts in zip(WIDTHS, tables):
                n = WINDOW - width + 1
                z = parts[0].take(pair[:, :n], axis=0)
                for at, part in enumerate(parts[1:], 1):
                    z += part.take((pair if len(part) > _CLASSES else x)[:, 2 * at:2 * at + n], axis=0)
                peaks.append(z.max(axis=1))
            out.append(np.maximum(np.concatenate(peaks, axis=1), 0) @ self.dense + self.bias)
        return np.concatenate(out)


def train(texts: list[str], labels: list[str], seed: int = 3) -> ByteNetwork:
    """Fit the network by Adam on random stretches of the texts, short ones included."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    members = [np.flatnonzero(target == k) for k in range(len(languages))]
    streams = [np.frombuffer(t.lower().encode("utf-8", "replace").translate(_FOLD), np.uint8) for t in texts]
    filters = [rng.normal(0, 0.3, (w, _CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    weights = [*filters, dense, np.zeros(len(languages), np.float32)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        y = rng.integers(0, len(languages), BATCH)          # languages weigh alike however many texts they have
        x = np.zeros((BATCH, WINDOW), np.uint8)
        for r, k in enumerate(y):
            s = streams[rng.choice(members[k])]
            size = WINDOW if rng.random() < 0.6 else int(rng.integers(8, WINDOW))
            at = int(rng.integers(0, max(1, len(s) - size + 1)))
            piece = s[at:at + size]
            x[r, :len(piece)] = piece
        peaks, places = [], []
        for w, f in zip(WIDTHS, weights):
            n = WINDOW - w + 1
            z = sum(f[k].take(x[:, k:k + n], axis=0) for k in range(w))
            places.append(z.argmax(axis=1))
            peaks.append(np.take_along_axis(z, places[-1][:, None], axis=1)[:, 0])
        peak = np.concatenate(peaks, axis=1)
        hidden = np.maximum(peak, 0)
        logits = hidden @ weights[-2] + weights[-1]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(BATCH), y] -= 1
        p /= BATCH
        back = (p @ weights[-2].T) * (peak > 0)
        grads = []
        for k, w in enumerate(WIDTHS):
            g, own = np.zeros_like(weights[k]), back[:, k * FILTERS:(k + 1) * FILTERS]
            for j in range(w):
                byte = np.take_along_axis(x, places[k] + j, axis=1)
                np.add.at(g[j], (byte, np.arange(FILTERS)[None]), own)
            grads.append(g)
        grads += [hidden.T @ p, p.sum(axis=0)]
        rate = 0.01 * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for w, g, m, v in zip(weights, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, weights[:-2], weights[-2], weights[-1])


def training_sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[list[str], list[str]]:
    """About ``TRAINING_TEXTS`` texts with their languages, as evenly spread over languages as the rows allow."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.rlike(text_col, F.lit(r"\p{L}"))) \
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("h"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    each = max(1, TRAINING_TEXTS // len(counts))
    share = F.create_map(*(x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, each / n)))))
    start = F.greatest(F.lit(1), F.pmod("h", F.greatest(F.lit(1), F.length("text") - TRAINING_CHARS)).cast("int"))
    picked = rows.where(F.pmod("h", F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003) \
        .select(F.substring("text", start, F.lit(TRAINING_CHARS)).alias("text"), "lang").toPandas().sort_values(["lang", "text"])
    return picked["text"].tolist(), picked["lang"].tolist()


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """The input with ``lang_pred`` and ``score``, the mean probability of that language over the text's windows.

    The whole text is read.  A text that is null or has no letter gets
    ``und`` with score 0, as does every text without a network.  Input columns
    with the new names are replaced; repeated rows get equal results.
    """
    if network is None:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        tables = net.tables()
        for texts in batches:
            best, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            held: list[np.ndarray] = []
            rows: list[int] = []

            def vote():
                logits = net.log_odds(np.concatenate(held), tables)
                p = np.exp(logits - logits.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                size = np.array([len(h) for h in held])
                mean = np.add.reduceat(p, np.cumsum(size) - size) / size[:, None]
                best[rows] = [net.languages[k] for k in mean.argmax(axis=1)]
                score[rows] = np.minimum(1.0, mean.max(axis=1))
                held.clear()
                rows.clear()

            for r, text in enumerate(texts):
                if text is not None:
                    held.append(encode(text))
                    rows.append(r)
                    if sum(map(len, held)) >= BLOCK:
                        vote()
            if held:
                vote()
            yield pd.DataFrame({"lang_pred": best, "score": score})

    lettered = F.when(F.rlike(text_col, F.lit(r"\p{L}")), F.col(text_col))
    return docs.withColumn("_language", predict(lettered)).withColumn("lang_pred", F.col("_language.lang_pred")) \
        .withColumn("score", F.col("_language.score")).drop("_language")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is never trained on and marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    texts, labels = training_sample(docs.where(~held_out), "doc_id", "text", "lang")
    network = train(texts, labels) if texts else None
    letters = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(letters, network).select("doc_id", "held_out", "lang_pred", "score")
