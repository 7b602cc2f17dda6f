"""Spelling variants: words one edit apart, and the common form that each rare word most likely stands for.

Two words one edit apart agree in the first or in the last half of their code
points, so words are dealt into groups that share a half.  Each group is a
sorted list.  A query word walks down it with the rows of an edit matrix, of
which one edit needs three cells each: the next word reuses the rows of the
prefix that it shares with the word before, and as soon as a row exceeds one
edit, all words with that prefix are skipped.  NumPy takes this step for all
query words of a task at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.llm.common import bounded, stored

MIN_CHARS = 5
MIN_COUNT = 3
#: A word's form must be at least this many times as frequent.
TIMES = 2
#: Cells (words times code points) of one sorted list; larger groups are divided further.
CELLS = 1_000_000

#: Letters of Latin-1 as they are, but A-Z in lower case; every other byte is a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str) -> list[str]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").split(" ")


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the words of all texts with enough code points and occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 16 << 20):
            seen = Counter()
            for text in batch.column("text").to_pylist():
                seen.update(letter_runs(text))
            words = pa.array(list(seen), pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], names=["word", "n"]) \
                .filter(pc.greater_equal(pc.utf8_length(words), max(min_chars, 1)))

    return (docs.select(F.col(text_col).alias("text")).where("text is not null").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_pairs(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions ``i < j`` of words one edit apart within a group, and the length of their common prefix.

    ``words`` are distinct and sorted within each group, lengths in a group
    differ by one at most, and equal numbers in ``group`` are neighbours.
    """
    n = len(words)
    length = np.fromiter(map(len, words), np.int64, n)
    width = int(length.max()) + 3
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    first = np.cumsum(length) - length
    table = np.zeros((n, width), np.uint32)         # one blank before each word, two or more behind it
    table[np.repeat(np.arange(n), length), np.arange(len(letters)) - np.repeat(first, length) + 1] = letters
    same_group = group[1:] == group[:-1]
    common = np.zeros(n + 1, np.int64)              # code points that a word shares with the one before
    common[1:n] = np.where(same_group, (table[1:] != table[:-1]).argmax(1) - 1, 0)
    starts = np.flatnonzero(np.r_[True, ~same_group, True])
    stop = np.repeat(starts[1:], np.diff(starts))
    beyond = np.empty((width, n + 1), np.int64)     # [d, p]: the next word that differs from p in its first d letters
    for d in range(width):
        at = np.where(common < d, np.arange(n + 1), n)
        beyond[d] = np.r_[np.minimum.accumulate(at[::-1])[::-1][1:], n]
    text, beyond, length = table.reshape(-1), beyond.reshape(-1), np.r_[length, 0]

    # Matrix rows of each query word against itself; cells left of, on and right of the diagonal.
    left, diagonal, right = (np.full(n * width, v, np.uint8) for v in (1, 0, 1))
    left[::width] = 2
    query = np.arange(n)
    word = query + 1
    query, word = query[word < stop], word[word < stop]
    depth = common[word]
    found = [(np.empty(0, np.int64),) * 2]
    while query.size:
        cell = query * width + depth
        a, b, c = left[cell], diagonal[cell], right[cell]
        over = depth == length[word]
        gap = length[query] - length[word]
        near = over & (np.where(gap == 0, b, np.where(gap > 0, c, a)) == 1)
        found.append((query[near], word[near]))
        letter = text[word * width + depth + 1]
        a = np.minimum(a + (letter != text[cell]), b + 1)
        b = np.minimum(np.minimum(b + (letter != text[cell + 1]), a + 1), c + 1)
        c = np.minimum(c + (letter != text[cell + 2]), b + 1)
        on = ~over & (np.minimum(np.minimum(a, b), c) <= 1)
        below = cell[on] + 1
        left[below], diagonal[below], right[below] = a[on], b[on], c[on]
        following = np.where(over, word + 1, beyond[np.minimum(depth + 1, width - 1) * (n + 1) + word])
        word = np.where(on, word, following)
        depth = np.where(on, depth + 1, common[word])
        live = word < stop[query]
        query, word, depth = query[live], word[live], depth[live]
    i, j = (np.concatenate(x) for x in zip(*found))
    return i, j, (table[i] != table[j]).argmax(1) - 1


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: once sharing the first half of its free code points, once the last half.

    A pair agrees in both halves at times.  It counts in the first group, so
    the second takes only pairs whose common prefix is shorter than ``below``.
    """
    half = F.floor((F.col("longest") - F.col("head") - F.col("tail")) / 2).cast("int")
    head, tail = F.col("head"), F.col("tail")
    choices = F.array(F.struct((head + half).alias("head"), tail.alias("tail"), F.col("below").alias("below")),
                      F.struct(head.alias("head"), (tail + half).alias("tail"), (head + half).alias("below")))
    return (rows.select("word", "n", "longest", F.explode(choices).alias("c")).select("word", "n", "longest", "c.*")
            .withColumn("shared", F.concat_ws(" ", "longest", "head", "tail", F.expr("left(word, head)"),
                                              F.expr("right(word, tail)"))))


def _groups(vocabulary: DataFrame, cells: int) -> DataFrame:
    """``word, n, longest, head, tail, below, shared``: groups in which words one edit apart meet.

    The longer word of a pair has ``longest`` code points, the other as many
    or one less.  Groups of more than ``cells`` are halved again; at the last
    only one code point is free, which bounds every group.
    """
    length = F.length("word")
    rows = _halved(vocabulary.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"),
                                     F.lit(0).alias("head"), F.lit(0).alias("tail"), F.lit(2**31 - 1).alias("below")))
    ready = None
    while True:
        size = F.count("*") * F.max(F.col("longest") - F.col("head") - F.col("tail"))
        large = stored(rows.where("longest - head - tail > 1").groupBy("shared").agg(size.alias("cells"))
                       .where(F.col("cells") > cells).select("shared"), "large-word-groups")
        whole = large.isEmpty()
        kept = rows if whole else rows.join(large, "shared", "left_anti").select(rows.columns)
        ready = kept if ready is None else ready.unionByName(kept)
        if whole:
            return ready
        rows = _halved(rows.join(large, "shared", "left_semi"))


def _whole_groups(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows again, in tables that end where a group ends, and the number of each row's group."""
    def parts(table: pa.Table, last: bool):
        shared = table["shared"].combine_chunks()
        change = pc.not_equal(shared.slice(1), shared.slice(0, len(shared) - 1)).to_numpy(zero_copy_only=False)
        ends = np.r_[np.flatnonzero(change) + 1, [len(shared)] if last else []].astype(np.int64)
        group = np.r_[0, np.cumsum(change)]
        width = pc.utf8_length(table["middle"]).to_numpy() + 3
        a, b, widest = 0, 0, 0
        for end in ends.tolist():
            widest = max(widest, int(width[b:end].max()))
            if b > a and (end - a) * widest > cells:
                yield table.slice(a, b - a), group[a:b]
                a, widest = b, int(width[b:end].max())
            b = end
        if b > a:
            yield table.slice(a, b - a), group[a:b]
        return table.slice(b)

    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= 50_000:
            rest = yield from parts(pa.Table.from_batches(waiting), False)
            waiting = rest.to_batches()
    if waiting and sum(b.num_rows for b in waiting):
        yield from parts(pa.Table.from_batches(waiting), True)


def near_words(vocabulary: DataFrame, cells: int = CELLS) -> DataFrame:
    """``word, n_near, best``: words with others one edit away, how many, and the most frequent of them.

    ``vocabulary`` holds distinct words and their counts ``n``; ``best`` is a
    struct of the negated count and the word, ties going to the word that is
    first in code-point order.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in _whole_groups(batches, cells):
            i, j, common = near_pairs(table["middle"].to_pylist(), group)
            words, n = table["word"].combine_chunks(), table["n"].to_numpy()
            size, free = pc.utf8_length(words).to_numpy(), pc.utf8_length(table["middle"]).to_numpy()
            common += table["head"].to_numpy()[i]
            for k in np.flatnonzero(common == table["head"].to_numpy()[i] + free[i]):    # it may go on behind the middle
                common[k] = len(commonprefix([words[int(i[k])].as_py(), words[int(j[k])].as_py()]))
            here = (common < table["below"].to_numpy()[i]) & (np.maximum(size[i], size[j]) == table["longest"].to_numpy()[i])
            i, j = np.r_[i[here], j[here]], np.r_[j[here], i[here]]
            if not len(i):
                continue
            rank = np.empty(len(words), np.int64)
            rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
            order = np.lexsort((rank[j], -n[j], i))
            i, j = i[order], j[order]
            first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
            best = pa.StructArray.from_arrays([pa.array(-n[j[first]]), words.take(pa.array(j[first]))], names=["minus_n", "word"])
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(i[first])), pa.array(np.diff(np.r_[first, len(i)])), best], names=["word", "n_near", "best"])

    middle = F.expr("substring(word, head + 1, length(word) - head - tail)")
    return (_groups(vocabulary, cells).select("shared", middle.alias("middle"), "word", "n", "longest", "head", "below")
            .repartition("shared").sortWithinPartitions("shared", "middle")
            .mapInArrow(search, "word string, n_near long, best struct<minus_n: long, word: string>")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word ends.

    Every step doubles the count at least, so chains are short and without
    circles; each pass doubles the distance that a word looks ahead.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_count: int = MIN_COUNT, times: float = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row for each word of the texts.

    Words are runs of Latin letters with at least ``min_chars`` code points
    and ``min_count`` occurrences.  ``n_near`` counts the words that differ by
    one inserted, deleted or replaced code point.  ``form`` is the most
    frequent of them, the first in code-point order if several are, provided
    that it occurs at least ``times`` (more than 1) as often; else it is null.  ``root`` is where
    the forms lead in the end, the word itself if nowhere.

    Null and empty texts have no words, repeated rows count again, other
    columns are ignored, and an empty table gives an empty result.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could run in circles")
    vocabulary = stored(word_counts(docs, text_col, min_chars, min_count), "words")
    near = near_words(vocabulary)
    form_n = -F.col("best.minus_n")
    known = form_n >= F.lit(times) * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("best.word")).alias("form"), F.when(known, form_n).alias("form_n")), "near-words")
    roots = _last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
