"""Packing, spelling variants and centroid tables against plain code on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglode.llm import centroid_tables, packing, spelling

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# ---- packing

def test_packing_covers_every_token_without_gaps(spark):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(VOCABULARY)
    texts = ["", None, "one two  three\n\n four", "it's <|endoftext|> here  <|endoftext|>", "x" * 9000, " " * 5000 + "end",
             "naïve 東京   ½ it’s\r\n", "same text", "same text"] + [f"word{k} " * (k * 7) for k in range(40)]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(7, "same text", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack_documents(docs, VOCABULARY, capacity=100).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text, _ in rows:
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(by_doc[doc_id], key=lambda r: r.piece)
        if doc_id == 7:                                   # the row that repeats an id is packed too
            assert [(p.start, p.length) for p in parts] == [(0, len(ids))] * 2
            continue
        assert [p.piece for p in parts] == list(range(-(-len(ids) // 100)))
        assert all(p.length == 100 for p in parts[1:])
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) == len(ids)
        for p in parts:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) <= 100
    assert len(by_sequence) <= -(-sum(r.length for r in got) // 100) + 1


def test_packing_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, VOCABULARY).count() == 0


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """Exact minimum by depth-first search."""
    lengths = sorted(lengths, reverse=True)
    best = len(lengths)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            rest = rooms.copy()
            rest[rest.index(room)] -= lengths[k]
            place(k + 1, rest)
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(12))
def test_plans_are_within_one_of_the_optimum(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 20) for _ in range(11)]
    plan = packing.plan_sequences(np.bincount(lengths, minlength=21), 20)
    held = Counter()
    for filling, times in plan:
        assert sum(filling) <= 20
        held.update({length: k * times for length, k in Counter(filling).items()})
    assert held == Counter(lengths)
    assert sum(times for _, times in plan) <= fewest_sequences(lengths, 20) + 1


def test_plan_finds_fillings_that_longest_first_misses():
    # Longest first puts 44 with 24 and 24 and leaves twelve pieces over; 44 + 30 + 26 and 52 + 24 + 24 fit exactly.
    counts = np.bincount([44] * 60 + [30] * 60 + [26] * 60 + [52] * 60 + [24] * 120, minlength=101)
    assert sum(times for _, times in packing.plan_sequences(counts, 100)) == 120


# ---- spelling variants

def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected_variants(counts: dict[str, int]) -> dict:
    rows, forms = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        rows[w] = (n, len(near), counts[best] if forms[w] else None)
    out = {}
    for w, (n, near, form_n) in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, near, form_n)
    return out


def made_up_words(seed: int) -> Counter:
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(150)}
    words |= {"z" * 5, "z" * 6, "z" * 7, "prefix" * 30 + "a", "prefix" * 30 + "b", "a" + "prefix" * 30 + "b"}
    return Counter({w: rng.choice([3, 4, 6, 12, 30]) for w in sorted(words)})


@pytest.mark.parametrize("cells", [spelling.CELLS, 60])
def test_near_words_equal_all_pairs(spark, cells):
    counts = made_up_words(1)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.n_near, r.best.word, -r.best.minus_n) for r in spelling.near_words(vocabulary, cells).collect()}
    want = {}
    for w in counts:
        near = [v for v in counts if one_edit(w, v)]
        if near:
            best = min(near, key=lambda v: (-counts[v], v))
            want[w] = (len(near), best, counts[best])
    assert got == want


def test_spelling_variants_of_texts(spark):
    counts = made_up_words(2)
    bag = [w for w, n in counts.items() for _ in range(n)]
    random.Random(3).shuffle(bag)
    rows = [(k, "-".join(bag[k::20]).replace("a", "A"), "clash") for k in range(20)]
    rows += [(20, None, None), (21, "", None), (22, "1234 abc 東京東京東京 rare1rare", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == expected_variants(counts)


def test_spelling_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_only_basic_letters_change_case():
    assert [w for w in spelling.letter_runs("Écoute-MOI çaŒuvre Straße×9") if w] == ["Écoute", "moi", "ça", "uvre", "straße×"]


# ---- clusters

def plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int) -> dict:
    points = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    start = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in start]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for p in points.values():
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centroids)]
    found = {i: nearest(p) for i, p in points.items()}
    inertia = Counter()
    for d, j in found.values():
        inertia[j] += d
    return {i: (j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
            for i, (d, j) in found.items()}


def test_clusters_equal_plain_code(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, 0.0, 2.5]) + rng.random() / 4 for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, [0.5] * 4) for i in range(50)] + [(2000, [3e5, -3e5, 0.0, 1.0])]
    odd = [(3000, None), (3001, [1.0] * 3), (3002, [1.0, None, 1.0, 1.0]), (3003, [float("nan")] * 4), (3004, [float("inf")] * 4)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    got = centroid_tables.cluster_vectors(df, 7, 3, "vec_id", "embedding", 4)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_clusters(rows, 7, 3)


def test_clusters_of_few_and_of_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [9.0, 1.0])], "vec_id long, embedding array<float>")
    got = centroid_tables.cluster_vectors(df, 5, 2, "vec_id", "embedding", 2)
    assert sorted((r.vec_id, r.distance) for r in got.collect()) == [(1, 0), (1, 0), (2, 0)]
    assert centroid_tables.cluster_vectors(df.limit(0), 5, 2, "vec_id", "embedding", 2).count() == 0


def test_tables_and_direct_comparison_agree():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-500, 500, (200, 6)), rng.integers(-500, 500, (9, 6))
    for most_bytes in (1 << 24, 9 * 6 * 8 * 100):
        tables = centroid_tables.DistanceTables(centroids, vectors.min(0), vectors.max(0), most_bytes)
        assert (tables.distances(vectors) == ((vectors[:, None] - centroids) ** 2).sum(2)).all()
