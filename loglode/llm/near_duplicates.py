"""Near-duplicate documents by a chosen-path set similarity join.

After Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity
Join" (ICDE 2018).  A document is the set of its word shingles.  In each of
several independent trees, documents branch on randomly selected minwise
tokens: documents that agree on a token go to the same child.  Similar
documents stay together along some path, others part after a few branches.
Nodes that are small enough are compared exhaustively; larger ones branch
on.  The number of trees follows from the depth and the recall asked for.

What keeps it safe on skewed data:

* Documents with equal shingle sets are one document from the start.
* A node that stays large whatever it branches on is a mass of near copies.
  It is cut into parts that share some members, so copies stay connected
  without one task holding them all.
* A node returns a spanning forest of its likely links (and, where a link
  is in doubt, alternatives), not all pairs.  Links are then confirmed on
  the full shingle sets.
* Where links were refuted, and in divided nodes, documents that are still
  in different groups are compared once more, now on their full sets and
  pair by pair, so no likely pair between two groups stays unchecked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common import maybe_member, membership_bits, mix, stored, word_ids
from loglode.operators.graph import connected_components

#: Minwise hash functions; one bit of each forms a document's sketch.
FUNCTIONS = 256
#: Documents that one node may hold before it branches on.
NODE_SIZE = 2048
#: Further branches tried on a node that is still too large.
EXTRA_LEVELS = 2
#: Shingles on either side of one task that compares full sets.
BLOCK_SHINGLES = 1 << 20
#: Members that all parts of a divided node share.
ANCHORS = 64
#: Up to this many documents in a node, all alternatives of a doubtful link are confirmed.
SMALL_NODE = 32
#: In larger nodes, so many of the nearest partners on either side.
ALTERNATIVES = 8

_SKETCH = [f"s{i}" for i in range(FUNCTIONS // 64)]


def shingle_set(text: bytes | None, width: int, cache: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit shingle hashes of a text.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  A
    text with fewer than ``width`` words has its whole word sequence as its
    only shingle; without words the set is empty.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    ids = word_ids(words, cache)
    width = min(width, len(ids))
    n = len(ids) - width + 1
    h = ids[:n].copy()
    for k in range(1, width):
        h = mix(h) + ids[k:k + n]
    return np.unique(mix(h))


def survival(similarity: float, depth: int) -> float:
    """Chance that two documents of this similarity share a node ``depth`` branches down one tree."""
    twice = 1 / similarity - 1        # share of branchings that follow two tokens instead of one
    s = 1.0
    for _ in range(depth):
        s = (1 - twice) * similarity * s + twice * (1 - (1 - similarity * s) ** 2)
    return s


def choose_paths(n_docs: int, similarity: float, recall: float, seed: int) -> np.ndarray:
    """Minwise functions that each path of each tree branches on: an array (paths, depth + EXTRA_LEVELS).

    The depth is the one at which a node holds some dozens of unrelated
    documents, which agree on about one token in twenty.  Deeper trees would
    need more paths for the same recall.
    """
    depth = max(1, int(np.ceil(np.log(max(n_docs, 2) / 64) / np.log(20))))
    trees = int(np.ceil(np.log(1 - recall) / np.log(1 - survival(similarity, depth))))
    rng = np.random.default_rng(seed)
    paths = []
    for _ in range(trees):
        tree = [[]]
        for _ in range(depth):
            tree = [p + [c] for p in tree for c in rng.integers(0, FUNCTIONS, 1 + (rng.random() < 1 / similarity - 1))]
        paths += [p + list(rng.integers(0, FUNCTIONS, EXTRA_LEVELS)) for p in tree]
    return np.array(paths)


def _signer(paths: np.ndarray, width: int, seed: int, cache):
    """Arrow function from ``id, text`` to set size, set identity, sketch and node keys."""
    rng = np.random.default_rng(seed + 1)
    mul = (rng.integers(0, 2**31, (FUNCTIONS, 1)) * 2 + 1).astype(np.uint32)
    add = rng.integers(0, 2**32, (FUNCTIONS, 1)).astype(np.uint32)
    start = mix(np.arange(1, len(paths) + 1, dtype=np.uint64))
    depth = paths.shape[1] - EXTRA_LEVELS

    def minima(shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        low = np.full(FUNCTIONS, 2**32 - 1, np.uint32)
        for k in range(0, len(x), 2048):
            low = np.minimum(low, (mul * x[k:k + 2048] + add).min(axis=1))
        return low

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = cache.value
        for batch in batches:
            n = batch.num_rows
            size, one, two = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            sketch = np.zeros((n, len(_SKETCH)), np.uint64)
            keys = np.zeros((n, len(paths), 1 + EXTRA_LEVELS), np.uint64)
            for r, text in enumerate(batch.column("text").cast(pa.binary())):
                s = shingle_set(text.as_py(), width, seen)
                if not len(s):
                    continue
                size[r], one[r], two[r] = len(s), s.sum(), mix(s ^ np.uint64(seed + 77)).sum()
                low = minima(s)
                sketch[r] = np.packbits((low * np.uint32(2654435769)) >> np.uint32(31)).view(np.uint64)
                key = start
                for level in range(paths.shape[1]):
                    key = mix(key ^ low[paths[:, level]].astype(np.uint64)) + start
                    if level >= depth - 1:
                        keys[r, :, level - depth + 1] = key
            flat = pa.array(keys.reshape(-1).view(np.int64))
            per_row = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (keys[0].size if n else 0)), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                 *(pa.array(np.ascontiguousarray(sketch[:, k]).view(np.int64)) for k in range(len(_SKETCH))), per_row],
                names=["id", "n_shingles", "set_a", "set_b", *_SKETCH, "paths"])

    return sign


def spanning_forest(i: np.ndarray, j: np.ndarray, weight: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of a minimum spanning forest over ``n`` vertices, by rounds of each part's lightest edge out, and each vertex's tree."""
    order = np.argsort(weight, kind="stable")
    i, j = i[order], j[order]
    label, alive, taken = np.arange(n), np.arange(len(i)), []
    while True:
        a, b = label[i[alive]], label[j[alive]]
        out = a != b
        alive, a, b = alive[out], a[out], b[out]
        if not len(alive):
            break
        best = np.full(n, len(i))
        np.minimum.at(best, a, alive)
        np.minimum.at(best, b, alive)
        parts = np.flatnonzero(best < len(i))
        edge = best[parts]
        taken.append(np.unique(edge))
        parent = np.arange(n)
        parent[parts] = label[i[edge]] + label[j[edge]] - parts
        both = parts[(parent[parent[parts]] == parts) & (parts < parent[parts])]
        parent[both] = both
        while (parent != parent[parent]).any():
            parent = parent[parent]
        label = parent[label]
    taken = np.concatenate(taken) if taken else np.empty(0, np.int64)
    return i[taken], j[taken], label


def differing_bits(similarity: float, deviations: float) -> float:
    """Sketch bits in which two documents of this similarity differ, so many standard deviations above the mean."""
    share = (1 - similarity) / 2
    return FUNCTIONS * share + deviations * np.sqrt(FUNCTIONS * share * (1 - share))


def likely_links(node: np.ndarray, size: np.ndarray, sketch: np.ndarray, similarity: float):
    """Candidate links among rows sorted by node: pairs of row numbers, and the tree of each pair.

    Two documents of just the similarity asked for differ in a share
    (1 - similarity) / 2 of the bits; four standard deviations more are let
    through.  Rows whose nearest partner is no clear match also get links to
    every likely partner in a small node, or to their nearest partners and the
    best connected members of a large one.
    """
    most, clear = differing_bits(similarity, 4), differing_bits(similarity, -2)
    first, found = np.arange(len(node) - 1), []
    step = 1
    while len(first):
        first = first[first + step < len(node)]
        first = first[node[first] == node[first + step]]
        other = first + step
        fits = np.minimum(size[first], size[other]) >= similarity * np.maximum(size[first], size[other])
        a, b = first[fits], other[fits]
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1)
        near = differ <= most
        if near.any():
            found.append((a[near], b[near], differ[near].astype(np.int32)))
        step += 1
    if not found:
        return (np.empty(0, np.int64),) * 3
    i, j, differ = (np.concatenate(x) for x in zip(*found))
    fi, fj, tree = spanning_forest(i, j, differ, len(node))
    # Rows in doubt: even their nearest partner may turn out to lie below the threshold.
    nearest = np.full(len(node), FUNCTIONS)
    np.minimum.at(nearest, i, differ)
    np.minimum.at(nearest, j, differ)
    doubt = nearest > clear
    degree = np.bincount(i, minlength=len(node)) + np.bincount(j, minlength=len(node))
    starts = np.r_[0, np.flatnonzero(node[1:] != node[:-1]) + 1]
    count = np.diff(np.r_[starts, len(node)])
    small = np.repeat(count <= SMALL_NODE, count)
    hub = np.zeros(len(node), bool)
    for s, c in zip(starts[count > SMALL_NODE], count[count > SMALL_NODE]):
        hub[s + np.argsort(-degree[s:s + c], kind="stable")[:4]] = True
    extra = (doubt[i] | doubt[j]) & small[i] | doubt[i] & hub[j] | doubt[j] & hub[i]
    for row, partner in ((i, j), (j, i)):
        own = np.flatnonzero(doubt[row] & ~small[row])
        own = own[np.lexsort((partner[own], differ[own], row[own]))]
        extra[own[:ALTERNATIVES]] = True
        extra[own[ALTERNATIVES:][row[own[ALTERNATIVES:]] != row[own[:-ALTERNATIVES]]]] = True
    i, j = np.r_[fi, i[extra]], np.r_[fj, j[extra]]
    return i, j, tree[i]


def _linker(similarity: float):
    """Arrow function from rows sorted by part to candidate links; holds whole parts, a few at a time."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(t: pa.Table) -> pa.RecordBatch:
            ids = t["id"].to_numpy()
            sketch = np.stack([t[c].to_numpy().view(np.uint64) for c in _SKETCH], axis=1)
            part = t["part"].to_numpy()
            i, j, tree = likely_links(part, t["n_shingles"].to_numpy(), sketch, similarity)
            tree = mix(part[i].view(np.uint64) ^ mix(tree.astype(np.uint64) + np.uint64(1))).view(np.int64)
            tree[part[i] != t["node"].to_numpy()[i]] = 0         # parts of a divided node are no nodes of their own
            links = np.unique(np.stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j]), tree], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in links.T], names=["a", "b", "tree"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 4 * NODE_SIZE:
                continue
            t = pa.Table.from_batches(held)
            part = t["part"].to_numpy()
            whole = int(np.searchsorted(part, part[-1]))     # the last part may go on in the next batch
            if whole:
                yield compare(t.slice(0, whole))
                held = t.slice(whole).combine_chunks().to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    return links


def _nodes(reps: DataFrame) -> DataFrame:
    """A row for each document and path: its node, and the node's size if it is too large to be compared whole."""
    width = 1 + EXTRA_LEVELS
    rows = reps.select("id", "n_shingles", *_SKETCH, F.explode(F.expr(
        f"transform(sequence(0, size(paths) div {width} - 1), p -> slice(paths, p * {width} + 1, {width}))")).alias("path"))
    node, open_ = F.lit(None).cast("long"), F.lit(True)
    for level in range(width):
        key = F.col("path")[level]
        large = stored(rows.groupBy(key.alias(f"key{level}")).agg(F.count("*").alias(f"size{level}"))
                       .where(F.col(f"size{level}") > NODE_SIZE), "large-nodes")
        if large.isEmpty():
            return rows.select("id", "n_shingles", *_SKETCH, F.coalesce(node, key).alias("node"),
                               F.lit(None).cast("long").alias("size"))
        rows = rows.join(large, key == F.col(f"key{level}"), "left").drop(f"key{level}")
        node = F.coalesce(node, F.when(F.col(f"size{level}").isNull(), key))
    return rows.select("id", "n_shingles", *_SKETCH, F.coalesce(node, F.col("path")[width - 1]).alias("node"),
                       F.when(node.isNull(), F.col(f"size{width - 1}")).alias("size"))


def _parts(nodes: DataFrame) -> DataFrame:
    """The nodes with ``part``: the node itself, or one or all of the parts into which a large one is cut."""
    parts = F.ceil(F.col("size") / NODE_SIZE)
    shared = F.pmod(F.xxhash64("id", F.lit(1)), "size") < ANCHORS
    part = F.when(F.col("size").isNull(), F.array("node")) \
        .when(shared, F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: F.xxhash64("node", p))) \
        .otherwise(F.array(F.xxhash64("node", F.pmod(F.xxhash64("id", F.lit(2)), parts))))
    return nodes.withColumn("part", F.explode(part)).drop("size")


def similar(x: np.ndarray, y: np.ndarray, similarity: float) -> bool:
    """Whether two sets, given as sorted arrays, reach the Jaccard similarity."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= similarity * (len(x) + len(y) - both) - 1e-9


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` of the documents with one of the ``ids``, and perhaps of a few others."""
    sc = docs.sparkSession.sparkContext
    wanted, cache = sc.broadcast(membership_bits(ids, "id")), sc.broadcast({})

    def sets(batches):
        for batch in batches:
            keep = maybe_member(wanted.value, batch.column("id").to_numpy())
            batch = batch.filter(pa.array(keep))
            rows = [shingle_set(t.as_py(), width, cache.value).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(sets, "id long, shingles binary")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Those of the ``a, b`` pairs whose full shingle sets reach the similarity."""
    def compare(batches):
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for r, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                good[r] = similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    found = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), width)
    return (pairs.select("a", "b")
            .join(found.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(found.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .mapInArrow(compare, "a long, b long").distinct())


def links_between(t: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers that connect the components of one task wherever full sets allow it.

    Every likely pair of a ``left`` and a ``right`` row is checked, nearest
    first, unless links found before already connect the two.
    """
    ids, size = t["id"].to_numpy(), t["n_shingles"].to_numpy()
    sketch = np.stack([t[c].to_numpy().view(np.uint64) for c in _SKETCH], axis=1)
    sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in t["shingles"]]
    small, left, right = (t[c].to_numpy() for c in ("small", "left", "right"))
    label, most, found = np.unique(t["component"].to_numpy(), return_inverse=True)[1], differing_bits(similarity, 4), []
    right = np.flatnonzero(right)
    for x in np.flatnonzero(left & small):
        # Rows of small components lie on both sides: one order of each pair is enough.
        other = right[(label[right] != label[x]) & (~small[right] | (ids[right] > ids[x]))]
        other = other[np.minimum(size[other], size[x]) >= similarity * np.maximum(size[other], size[x])]
        differ = np.bitwise_count(sketch[other] ^ sketch[x]).sum(axis=1)
        near = np.argsort(differ, kind="stable")[:np.count_nonzero(differ <= most)]
        for y in other[near]:
            if label[y] != label[x] and similar(sets[x], sets[y], similarity):
                found.append((x, y))
                label[label == label[y]] = label[x]
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def _links_left(links: DataFrame, nodes: DataFrame, reps: DataFrame, component: DataFrame, docs: DataFrame, width: int,
                similarity: float) -> DataFrame:
    """``a, b``: confirmed links between components that have likely pairs which ``links`` does not hold.

    All likely pairs of a node lie within the trees of its links.  They are
    left unchecked only where a refuted link split a tree into several
    components, or where a node was divided; those trees and nodes are
    compared here, both called nodes.  A node's largest component is not
    compared with itself, so a mass of near copies costs one pass for each
    block of documents outside it.
    """
    ends = links.where("tree <> 0").select(F.col("tree").alias("node"), F.explode(F.array("a", "b")).alias("id"))
    members = ends.unionByName(nodes.where("size is not null").select("node", "id")).distinct() \
        .join(component.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id")) \
        .join(reps.groupBy("id").agg(F.max("n_shingles").alias("weight")), "id")
    members = stored(members, "node-members")
    # Trees repeat many nodes: one with the same members is compared once.
    per_node = members.groupBy("node", "component") \
        .agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.expr("bit_xor(xxhash64(id))").alias("members")) \
        .groupBy("node").agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.sum("weight").alias("all"),
                             F.max(F.struct("weight", "component")).alias("top"), F.expr("bit_xor(members)").alias("members")) \
        .where("components > 1 and n > 2").groupBy("n", "members").agg(F.min(F.struct("node", "all", "top")).alias("v")) \
        .select("v.node", F.col("v.top.component").alias("top"), F.ceil(F.col("v.all") / BLOCK_SHINGLES).alias("rights"),
                F.ceil((F.col("v.all") - F.col("v.top.weight")) / BLOCK_SHINGLES).alias("lefts"))
    tasks = F.expr("""array_distinct(concat(
        if(small, transform(sequence(0L, rights - 1), r -> struct(own_left as l, r as r)), array()),
        transform(sequence(0L, lefts - 1), l -> struct(l as l, own_right as r))))""")
    rows = stored(members.join(per_node, "node").withColumn("small", F.col("component") != F.col("top"))
                  .withColumn("own_left", F.pmod(F.xxhash64("id", F.lit(3)), "lefts"))
                  .withColumn("own_right", F.pmod(F.xxhash64("id", F.lit(4)), "rights"))
                  .withColumn("task", F.explode(tasks))
                  .select("id", "component", "small", F.xxhash64("node", "task.l", "task.r").alias("task"),
                          (F.col("own_left") == F.col("task.l")).alias("left"), (F.col("own_right") == F.col("task.r")).alias("right")),
                  "unlinked-members")

    def compare(t: pa.Table) -> pa.Table:
        t = t.combine_chunks()
        i, j = links_between(t, similarity)
        return pa.table({"a": t["id"].take(pa.array(i)), "b": t["id"].take(pa.array(j))})

    return (rows.join(reps.select("id", "n_shingles", *_SKETCH), "id")
            .join(shingle_sets(docs, rows.select("id").distinct(), width), "id")
            .groupBy("task").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    similarity: float = 0.8, recall: float = 0.9999, seed: int = 1) -> DataFrame:
    """``id_col, n_shingles, component_id, kept``: one row per input row.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``similarity``.  ``component_id`` is the smallest id reachable
    through links, ``kept`` marks the document that has it.  ``recall`` is the
    chance that a pair just at the threshold shares a node.

    Documents without words are linked with nothing.  Rows that repeat an id
    count as one document with the links of all of them.  A null id gets a null component and
    is kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    paths = choose_paths(docs.count(), similarity, recall, seed)
    signed = stored(docs.mapInArrow(
        _signer(paths, shingle_words, seed, spark.sparkContext.broadcast({})),
        "id long, n_shingles long, set_a long, set_b long, " + ", ".join(f"{c} long" for c in _SKETCH)
        + ", paths array<long>"), "signatures")
    filled = signed.where("n_shingles > 0 and id is not null")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    reps = filled.join(sets.select("set_a", "set_b", F.col("rep").alias("id")), ["id", "set_a", "set_b"], "left_semi") \
        .dropDuplicates(["id", "set_a", "set_b"])
    nodes = _nodes(reps)
    links = stored(_parts(nodes).repartition("part").sortWithinPartitions("part")
                   .mapInArrow(_linker(similarity), "a long, b long, tree long").where("a <> b"), "links")
    texts = docs.where(F.col("id").isNotNull())
    near = confirmed(links.select("a", "b").distinct(), texts, shingle_words, similarity)
    copies = filled.join(sets.where("copies > 1"), ["set_a", "set_b"]).where("id <> rep").select("id", "rep")
    # A copy follows the first document of its text.  Only an id with several texts can join groups, so only it needs edges.
    several = filled.groupBy("id").agg((F.min("set_a") != F.max("set_a")).alias("a"), (F.min("set_b") != F.max("set_b")).alias("b")) \
        .where("a or b").select("id")
    bridges = copies.join(several, "id", "left_semi").select(F.col("rep").alias("a"), F.col("id").alias("b"))
    first = stored(connected_components(near.unionByName(bridges), "a", "b"), "components")
    more = _links_left(links, nodes, reps, first, texts, shingle_words, similarity)
    group = F.coalesce("component", "id")
    for end in ("a", "b"):
        more = more.join(first.withColumnRenamed("node", "id"), F.col(end) == F.col("id"), "left") \
            .withColumn(end, F.coalesce("component", end)).drop("id", "component")
    joined = connected_components(more, "a", "b").select(F.col("node").alias("old"), F.col("component").alias("new"))
    leads = copies.groupBy("id").agg(F.min("rep").alias("rep")).select(F.col("id").alias("node"), "rep")
    component = signed.select(F.col("id").alias("node")).where("node is not null").distinct().join(leads, "node", "left") \
        .select("node", F.coalesce("rep", "node").alias("id")).join(first.withColumnRenamed("node", "id"), "id", "left") \
        .select("node", group.alias("old")).join(joined, "old", "left") \
        .select("node", F.coalesce("new", "old").alias("component"))
    return (signed.select("id", "n_shingles").join(component.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept")))


def near_duplicate_pairs_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
