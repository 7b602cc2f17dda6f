"""Exact neighbour counts and DBSCAN in many dimensions, at several radii at once.

A coordinate grid hardly prunes beyond a few dimensions.  Here every point
goes to the nearest of some pivots, and the points of a pivot are cut, in
order of their distance to it, into blocks of bounded size, each with its
centre and radius.  By the triangle inequality two blocks may lie wholly
outside or inside every radius: then nothing or only their sizes count.  The
other pairs of blocks meet in one task each, which compares them by matrix
products.  A task returns sums, or one link for each point, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.operators import graph
from loglode.operators.indexing import dense_index
from loglode.session import cut_lineage

#: Points in a block, pivots, and the rows (by smallest id) that pivots are drawn from.
BLOCK = 4096
PIVOTS = 64
SAMPLED = 4096
_ROWS = 512


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(column), -1)


def choose_pivots(points: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` sampled points, each as far as possible from those before it."""
    sample = np.array([r[0] for r in points.orderBy("id").select("features").limit(SAMPLED).collect()], dtype=float)
    chosen, far = [0], ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < PIVOTS and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def in_blocks(points: DataFrame) -> DataFrame:
    """``id, features, weight`` with ``pivot`` and ``block``; a block has one pivot and at most ``BLOCK`` points."""
    pivots = choose_pivots(points)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("features"))
            far = np.stack([((x - p) ** 2).sum(1) for p in pivots], axis=1) if len(x) else np.empty((0, len(pivots)))
            yield batch.append_column("pivot", pa.array(far.argmin(1))).append_column("far", pa.array(far.min(1)))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    placed = dense_index(points.mapInArrow(nearest, f"{columns}, pivot long, far double"), ["pivot", "far", "id"], "position")
    starts = {r["pivot"]: r["start"] for r in placed.groupBy("pivot").agg(F.min("position").alias("start")).collect()}
    start = F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col("pivot"))
    number = F.floor((F.col("position") - start) / BLOCK)
    return placed.withColumn("block", F.col("pivot") * F.lit(1 << 40) + number).drop("far", "position")


def block_pairs(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """``a, b, n_a, n_b, level``: pairs of blocks (a <= b) within the largest radius of each other.

    ``level`` is the number of the first radius that all their points are
    within, if no point is within a smaller one; else it is null.
    """
    def ball(key: tuple, rows: pa.Table) -> pa.Table:
        x = _matrix(rows["features"])
        centre = x.mean(0)
        reach = float(np.sqrt(((x - centre) ** 2).sum(1).max())) * (1 + 1e-9)
        return pa.table({"pivot": [key[0].as_py()], "block": [key[1].as_py()], "n": [int(rows["weight"].to_numpy().sum())],
                         "centre": [centre], "reach": [reach]})

    balls = cut_lineage(points.groupBy("pivot", "block").applyInArrow(
        ball, "pivot long, block long, n long, centre array<double>, reach double"))
    a, b = (balls.select(F.col("pivot").alias(f"pivot_{s}"), F.col("block").alias(s), F.col("n").alias(f"n_{s}"),
                         F.col("centre").alias(f"centre_{s}"), F.col("reach").alias(f"reach_{s}")) for s in "ab")
    pivots = [r[0] for r in balls.select("pivot").distinct().collect()]
    partners = F.explode(F.array(*[F.lit(p) for p in pivots]))
    apart = F.sqrt(F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    least, most = (F.col("apart") * (1 + sign * 1e-9) + sign * (F.col("reach_a") + F.col("reach_b")) for sign in (-1, 1))
    level = F.coalesce(*[F.when((most < r) & F.lit(k == 0) | (most < r) & (least > radii[k - 1]), F.lit(k)) for k, r in enumerate(radii)])
    return a.withColumn("pivot_b", partners).join(b, "pivot_b").where("a <= b").withColumn("apart", apart) \
        .where(least <= radii[-1]).select("a", "b", "n_a", "n_b", level.alias("level"))


def radius_levels(x: np.ndarray, y: np.ndarray, radii: Sequence[float], strict: bool) -> np.ndarray:
    """For each pair of rows, the number of the first radius that it is within, or ``len(radii)``."""
    levels = np.empty((len(x), len(y)), np.uint8)
    squares, norms = (y * y).sum(1), (x * x).sum(1)
    slack = 1e-12 * (float(norms.max()) + float(squares.max()))
    for k in range(0, len(x), _ROWS):
        square = norms[k:k + _ROWS, None] + squares - 2 * (x[k:k + _ROWS] @ y.T)
        level = levels[k:k + _ROWS]
        level[:] = 0
        close = np.zeros(square.shape, bool)
        for r in radii:
            level += square >= r * r if strict else square > r * r
            close |= np.abs(square - r * r) <= slack
        i, j = np.nonzero(close)                      # too close to a radius for the product's rounding
        exact = np.sqrt(((x[k + i] - y[j]) ** 2).sum(1))
        level[i, j] = sum((exact >= r if strict else exact > r).astype(np.uint8) for r in radii)
    return levels


def _compare(points: DataFrame, pairs: DataFrame, compare: Callable[[pa.Table, pa.Table, bool], pa.Table], schema: str) -> DataFrame:
    """``compare`` applied to the points of both blocks of each pair, each pair in a task of its own."""
    def both(key: tuple, rows: pa.Table) -> pa.Table:
        left = rows.filter(pc.field("block") == key[0])
        same = key[0].as_py() == key[1].as_py()
        return compare(left, left if same else rows.filter(pc.field("block") == key[1]), same)

    blocks = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    return points.join(blocks, "block").groupBy("a", "b").applyInArrow(both, schema)


def counts_within(points: DataFrame, radii: Sequence[float], strict: bool = False) -> DataFrame:
    """``id, within``: the weight within each of the ascending ``radii`` of every point, its own included.

    ``points`` are ``id, features, weight, block, pivot`` from :func:`in_blocks`.
    """
    radii = [float(r) for r in radii]

    def count(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
        level = radius_levels(_matrix(left["features"]), _matrix(right["features"]), radii, strict)
        w, v = (t["weight"].to_numpy().astype(float) for t in (left, right))      # exact up to 2^53
        sides = [(left["id"], [(level <= k) @ v for k in range(len(radii))])]
        if not same:
            sides.append((right["id"], [w @ (level <= k) for k in range(len(radii))]))
        return pa.concat_tables([pa.table({"id": i, "within": list(np.stack(n, axis=1).astype(np.int64))}) for i, n in sides])

    pairs = cut_lineage(block_pairs(points, radii))
    whole = pairs.where("level is not null")
    whole = whole.select(F.col("a").alias("block"), F.col("n_b").alias("n"), "level").unionByName(
        whole.where("a < b").select(F.col("b").alias("block"), F.col("n_a").alias("n"), "level"))
    whole = whole.groupBy("block").agg(F.array(*[F.sum(F.when(F.col("level") <= k, F.col("n")).otherwise(0)) for k in range(len(radii))])
                                       .alias("within"))
    kind = points.schema["id"].dataType.simpleString()
    parts = _compare(points, pairs.where("level is null"), count, f"id {kind}, within array<long>") \
        .unionByName(points.join(whole, "block").select("id", "within"))
    return parts.groupBy("id").agg(F.array(*[F.sum(F.col("within")[k]) for k in range(len(radii))]).alias("within"))


def _stars(linked: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the rows and columns of ``linked`` as its true cells do: root row and member, columns after rows."""
    rows, columns = linked.shape
    left, roots, members = linked.any(1), [], []
    open_columns = np.ones(columns, bool)
    while left.any():
        root = int(left.argmax())
        new, left[root] = np.array([root]), False
        while len(new):
            reached = np.flatnonzero(linked[new].any(0) & open_columns)
            open_columns[reached] = False
            members.append(reached + rows)
            roots.append(np.full(len(reached), root))
            new = reached[left[reached]] if same else np.flatnonzero(linked[:, reached].any(1) & left)
            left[new] = False
            members.append(new)
            roots.append(np.full(len(new), root))
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *roots]), np.concatenate([empty, *members])


def dbscan_roles(points: DataFrame, eps_values: Sequence[float], min_pts: int) -> DataFrame:
    """``eps, id, n_neighbors, role, component`` of DBSCAN at each of the ascending ``eps_values``.

    ``points`` have distinct ids, ``features`` of one length and ``weight`` (1 for single
    points).  ``role`` is core, border or noise; cores of one cluster share
    their ``component``, which is null for the others.
    """
    eps_values = [float(e) for e in eps_values]
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], "eps double, id long, n_neighbors long, role string, component long")
    blocks = in_blocks(points)
    first_core = F.coalesce(*[F.when(F.col("within")[k] >= min_pts, k) for k in range(len(eps_values))], F.lit(len(eps_values)))
    counted = cut_lineage(blocks.join(counts_within(blocks, eps_values), "id").withColumn("core_from", first_core.cast("int")))

    def link(left: pa.Table, right: pa.Table, same: bool) -> pa.Table:
        level = radius_levels(_matrix(left["features"]), _matrix(right["features"]), eps_values, False)
        a, b = left["core_from"].to_numpy(), right["core_from"].to_numpy()
        ids = np.r_[left["id"].to_numpy(), right["id"].to_numpy()]
        out = []
        for k in range(len(eps_values)):
            near = level <= k
            i, j = np.flatnonzero(a <= k), np.flatnonzero(b <= k)
            root, member = _stars(near[np.ix_(i, j)], same)
            place = np.r_[i, j + len(a)]
            out.append((k, ids[place[root]], ids[place[member]]))
            borders = np.r_[np.flatnonzero((a > k) & near[:, j].any(1)), np.flatnonzero((b > k) & near[i].any(0)) + len(a)]
            out.append((k, ids[borders], np.full(len(borders), -1)))
        return pa.table({"k": np.repeat([k for k, _, _ in out], [len(x) for _, x, _ in out]).astype(np.int32),
                         "src": np.concatenate([x for _, x, _ in out]), "dst": np.concatenate([y for _, _, y in out])})

    # Nodes are numbered by id and eps, so that one run finds the components at every eps.
    found = cut_lineage(_compare(counted, block_pairs(blocks, eps_values), link, "k int, src long, dst long").distinct())
    node = [(F.col(c) * len(eps_values) + F.col("k")).alias(c) for c in ("src", "dst")]
    components = graph.connected_components(found.where("dst >= 0 and src <> dst").select(*node))
    borders = found.where("dst < 0").select("k", F.col("src").alias("id"), F.lit(True).alias("near_core"))
    roles = counted.select("id", "within", "core_from", F.explode(F.sequence(F.lit(0), F.lit(len(eps_values) - 1))).alias("k")) \
        .join(borders, ["k", "id"], "left").withColumn("node", F.col("id") * len(eps_values) + F.col("k")).join(components, "node", "left")
    core = F.col("core_from") <= F.col("k")
    return roles.select(
        F.element_at(F.array(*map(F.lit, eps_values)), F.col("k") + 1).alias("eps"), "id",
        F.element_at("within", F.col("k") + 1).alias("n_neighbors"),
        F.when(core, "core").when(F.col("near_core"), "border").otherwise("noise").alias("role"),
        F.when(core, F.floor(F.coalesce("component", "node") / len(eps_values))).alias("component"))
