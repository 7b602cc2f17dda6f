"""Distance joins on coordinate arrays, planned as grid equi-joins.

A bare distance predicate plans as a nested loop over all pairs.  Instead,
each point gets a grid cell whose side is the search radius (after a
per-measure transform); a pair within the radius always lies in the same or
adjacent cells, so one side is copied to the 3^m adjacent cells and joined
on the cell key, and the exact distance is tested only on those candidates.
A table joined with itself needs only half of the neighbouring cells.
This is exact for every measure here:

* Euclidean, Manhattan, Chebyshev: each coordinate differs by at most the
  distance, so the grid is on the raw coordinates;
* Canberra (radius < 1): neighbours share each coordinate's sign and differ
  by at most ln((1+r)/(1−r)) in log-magnitude, so the grid is on ln|x|.

Only up to three dimensions are gridded so (3^m copies).  Some of the others are
cut into much wider cells: only a point near an edge is copied across it, and points that
agree in the first dimensions alone do not meet.  Skewed cells are split at run time by
AQE's skew-join handling.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Of the dimensions beyond the grid, up to this many are cut into cells this many times as wide as the radius.
MORE_DIMS, WIDE = 7, 32


@dataclass(frozen=True)
class Measure:
    """A distance measure on fixed-length coordinate arrays.

    Built-in measures are named.  A custom one passes ``function`` (two
    array columns and the dimension to a distance column, built from
    Spark functions) and must dominate coordinate differences
    (|a_i − b_i| ≤ d(a, b), true of every Lp norm), which is what makes the
    coordinate grid exact for it.
    """

    name: str
    function: object = None

    def distance(self, a: Column, b: Column, dim: int) -> Column:
        if self.function is not None:
            return self.function(a, b, dim)
        return self.combine([self.difference(a[i], b[i]) for i in range(dim)])

    def difference(self, x: Column, y: Column) -> Column:
        """Difference of two coordinates: relative to their size for Canberra, else absolute."""
        if self.name == "canberra":
            size = F.abs(x) + F.abs(y)
            return F.when(size == 0, F.lit(0.0)).otherwise(F.abs(x - y) / size)
        return F.abs(x - y)

    def combine(self, differences: list[Column]) -> Column:
        """Distance of two points from the differences of their coordinates."""
        if self.name == "euclidean":
            return F.sqrt(_sum([d * d for d in differences]))
        if self.name == "sq_euclidean":
            return _sum([d * d for d in differences])
        if self.name in ("manhattan", "canberra"):
            return _sum(differences)
        if self.name == "chebyshev":
            return F.greatest(*differences) if len(differences) > 1 else differences[0]
        raise ValueError(f"unknown measure {self.name}")

    def between(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """:meth:`distance` of each point of ``a`` (an array for each axis) to each of ``b``, rounded in the same way."""
        apart = [np.abs(x[:, None] - y) for x, y in zip(a, b)]
        if self.name == "canberra":
            size = [np.abs(x)[:, None] + np.abs(y) for x, y in zip(a, b)]
            apart = [np.divide(d, s, out=np.zeros_like(d), where=s != 0) for d, s in zip(apart, size)]
        if self.name == "chebyshev":
            return reduce(np.maximum, apart)
        total = reduce(np.add, [d * d for d in apart] if self.name.endswith("euclidean") else apart)
        return np.sqrt(total) if self.name == "euclidean" else total

    def grid(self, f: Column, radius: float, dims: Sequence[int]) -> tuple[list[Column], list[Column]]:
        """(offsettable cell coordinates, fixed keys) for the gridded dimensions."""
        if self.function is not None or self.name in ("euclidean", "manhattan", "chebyshev"):
            return [cell_number(f[i], radius) for i in dims], []
        if self.name == "sq_euclidean":
            return [cell_number(f[i], math.sqrt(radius)) for i in dims], []
        if self.name == "canberra":
            if radius >= 1:
                raise ValueError("the Canberra grid needs a radius below 1")
            side = math.log((1 + radius) / (1 - radius))
            cells = [F.when(f[i] == 0, F.lit(0)).otherwise(F.floor(F.ln(F.abs(f[i])) / F.lit(side))) for i in dims]
            return cells, [F.signum(f[i]).cast("int") for i in dims]
        raise ValueError(f"unknown measure {self.name}")


def cell_number(x: Column, radius: float) -> Column:
    """Cell number of a coordinate; cells are a hair wider than the radius, against rounding.

    From 2^54 cells on, two different doubles are further apart than the
    radius.  Only equal coordinates can meet there, so a hash of the value
    serves as the number, and no finite coordinate overflows it.
    """
    steps = x / F.lit(radius * (1 + 1e-9))
    return F.when(F.abs(steps) < F.lit(2.0 ** 54), F.floor(steps)).otherwise(F.shiftright(F.xxhash64(x), 2))


def _sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


EUCLIDEAN = Measure("euclidean")
SQ_EUCLIDEAN = Measure("sq_euclidean")
MANHATTAN = Measure("manhattan")
CHEBYSHEV = Measure("chebyshev")
CANBERRA = Measure("canberra")
MEASURES = {m.name: m for m in (EUCLIDEAN, SQ_EUCLIDEAN, MANHATTAN, CHEBYSHEV, CANBERRA)}


def measure_of(m: str | Measure) -> Measure:
    return m if isinstance(m, Measure) else MEASURES[m]


def custom_measure(name: str, function) -> Measure:
    """A measure from ``function(a, b, dim) -> Column``; it must satisfy |a_i − b_i| ≤ d(a, b)."""
    return Measure(name, function)


def widest_dims(df: DataFrame, dim: int, features: str = "features", m: int = 3) -> list[int]:
    """The ``m`` dimensions with the largest spread (one aggregate over the data)."""
    if dim <= m:
        return list(range(dim))
    row = df.agg(*[F.stddev_pop(F.col(features)[i]).alias(f"s{i}") for i in range(dim)]).first()
    spreads = sorted(range(dim), key=lambda i: -(row[f"s{i}"] or 0.0))
    return sorted(spreads[:m])


def _with_cells(df: DataFrame, features: str, radius: float, measure: Measure, dims: Sequence[int]):
    cells, fixed = measure.grid(F.col(features), radius, dims)
    out = df
    for j, c in enumerate(cells):
        out = out.withColumn(f"_k{j}", c.cast("bigint"))
    for j, c in enumerate(fixed):
        out = out.withColumn(f"_x{j}", c)
    return out, len(cells), len(fixed)


def distance_pairs(left: DataFrame, right: DataFrame, radius: float, measure: str | Measure = "euclidean",
                   dim: int = 2, left_id: str = "id_a", right_id: str = "id_b", features: str = "features",
                   strict: bool = False, same_table: bool = False, dims: Sequence[int] | None = None,
                   left_keep: Sequence[str] = (), right_keep: Sequence[str] = ()) -> DataFrame:
    """Pairs ``(left_id, right_id, distance, *keep)`` with distance ≤ radius (< with ``strict``).

    ``left`` and ``right`` hold ``<id>, features``.  With ``same_table`` the
    two sides are the same rows and each unordered pair of different ids is
    returned once, smaller id on the left; ``left_keep`` and ``right_keep``
    then name the same columns in the same order.
    """
    measure = measure_of(measure)
    dims = list(range(min(dim, 3))) if dims is None else list(dims)
    lcells, m, nfix = _with_cells(left.select(F.col(left_id), F.col(features).alias("_fa"), *left_keep),
                                  "_fa", radius, measure, dims)
    rcells, _, _ = _with_cells(right.select(F.col(right_id), F.col(features).alias("_fb"), *right_keep),
                               "_fb", radius, measure, dims)
    more = [] if measure.name == "canberra" else [i for i in range(dim) if i not in dims][:MORE_DIMS]
    reach = (math.sqrt(radius) if measure.name == "sq_euclidean" else radius) * (1 + 1e-9)
    if more:          # cells are centred on 0, which is the most frequent value of sparse vectors
        def cell(x: Column) -> Column:
            return F.rint(x / F.lit(WIDE * reach)) + F.lit(0.0)

        ends = F.transform(F.array(*[F.col("_fa")[i] for i in more]), lambda x: F.array_distinct(F.array(cell(x - F.lit(reach)), cell(x + F.lit(reach)))))
        start = F.array(F.array().cast("array<double>"))
        touched = F.aggregate(ends, start, lambda found, own: F.flatten(F.transform(found, lambda f: F.transform(own, lambda c: F.array_append(f, c)))))
        lcells = lcells.withColumn("_wide", F.explode(touched))
        rcells = rcells.withColumn("_wide", F.transform(F.array(*[F.col("_fb")[i] for i in more]), cell))
    home = (0,) * m
    offsets = [o for o in itertools.product((-1, 0, 1), repeat=m) if not same_table or o >= home]
    probes = lcells.withColumn("_off", F.explode(F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in offsets])))
    for j in range(m):
        probes = probes.withColumn(f"_k{j}", F.col(f"_k{j}") + F.col("_off")[j])
    keys = [f"_k{j}" for j in range(m)] + [f"_x{j}" for j in range(nfix)] + ["_wide"] * bool(more)
    joined = probes.join(rcells, keys)
    at_home = F.col("_off") == F.array(*[F.lit(o) for o in home])
    if same_table:            # two cells meet once, with either id on the left; inside a cell every pair meets twice
        joined = joined.where(F.when(at_home, F.col(left_id) < F.col(right_id)).otherwise(F.lit(True)))
    dist = measure.distance(F.col("_fa"), F.col("_fb"), dim)
    near = joined.where(dist < F.lit(radius) if strict else dist <= F.lit(radius))
    if not same_table:
        return near.select(left_id, right_id, dist.alias("distance"), *left_keep, *right_keep)
    swapped = F.col(left_id) > F.col(right_id)
    kept = list(zip(left_keep, right_keep, strict=True))
    return near.select(
        F.least(left_id, right_id).alias(left_id), F.greatest(left_id, right_id).alias(right_id),
        dist.alias("distance"),
        *[F.when(swapped, F.col(r)).otherwise(F.col(l)).alias(l) for l, r in kept],
        *[F.when(swapped, F.col(l)).otherwise(F.col(r)).alias(r) for l, r in kept])


def collapse_duplicates(points: DataFrame, id_col: str = "point_id", features: str = "features",
                        weight: str | None = None) -> DataFrame:
    """``rep_id, features, weight``: equal coordinates collapsed to their smallest id, with the sum of their weights if given.

    Partially aggregated before the shuffle, so even one coordinate repeated
    by a large share of all rows costs one row per map task.
    """
    return points.groupBy(features).agg(F.min(id_col).alias("rep_id"), (F.sum(weight) if weight else F.count(F.lit(1))).alias("weight"))


def neighbor_counts(points: DataFrame, radius: float, measure: str | Measure = "euclidean", dim: int = 2,
                    id_col: str = "point_id", features: str = "features") -> DataFrame:
    """``point_id, n_neighbors``: points within the radius, the point itself counted once.

    Equal coordinates are collapsed first and carried as weights, so the
    join sees distinct coordinates only.
    """
    reps = collapse_duplicates(points, id_col, features).persist()
    counts = distinct_neighbor_weights(reps, radius, measure, dim)
    mapping = points.select(id_col, features).join(reps.select(features, "rep_id"), features)
    return mapping.join(counts, "rep_id").select(id_col, "n_neighbors")


def distinct_neighbor_weights(reps: DataFrame, radius: float, measure: str | Measure = "euclidean",
                              dim: int = 2) -> DataFrame:
    """``rep_id, n_neighbors`` over collapsed coordinates (own weight included).

    Dense areas are counted by whole cells.  Custom measures and more than
    three dimensions go through the list of pairs.
    """
    from loglode.operators import cells
    from loglode.session import cut_lineage

    if cells.supports(measure, dim):
        grid = cells.CellGrid(radius, measure, dim)
        points = cut_lineage(grid.place(reps.select(F.col("rep_id").alias("id"), "features", F.col("weight").alias("value"))))
        return cells.near_values(points, points, grid, F.sum).select(F.col("id").alias("rep_id"), F.col("value").alias("n_neighbors"))
    sides = reps.select(F.col("rep_id").alias("rep_a"), "features", F.col("weight").alias("w_a"))
    others = reps.select(F.col("rep_id").alias("rep_b"), "features", F.col("weight").alias("w_b"))
    pairs = distance_pairs(sides, others, radius, measure, dim, "rep_a", "rep_b",
                           same_table=True, left_keep=("w_a",), right_keep=("w_b",))
    contrib = pairs.select(F.col("rep_a").alias("rep_id"), F.col("w_b").alias("w")).unionByName(
        pairs.select(F.col("rep_b").alias("rep_id"), F.col("w_a").alias("w")))
    summed = contrib.groupBy("rep_id").agg(F.sum("w").alias("_others"))
    return (reps.select("rep_id", "weight").join(summed, "rep_id", "left")
            .select("rep_id", (F.col("weight") + F.coalesce("_others", F.lit(0))).alias("n_neighbors")))


def _uncrowded(reps: DataFrame, radius: float, dim: int, features: str, crowd: int = 16) -> float:
    """``radius``, made smaller until a point shares its grid cell with fewer than ``crowd`` points on average.

    Weighted by points, so that dense areas decide and a far outlier does not.
    """
    while radius > 1e-290:
        cells = reps.groupBy(*[cell_number(F.col(features)[i], radius).alias(f"_k{i}") for i in range(dim)]).agg(
            F.count(F.lit(1)).cast("double").alias("n"))
        if cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] < crowd:
            break
        radius /= 8
    return radius


def nearest_neighbors(points: DataFrame, dim: int = 2, id_col: str = "point_id", features: str = "features",
                      start_radius: float | None = None, growth: float = 4.0) -> DataFrame:
    """``point_id, nn_distance, nn_point_id``: exact Euclidean nearest other point, searched globally.

    Equal coordinates give distance 0 (the partner is the smallest other id
    there).  Distinct coordinates are searched with grid joins whose radius
    grows only for points not yet resolved: a point is resolved once its
    closest candidate lies within the radius, since every point within the
    radius is among the candidates.  Dense areas finish with small radii and
    few candidates; only sparse points go on to wide searches.  A round that
    resolves nothing makes the next step wider, so a far outlier takes few.
    """
    from loglode.session import cut_lineage

    spark = points.sparkSession
    pts = points.select(id_col, features)
    groups = pts.groupBy(features).agg(F.min(id_col).alias("m1"), F.count(F.lit(1)).alias("n")).persist()
    second = (pts.join(groups.where(F.col("n") >= 2).select(features, "m1"), features)
              .where(F.col(id_col) > F.col("m1")).groupBy(features).agg(F.min(id_col).alias("m2")))
    reps = groups.select(F.col("m1").alias("rep_id"), features)
    stats = reps.agg(F.count(F.lit(1)).alias("n"),
                     *[F.min(F.col(features)[i]).alias(f"lo{i}") for i in range(dim)],
                     *[F.max(F.col(features)[i]).alias(f"hi{i}") for i in range(dim)]).first()
    found = None
    if stats["n"] >= 2:
        if start_radius is None:
            extent = max(stats[f"hi{i}"] / 2 - stats[f"lo{i}"] / 2 for i in range(dim))
            start_radius = _uncrowded(reps, extent / stats["n"] ** (1.0 / dim) / 4, dim, features)
        radius, step = start_radius, growth
        pending = cut_lineage(reps)
        parts = []
        while True:
            cand = distance_pairs(pending.select(F.col("rep_id").alias("a"), features),
                                  reps.select(F.col("rep_id").alias("b"), features),
                                  radius, EUCLIDEAN, dim, "a", "b", features=features).where(F.col("a") != F.col("b"))
            best = cand.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("_best"))
            done = cut_lineage(best.where(F.col("_best.distance") <= radius).select(
                F.col("a").alias("rep_id"), F.col("_best.distance").alias("nn_distance"),
                F.col("_best.b").alias("nn_point_id")))
            parts.append(done)
            pending = cut_lineage(pending.join(done.select("rep_id"), "rep_id", "left_anti"))
            if pending.limit(1).count() == 0:
                break
            step = step * step if done.isEmpty() else growth
            radius *= step
        found = parts[0]
        for p in parts[1:]:
            found = found.unionByName(p)
    info = groups.join(second, features, "left")
    joined = pts.join(info, features)
    if found is not None:
        joined = joined.join(found, joined["m1"] == found["rep_id"], "left")
    else:
        joined = joined.withColumn("nn_distance", F.lit(None).cast("double")) \
            .withColumn("nn_point_id", F.lit(None).cast("bigint"))
    dup = F.col("n") >= 2
    return joined.select(
        id_col,
        F.when(dup, F.lit(0.0)).otherwise(F.col("nn_distance")).alias("nn_distance"),
        F.when(dup, F.when(F.col(id_col) == F.col("m1"), F.col("m2")).otherwise(F.col("m1")))
        .otherwise(F.col("nn_point_id")).alias("nn_point_id"))


def approx_self_pairs(points: DataFrame, radius: float, dim: int = 2, id_col: str = "point_id",
                      out_a: str = "id_a", out_b: str = "id_b", cell_factor: float = 4.0) -> DataFrame:
    """A subset of the true pairs within ``radius``, every one exact, found with no point copies.

    Two grids of side ``cell_factor · radius``, the second shifted by half a
    cell, each put every point in exactly one cell; pairs are tested inside
    cells only.  Along one axis a pair closer than half a cell can be cut by
    at most one of the two grids, so a pair is lost only when one grid cuts
    it along x and the other along y: for pairs spread evenly within the
    radius that is about 1/(π·cell_factor²) of them (2% at the default).
    The shuffle carries 2 rows per point instead of 3^d + 1.
    """
    side = cell_factor * radius
    found = None
    for shift in (0.0, side / 2):
        keyed = points.select(F.col(id_col).alias("_id"), "features",
                              *[F.floor((F.col("features")[i] + F.lit(shift)) / F.lit(side)).cast("bigint")
                                .alias(f"_g{i}") for i in range(dim)])
        a = keyed.select(F.col("_id").alias(out_a), F.col("features").alias("_fa"), *[f"_g{i}" for i in range(dim)])
        b = keyed.select(F.col("_id").alias(out_b), F.col("features").alias("_fb"), *[f"_g{i}" for i in range(dim)])
        dist = EUCLIDEAN.distance(F.col("_fa"), F.col("_fb"), dim)
        pairs = a.join(b, [f"_g{i}" for i in range(dim)]).where(
            (F.col(out_a) < F.col(out_b)) & (dist <= F.lit(radius))).select(out_a, out_b, dist.alias("distance"))
        found = pairs if found is None else found.unionByName(pairs)
    return found.dropDuplicates([out_a, out_b])
