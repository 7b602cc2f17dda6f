"""Neighbour aggregates by nested grid cells, for areas too dense to list their pairs.

Points are grouped into cells as wide as the radius, and cells are compared
by the bounding boxes of their points.  Two cells that lie wholly within the
radius of each other are settled at once, whatever they hold; cells wholly
apart are dropped.  Of the rest, pairs with few points are tested point by
point, and the others are halved along every axis and compared again.  So
only the rim of a neighbourhood costs single tests.

Bounds and distances come from the same formula over coordinate differences,
which rounds monotonically: a cell counts as near exactly if each of its
points does.  Canberra's quotients do not, so its bounds leave room for
rounding, and cells on the edge are tested by point.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import Window

from loglode.operators.neighbors import Measure, measure_of
from loglode.session import cut_lineage

#: How often a cell can be halved, and the point pairs below which two cells are not.
LEVELS = 8
FEW_PAIRS = 1 << 12
# Points of one cell that are tested together.
BLOCK = 1024


#: With more axes, halving a cell leaves hardly two points together.
MOST_DIMS = 3


def supports(measure: str | Measure, dim: int) -> bool:
    """Whether a measure is built from coordinate differences and grows with each, over few dimensions."""
    return measure_of(measure).function is None and dim <= MOST_DIMS


class CellGrid:
    """Cells of one radius and measure over points ``id, features, value`` (distinct coordinates)."""

    def __init__(self, radius: float, measure: str | Measure = "euclidean", dim: int = 2):
        self.measure, self.radius, self.dim = measure_of(measure), radius, dim
        self.relative = self.measure.name == "canberra"
        if self.relative and radius >= 1:
            raise ValueError("the Canberra grid needs a radius below 1")
        if self.relative:          # neighbours have the same sign and differ by at most this in the logarithm
            self.side = math.log((1 + radius) / (1 - radius)) + 1e-9
        else:
            self.side = (math.sqrt(radius) if self.measure.name == "sq_euclidean" else radius) * (1 + 1e-9)

    def place(self, points: DataFrame) -> DataFrame:
        """The points with ``cell`` and ``part``: the cell number on each axis, and the place inside it."""
        x = [F.col("features")[i] for i in range(self.dim)]
        steps = [(F.when(c == 0, F.lit(0.0)).otherwise(F.ln(F.abs(c))) if self.relative else c) / F.lit(self.side) for c in x]
        # From 2^54 cells on only equal coordinates are within the radius, so a hash serves as the number.
        known = [F.abs(s) < F.lit(2.0 ** 54) for s in steps]
        cell = [F.when(k, F.floor(s)).otherwise(F.shiftright(F.xxhash64(c), 10)) for c, k, s in zip(x, known, steps)]
        if self.relative:          # far apart for each sign
            cell = [n + F.signum(c).cast("long") * F.lit(1 << 52) for c, n in zip(x, cell)]
        part = [F.when(k, F.least(F.floor((s - F.floor(s)) * 2 ** LEVELS), F.lit(2 ** LEVELS - 1))).otherwise(F.lit(0))
                for k, s in zip(known, steps)]
        return points.withColumn("cell", F.array(*[c.cast("long") for c in cell])) \
            .withColumn("part", F.array(*[p.cast("long") for p in part]))

    def key(self, level: int) -> Column:
        """The cell of a placed point after ``level`` halvings."""
        return F.array(*[F.shiftleft(F.col("cell")[i], level) + F.shiftright(F.col("part")[i], LEVELS - level)
                         for i in range(self.dim)])

    def near(self, differences: list[Column], margin: float = 0.0) -> Column:
        """Whether points with these coordinate differences lie within the radius, by a relative ``margin`` if one is given."""
        return self.measure.combine(differences) * F.lit(1 + margin) <= F.lit(self.radius)

    def _cells(self, points: DataFrame, level: int, side: str, combine: Callable) -> DataFrame:
        keys = [self.key(level).alias(f"{side}_cell")] + ([self.key(level - 1).alias(f"{side}_parent")] if level else [])
        x = [F.col("features")[i] for i in range(self.dim)]
        return points.groupBy(*keys).agg(
            F.count("*").alias(f"{side}_n"), combine("value").alias(f"{side}_value"),
            F.array(*[F.min(c) for c in x]).alias(f"{side}_low"), F.array(*[F.max(c) for c in x]).alias(f"{side}_high"))

    def compare(self, a: DataFrame, b: DataFrame, combine: Callable) -> list[DataFrame]:
        """For each level, ordered pairs of cells of ``a`` and ``b`` that settle their points' neighbourhood.

        ``inside`` tells pairs wholly within the radius from those to be
        tested by point.  Every pair of points within the radius is in one
        pair of cells.  ``a_value`` and ``b_value`` combine the points' values.
        """
        offsets = itertools.product((-1, 0, 1), repeat=self.dim)
        shifted = F.array(*[F.array(*[F.col("a_cell")[i] + o for i, o in enumerate(combo)]) for combo in offsets])
        pairs = self._cells(a, 0, "a", combine).withColumn("b_cell", F.explode(shifted)) \
            .join(self._cells(b, 0, "b", combine), "b_cell")
        levels = []
        low, high = ([F.col(f"{s}_{end}") for s in "ab"] for end in ("low", "high"))
        apart = self.measure.difference
        gap = [F.when(low[1][i] > high[0][i], apart(low[1][i], high[0][i]))
               .when(low[0][i] > high[1][i], apart(low[0][i], high[1][i])).otherwise(F.lit(0.0)) for i in range(self.dim)]
        span = [F.greatest(apart(high[1][i], low[0][i]), apart(high[0][i], low[1][i])) for i in range(self.dim)]
        margin = 1e-12 if self.relative else 0.0
        for level in range(LEVELS + 1):
            settled = (F.col("a_n") * F.col("b_n") <= FEW_PAIRS) | F.lit(level == LEVELS)
            pairs = cut_lineage(pairs.where(self.near(gap, -margin)).withColumn("inside", self.near(span, margin)).select(
                "a_cell", "b_cell", "a_value", "b_value", "inside", (F.col("inside") | settled).alias("settled")))
            levels.append(pairs.where("settled").drop("settled"))
            divided = pairs.where("not settled").select(F.col("a_cell").alias("a_parent"), F.col("b_cell").alias("b_parent"))
            if divided.isEmpty():
                return levels
            pairs = divided.join(self._cells(a, level + 1, "a", combine), "a_parent") \
                .join(self._cells(b, level + 1, "b", combine), "b_parent")
        return levels

    def _blocks(self, points: DataFrame, level: int, side: str, name: str) -> DataFrame:
        """The points of each cell as arrays: column ``name`` and the coordinates."""
        x = [F.col("features")[i].alias(f"x{i}") for i in range(self.dim)]
        place = F.row_number().over(Window.partitionBy(f"{side}_cell").orderBy("id"))
        return points.withColumn(f"{side}_cell", self.key(level)).withColumn("block", F.floor((place - 1) / BLOCK)) \
            .groupBy(f"{side}_cell", "block").agg(F.collect_list(F.struct(F.col(name).alias("name"), *x)).alias(side)).drop("block")

    def tested(self, a: DataFrame, b: DataFrame, cells: DataFrame, level: int, name: str, names: tuple[str, str], found: Callable) -> DataFrame:
        """What ``found`` makes of the points within the radius, for the pairs of ``cells`` that are not ``inside``.

        It gets a matrix that tells which points are near, the column
        ``name`` of ``a`` and the values of ``b``, and returns two arrays for the columns ``names``.
        """
        measure, radius, dim = self.measure, self.radius, self.dim
        types = [ArrayType(a.schema[name].dataType), ArrayType(b.schema["value"].dataType)]

        @F.pandas_udf(StructType().add("first", types[0]).add("second", types[1]))
        def test(*columns: pd.Series) -> pd.DataFrame:
            rows = [found(measure.between(row[2:2 + dim], row[2 + dim:]) <= radius, row[0], row[1]) for row in zip(*columns)]
            return pd.DataFrame({"first": [r[0] for r in rows], "second": [r[1] for r in rows]})

        x = [F.col(f"{side}.x{i}") for side in "ab" for i in range(dim)]
        return cells.where("not inside").select("a_cell", "b_cell").join(self._blocks(a, level, "a", name), "a_cell") \
            .join(self._blocks(b, level, "b", "value"), "b_cell").select(test("a.name", "b.name", *x).alias("near")) \
            .select(F.explode(F.arrays_zip("near.first", "near.second")).alias("near")) \
            .select(F.col("near.first").alias(names[0]), F.col("near.second").alias(names[1]))


def _combined(combine: Callable) -> Callable:
    """For each point near some others, their values combined by ``F.sum``, ``F.min`` or ``F.max``."""
    whole = np.iinfo(np.int64)
    rest, of_row = {F.sum: (0, np.sum), F.min: (whole.max, np.min), F.max: (whole.min, np.max)}[combine]

    def found(near: np.ndarray, ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = near.any(axis=1)
        return ids[some], of_row(np.where(near[some], values, rest), axis=1)

    return found


def _linked(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of values of near points."""
    (a, of_a), (b, of_b) = (np.unique(v, return_inverse=True) for v in (a, b))
    i, j = np.nonzero(near)
    pairs = np.unique(of_a[i] * len(b) + of_b[j])
    return a[pairs // len(b)], b[pairs % len(b)]


def near_values(a: DataFrame, b: DataFrame, grid: CellGrid, combine: Callable) -> DataFrame:
    """``id, value`` for every point of ``a`` near some of ``b``: their values combined by ``F.sum``, ``F.min`` or ``F.max``."""
    found = []
    for level, cells in enumerate(grid.compare(a, b, combine)):
        bulk = cells.where("inside").groupBy("a_cell").agg(combine("b_value").alias("near"))
        found += [a.withColumn("a_cell", grid.key(level)).join(bulk, "a_cell").select("id", F.col("near").alias("value")),
                  grid.tested(a, b, cells, level, "id", ("id", "value"), _combined(combine))]
    return reduce(DataFrame.unionByName, found).groupBy("id").agg(combine("value").alias("value"))


def near_links(points: DataFrame, grid: CellGrid) -> DataFrame:
    """``src, dst``: links between values that connect two values exactly if a chain of near points does.

    Points that share a value count as connected.  Two cells within the
    radius of each other give one link, and one to each value in them.
    """
    found = []
    for level, cells in enumerate(grid.compare(points, points, F.min)):
        inside = cells.where("inside")
        members = points.withColumn("a_cell", grid.key(level)).select("a_cell", F.col("value").alias("src")).distinct() \
            .join(inside.select("a_cell", F.col("a_value").alias("dst")).distinct(), "a_cell").select("src", "dst")
        found += [inside.select(F.col("a_value").alias("src"), F.col("b_value").alias("dst")), members,
                  grid.tested(points, points, cells, level, "value", ("src", "dst"), _linked)]
    return reduce(DataFrame.unionByName, found).where("src < dst or dst < src") \
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
