"""Bounding boxes and an adaptive density summary of a point set.

The density summary splits the bounding box recursively: a box is halved
along its longest side (the first on ties) when levels remain, both halves
are at least ``2·eps`` wide, and some half holds at least ``max_points``
points.  Every box at one depth has the same shape, so a point's box at each
depth is plain arithmetic; counts per (depth, cell) come from one grouped
aggregate and the split decisions from a few small joins per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.operators.indexing import dense_index
from loglode.session import cut_lineage

MAX_LEVELS = 20
POINTS_PER_BOX = 1000


def bounding_box(points: DataFrame, dim: int = 2, features: str = "features") -> DataFrame:
    """``dim, lower, upper, n_points``: minimum and maximum of each coordinate."""
    per_dim = points.select(F.posexplode(features).alias("dim", "v"))
    return per_dim.groupBy("dim").agg(F.min("v").alias("lower"), F.max("v").alias("upper"),
                                      F.count(F.lit(1)).alias("n_points")) \
        .select(F.col("dim").cast("int"), "lower", "upper", "n_points")


def _shapes(lower: list[float], upper: list[float], levels: int) -> tuple[list[list[float]], list[int]]:
    sides = [u - lo for lo, u in zip(lower, upper)]
    shapes, split_dims = [list(sides)], []
    for _ in range(levels):
        d = max(range(len(sides)), key=lambda i: (sides[i], -i))
        split_dims.append(d)
        sides = list(sides)
        sides[d] = sides[d] / 2
        shapes.append(sides)
    return shapes, split_dims


def density_boxes(points: DataFrame, eps: float, max_points: int = POINTS_PER_BOX, levels: int = MAX_LEVELS,
                  dim: int = 2, id_col: str = "point_id", features: str = "features") -> tuple[DataFrame, DataFrame]:
    """Returns ``(leaves, assignment)``.

    ``leaves``: ``box_id, depth, lower, upper, n_points`` (empty leaves kept);
    ``assignment``: ``point_id, box_id``.
    """
    bounds = points.agg(*[F.min(F.col(features)[i]).alias(f"lo{i}") for i in range(dim)],
                        *[F.max(F.col(features)[i]).alias(f"hi{i}") for i in range(dim)]).first()
    lower = [float(bounds[f"lo{i}"]) for i in range(dim)]
    upper = [float(bounds[f"hi{i}"]) for i in range(dim)]
    shapes, split_dims = _shapes(lower, upper, levels)
    depths = F.array(*[F.lit(k) for k in range(levels + 1)])

    exploded = points.select(id_col, features, F.explode(depths).alias("depth"))
    cell_cols = []
    for i in range(dim):
        # Box index along dimension i at each depth; the data's upper edge
        # belongs to the last box.
        sides = F.array(*[F.lit(float(shapes[k][i]) or 1.0) for k in range(levels + 1)])
        last = F.array(*[F.lit(max(round((upper[i] - lower[i]) / shapes[k][i]) - 1, 0) if shapes[k][i] > 0 else 0)
                         for k in range(levels + 1)])
        idx = F.floor((F.col(features)[i] - F.lit(lower[i])) / F.element_at(sides, F.col("depth") + 1)).cast("bigint")
        cell_cols.append(F.least(F.greatest(idx, F.lit(0)), F.element_at(last, F.col("depth") + 1).cast("bigint"))
                         .alias(f"c{i}"))
    cells = exploded.select(id_col, "depth", *cell_cols).persist()
    keys = [f"c{i}" for i in range(dim)]
    counts = cells.groupBy("depth", *keys).agg(F.count(F.lit(1)).alias("n_points")).persist()

    # Parent of a depth-(k+1) cell: halve the index along the dimension split at depth k.
    split_at = F.element_at(F.array(*[F.lit(d) for d in split_dims] or [F.lit(0)]), F.col("depth"))
    child = counts.where(F.col("depth") > 0).select(
        (F.col("depth") - 1).alias("depth"),
        *[F.when(split_at == i, F.floor(F.col(f"c{i}") / 2)).otherwise(F.col(f"c{i}")).cast("bigint").alias(f"c{i}")
          for i in range(dim)], F.col("n_points").alias("child_points"))
    fullest = child.groupBy("depth", *keys).agg(F.max("child_points").alias("max_child"))
    wide_enough = F.array(*[F.lit(all(s >= 2 * eps for s in shapes[k + 1]) if k < levels else False)
                            for k in range(levels + 1)])
    boxes = counts.join(fullest, ["depth", *keys], "left").withColumn(
        "split", (F.col("depth") < levels) & F.element_at(wide_enough, F.col("depth") + 1)
        & (F.coalesce("max_child", F.lit(0)) >= max_points))
    # A box exists when every ancestor split; walk down from the root.
    boxes = cut_lineage(boxes)
    existing = boxes.where(F.col("depth") == 0).select("depth", *keys, "n_points", "split")
    leaves = []
    for k in range(levels + 1):
        leaves.append(existing.where(~F.col("split")))
        if k == levels:
            break
        parents = existing.where(F.col("split")).select(*keys)
        d = split_dims[k]
        kids = parents.select(*[F.col(c) for c in keys if c != f"c{d}"],
                              F.explode(F.array(F.col(f"c{d}") * 2, F.col(f"c{d}") * 2 + 1)).alias(f"c{d}"))
        nxt = boxes.where(F.col("depth") == k + 1).select(*keys, "n_points", "split")
        existing = (kids.join(nxt, keys, "left")
                    .select(F.lit(k + 1).alias("depth"), *keys,
                            F.coalesce("n_points", F.lit(0)).alias("n_points"),
                            F.coalesce("split", F.lit(False)).alias("split")))
        existing = cut_lineage(existing)
        if existing.limit(1).count() == 0:
            break
    leaf = leaves[0]
    for part in leaves[1:]:
        leaf = leaf.unionByName(part)
    leaf = dense_index(leaf.drop("split"), ["depth", *keys], "box_id")
    shape_of = F.array(*[F.array(*[F.lit(float(s)) for s in shp]) for shp in shapes])
    side = F.element_at(shape_of, F.col("depth") + 1)
    leaf = leaf.select(
        "box_id", F.col("depth").cast("int"),
        F.array(*[F.lit(lower[i]) + F.col(f"c{i}") * side[i] for i in range(dim)]).alias("lower"),
        F.array(*[F.lit(lower[i]) + (F.col(f"c{i}") + 1) * side[i] for i in range(dim)]).alias("upper"),
        "n_points", *keys).persist()
    assignment = cells.join(leaf.select("box_id", "depth", *keys), ["depth", *keys]).select(id_col, "box_id")
    return leaf.drop(*keys), assignment
