"""Dense 0-based positions for ordered rows, without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task.  Here the rows are range-partitioned and sorted, materialised (so the
sampled range bounds cannot change between jobs), counted per partition, and
each row gets its partition's offset plus its position inside the partition.
Only one number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.session import cut_lineage

_POSITION_BITS = 33


def dense_index(df: DataFrame, order_by: Sequence[str | Column], index_col: str = "row_index",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: 0 … N−1 in the order of ``order_by`` (make it a total order)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without an explicit count AQE may merge neighbouring ranges, which keeps
    # them contiguous and in order.
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    ordered = cut_lineage(ranged.sortWithinPartitions(*cols))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS).cast("int"))
    counts = dict(tagged.groupBy("_part").count().collect())
    parts = max(counts) + 1 if counts else 0
    offsets = [0] + list(accumulate(counts.get(p, 0) for p in range(parts)))[:-1]
    if not offsets:
        return ordered.withColumn(index_col, F.lit(None).cast("bigint"))
    table = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.withColumn(index_col, F.element_at(table, F.col("_part") + 1) + position)
            .drop("_mid", "_part"))
