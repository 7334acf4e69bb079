"""Distributed 1-based positions in a total order.

A ``row_number()`` over a window without ``partitionBy`` moves every row into
one task. :func:`global_position` instead range-partitions by the order
columns, sorts inside each partition and tags every row with
``monotonically_increasing_id`` (partition index in the upper bits, row index
within the partition in the lower 33 bits). That result is materialised
once, so the per-partition row counts and the rows come from the same
partitioning; the counts (one small row per partition) give each
partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.session import checkpointed

ROW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a key column) for the
    positions to be deterministic.
    """
    tagged = checkpointed(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_mid"), ROW_BITS)
    rows = tagged.select(
        *df.columns,
        part.alias("_part"),
        (F.col("_mid") - F.shiftleft(part, ROW_BITS) + 1).alias("_local"),
    )
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is computed on a tiny frame.
    offsets = sizes.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    return rows.join(offsets, "_part").select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int").alias(name),
    )
