"""What the daily jobs read: stored tables with all that a warehouse has added.

Committed uploads add readings and rain; change requests replace the region
and well tables by newer versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wellcast.plans.ingest import LOADS, read_loaded
from wellcast.sinks.tables import read_current, table_exists
from wellcast.sources.tables import read_table


def measurements(
    spark: SparkSession, source_dir: str, out_dir: str, table: str, scan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``scan`` of the stored table and of the rows that committed loads added to it.

    ``scan`` filters and selects, so both reads keep their own pruning.
    """
    rows = scan(read_table(spark, source_dir, table))
    if table_exists(spark, f"{out_dir}/{LOADS}") and table_exists(spark, f"{out_dir}/{table}"):
        rows = rows.unionByName(scan(read_loaded(spark, out_dir, table)))
    return rows


def dimension(spark: SparkSession, source_dir: str, out_dir: str, table: str) -> DataFrame:
    """The newest version of ``regions`` or ``wells``; the stored table before any change."""
    current = read_current(spark, f"{out_dir}/{table}")
    return read_table(spark, source_dir, table) if current is None else current
