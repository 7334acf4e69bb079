"""Reading the stored tables.

Each table is one Parquet dataset ``<source_dir>/<name>.parquet`` (a file or a
folder of files). Reads always use the declared schema. Filters and column
selections applied to the returned DataFrame reach the Parquet scan
(``PushedFilters`` / ``ReadSchema`` in ``explain``), so the window scans below
read only the row groups and columns they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    predicate: Column | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Generic named-table scan: optional row predicate and column list."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(source_dir, name))
    if predicate is not None:
        df = df.where(predicate)
    if columns:
        df = df.select(*columns)
    return df


def utc_instant(value: str | dt.datetime | dt.date) -> Column:
    """A UTC instant literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        text = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%dT00:00:00Z")
    else:
        text = str(value)
        if len(text) == 10:
            text += "T00:00:00Z"
        elif not (text.endswith("Z") or "+" in text[10:] or text[10:].count("-")):
            text += "Z"
    return F.lit(text).cast("timestamp")


PARTITION_DATE = "date"


def _day_text(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.strftime("%Y-%m-%d")
    return str(value)[:10]


def time_window(df: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= timestamp < end``.

    When the table is stored partitioned by its UTC event day (a ``date``
    partition column), the day range is filtered too, so Spark prunes whole
    partitions before reading any file.
    """
    ts = F.col("timestamp")
    cond = (ts >= utc_instant(start)) & (ts < utc_instant(end))
    if PARTITION_DATE in df.columns:
        day = F.col(PARTITION_DATE)
        cond = cond & (day >= F.lit(_day_text(start)).cast("date")) & (
            day <= F.lit(_day_text(end)).cast("date")
        )
    return df.where(cond)


def scan_readings_window(readings: DataFrame, start, end) -> DataFrame:
    """Level readings with ``start <= timestamp < end``, the five job columns.

    Nothing is cleaned or removed: a re-delivered reading appears once per
    delivery.
    """
    return time_window(readings, start, end).select(
        "well_id", "region_id", "timestamp", "water_level", "source"
    )


def scan_rainfall_window(rainfall: DataFrame, start, end) -> DataFrame:
    """Rain rows with ``start <= timestamp < end``, the four job columns."""
    return time_window(rainfall, start, end).select("region_id", "timestamp", "amount_mm", "source")


def scan_regions(regions: DataFrame, active_only: bool = True) -> DataFrame:
    """Region dimension read; names are returned as stored (untrimmed)."""
    if active_only:
        regions = regions.where(F.col("is_active"))
    return regions.select("region_id", "name", "state", "critical_level", "is_active")


def run_scan_readings_window(spark: SparkSession, source_dir: str) -> DataFrame:
    readings = read_table(spark, source_dir, "water_readings")
    return scan_readings_window(readings, "2024-02-01", "2024-03-01")


def run_scan_rainfall_window(spark: SparkSession, source_dir: str) -> DataFrame:
    rainfall = read_table(spark, source_dir, "rainfall")
    return scan_rainfall_window(rainfall, "2024-02-01", "2024-03-01")


def run_scan_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_regions(read_table(spark, source_dir, "regions"), active_only=True)


SCAN_READINGS_WINDOW_SQL = """
SELECT well_id, region_id, "timestamp", water_level, source
FROM water_readings
WHERE "timestamp" >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND "timestamp" <  TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""

SCAN_RAINFALL_WINDOW_SQL = """
SELECT region_id, "timestamp", amount_mm, source
FROM rainfall
WHERE "timestamp" >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND "timestamp" <  TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""

SCAN_REGIONS_SQL = """
SELECT region_id, name, state, critical_level, is_active
FROM regions WHERE is_active
"""
