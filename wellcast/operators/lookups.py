"""Read-side queries: filtered searches, key lookups, listings and status
counts used by the operational pages and the dashboard.

Capped searches are ``orderBy(...).limit(n)``, planned as
``TakeOrderedAndProject``: each task keeps its own top n and only those rows
reach the final merge. Filters on region and time are pushed to the Parquet
scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.numbers import exact_sum
from wellcast.functions.timeparse import utc_day
from wellcast.operators.aggregates import DAILY_GROUNDWATER_SQL, daily_groundwater
from wellcast.operators.cleaning import clean_water_readings
from wellcast.operators.ranking import global_position
from wellcast.sources.tables import read_table, utc_instant

DEFAULT_LIMIT = 500
MAX_LIMIT = 2000
WELL_HISTORY = 100
DASHBOARD_FORECASTS = 14


def capped_limit(limit: int | None) -> int:
    """Requested page size: default 500, at most 2000, below 1 refused."""
    if limit is None:
        return DEFAULT_LIMIT
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return min(int(limit), MAX_LIMIT)


def _one_row_join(rows: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``rows``."""
    return rows.withColumn("_k", F.lit(1)).join(
        single.withColumn("_k", F.lit(1)), "_k"
    ).drop("_k")


def search_readings(
    readings: DataFrame,
    region_id: str | None = None,
    well_id: str | None = None,
    start=None,
    end=None,
    limit: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Readings filtered by region, well and an inclusive time range.

    Sorted by (timestamp, reading_id), capped; ``total_matching`` counts all
    matching rows.
    """
    n = capped_limit(limit)
    cond = F.lit(True)
    if region_id is not None:
        cond = cond & (F.col("region_id") == region_id)
    if well_id is not None:
        cond = cond & (F.col("well_id") == well_id)
    if start is not None:
        cond = cond & (F.col("timestamp") >= utc_instant(start))
    if end is not None:
        cond = cond & (F.col("timestamp") <= utc_instant(end))
    matches = readings.where(cond).select(
        "reading_id", "well_id", "region_id", "timestamp", "water_level", "source"
    )
    order = [F.col("timestamp"), F.col("reading_id")]
    if descending:
        order = [c.desc() for c in order]
    page = matches.orderBy(*order).limit(n)
    total = matches.agg(F.count(F.lit(1)).alias("total_matching"))
    return _one_row_join(page, total)


def search_rainfall(
    rainfall: DataFrame,
    region_id: str | None = None,
    start=None,
    end=None,
    limit: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Rain rows filtered by region and an inclusive time range, capped."""
    n = capped_limit(limit)
    cond = F.lit(True)
    if region_id is not None:
        cond = cond & (F.col("region_id") == region_id)
    if start is not None:
        cond = cond & (F.col("timestamp") >= utc_instant(start))
    if end is not None:
        cond = cond & (F.col("timestamp") <= utc_instant(end))
    order = [F.col("timestamp"), F.col("rain_id")]
    if descending:
        order = [c.desc() for c in order]
    return (
        rainfall.where(cond)
        .select("rain_id", "region_id", "timestamp", "amount_mm", "source")
        .orderBy(*order)
        .limit(n)
    )


def busiest_well(readings: DataFrame) -> DataFrame:
    """The well id with the most readings (ties to the smallest id), one row."""
    counts = readings.groupBy("well_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("well_id")).limit(1).select("well_id")


def readings_by_well(readings: DataFrame, well: DataFrame | str) -> DataFrame:
    """Newest 100 readings of a well (given as id or as a one-row frame)."""
    cols = ["reading_id", "well_id", "region_id", "timestamp", "water_level", "source"]
    if isinstance(well, str):
        rows = readings.where(F.col("well_id") == well)
    else:
        rows = readings.join(well, "well_id", "left_semi")
    return rows.select(*cols).orderBy(
        F.col("timestamp").desc(), F.col("reading_id").desc()
    ).limit(WELL_HISTORY)


def list_regions(regions: DataFrame, state: str | None = None, include_inactive: bool = False) -> DataFrame:
    """Regions ordered active first, then by state and id, with positions."""
    if state is not None:
        regions = regions.where(F.col("state") == state)
    if not include_inactive:
        regions = regions.where(F.col("is_active"))
    cols = regions.select("region_id", "name", "state", "critical_level", "is_active")
    ranked = global_position(
        cols, [F.col("is_active").desc(), F.col("state").asc(), F.col("region_id").asc()]
    )
    return ranked.select("position", "region_id", "name", "state", "critical_level", "is_active")


def region_by_id(regions: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up each requested region id; unknown ids come back with found=false."""
    found = regions.select(
        "region_id", "name", "state", "critical_level", "is_active", F.lit(True).alias("_hit")
    )
    return ids.join(found, "region_id", "left").select(
        "region_id",
        F.col("_hit").isNotNull().alias("found"),
        "name", "state", "critical_level", "is_active",
    )


def well_by_id(wells: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up each requested well id; unknown ids come back with found=false."""
    found = wells.select("well_id", "region_id", "depth", "status", F.lit(True).alias("_hit"))
    return ids.join(found, "well_id", "left").select(
        "well_id", F.col("_hit").isNotNull().alias("found"), "region_id", "depth", "status"
    )


def wells_by_region(wells: DataFrame, regions: DataFrame, region_id: str, status: str | None = None) -> DataFrame:
    """Wells of one existing region, ordered by status (nulls first) and id.

    Fails when the region does not exist.
    """
    if regions.where(F.col("region_id") == region_id).isEmpty():
        raise LookupError(f"region {region_id!r} does not exist")
    rows = wells.where(F.col("region_id") == region_id)
    if status is not None:
        rows = rows.where(F.col("status") == status)
    cols = rows.select("well_id", "region_id", "depth", "status")
    ranked = global_position(cols, [F.col("status").asc_nulls_first(), F.col("well_id").asc()])
    return ranked.select("position", "well_id", "region_id", "depth", "status")


def forecasts_by_region(forecasts: DataFrame, region_id: str, from_date=None) -> DataFrame:
    """The 14 oldest forecast rows of a region (optionally from a date on)."""
    rows = forecasts.where(F.col("region_id") == region_id)
    if from_date is not None:
        rows = rows.where(F.col("forecast_date") >= F.lit(str(from_date)).cast("date"))
    return rows.select(
        "region_id", "forecast_date", "predicted_level", "model_version", "horizon_step", "created_at"
    ).orderBy("forecast_date", "created_at", "horizon_step", "model_version").limit(DASHBOARD_FORECASTS)


def rainfall_stats(rainfall: DataFrame) -> DataFrame:
    """Per region: rows, last rain time and the raw total (null and NaN skipped)."""
    return rainfall.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.max("timestamp").alias("last_timestamp"),
        exact_sum("amount_mm").alias("total_mm"),
    )


def system_counts(regions: DataFrame, wells: DataFrame, readings: DataFrame) -> DataFrame:
    """One row: total regions, wells and readings (every delivery counted)."""
    r = regions.agg(F.count(F.lit(1)).alias("total_regions"))
    w = wells.agg(F.count(F.lit(1)).alias("total_wells"))
    g = readings.agg(F.count(F.lit(1)).alias("total_readings"))
    return _one_row_join(_one_row_join(r, w), g)


def iso_utc_millis(ts) -> F.Column:
    """'YYYY-MM-DDTHH:MM:SS.mmmZ' in UTC, milliseconds truncated."""
    micros = F.unix_micros(ts)
    day_micros = micros - F.floor(micros / F.lit(86_400_000_000)) * F.lit(86_400_000_000)
    ms = F.floor(day_micros / 1000)
    return F.concat(
        F.date_format(utc_day(ts), "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(F.floor(ms / 3_600_000).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(ms / 60_000 % 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(ms / 1000 % 60).cast("string"), 2, "0"),
        F.lit("."),
        F.lpad((ms % 1000).cast("bigint").cast("string"), 3, "0"),
        F.lit("Z"),
    )


NEVER = "Never"


def region_stats(regions: DataFrame, wells: DataFrame, readings: DataFrame) -> DataFrame:
    """Wells, readings and last reading time (or 'Never') for every region.

    Both fact tables are pre-aggregated per region (partial aggregation)
    before the joins, so the joins see one row per region.
    """
    w = wells.groupBy("region_id").agg(F.count(F.lit(1)).alias("total_wells"))
    g = readings.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("total_readings"), F.max("timestamp").alias("_last")
    )
    joined = regions.select("region_id").join(w, "region_id", "left").join(g, "region_id", "left")
    return joined.select(
        "region_id",
        F.coalesce(F.col("total_wells"), F.lit(0)).alias("total_wells"),
        F.coalesce(F.col("total_readings"), F.lit(0)).alias("total_readings"),
        F.coalesce(iso_utc_millis(F.col("_last")), F.lit(NEVER)).alias("last_activity"),
    )


def timeline_union(daily_gw: DataFrame, forecasts: DataFrame, region_id: str) -> DataFrame:
    """Observed daily levels and every stored forecast of a region, one axis."""
    history = daily_gw.where(F.col("region_id") == region_id).select(
        "date", F.col("avg_water_level").alias("actual"), F.lit(None).cast("double").alias("predicted")
    )
    fc = forecasts.where(F.col("region_id") == region_id).select(
        F.col("forecast_date").alias("date"),
        F.lit(None).cast("double").alias("actual"),
        F.col("predicted_level").alias("predicted"),
    )
    return history.unionByName(fc)


# Parameters of the published read queries.
SEARCH_READINGS_REGION = "region-007"
SEARCH_RAINFALL_REGION = "region-003"
WELLS_REGION = "region-007"
FORECAST_REGION = "region-005"
TIMELINE_REGION = "region-007"


def run_search_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_readings(
        read_table(spark, source_dir, "water_readings"),
        region_id=SEARCH_READINGS_REGION,
        start=dt.datetime(2024, 1, 1, 0, 0, 0),
        end=dt.datetime(2024, 1, 31, 23, 59, 59),
    )


def run_search_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_rainfall(
        read_table(spark, source_dir, "rainfall"),
        region_id=SEARCH_RAINFALL_REGION,
        start=dt.datetime(2023, 1, 1, 0, 0, 0),
        end=dt.datetime(2024, 12, 31, 23, 59, 59),
        limit=5000,
        descending=True,
    )


def run_readings_by_well(spark: SparkSession, source_dir: str) -> DataFrame:
    readings = read_table(spark, source_dir, "water_readings")
    return readings_by_well(readings, busiest_well(readings))


def run_list_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return list_regions(read_table(spark, source_dir, "regions"), include_inactive=True)


def run_region_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = (
        read_table(spark, source_dir, "region_requests")
        .where(F.col("region_id").isNotNull()).select("region_id").distinct()
    )
    return region_by_id(read_table(spark, source_dir, "regions"), ids)


def run_well_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = (
        read_table(spark, source_dir, "well_requests")
        .where(F.col("action").isin("update", "delete")).select("well_id").distinct()
    )
    return well_by_id(read_table(spark, source_dir, "wells"), ids)


def run_wells_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return wells_by_region(
        read_table(spark, source_dir, "wells"), read_table(spark, source_dir, "regions"), WELLS_REGION
    )


def run_forecasts_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts_by_region(read_table(spark, source_dir, "forecasts"), FORECAST_REGION)


def run_rainfall_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return rainfall_stats(read_table(spark, source_dir, "rainfall"))


def run_system_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return system_counts(
        read_table(spark, source_dir, "regions"),
        read_table(spark, source_dir, "wells"),
        read_table(spark, source_dir, "water_readings"),
    )


def run_region_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_stats(
        read_table(spark, source_dir, "regions"),
        read_table(spark, source_dir, "wells"),
        read_table(spark, source_dir, "water_readings"),
    )


def run_timeline_union(spark: SparkSession, source_dir: str) -> DataFrame:
    gw = daily_groundwater(clean_water_readings(read_table(spark, source_dir, "water_readings")))
    return timeline_union(gw, read_table(spark, source_dir, "forecasts"), TIMELINE_REGION)


SEARCH_READINGS_SQL = """
WITH m AS (
  SELECT reading_id, well_id, region_id, "timestamp", water_level, source FROM water_readings
  WHERE region_id = 'region-007'
    AND "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 23:59:59+00')
SELECT *, (SELECT count(*) FROM m) AS total_matching
FROM m ORDER BY "timestamp", reading_id LIMIT 500
"""

SEARCH_RAINFALL_SQL = """
SELECT rain_id, region_id, "timestamp", amount_mm, source FROM rainfall
WHERE region_id = 'region-003'
  AND "timestamp" BETWEEN TIMESTAMPTZ '2023-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 23:59:59+00'
ORDER BY "timestamp" DESC, rain_id DESC LIMIT 2000
"""

READINGS_BY_WELL_SQL = """
WITH hot AS (
  SELECT well_id FROM water_readings GROUP BY well_id ORDER BY count(*) DESC, well_id LIMIT 1)
SELECT reading_id, well_id, region_id, "timestamp", water_level, source
FROM water_readings WHERE well_id = (SELECT well_id FROM hot)
ORDER BY "timestamp" DESC, reading_id DESC LIMIT 100
"""

LIST_REGIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY is_active DESC, state, region_id) AS INTEGER) AS position,
       region_id, name, state, critical_level, is_active
FROM regions
"""

REGION_BY_ID_SQL = """
SELECT q.region_id, r.region_id IS NOT NULL AS found, r.name, r.state, r.critical_level, r.is_active
FROM (SELECT DISTINCT region_id FROM region_requests WHERE region_id IS NOT NULL) q
LEFT JOIN regions r ON r.region_id = q.region_id
"""

WELL_BY_ID_SQL = """
SELECT q.well_id, w.well_id IS NOT NULL AS found, w.region_id, w.depth, w.status
FROM (SELECT DISTINCT well_id FROM well_requests WHERE action IN ('update', 'delete')) q
LEFT JOIN wells w ON w.well_id = q.well_id
"""

WELLS_BY_REGION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY status ASC NULLS FIRST, well_id) AS INTEGER) AS position,
       well_id, region_id, depth, status
FROM wells WHERE region_id = 'region-007'
"""

FORECASTS_BY_REGION_SQL = """
SELECT region_id, forecast_date, predicted_level, model_version, horizon_step, created_at
FROM forecasts WHERE region_id = 'region-005'
ORDER BY forecast_date, created_at, horizon_step, model_version LIMIT 14
"""

RAINFALL_STATS_SQL = """
SELECT region_id, count(*) AS reading_count, max("timestamp") AS last_timestamp,
       sum(CASE WHEN CAST(amount_mm AS VARCHAR) IN ('nan', '-nan') THEN NULL
                ELSE TRY_CAST(amount_mm AS DECIMAL(38,10)) END)::DOUBLE AS total_mm
FROM rainfall GROUP BY region_id
"""

SYSTEM_COUNTS_SQL = """
SELECT (SELECT count(*) FROM regions) AS total_regions,
       (SELECT count(*) FROM wells) AS total_wells,
       (SELECT count(*) FROM water_readings) AS total_readings
"""

REGION_STATS_SQL = """
SELECT r.region_id,
       coalesce((SELECT count(*) FROM wells w WHERE w.region_id = r.region_id), 0) AS total_wells,
       coalesce(g.n, 0) AS total_readings,
       coalesce(strftime(timezone('UTC', g.last_ts), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', 'Never')
         AS last_activity
FROM regions r
LEFT JOIN (SELECT region_id, count(*) AS n, max("timestamp") AS last_ts
           FROM water_readings GROUP BY region_id) g ON g.region_id = r.region_id
"""


TIMELINE_UNION_SQL = f"""
SELECT date, avg_water_level AS actual, CAST(NULL AS DOUBLE) AS predicted
FROM ({DAILY_GROUNDWATER_SQL}) WHERE region_id = 'region-007'
UNION ALL
SELECT forecast_date, NULL, predicted_level FROM forecasts WHERE region_id = 'region-007'
"""
