"""From change requests and uploads to the daily record, in one job.

Each stage reads what the earlier ones left in the warehouse, and each takes in
only what is new. So a rerun changes nothing, and a later run aggregates only
the days that new measurements touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.timeparse import utc_day
from wellcast.operators.aggregates import with_region_details
from wellcast.plans import daily
from wellcast.plans.changes import region_changes_job, well_changes_job
from wellcast.plans.ingest import ENTRY_TIME, LOADS, ingest_rainfall, ingest_readings
from wellcast.plans.warehouse import dimension
from wellcast.session import checkpointed, new_work_dir
from wellcast.sinks.tables import current_version, read_current, table_exists
from wellcast.sources.tables import read_table

# Loads that the daily tables include.
INCLUDED = "included_loads"


def bring_up_to_date(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Aggregate the days of all loads that the daily tables don't include yet.

    The loads are noted once the tables are written. A run that stops before
    that is repeated by the next one, with the same result. At most one value
    per calendar day reaches the driver.
    """
    pending = None
    if table_exists(spark, f"{out_dir}/{LOADS}"):
        pending = spark.read.parquet(f"{out_dir}/{LOADS}").select("load_id").distinct()
        if table_exists(spark, f"{out_dir}/{INCLUDED}"):
            pending = pending.join(spark.read.parquet(f"{out_dir}/{INCLUDED}"), "load_id", "left_anti")
        pending = checkpointed(pending)
    days = set()
    if current_version(spark, f"{out_dir}/{daily.FEATURES}") is None:
        days = None
    elif pending is not None:
        for table in ("water_readings", "rainfall"):
            if table_exists(spark, f"{out_dir}/{table}"):
                rows = spark.read.parquet(f"{out_dir}/{table}").join(pending, "load_id", "left_semi")
                days |= {r.day for r in rows.select(utc_day("timestamp").alias("day")).distinct().collect()}
    daily.refresh_daily_tables(spark, source_dir, out_dir, days if days is None else sorted(days))
    if pending is not None:
        pending.coalesce(1).write.mode("append").parquet(f"{out_dir}/{INCLUDED}")


def daily_record(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Stored daily statistics of known regions with names, completeness and rain totals."""
    regions, wells = (dimension(spark, source_dir, out_dir, t) for t in ("regions", "wells"))
    rain = read_current(spark, f"{out_dir}/{daily.RAINFALL}").select("region_id", "date", "total_rainfall_mm")
    return with_region_details(daily.read_groundwater(spark, out_dir), regions, wells).join(rain, ["region_id", "date"], "left")


def ingest_rebuild_job(spark: SparkSession, source_dir: str, out_dir: str, arrived_at: Column | None = None) -> DataFrame:
    """Apply requests, take in uploaded lines and bring the daily record up to date.

    Lines without a time count from ``arrived_at``, by default now. Returns
    the daily record of all days.
    """
    region_changes_job(spark, source_dir, out_dir)
    well_changes_job(spark, source_dir, out_dir)
    arrival = F.current_timestamp() if arrived_at is None else arrived_at
    lines = {t: read_table(spark, source_dir, t).withColumn("arrived_at", arrival) for t in ("reading_uploads", "rainfall_uploads")}
    ingest_readings(lines["reading_uploads"], dimension(spark, source_dir, out_dir, "wells"), out_dir)
    ingest_rainfall(lines["rainfall_uploads"], dimension(spark, source_dir, out_dir, "regions"), out_dir)
    bring_up_to_date(spark, source_dir, out_dir)
    return daily_record(spark, source_dir, out_dir)


def run_ingest_rebuild_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_rebuild_job(spark, source_dir, new_work_dir(spark, "rebuild"), F.lit(ENTRY_TIME).cast("timestamp"))
