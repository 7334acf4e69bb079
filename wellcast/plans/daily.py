"""Nightly and backfill jobs for the daily regional tables.

Layout of the output folder ``out_dir``:

* ``daily_region_groundwater/`` daily level statistics, with names and completeness where the
  regional aggregation wrote the day
* ``daily_region_rainfall/`` daily rain totals
* ``region_feature_store/`` model features
* ``job_audit/``                          raw and cleaned row counts per run
* ``skipped_regions/``                    readings of unknown regions per run

The jobs also read from it: committed uploads and the newest regions and wells
(see :mod:`wellcast.plans.warehouse`).

All jobs are one lazy plan per output: read (filter and columns pushed to
Parquet) -> clean -> aggregate per (region, day) -> join -> per-region
windows over daily rows -> write the requested days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wellcast import schemas
from wellcast.operators.aggregates import (
    DAILY_GROUNDWATER_SQL,
    DAILY_RAINFALL_SQL,
    GROUNDWATER_STATS,
    REGION_DAY_FULL_SQL,
    WELL_DAY_KEY,
    daily_groundwater,
    daily_groundwater_sql,
    daily_rainfall,
    daily_rainfall_sql,
    level_partials,
    level_stats,
    region_day_full,
)
from wellcast.operators.cleaning import clean_counts, clean_rainfall, clean_water_readings
from wellcast.operators.features import (
    HISTORY_ROWS,
    joined_region_days,
    region_features,
    region_features_sql,
)
from wellcast.plans.warehouse import dimension, measurements
from wellcast.session import checkpointed, new_work_dir, run_together
from wellcast.sinks.tables import overwrite_days, read_current, upsert, write_version
from wellcast.sources.tables import read_table, scan_rainfall_window, scan_readings_window

GROUNDWATER = "daily_region_groundwater"
RAINFALL = "daily_region_rainfall"
FEATURES = "region_feature_store"
AUDIT = "job_audit"
SKIPPED = "skipped_regions"
_MEASURED = {
    "water_readings": ["reading_id", "well_id", "region_id", "timestamp", "water_level", "source"],
    "rainfall": ["rain_id", "region_id", "timestamp", "amount_mm", "source"],
}


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _window_inputs(spark: SparkSession, source_dir: str, out_dir: str, start: dt.date, end: dt.date):
    """Stored and uploaded readings and rain with timestamp in [start 00:00, end 00:00) UTC."""
    readings = measurements(
        spark, source_dir, out_dir, "water_readings", partial(scan_readings_window, start=start, end=end)
    )
    rainfall = measurements(spark, source_dir, out_dir, "rainfall", partial(scan_rainfall_window, start=start, end=end))
    return readings, rainfall


def _with_ids(readings: DataFrame, rainfall: DataFrame) -> tuple[DataFrame, DataFrame]:
    # The cleaners key rows by their ids; window scans carry only job columns.
    return (
        readings.withColumn("reading_id", F.lit(None).cast("bigint")),
        rainfall.withColumn("rain_id", F.lit(None).cast("bigint")),
    )


def _record_audit(spark: SparkSession, out_dir: str, run: str, readings: DataFrame, rainfall: DataFrame) -> None:
    counts = clean_counts(readings, rainfall).withColumn("run", F.lit(run)).withColumn(
        "recorded_at", F.current_timestamp()
    )
    counts.coalesce(1).write.mode("append").parquet(f"{out_dir}/{AUDIT}")


def write_daily_tables(
    spark: SparkSession, out_dir: str, days: list, gw: DataFrame, rain: DataFrame, feats: DataFrame
) -> None:
    """Replace ``days`` in the three daily tables.

    The tables are independent, so their writes are concurrent Spark jobs.
    """
    run_together(*[
        partial(overwrite_days, spark, df, f"{out_dir}/{name}", days)
        for df, name in [(gw, GROUNDWATER), (rain, RAINFALL), (feats, FEATURES)]
    ])


def complete_history_features(gw: DataFrame, rain: DataFrame, regions: DataFrame) -> DataFrame:
    """Feature rows whose 8 previous joined rows are the 8 previous days.

    This is exactly the set of rows the nightly job can produce from its
    nine-day window, so a backfill built from it equals the nightly runs.
    """
    joined = joined_region_days(gw, rain)
    w = Window.partitionBy("region_id").orderBy("date")
    complete = joined.withColumn(
        "_first", F.lag("date", HISTORY_ROWS).over(w)
    ).select("region_id", "date", (F.col("_first") == F.date_sub("date", HISTORY_ROWS)).alias("_ok"))
    feats = region_features(gw, rain, regions)
    return feats.join(complete.where("_ok").select("region_id", "date"), ["region_id", "date"], "left_semi")


def daily_summary_job(spark: SparkSession, source_dir: str, out_dir: str, day) -> DataFrame:
    """Nightly job for day D: read [D-8, D+1), write day D of the three tables.

    Returns the feature rows of D as written. Rerunning D gives identical
    tables; a day whose result is empty is cleared.
    """
    d = _day(day)
    start, end = d - dt.timedelta(days=HISTORY_ROWS), d + dt.timedelta(days=1)
    raw_readings, raw_rain = _with_ids(*_window_inputs(spark, source_dir, out_dir, start, end))
    regions = dimension(spark, source_dir, out_dir, "regions")
    # The window's daily aggregates feed both the writes and the features:
    # materialise them once (one row per region and day).
    gw = checkpointed(daily_groundwater(clean_water_readings(raw_readings)))
    rain = checkpointed(daily_rainfall(clean_rainfall(raw_rain)))
    feats = region_features(gw, rain, regions)
    write_daily_tables(spark, out_dir, [d], gw, rain, feats)
    _record_audit(spark, out_dir, f"daily:{d.isoformat()}:{uuid.uuid4().hex[:8]}", raw_readings, raw_rain)
    return read_features(spark, out_dir).where(F.col("date") == F.lit(d.isoformat()).cast("date"))


def rerun_days(spark: SparkSession, source_dir: str, out_dir: str, days: list) -> None:
    """Rewrite the three daily tables for the given days in one pass.

    Inputs are read once for [first day - 8, last day + 1); each day's
    partitions equal what the nightly job writes for it.
    """
    wanted = sorted(_day(d) for d in days)
    start, end = wanted[0] - dt.timedelta(days=HISTORY_ROWS), wanted[-1] + dt.timedelta(days=1)
    raw_readings, raw_rain = _with_ids(*_window_inputs(spark, source_dir, out_dir, start, end))
    regions = dimension(spark, source_dir, out_dir, "regions")
    gw = checkpointed(daily_groundwater(clean_water_readings(raw_readings)))
    rain = checkpointed(daily_rainfall(clean_rainfall(raw_rain)))
    feats = complete_history_features(gw, rain, regions)
    write_daily_tables(spark, out_dir, wanted, gw, rain, feats)
    _record_audit(
        spark, out_dir, f"rerun:{wanted[0]}:{wanted[-1]}:{uuid.uuid4().hex[:8]}", raw_readings, raw_rain
    )


def refresh_daily_tables(spark: SparkSession, source_dir: str, out_dir: str, days: list | None = None) -> None:
    """Bring the daily tables up to date with new measurements on ``days``, by default on all.

    Only those days are aggregated anew. The features look back over several
    days and use the current critical levels, so they are derived again from
    the daily tables, which are small.
    """
    if days is None:
        readings, rain = (measurements(spark, source_dir, out_dir, t, lambda rows: rows.select(*columns)) for t, columns in _MEASURED.items())
        run_together(
            partial(write_version, spark, daily_groundwater(clean_water_readings(readings)), f"{out_dir}/{GROUNDWATER}"),
            partial(write_version, spark, daily_rainfall(clean_rainfall(rain)), f"{out_dir}/{RAINFALL}"),
        )
    elif days:
        readings, rain = _with_ids(*_window_inputs(spark, source_dir, out_dir, min(days), max(days) + dt.timedelta(days=1)))
        run_together(
            partial(overwrite_days, spark, daily_groundwater(clean_water_readings(readings)), f"{out_dir}/{GROUNDWATER}", days),
            partial(overwrite_days, spark, daily_rainfall(clean_rainfall(rain)), f"{out_dir}/{RAINFALL}", days),
        )
    gw, rain = read_groundwater(spark, out_dir), read_current(spark, f"{out_dir}/{RAINFALL}")
    write_version(spark, complete_history_features(gw, rain, dimension(spark, source_dir, out_dir, "regions")), f"{out_dir}/{FEATURES}")


def backfill_daily_summary(spark: SparkSession, source_dir: str, out_dir: str, first, last) -> DataFrame:
    """Rebuild the three daily tables for every day in [first, last] in one pass.

    Each day's partitions equal what the nightly job writes for that day:
    inputs reach 8 days before ``first``. Days outside the range are not
    touched; days in the range without rows are cleared. A rerun (also after
    an interrupted run) rewrites the same partitions.
    """
    a, b = _day(first), _day(last)
    rerun_days(spark, source_dir, out_dir, _days(a, b))
    return read_features(spark, out_dir).where(
        F.col("date").between(F.lit(a.isoformat()).cast("date"), F.lit(b.isoformat()).cast("date"))
    )


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_current(spark, f"{out_dir}/{FEATURES}")
    return df.select(*[f.name for f in schemas.REGION_FEATURES.fields])


def read_groundwater(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_current(spark, f"{out_dir}/{GROUNDWATER}")
    return df.select(*[f.name for f in schemas.DAILY_GROUNDWATER.fields])


def groundwater_aggregation_job(spark: SparkSession, source_dir: str, out_dir: str, day) -> DataFrame:
    """Full regional record for day D, upserted into the daily groundwater table.

    Readings of regions missing from the region table are reported in
    ``skipped_regions`` instead of being dropped silently.
    """
    d = _day(day)
    readings, _ = _window_inputs(spark, source_dir, out_dir, d, d + dt.timedelta(days=1))
    readings = readings.withColumn("reading_id", F.lit(None).cast("bigint"))
    regions = dimension(spark, source_dir, out_dir, "regions")
    wells = dimension(spark, source_dir, out_dir, "wells")
    clean = clean_water_readings(readings)
    record = region_day_full(clean, regions, wells).where(
        F.col("date") == F.lit(d.isoformat()).cast("date")
    )
    record = checkpointed(record.select(*[f.name for f in schemas.REGION_DAY_FULL.fields]))
    upsert(spark, record, f"{out_dir}/{GROUNDWATER}", ["region_id", "date"])
    skipped = (
        clean.join(regions.select("region_id"), "region_id", "left_anti")
        .groupBy("region_id", "date").agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("recorded_at", F.current_timestamp())
    )
    skipped.coalesce(1).write.mode("append").parquet(f"{out_dir}/{SKIPPED}")
    return record


def late_readings_restatement(readings: DataFrame, run_hour_utc: int = 2) -> DataFrame:
    """Region-days whose nightly aggregate missed readings loaded after the run.

    The run for day D is at D+1 ``run_hour_utc``:00 UTC. ``changed`` tells
    whether the aggregate from on-time readings differs in any column from
    the one from all readings, or is missing. One scan of the readings: the
    per-(region, day, well) partials carry both versions side by side.
    """
    clean = clean_water_readings(readings, keep=("loaded_at",))
    run_at = F.timestamp_micros(
        (F.unix_date("date").cast("bigint") + 1) * F.lit(86_400_000_000)
        + F.lit(run_hour_utc * 3_600_000_000)
    )
    late = F.col("loaded_at") > run_at
    on_time_level = F.when(~late, F.col("water_level"))
    per_well = clean.groupBy(*WELL_DAY_KEY).agg(
        *level_partials(F.col("water_level")),
        *level_partials(on_time_level, "o_"),
        F.count_if(late).alias("late"),
        F.count_if(~late).alias("o_rows"),
    )
    per_day = per_well.groupBy("region_id", "date").agg(
        F.sum("late").alias("late_rows"),
        F.sum("o_rows").alias("_on_time_rows"),
        *level_stats(),
        *level_stats("o_", rows=F.col("o_rows")),
    ).where(F.col("late_rows") > 0)
    same = F.col("_on_time_rows") > 0
    for c in GROUNDWATER_STATS:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    return per_day.select("region_id", "date", "late_rows", (~same).alias("changed"))


# Parameters of the published job runs.
NIGHTLY_DAY = dt.date(2024, 6, 15)
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
AGGREGATION_DAY = dt.date(2024, 3, 1)


def run_daily_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_summary_job(spark, source_dir, new_work_dir(spark, "daily"), NIGHTLY_DAY)


def run_backfill_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfill_daily_summary(
        spark, source_dir, new_work_dir(spark, "backfill"), BACKFILL_FIRST, BACKFILL_LAST
    )


def run_groundwater_aggregation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return groundwater_aggregation_job(spark, source_dir, new_work_dir(spark, "gw-agg"), AGGREGATION_DAY)


def run_late_readings_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_readings_restatement(read_table(spark, source_dir, "water_readings"))


def _sqls():
    nightly = region_features_sql(
        daily_groundwater_sql("2024-06-07", "2024-06-16"), daily_rainfall_sql("2024-06-07", "2024-06-16")
    )
    full = region_features_sql(DAILY_GROUNDWATER_SQL, DAILY_RAINFALL_SQL)
    backfill = f"""
WITH f AS ({full}),
j AS (
  SELECT gw.region_id, gw.date,
         lag(gw.date, 8) OVER (PARTITION BY gw.region_id ORDER BY gw.date) AS first_date
  FROM ({DAILY_GROUNDWATER_SQL}) gw
  JOIN ({DAILY_RAINFALL_SQL}) rf ON rf.region_id = gw.region_id AND rf.date = gw.date)
SELECT f.* FROM f JOIN j ON j.region_id = f.region_id AND j.date = f.date
WHERE j.first_date = f.date - 8 AND f.date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
"""
    return (
        f"SELECT * FROM ({nightly}) WHERE date = DATE '2024-06-15'",
        backfill,
        f"SELECT * FROM ({REGION_DAY_FULL_SQL}) WHERE date = DATE '2024-03-01'",
    )


DAILY_SUMMARY_JOB_SQL, BACKFILL_DAILY_SUMMARY_SQL, GROUNDWATER_AGGREGATION_JOB_SQL = _sqls()


def _late_sql() -> str:
    stats = """
      round_even(CAST(avg(TRY_CAST(lvl AS DECIMAL(38,10))) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_l,
      round_even(min(lvl), 2) AS min_l, round_even(max(lvl), 2) AS max_l,
      count(lvl) AS n, count(DISTINCT well_id) AS wells"""
    return f"""
WITH c AS (
  SELECT region_id, well_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN CAST(water_level AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE water_level END AS lvl,
         timezone('UTC', loaded_at) AS loaded
  FROM water_readings
  WHERE well_id <> '' AND region_id <> '' AND water_level IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, loaded > CAST(date AS TIMESTAMP) + INTERVAL 26 HOUR AS late FROM c),
k AS (SELECT region_id, date, count(*) AS late_rows FROM f WHERE late GROUP BY region_id, date),
a AS (SELECT region_id, date, {stats} FROM f GROUP BY region_id, date),
o AS (SELECT region_id, date, {stats} FROM f WHERE NOT late GROUP BY region_id, date)
SELECT k.region_id, k.date, k.late_rows,
       NOT (o.region_id IS NOT NULL
            AND a.avg_l IS NOT DISTINCT FROM o.avg_l AND a.min_l IS NOT DISTINCT FROM o.min_l
            AND a.max_l IS NOT DISTINCT FROM o.max_l AND a.n = o.n AND a.wells = o.wells) AS changed
FROM k JOIN a ON a.region_id = k.region_id AND a.date = k.date
LEFT JOIN o ON o.region_id = k.region_id AND o.date = k.date
"""


LATE_READINGS_RESTATEMENT_SQL = _late_sql()
