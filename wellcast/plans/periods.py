"""Monthly and yearly reports from stored daily partial results.

For each region and day the sums, extremes and a sketch of the reporting wells
are stored, and all of these can be added up. So a report over any range of
dates reads one small row per region and day, and a new load adds its own
partial results without a look at earlier measurements.

The partial results lie under ``daily_partials/load_id=<load>/``; the stored
tables count as the load ``stored``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.numbers import nan_to_null
from wellcast.operators.cleaning import clean_rainfall, clean_water_readings
from wellcast.plans.ingest import LOADS
from wellcast.session import new_work_dir
from wellcast.sinks.tables import table_exists
from wellcast.sources.tables import read_table

PARTIALS = "daily_partials"
STORED = "stored"
# The logarithm of a sketch's size; its standard error is below one per cent.
SKETCH_SIZE = 14
_KEY = ["region_id", "date"]


def level_partials_of_days(clean_readings: DataFrame) -> DataFrame:
    """Partial results of cleaned readings by region and day."""
    level = nan_to_null("water_level")
    return clean_readings.groupBy(*_KEY).agg(
        F.count(level).alias("readings"), F.sum(level).alias("level_sum"), F.min(level).alias("lowest"), F.max(level).alias("highest"),
        F.hll_sketch_agg("well_id", F.lit(SKETCH_SIZE)).alias("wells"), F.lit(None).cast("double").alias("rain_mm"),
    )


def rain_partials_of_days(clean_rain: DataFrame) -> DataFrame:
    """Partial results of cleaned rain rows by region and day; 0 when all amounts are NaN."""
    # An empty sketch, as sketches can only be merged with those of their size.
    no_wells = F.hll_sketch_agg(F.lit(None).cast("string"), F.lit(SKETCH_SIZE)).alias("wells")
    rain = clean_rain.groupBy(*_KEY).agg(no_wells, F.coalesce(F.sum(nan_to_null("amount_mm")), F.lit(0.0)).alias("rain_mm"))
    missing = {"readings": "long", "level_sum": "double", "lowest": "double", "highest": "double"}
    return rain.select(*_KEY, *[F.lit(None).cast(kind).alias(name) for name, kind in missing.items()], "wells", "rain_mm")


def period_report(partials: DataFrame, regions: DataFrame) -> DataFrame:
    """Months and years of every region, every state and the whole network (area ``all``).

    Only known regions count. The number of reporting wells is an estimate.
    """
    merged = [
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), F.sum("level_sum").alias("level_sum"), F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"), F.hll_union_agg("wells").alias("wells"), F.sum("rain_mm").alias("rain_mm"),
    ]
    months = partials.groupBy("region_id", F.trunc("date", "month").alias("month")).agg(*merged).join(regions.select("region_id", "state"), "region_id")
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("month", p).alias("period_start")) for p in ("month", "year")])
    areas = F.array(*[
        F.struct(F.lit(kind).alias("area_type"), area.alias("area")) for kind, area in (("region", F.col("region_id")), ("state", F.col("state")), ("all", F.lit("all")))
    ])
    spread = months.select("*", F.inline(periods)).select("*", F.inline(areas))
    keys = ["period_type", "period_start", "area_type", "area"]
    return spread.groupBy(*keys).agg(*merged).select(
        *keys, "readings", F.try_divide("level_sum", "readings").alias("mean_level"), F.col("lowest").alias("lowest_level"), F.col("highest").alias("highest_level"),
        "rain_mm", F.hll_sketch_estimate("wells").alias("reporting_wells"),
    )


def _add_partials(readings: DataFrame | None, rainfall: DataFrame | None, load_id: str, path: str) -> None:
    parts = [level_partials_of_days(clean_water_readings(readings))] if readings is not None else []
    parts += [rain_partials_of_days(clean_rainfall(rainfall))] if rainfall is not None else []
    both = parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
    both.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(path)


def period_report_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Add the partial results of new loads, and report all months and years."""
    path = f"{out_dir}/{PARTIALS}"
    if not table_exists(spark, path):
        _add_partials(read_table(spark, source_dir, "water_readings"), read_table(spark, source_dir, "rainfall"), STORED, path)
    if table_exists(spark, f"{out_dir}/{LOADS}"):
        loads = spark.read.parquet(f"{out_dir}/{LOADS}").select("load_id").distinct()
        # One row per load; each is small against the stored tables.
        for row in loads.join(spark.read.parquet(path).select("load_id").distinct(), "load_id", "left_anti").collect():
            new = [
                spark.read.parquet(f"{out_dir}/{t}").where(F.col("load_id") == row.load_id) if table_exists(spark, f"{out_dir}/{t}") else None
                for t in ("water_readings", "rainfall")
            ]
            _add_partials(*new, row.load_id, path)
    return period_report(spark.read.parquet(path), read_table(spark, source_dir, "regions"))


def run_period_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return period_report_job(spark, source_dir, new_work_dir(spark, "period-report"))


PERIOD_REPORT_SQL = """
WITH levels AS (
  SELECT region_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, well_id,
         CASE WHEN CAST(water_level AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE water_level END AS level, NULL::DOUBLE AS rain
  FROM water_readings WHERE well_id <> '' AND region_id <> '' AND water_level IS NOT NULL AND "timestamp" IS NOT NULL),
amounts AS (
  SELECT region_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, NULL AS well_id, NULL::DOUBLE AS level,
         CASE WHEN CAST(amount_mm AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE amount_mm END AS rain
  FROM rainfall WHERE region_id <> '' AND amount_mm >= 0 AND "timestamp" IS NOT NULL),
known AS (SELECT m.*, r.state FROM (SELECT * FROM levels UNION ALL SELECT * FROM amounts) m JOIN regions r USING (region_id)),
periods AS (
  SELECT *, 'month' AS period_type, date_trunc('month', date)::DATE AS period_start FROM known
  UNION ALL SELECT *, 'year', date_trunc('year', date)::DATE FROM known),
areas AS (
  SELECT *, 'region' AS area_type, region_id AS area FROM periods
  UNION ALL SELECT *, 'state', state FROM periods UNION ALL SELECT *, 'all', 'all' FROM periods)
SELECT period_type, period_start, area_type, area, count(level) AS readings, avg(level) AS mean_level, min(level) AS lowest_level,
       max(level) AS highest_level, sum(rain) AS rain_mm, count(DISTINCT well_id) AS reporting_wells
FROM areas GROUP BY ALL
"""
