"""Cleaning of stored readings and rain rows into day-keyed rows.

Both cleaners are narrow projections plus filters: no shuffle, fully inside
whole-stage code generation, and the filters on ``well_id`` / ``region_id`` /
values are pushed to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.functions.timeparse import utc_day
from wellcast.sources.tables import read_table

UNKNOWN_SOURCE = "unknown"
MEASUREMENT = ["well_id", "region_id", "timestamp", "water_level", "source"]


def _present(name: str):
    """Non-null and not the empty string (a value of spaces counts as present)."""
    c = F.col(name)
    return c.isNotNull() & (c != "")


def clean_water_readings(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep readings with a well, a region and a level; key them by UTC day.

    NaN, negative and sentinel levels and repeated deliveries are kept; the
    aggregates decide what to do with them. ``keep`` names extra input
    columns to carry along (for example ``loaded_at``).
    """
    return readings.where(
        _present("well_id")
        & _present("region_id")
        & F.col("water_level").isNotNull()
        & F.col("timestamp").isNotNull()
    ).select(
        "reading_id",
        utc_day("timestamp").alias("date"),
        "region_id",
        "well_id",
        "water_level",
        F.coalesce(F.col("source"), F.lit(UNKNOWN_SOURCE)).alias("source"),
        *keep,
    )


def mark_redeliveries(readings: DataFrame) -> DataFrame:
    """The readings, each with what its measurement's deliveries have in common.

    Rows that agree in :data:`MEASUREMENT` are deliveries of one measurement;
    null agrees with null and NaN with NaN. ``delivery`` numbers them from the
    first (earliest load, then smallest id; loads without a time come last).
    """
    level = F.col("water_level")
    # -0.0 is the same level as 0.0.
    readings = readings.withColumn("water_level", F.when(level == 0, 0.0).otherwise(level))
    ordered = Window.partitionBy(*MEASUREMENT).orderBy(F.col("loaded_at").asc_nulls_last(), "reading_id")
    every = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return readings.select(
        "reading_id", *MEASUREMENT, "loaded_at",
        F.row_number().over(ordered).alias("delivery"),
        F.first("reading_id").over(every).alias("kept_reading_id"),
        F.count(F.lit(1)).over(every).alias("deliveries"),
        F.max("loaded_at").over(every).alias("last_loaded_at"),
    )


def collapse_redeliveries(marked: DataFrame) -> DataFrame:
    """Each measurement once, so that one delivered again does not weigh twice in averages.

    The first delivery stays, with the number of deliveries and the time of the last one.
    """
    return marked.where("delivery = 1").select("reading_id", *MEASUREMENT, "loaded_at", "deliveries", "last_loaded_at")


def removed_redeliveries(marked: DataFrame) -> DataFrame:
    """(reading_id, kept_reading_id) of the deliveries that :func:`collapse_redeliveries` drops."""
    return marked.where("delivery > 1 and not reading_id <=> kept_reading_id").select("reading_id", "kept_reading_id")


def clean_rainfall(rainfall: DataFrame) -> DataFrame:
    """Keep rain rows with a region and a non-negative amount (NaN is kept)."""
    amount = F.col("amount_mm")
    return rainfall.where(
        _present("region_id")
        & amount.isNotNull()
        & (F.isnan(amount) | (amount >= 0))
        & F.col("timestamp").isNotNull()
    ).select(
        "rain_id",
        utc_day("timestamp").alias("date"),
        "region_id",
        "amount_mm",
        F.coalesce(F.col("source"), F.lit(UNKNOWN_SOURCE)).alias("source"),
    )


def clean_counts(readings: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Raw and cleaned row counts per input, for the job's audit log.

    One scan per input: the kept condition is evaluated as a conditional
    count next to the total.
    """
    def counts(raw: DataFrame, kept_cond, name: str) -> DataFrame:
        return raw.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(kept_cond).alias("clean_rows"),
        ).select(
            F.lit(name).alias("input"),
            "raw_rows",
            "clean_rows",
            (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
        )

    reading_kept = (
        _present("well_id") & _present("region_id")
        & F.col("water_level").isNotNull() & F.col("timestamp").isNotNull()
    )
    amount = F.col("amount_mm")
    rain_kept = (
        _present("region_id") & amount.isNotNull()
        & (F.isnan(amount) | (amount >= 0)) & F.col("timestamp").isNotNull()
    )
    return counts(readings, F.coalesce(reading_kept, F.lit(False)), "water_readings").unionByName(
        counts(rainfall, F.coalesce(rain_kept, F.lit(False)), "rainfall")
    )


def run_clean_water_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_water_readings(read_table(spark, source_dir, "water_readings"))


def run_clean_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_rainfall(read_table(spark, source_dir, "rainfall"))


def run_clean_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_counts(
        read_table(spark, source_dir, "water_readings"),
        read_table(spark, source_dir, "rainfall"),
    )


# DuckDB statements of the same results, used by the tests as an independent
# check. Day keys: the UTC date of the instant.
CLEAN_WATER_READINGS_SQL = """
SELECT reading_id,
       CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       region_id, well_id, water_level,
       coalesce(source, 'unknown') AS source
FROM water_readings
WHERE well_id IS NOT NULL AND well_id <> ''
  AND region_id IS NOT NULL AND region_id <> ''
  AND water_level IS NOT NULL AND "timestamp" IS NOT NULL
"""

CLEAN_RAINFALL_SQL = """
SELECT rain_id,
       CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       region_id, amount_mm,
       coalesce(source, 'unknown') AS source
FROM rainfall
WHERE region_id IS NOT NULL AND region_id <> ''
  AND amount_mm IS NOT NULL AND (isnan(amount_mm) OR amount_mm >= 0)
  AND "timestamp" IS NOT NULL
"""

CLEAN_COUNTS_SQL = f"""
SELECT 'water_readings' AS input,
       (SELECT count(*) FROM water_readings) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_WATER_READINGS_SQL})) AS clean_rows,
       (SELECT count(*) FROM water_readings)
         - (SELECT count(*) FROM ({CLEAN_WATER_READINGS_SQL})) AS dropped_rows
UNION ALL
SELECT 'rainfall',
       (SELECT count(*) FROM rainfall),
       (SELECT count(*) FROM ({CLEAN_RAINFALL_SQL})),
       (SELECT count(*) FROM rainfall) - (SELECT count(*) FROM ({CLEAN_RAINFALL_SQL}))
"""

COLLAPSE_REDELIVERIES_SQL = """
SELECT first(reading_id ORDER BY loaded_at NULLS LAST, reading_id) AS reading_id,
       well_id, region_id, timestamp, water_level, source,
       min(loaded_at) AS loaded_at, count(*) AS deliveries, max(loaded_at) AS last_loaded_at
FROM water_readings GROUP BY well_id, region_id, timestamp, water_level, source
"""
