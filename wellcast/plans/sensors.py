"""Jobs on single wells: quarantine of faulty levels, and a store of readings laid out by well."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators.cleaning import clean_water_readings
from wellcast.operators.sensors import corrected_region_days, mark_faulty_levels, well_spreads
from wellcast.session import checkpointed, new_work_dir, run_together
from wellcast.sinks.tables import read_current, write_version
from wellcast.sources.tables import read_table

FAULTY_READINGS = "faulty_readings"
CORRECTED_DAYS = "corrected_region_days"
# Folders of a reading store; each well belongs to one.
WELL_GROUPS = 256
GROUP = "well_group"


def sensor_fault_job(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine faulty levels and write a corrected record of all region-days.

    Returns the region-days that faulty readings distorted, with the mean level
    before and after. The quarantine holds each faulty reading with its well's median.
    """
    clean = clean_water_readings(readings)
    marked = mark_faulty_levels(clean, checkpointed(well_spreads(clean)))
    run_together(
        lambda: write_version(spark, marked.where("faulty").drop("faulty"), f"{out_dir}/{FAULTY_READINGS}"),
        lambda: write_version(spark, corrected_region_days(marked), f"{out_dir}/{CORRECTED_DAYS}"),
    )
    days = read_current(spark, f"{out_dir}/{CORRECTED_DAYS}")
    return days.where("faulty_readings > 0").select("region_id", "date", "faulty_readings", "avg_with_faults", "avg_water_level")


def write_reading_store(readings: DataFrame, path: str) -> None:
    """Add readings to the store at ``path``, laid out so that one well can be read alone.

    Rows are dealt by ranges of well and time, so a well with very many readings
    fills several files, each with its own span of time. A well's folder follows
    from its id; inside, row statistics and a bloom filter lead to its rows.
    """
    order = [GROUP, "well_id", "timestamp"]
    grouped = readings.withColumn(GROUP, F.pmod(F.crc32(F.coalesce("well_id", F.lit("")).cast("binary")), F.lit(WELL_GROUPS)).cast("int"))
    writer = grouped.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy(GROUP)
    writer.option("parquet.bloom.filter.enabled#well_id", "true").parquet(path)


def well_history(spark: SparkSession, path: str, well_id: str) -> DataFrame:
    """All stored readings of one well; only its folder is listed and read."""
    group = zlib.crc32(well_id.encode()) % WELL_GROUPS
    return spark.read.parquet(path).where((F.col(GROUP) == group) & (F.col("well_id") == well_id)).drop(GROUP)


def stored_wells(spark: SparkSession, path: str) -> DataFrame:
    """What the store holds of each well: readings, their first and last time, and the files they lie in."""
    rows = spark.read.parquet(path).select("well_id", "timestamp", F.col("_metadata.file_path").alias("file"))
    per_file = rows.groupBy("well_id", "file").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return per_file.groupBy("well_id").agg(
        F.sum("n").alias("readings"), F.min("first").alias("first_reading"), F.max("last").alias("last_reading"), F.count(F.lit(1)).alias("files")
    )


def run_sensor_fault_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_fault_job(spark, read_table(spark, source_dir, "water_readings"), new_work_dir(spark, "sensor-faults"))


def run_clustered_reading_store(spark: SparkSession, source_dir: str) -> DataFrame:
    path = new_work_dir(spark, "reading-store")
    write_reading_store(read_table(spark, source_dir, "water_readings"), path)
    return stored_wells(spark, path)
