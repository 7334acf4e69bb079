"""Continuous daily regional level aggregates from the readings stream.

Readings are aggregated in event time with a watermark, in two chained
stateful steps: per (day window, region, well) partials, then per
(day window, region) statistics, re-windowed on ``window_time`` of the
first window. These are the same partials and statistics as the batch
:func:`~wellcast.operators.aggregates.daily_groundwater`, so a finished
region-day of the stream equals the batch row for the rows that arrived in
time - including the exact count of reporting wells. A region-day is
emitted once the watermark passes the end of its day (append mode), so each
output row is final; readings later than the watermark allows are left to
the nightly rerun of that day. State per open region-day is a fixed set of
partial aggregates per well, so it does not grow with the number of
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellcast import schemas
from wellcast.functions.timeparse import utc_day
from wellcast.operators.aggregates import GROUNDWATER_STATS, level_partials, level_stats
from wellcast.operators.cleaning import clean_water_readings

DEFAULT_LATENESS = "2 days"
DAY = "1 day"


def daily_rollup(readings: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Event-time daily statistics per region over a readings stream."""
    clean = clean_water_readings(readings, keep=("timestamp",)).withWatermark("timestamp", lateness)
    per_well = clean.groupBy(
        F.window("timestamp", DAY).alias("_well_day"), "region_id", "well_id"
    ).agg(*level_partials(F.col("water_level")))
    per_day = per_well.groupBy(
        F.window(F.window_time("_well_day"), DAY).alias("_day"), "region_id"
    ).agg(*level_stats())
    return per_day.select("region_id", utc_day(F.col("_day.start")).alias("date"), *GROUNDWATER_STATS)


def start_daily_rollup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream reading files from ``source_dir`` into a Parquet table of
    finished region-days."""
    readings = (
        spark.readStream.schema(schemas.WATER_READINGS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    writer = (
        daily_rollup(readings, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_dir)
