"""Uploaded lines streamed into the warehouse.

Every micro-batch becomes a load like those of the batch ingest, so the nightly
jobs read streamed lines too. A line is named by its upload and number. Lines
that the warehouse has taken in before are left out, be they delivered again or
part of a micro-batch that is repeated after a stop, so each counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellcast import schemas
from wellcast.functions.numbers import nan_to_null
from wellcast.functions.timeparse import utc_day
from wellcast.operators.cleaning import clean_rainfall, clean_water_readings
from wellcast.plans.ingest import READINGS, lines_not_yet_loaded, load_lines, read_loaded
from wellcast.plans.rebuild import bring_up_to_date
from wellcast.plans.warehouse import dimension, measurements
from wellcast.sinks.tables import table_exists

_SCHEMAS = {"readings": schemas.READING_UPLOADS, "rainfall": schemas.RAINFALL_UPLOADS}


def start_warehouse_ingest(
    spark: SparkSession,
    uploads_dir: str,
    kind: str,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    arrived_at: Column | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream upload lines of one kind, ``readings`` or ``rainfall``, into the warehouse ``out_dir``.

    Lines without a time count from ``arrived_at``, by default the time of
    their micro-batch. After each one the daily tables are brought up to date.
    """
    arrival = F.current_timestamp() if arrived_at is None else arrived_at

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["upload_id", "line_no"]).withColumn("arrived_at", arrival)
        # Read anew each time, so that changed wells and regions count at once.
        known = dimension(spark, source_dir, out_dir, "wells" if kind == READINGS else "regions")
        load_lines(lines_not_yet_loaded(lines, out_dir, kind), kind, known, out_dir)
        bring_up_to_date(spark, source_dir, out_dir)

    uploads = spark.readStream.schema(_SCHEMAS[kind]).option("maxFilesPerTrigger", files_per_trigger).parquet(uploads_dir)
    writer = uploads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def uploaded_region_days(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Region-days with uploaded lines: how many there are, and statistics over all measurements of the day."""
    keys = ["region_id", "date"]
    lines, measured = spark.createDataFrame([], "region_id string, date date, kind string"), {}
    for table, name, columns, clean in (
        ("water_readings", "new_readings", ["reading_id", "well_id", "region_id", "timestamp", "water_level", "source"], clean_water_readings),
        ("rainfall", "new_rain", ["rain_id", "region_id", "timestamp", "amount_mm", "source"], clean_rainfall),
    ):
        measured[table] = clean(measurements(spark, source_dir, out_dir, table, lambda rows, columns=columns: rows.select(*columns)))
        if table_exists(spark, f"{out_dir}/{table}"):
            lines = lines.union(read_loaded(spark, out_dir, table).select("region_id", utc_day("timestamp").alias("date"), F.lit(name).alias("kind")))
    counts = lines.groupBy(*keys).agg(*[F.count_if(F.col("kind") == name).alias(name) for name in ("new_readings", "new_rain")])
    levels = measured["water_readings"].join(counts.select(*keys), keys, "left_semi").groupBy(*keys, "well_id").agg(
        F.sum(nan_to_null("water_level")).alias("sum"), F.count(nan_to_null("water_level")).alias("n")
    ).groupBy(*keys).agg(F.sum("n").alias("reading_count"), F.count("*").alias("reporting_wells_count"), F.try_divide(F.sum("sum"), F.sum("n")).alias("avg_water_level"))
    rain = measured["rainfall"].join(counts.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.coalesce(F.sum(nan_to_null("amount_mm")), F.lit(0.0)).alias("total_rainfall_mm"))
    joined = counts.join(levels, keys, "left").join(rain, keys, "left").na.fill(0, ["reading_count", "reporting_wells_count"])
    return joined.select(*keys, "new_readings", "new_rain", "reading_count", "reporting_wells_count", "avg_water_level", "total_rainfall_mm")
