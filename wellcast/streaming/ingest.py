"""Structured Streaming ingest of uploaded reading and rain lines.

Upload files arriving in a folder are read as a file stream with a bound on
files per trigger. Every micro-batch is validated exactly like the batch
ingest (the static lookup table - wells or regions - is read once at start)
and written in ``foreachBatch``:

* ``accepted/batch_id=<n>/``    accepted lines with their parsed values
* ``quarantine/batch_id=<n>/``  rejected lines with the first failing reason

Upload files are capped in size at the source (at most a few thousand
lines each), so ``maxFilesPerTrigger`` also bounds the lines per trigger.

Each batch overwrites only its own ``batch_id`` partition, so a micro-batch
that is replayed after a failure replaces its earlier output instead of
duplicating it; together with the checkpointed source offsets this gives
no loss and no duplicates across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellcast import schemas
from wellcast.operators.ingest import (
    INSERTED,
    RAINFALL_INGEST_COLUMNS,
    READINGS_INGEST_COLUMNS,
    validate_rainfall,
    validate_readings,
)
from wellcast.sinks.tables import table_exists

ACCEPTED_DIR = "accepted"
QUARANTINE_DIR = "quarantine"
DEFAULT_FILES_PER_TRIGGER = 1


def _write_batch(results: DataFrame, out_dir: str, batch_id: int, columns: list[str]) -> None:
    # The measurement time goes along; a line without one counts from its arrival.
    time = F.coalesce("event_time", F.current_timestamp()).alias("timestamp")
    tagged = results.select(*columns, time).withColumn("batch_id", F.lit(batch_id))
    for name, rows in (
        (ACCEPTED_DIR, tagged.where(F.col("status") == INSERTED)),
        (QUARANTINE_DIR, tagged.where(F.col("status") != INSERTED)),
    ):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out_dir}/{name}")
        )


def _start(
    spark: SparkSession,
    source_dir: str,
    schema,
    validate: Callable[[DataFrame], DataFrame],
    columns: list[str],
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    lines = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        results = validate(batch).persist()
        try:
            _write_batch(results, out_dir, batch_id, columns)
        finally:
            results.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_readings_ingest(
    spark: SparkSession,
    source_dir: str,
    wells: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the reading-line ingest stream; ``wells`` is the static lookup."""
    pairs = wells.select("well_id", "region_id").distinct().cache()
    return _start(
        spark, source_dir, schemas.READING_UPLOADS,
        lambda batch: validate_readings(batch, pairs),
        READINGS_INGEST_COLUMNS, out_dir, checkpoint_dir, files_per_trigger,
        available_now, processing_time,
    )


def start_rainfall_ingest(
    spark: SparkSession,
    source_dir: str,
    regions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the rain-line ingest stream; ``regions`` is the static lookup."""
    lookup = regions.select("region_id", "is_active").cache()
    return _start(
        spark, source_dir, schemas.RAINFALL_UPLOADS,
        lambda batch: validate_rainfall(batch, lookup),
        RAINFALL_INGEST_COLUMNS, out_dir, checkpoint_dir, files_per_trigger,
        available_now, processing_time,
    )


def read_stream_results(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """All lines processed so far: accepted and quarantined, one row per line."""
    parts = []
    for name in (ACCEPTED_DIR, QUARANTINE_DIR):
        if table_exists(spark, f"{out_dir}/{name}"):
            parts.append(spark.read.parquet(f"{out_dir}/{name}").select(*columns))
    if not parts:
        raise FileNotFoundError(f"no stream output under {out_dir}")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
