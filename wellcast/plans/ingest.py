"""Ingest jobs for uploaded lines, uploaded files and manual entries.

Each load validates what no earlier load took in (the result is checkpointed,
so the lookups run once) and writes, under ``out_dir``:

* ``water_readings/load_id=<load>/``, ``rainfall/...``   accepted rows as stored table rows
* ``quarantine/load_id=<load>/``   rejected lines with their reason
* ``ingest_summary/``              totals of every upload, refused files included
* ``loads/``                       load log: one row per upload and load

A load counts only once its uploads are in the load log, which is appended
last; :func:`read_loaded` returns only such rows. A load that stops before
that leaves rows nobody reads, and the next run takes its uploads in anew. One
partition per load keeps the number of folders independent of the number of
files. Accepted rows get a stable id derived from (upload_id, line_no).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators.ingest import (
    ACCEPTED,
    INSERTED,
    INVALID_TIMESTAMP,
    RAINFALL_INGEST_COLUMNS,
    READINGS_INGEST_COLUMNS,
    REJECTED,
    ingest_error_sample,
    ingest_summary,
    timestamp_invalid,
    validate_rainfall,
    validate_readings,
    validate_single_rainfall,
    validate_single_readings,
)
from wellcast.functions.timeparse import parse_iso_instant
from wellcast.session import checkpointed, new_work_dir, run_together
from wellcast.sinks.tables import table_exists
from wellcast.sources.tables import read_table
from wellcast.sources.uploads import RAINFALL, READINGS, SINGLE_COLUMN_WITH_COMMA, file_lines, folder_files, with_headers

QUARANTINE = "quarantine"
SUMMARY = "ingest_summary"
LOADS = "loads"
MANUAL = "manual "

# Table, id column and value column of each kind of measurement.
_STORED = {READINGS: ("water_readings", "reading_id", "water_level"), RAINFALL: ("rainfall", "rain_id", "amount_mm")}
_QUARANTINED = ["upload_id", "line_no", "reason", "well_id", "region_id", "source"]


def not_yet_loaded(uploads: DataFrame, out_dir: str, kind: str) -> DataFrame:
    """Rows of ``uploads`` whose upload is not in the load log of ``out_dir``.

    The log has one row per loaded upload, far fewer than lines.
    """
    spark = uploads.sparkSession
    log = f"{out_dir}/{LOADS}"
    if not table_exists(spark, log):
        return uploads
    loaded = spark.read.parquet(log).where(F.col("kind") == kind).select("upload_id").distinct()
    return uploads.join(loaded, "upload_id", "left_anti")


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of a landing table (or the quarantine) from committed loads only."""
    rows = spark.read.parquet(f"{out_dir}/{table}")
    committed = spark.read.parquet(f"{out_dir}/{LOADS}").select("load_id").distinct()
    return rows.join(committed, "load_id", "left_semi")


def lines_not_yet_loaded(lines: DataFrame, out_dir: str, kind: str) -> DataFrame:
    """``lines`` that no committed load has taken in, accepted or rejected.

    Only loads with one of their uploads are read.
    """
    spark = lines.sparkSession
    if not table_exists(spark, f"{out_dir}/{LOADS}"):
        return lines
    log = spark.read.parquet(f"{out_dir}/{LOADS}").where(F.col("kind") == kind)
    loads = log.join(lines.select("upload_id").distinct(), "upload_id", "left_semi").select("load_id").distinct()
    for table in (_STORED[kind][0], QUARANTINE):
        if table_exists(spark, f"{out_dir}/{table}"):
            taken = spark.read.parquet(f"{out_dir}/{table}").join(loads, "load_id", "left_semi")
            lines = lines.join(taken.select("upload_id", "line_no"), ["upload_id", "line_no"], "left_anti")
    return lines


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").partitionBy("load_id").parquet(path)


def store_load(results: DataFrame, out_dir: str, kind: str, files: DataFrame | None = None) -> str:
    """Write one load: rows, quarantine and summary first (as concurrent
    Spark jobs), the load log last, once all three have committed.

    ``results`` are validated lines with their ``timestamp``. ``files``
    (upload_id, reason) names all uploads of the load, those without lines and
    those refused included.
    """
    load_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    now = {"load_id": F.lit(load_id), "loaded_at": F.current_timestamp()}
    table, key, value = _STORED[kind.removeprefix(MANUAL)]
    if "well_id" not in results.columns:
        results = results.withColumn("well_id", F.lit(None).cast("string"))
    well = ["well_id"] if table == "water_readings" else []
    rows = results.where(F.col("status") != REJECTED).select(
        F.xxhash64(F.lit(kind), "upload_id", "line_no").alias(key), *well, "region_id", "timestamp", value, "source", "upload_id", "line_no"
    )
    rejected = results.where(F.col("status") == REJECTED).select(*_QUARANTINED).withColumn("kind", F.lit(kind))
    if files is None:
        files = results.select("upload_id").distinct().withColumn("reason", F.lit(None).cast("string"))
    summary = files.join(ingest_summary(results), "upload_id", "left").na.fill(0, ["total_processed", "inserted", "failed"])
    run_together(
        partial(_append, rows.withColumns(now), f"{out_dir}/{table}"),
        partial(_append, rejected.withColumns(now), f"{out_dir}/{QUARANTINE}"),
        partial(summary.withColumns(now).coalesce(1).write.mode("append").parquet, f"{out_dir}/{SUMMARY}"),
    )
    files.select("upload_id", F.lit(kind).alias("kind")).withColumns(now).coalesce(1).write.mode("append").parquet(f"{out_dir}/{LOADS}")
    return load_id


def _timed(results: DataFrame) -> DataFrame:
    """A line without a time counts from its arrival, by default the time of the load."""
    arrival = F.col("arrived_at") if "arrived_at" in results.columns else F.current_timestamp()
    return results.withColumn("timestamp", F.coalesce("event_time", arrival))


def _arrival(uploads: DataFrame) -> tuple[str, ...]:
    return ("arrived_at",) if "arrived_at" in uploads.columns else ()


def load_lines(lines: DataFrame, kind: str, known: DataFrame, out_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Validate ``lines`` and store them as one load. Returns the line results.

    ``known`` are the wells for readings and the regions for rain. The lines
    may say in ``arrived_at`` when they came. Nothing is written when there is
    neither a line nor a file to report.
    """
    validate = validate_readings if kind == READINGS else validate_rainfall
    results = checkpointed(_timed(validate(lines, known, keep=_arrival(lines))))
    if not (results if files is None else files).isEmpty():
        store_load(results, out_dir, kind, files)
    return results


def ingest_readings(uploads: DataFrame, wells: DataFrame, out_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Take in the reading lines of new uploads. Returns this run's line results."""
    return load_lines(not_yet_loaded(uploads, out_dir, READINGS), READINGS, wells, out_dir, files)


def ingest_rainfall(uploads: DataFrame, regions: DataFrame, out_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Take in the rain lines of new uploads (as :func:`ingest_readings`)."""
    return load_lines(not_yet_loaded(uploads, out_dir, RAINFALL), RAINFALL, regions, out_dir, files)


def ingest_files(files: DataFrame, kind: str, known: DataFrame, out_dir: str) -> DataFrame:
    """Take in whole upload files (upload_id, kind, arrived_at, content) of one kind.

    ``known`` are the wells for readings and the regions for rain. A rain file
    whose lines are each quoted as a whole is refused. Every file is in the
    summary, with the reason if it was refused. Returns this run's line results.
    """
    new = with_headers(not_yet_loaded(files.where(F.col("kind") == kind), out_dir, kind))
    refused = F.col("refused") if kind == RAINFALL else F.lit(False)
    reports = new.select("upload_id", F.when(refused, F.lit(SINGLE_COLUMN_WITH_COMMA)).alias("reason"))
    ingest = ingest_readings if kind == READINGS else ingest_rainfall
    return ingest(file_lines(new.where(~refused)), known, out_dir, reports)


def ingest_folder(spark: SparkSession, folder: str, kind: str, known: DataFrame, out_dir: str) -> DataFrame:
    """Take in the CSV files of a folder; unchanged files are not loaded twice."""
    return ingest_files(folder_files(spark, folder, kind), kind, known, out_dir)


def upload_files_ingest(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Take in the delivered files of both kinds. Returns one row per line of the files."""
    files = read_table(spark, source_dir, "upload_files").withColumn("upload_id", F.concat_ws("#", "path", "file_id"))
    parts = []
    for kind, known in ((READINGS, "wells"), (RAINFALL, "regions")):
        results = ingest_files(files, kind, read_table(spark, source_dir, known), out_dir)
        stored = F.col("status") == INSERTED
        well = F.col("well_id") if kind == READINGS else F.lit(None).cast("string")
        cells = {"well_id": well, "region_id": F.col("region_id"), "value": F.col(_STORED[kind][2]), "timestamp": F.col("timestamp"), "source": F.col("source")}
        parts.append(results.select(
            F.substring_index("upload_id", "#", -1).cast("long").alias("file_id"), (F.col("line_no") - 1).cast("long").alias("row_no"),
            "status", "reason", *[F.when(stored, cell).alias(name) for name, cell in cells.items()],
        ))
    return parts[0].unionByName(parts[1])


def manual_entry_job(spark: SparkSession, source_dir: str, out_dir: str, entered_at: Column | None = None) -> DataFrame:
    """Store single readings and rain amounts that pass the strict entry checks.

    Entries without a time count from ``entered_at``, by default now. Refused
    entries go to the quarantine. Returns the entries stored by this run.
    """
    wells, regions = (read_table(spark, source_dir, t) for t in ("wells", "regions"))
    parts = []
    for kind, lines in ((READINGS, "reading_uploads"), (RAINFALL, "rainfall_uploads")):
        new = not_yet_loaded(read_table(spark, source_dir, lines), out_dir, MANUAL + kind)
        if kind == READINGS:
            checked = validate_single_readings(new, regions, wells, keep=("well_id", "region_id", "source", "timestamp"))
        else:
            checked = validate_single_rainfall(new, regions, keep=("region_id", "timestamp"))
        late_fault = F.when(F.col("reason").isNull() & timestamp_invalid(F.col("timestamp")), F.lit(INVALID_TIMESTAMP))
        checked = checked.withColumn("reason", F.coalesce("reason", late_fault)).withColumns({
            "status": F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)),
            "timestamp": F.coalesce(parse_iso_instant(F.col("timestamp")), F.current_timestamp() if entered_at is None else entered_at),
        })
        results = checkpointed(checked)
        store_load(results, out_dir, MANUAL + kind)
        well = F.col("well_id") if kind == READINGS else F.lit(None).cast("string")
        parts.append(results.where(F.col("status") == ACCEPTED).select(
            F.lit("reading" if kind == READINGS else "rain").alias("kind"), "upload_id", "line_no", well.alias("well_id"), "region_id", "timestamp",
            F.col(_STORED[kind][2]).alias("value"), "source",
        ))
    return parts[0].unionByName(parts[1])


def run_csv_readings_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    uploads, wells = (read_table(spark, source_dir, t) for t in ("reading_uploads", "wells"))
    return ingest_readings(uploads, wells, new_work_dir(spark, "ingest-readings")).select(*READINGS_INGEST_COLUMNS)


def run_csv_rainfall_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    uploads, regions = (read_table(spark, source_dir, t) for t in ("rainfall_uploads", "regions"))
    return ingest_rainfall(uploads, regions, new_work_dir(spark, "ingest-rainfall")).select(*RAINFALL_INGEST_COLUMNS)


def run_ingest_error_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """First errors of each upload, while the quarantine keeps all of them."""
    return ingest_error_sample(run_csv_readings_ingest(spark, source_dir))


def run_upload_files_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return upload_files_ingest(spark, source_dir, new_work_dir(spark, "upload-files"))


def run_csv_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers of the delivered rain files; refused ones are reported with the reason."""
    files = read_table(spark, source_dir, "upload_files").where(F.col("kind") == RAINFALL)
    headers = checkpointed(with_headers(files).select("file_id", "path", "refused", "header_columns"))
    refused = headers.where("refused").select("file_id", "path", F.lit(SINGLE_COLUMN_WITH_COMMA).alias("reason"))
    refused.coalesce(1).write.parquet(f"{new_work_dir(spark, 'header-check')}/refused_files")
    return headers.select("file_id", "refused", "header_columns")


# Entries without a time of their own in the published runs.
ENTRY_TIME = "2025-01-01T00:00:00Z"


def run_manual_entry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return manual_entry_job(spark, source_dir, new_work_dir(spark, "manual-entry"), F.lit(ENTRY_TIME).cast("timestamp"))
