"""Validation of uploaded reading and rain lines, with first-failure reasons.

Each validator returns one row per upload line with ``status`` and
``reason``; the first failing rule wins, expressed as one ``CASE`` chain so
the whole check is a single projection after the lookups. Lookups:

* ``wells`` grows with the data, so the (well_id, region_id) existence check
  is an ordinary equi-join that Spark plans (broadcast when the scan is small
  enough by its size estimate, sort-merge otherwise; AQE re-plans at run
  time).
* ``regions`` is one row per region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast import schemas
from wellcast.functions.numbers import parse_float_prefix, safe_cast_float, strict_finite_decimal
from wellcast.functions.timeparse import normalize_utc_midnight, parse_iso_instant
from wellcast.sources.tables import read_table

INSERTED = "inserted"
REJECTED = "rejected"
ACCEPTED = "accepted"

# Rejection reasons reported to the uploader (lenient file ingest).
MISSING_COLUMNS = "Missing required columns"
WELL_REGION_MISMATCH = "Well/Region mismatch or not found"
INVALID_LEVEL = "Invalid water_level"
REGION_NOT_ACTIVE = "Region not found or inactive"
INVALID_AMOUNT = "Invalid amount_mm"
INVALID_SOURCE = "Invalid source"
INVALID_TIMESTAMP = "Invalid timestamp"
# Rejection reasons of the strict single-row entry point.
MISSING_FIELDS = "Missing required fields"
LEVEL_NOT_NUMBER = "water_level must be a number"
AMOUNT_NOT_NON_NEGATIVE = "amount_mm must be a non-negative number"
REGION_NOT_FOUND = "Region not found"
REGION_INACTIVE = "Region inactive"
WELL_NOT_IN_REGION = "Well not in region"
# Sources accepted from uploads: the declared enum plus the upload marker.
UPLOAD_READING_SOURCES = schemas.READING_SOURCES + [schemas.UPLOAD_SOURCE]
UPLOAD_RAINFALL_SOURCES = schemas.RAINFALL_SOURCES + [schemas.UPLOAD_SOURCE]
# Default source of strict rain entries.
MANUAL_SOURCE = "manual"


def present(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    """Reason of the first rule whose failure condition holds, else null."""
    expr = None
    for failed, reason in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _status(reason: Column, ok: str) -> Column:
    return F.when(reason.isNull(), F.lit(ok)).otherwise(F.lit(REJECTED))


def timestamp_invalid(text: Column) -> Column:
    return present(text) & parse_iso_instant(text).isNull()


def _source_invalid(source: Column, allowed: list[str]) -> Column:
    return present(source) & ~source.isin(*allowed)


def well_region_pairs(wells: DataFrame) -> DataFrame:
    """One row per (well_id, region_id).

    Grouping by a third column makes the join shuffle the pairs anew, and so
    adaptive execution can split a pair that holds very many upload lines.
    """
    pairs = wells.groupBy("well_id", "region_id", F.length("well_id").alias("_length")).agg(F.lit(True).alias("_pair"))
    return pairs.drop("_length")


def region_flags(regions: DataFrame) -> DataFrame:
    """One row per region id: existence and activity flags."""
    return regions.groupBy("region_id").agg(
        F.lit(True).alias("_region_found"),
        F.bool_or(F.coalesce(F.col("is_active"), F.lit(False))).alias("_region_active"),
    )


def validate_readings(uploads: DataFrame, wells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lenient file ingest of level-reading lines.

    Rules, first failure wins: required cells present; the exact
    (well_id, region_id) pair exists in wells; a numeric prefix can be read
    from the level; the source, when given, is known; the timestamp, when
    given, is a valid ISO time. Well status and region activity are not
    checked on this path. ``keep`` names further columns to carry along.
    """
    joined = uploads.join(well_region_pairs(wells), ["well_id", "region_id"], "left")
    level = parse_float_prefix(F.col("water_level"))
    reason = _first_failure([
        (~(present("well_id") & present("region_id") & present("water_level")), MISSING_COLUMNS),
        (F.col("_pair").isNull(), WELL_REGION_MISMATCH),
        (level.isNull(), INVALID_LEVEL),
        (_source_invalid(F.col("source"), UPLOAD_READING_SOURCES), INVALID_SOURCE),
        (timestamp_invalid(F.col("timestamp")), INVALID_TIMESTAMP),
    ])
    out = joined.withColumn("reason", reason)
    return out.select(
        "upload_id",
        "line_no",
        _status(F.col("reason"), INSERTED).alias("status"),
        "reason",
        "well_id",
        "region_id",
        F.when(F.col("reason").isNull(), level).alias("water_level"),
        F.when(present("source"), F.col("source"))
        .otherwise(F.lit(schemas.UPLOAD_SOURCE)).alias("source"),
        # Carried for the append step: measurement time (null = load time).
        parse_iso_instant(F.col("timestamp")).alias("event_time"),
        *keep,
    )


def validate_rainfall(uploads: DataFrame, regions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lenient file ingest of rain lines against active regions."""
    joined = uploads.join(region_flags(regions), "region_id", "left")
    amount = parse_float_prefix(F.col("amount_mm"))
    reason = _first_failure([
        (~(present("region_id") & present("amount_mm")), MISSING_COLUMNS),
        (~F.coalesce(F.col("_region_active"), F.lit(False)), REGION_NOT_ACTIVE),
        (amount.isNull() | (amount < 0), INVALID_AMOUNT),
        (_source_invalid(F.col("source"), UPLOAD_RAINFALL_SOURCES), INVALID_SOURCE),
        (timestamp_invalid(F.col("timestamp")), INVALID_TIMESTAMP),
    ])
    out = joined.withColumn("reason", reason)
    return out.select(
        "upload_id",
        "line_no",
        _status(F.col("reason"), INSERTED).alias("status"),
        "reason",
        "region_id",
        F.when(F.col("reason").isNull(), amount).alias("amount_mm"),
        F.when(present("source"), F.col("source"))
        .otherwise(F.lit(schemas.UPLOAD_SOURCE)).alias("source"),
        parse_iso_instant(F.col("timestamp")).alias("event_time"),
        *keep,
    )


READINGS_INGEST_COLUMNS = [
    "upload_id", "line_no", "status", "reason", "well_id", "region_id", "water_level", "source",
]
RAINFALL_INGEST_COLUMNS = [
    "upload_id", "line_no", "status", "reason", "region_id", "amount_mm", "source",
]


def validate_single_readings(uploads: DataFrame, regions: DataFrame, wells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strict validation as for single-row entry: every field, a finite
    number, an existing active region and the well in that region."""
    joined = uploads.join(region_flags(regions), "region_id", "left").join(
        well_region_pairs(wells), ["well_id", "region_id"], "left"
    )
    level = strict_finite_decimal(F.col("water_level"))
    reason = _first_failure([
        (~(present("well_id") & present("region_id") & present("water_level") & present("source")),
         MISSING_FIELDS),
        (level.isNull(), LEVEL_NOT_NUMBER),
        (F.col("_region_found").isNull(), REGION_NOT_FOUND),
        (~F.col("_region_active"), REGION_INACTIVE),
        (F.col("_pair").isNull(), WELL_NOT_IN_REGION),
        (~F.col("source").isin(*schemas.READING_SOURCES), INVALID_SOURCE),
    ])
    out = joined.withColumn("reason", reason)
    return out.select(
        "upload_id", "line_no",
        _status(F.col("reason"), ACCEPTED).alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), level).alias("water_level"),
        *keep,
    )


def validate_single_rainfall(uploads: DataFrame, regions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strict rain validation; a missing source defaults to 'manual'."""
    joined = uploads.join(region_flags(regions), "region_id", "left")
    amount = strict_finite_decimal(F.col("amount_mm"))
    reason = _first_failure([
        (~(present("region_id") & present("amount_mm")), MISSING_FIELDS),
        (amount.isNull() | (amount < 0), AMOUNT_NOT_NON_NEGATIVE),
        (F.col("_region_found").isNull(), REGION_NOT_FOUND),
        (~F.col("_region_active"), REGION_INACTIVE),
        (_source_invalid(F.col("source"), schemas.RAINFALL_SOURCES), INVALID_SOURCE),
    ])
    out = joined.withColumn("reason", reason)
    return out.select(
        "upload_id", "line_no",
        _status(F.col("reason"), ACCEPTED).alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), amount).alias("amount_mm"),
        F.when(present("source"), F.col("source")).otherwise(F.lit(MANUAL_SOURCE)).alias("source"),
        *keep,
    )


def ingest_summary(results: DataFrame) -> DataFrame:
    """Lines processed, inserted and failed per uploaded file."""
    inserted = F.count_if(F.col("status") == INSERTED)
    return results.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_processed"),
        inserted.alias("inserted"),
        (F.count(F.lit(1)) - inserted).alias("failed"),
    )


def ingest_error_sample(results: DataFrame, per_file: int = 20) -> DataFrame:
    """The first ``per_file`` rejected lines of each file, by line number.

    ``row_number() <= k`` is planned with a window group limit, so each map
    task forwards at most k rows per file to the shuffle, however large a
    file is.
    """
    w = Window.partitionBy("upload_id").orderBy("line_no")
    rejected = results.where(F.col("status") == REJECTED)
    return (
        rejected.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= per_file)
        .select("upload_id", "line_no", "reason")
    )


# Column-level queries over the uploaded text cells.
def upload_days(uploads: DataFrame) -> DataFrame:
    return uploads.select("upload_id", "line_no", normalize_utc_midnight("timestamp").alias("day"))


def upload_amounts(uploads: DataFrame) -> DataFrame:
    return uploads.select("upload_id", "line_no", safe_cast_float("amount_mm", 0.0).alias("amount"))


def upload_levels(uploads: DataFrame) -> DataFrame:
    return uploads.select("upload_id", "line_no", parse_float_prefix("water_level").alias("level"))


def run_normalize_utc_midnight(spark: SparkSession, source_dir: str) -> DataFrame:
    return upload_days(read_table(spark, source_dir, "reading_uploads"))


def run_safe_cast_float(spark: SparkSession, source_dir: str) -> DataFrame:
    return upload_amounts(read_table(spark, source_dir, "rainfall_uploads"))


def run_parse_float_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    return upload_levels(read_table(spark, source_dir, "reading_uploads"))


def readings_ingest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_readings(
        read_table(spark, source_dir, "reading_uploads"), read_table(spark, source_dir, "wells")
    ).select(*READINGS_INGEST_COLUMNS)


def rainfall_ingest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_rainfall(
        read_table(spark, source_dir, "rainfall_uploads"), read_table(spark, source_dir, "regions")
    ).select(*RAINFALL_INGEST_COLUMNS)


def run_ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_summary(readings_ingest_results(spark, source_dir))


def run_validate_single_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_single_readings(
        read_table(spark, source_dir, "reading_uploads"),
        read_table(spark, source_dir, "regions"),
        read_table(spark, source_dir, "wells"),
    )


def run_validate_single_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_single_rainfall(
        read_table(spark, source_dir, "rainfall_uploads"), read_table(spark, source_dir, "regions")
    )


# DuckDB statements of the same results (independent check in the tests).
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"


def _duck_instant(col: str) -> str:
    return f"""(CASE WHEN regexp_full_match({col}, '{_ISO}') THEN
  TRY_CAST(regexp_extract({col}, '{_ISO}', 1) || ' '
      || coalesce(nullif(regexp_extract({col}, '{_ISO}', 2), ''), '00:00')
      || coalesce(nullif(regexp_extract({col}, '{_ISO}', 3), ''), ':00')
      || CASE WHEN regexp_extract({col}, '{_ISO}', 4) IN ('', 'Z') THEN '+00:00'
              ELSE regexp_extract({col}, '{_ISO}', 4) END AS TIMESTAMPTZ) END)"""


_DEC = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_PREFIX = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)"


def _duck_prefix(col: str) -> str:
    return f"""(CASE WHEN regexp_extract({col}, '{_PREFIX}', 1) <> ''
     THEN TRY_CAST(regexp_extract({col}, '{_PREFIX}', 1) AS DOUBLE)
     WHEN regexp_matches({col}, '^\\s*[+-]?Infinity')
     THEN CASE WHEN regexp_matches({col}, '^\\s*-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END END)"""


def _duck_trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _duck_strict(col: str) -> str:
    t = _duck_trim(col)
    return f"""(CASE WHEN regexp_full_match({t}, '{_DEC}') AND NOT isinf(TRY_CAST({t} AS DOUBLE))
     THEN TRY_CAST({t} AS DOUBLE) END)"""


NORMALIZE_UTC_MIDNIGHT_SQL = f"""
SELECT upload_id, line_no,
       timezone('UTC', date_trunc('day', timezone('UTC', {_duck_instant('"timestamp"')}))) AS day
FROM reading_uploads
"""

PARSE_FLOAT_PREFIX_SQL = f"""
SELECT upload_id, line_no, {_duck_prefix('water_level')} AS level FROM reading_uploads
"""

SAFE_CAST_FLOAT_SQL = f"""
WITH t AS (SELECT upload_id, line_no, {_duck_trim('amount_mm')} AS s FROM rainfall_uploads),
v AS (
  SELECT upload_id, line_no,
    CASE WHEN regexp_full_match(s, '{_DEC}') THEN TRY_CAST(s AS DOUBLE)
         WHEN regexp_full_match(lower(s), '[+-]?nan') THEN 'nan'::DOUBLE
         WHEN regexp_full_match(lower(s), '-(inf|infinity)') THEN -'inf'::DOUBLE
         WHEN regexp_full_match(lower(s), '[+]?(inf|infinity)') THEN 'inf'::DOUBLE END AS x
  FROM t)
SELECT upload_id, line_no,
       CASE WHEN CAST(x AS VARCHAR) IN ('nan', '-nan') OR x >= 0 THEN x END AS amount
FROM v
"""

CSV_READINGS_INGEST_SQL = f"""
WITH u AS (
  SELECT u.*, {_duck_prefix('u.water_level')} AS lvl,
         EXISTS (SELECT 1 FROM wells w WHERE w.well_id = u.well_id AND w.region_id = u.region_id) AS pair
  FROM reading_uploads u),
r AS (
  SELECT *, CASE
    WHEN coalesce(well_id, '') = '' OR coalesce(region_id, '') = '' OR coalesce(water_level, '') = ''
      THEN '{MISSING_COLUMNS}'
    WHEN NOT pair THEN '{WELL_REGION_MISMATCH}'
    WHEN lvl IS NULL THEN '{INVALID_LEVEL}'
    WHEN coalesce(source, '') <> '' AND source NOT IN ('sensor', 'manual', 'satellite', 'csv_upload')
      THEN '{INVALID_SOURCE}'
    WHEN coalesce("timestamp", '') <> '' AND {_duck_instant('"timestamp"')} IS NULL
      THEN '{INVALID_TIMESTAMP}'
    END AS reason
  FROM u)
SELECT upload_id, line_no,
       CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS status,
       reason, well_id, region_id,
       CASE WHEN reason IS NULL THEN lvl END AS water_level,
       CASE WHEN coalesce(source, '') = '' THEN 'csv_upload' ELSE source END AS source
FROM r
"""

CSV_RAINFALL_INGEST_SQL = f"""
WITH u AS (
  SELECT u.*, {_duck_prefix('u.amount_mm')} AS amt,
         EXISTS (SELECT 1 FROM regions g WHERE g.region_id = u.region_id AND g.is_active) AS active
  FROM rainfall_uploads u),
r AS (
  SELECT *, CASE
    WHEN coalesce(region_id, '') = '' OR coalesce(amount_mm, '') = '' THEN '{MISSING_COLUMNS}'
    WHEN NOT active THEN '{REGION_NOT_ACTIVE}'
    WHEN amt IS NULL OR amt < 0 THEN '{INVALID_AMOUNT}'
    WHEN coalesce(source, '') <> ''
         AND source NOT IN ('sensor', 'manual', 'weather_station', 'third_party_api', 'csv_upload')
      THEN '{INVALID_SOURCE}'
    WHEN coalesce("timestamp", '') <> '' AND {_duck_instant('"timestamp"')} IS NULL
      THEN '{INVALID_TIMESTAMP}'
    END AS reason
  FROM u)
SELECT upload_id, line_no,
       CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS status,
       reason, region_id,
       CASE WHEN reason IS NULL THEN amt END AS amount_mm,
       CASE WHEN coalesce(source, '') = '' THEN 'csv_upload' ELSE source END AS source
FROM r
"""

INGEST_SUMMARY_SQL = f"""
SELECT upload_id, count(*) AS total_processed,
       count(*) FILTER (WHERE status = 'inserted') AS inserted,
       count(*) FILTER (WHERE status <> 'inserted') AS failed
FROM ({CSV_READINGS_INGEST_SQL}) GROUP BY upload_id
"""

INGEST_ERROR_SAMPLE_SQL = f"""
SELECT upload_id, line_no, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS rn
  FROM ({CSV_READINGS_INGEST_SQL}) WHERE status = 'rejected')
WHERE rn <= 20
"""

VALIDATE_SINGLE_READINGS_SQL = f"""
WITH u AS (
  SELECT u.*, {_duck_strict('u.water_level')} AS lvl, g.region_id IS NOT NULL AS found,
         coalesce(g.is_active, false) AS active,
         EXISTS (SELECT 1 FROM wells w WHERE w.well_id = u.well_id AND w.region_id = u.region_id) AS pair
  FROM reading_uploads u LEFT JOIN regions g ON g.region_id = u.region_id),
r AS (
  SELECT *, CASE
    WHEN coalesce(well_id, '') = '' OR coalesce(region_id, '') = '' OR coalesce(water_level, '') = ''
         OR coalesce(source, '') = '' THEN '{MISSING_FIELDS}'
    WHEN lvl IS NULL THEN '{LEVEL_NOT_NUMBER}'
    WHEN NOT found THEN '{REGION_NOT_FOUND}'
    WHEN NOT active THEN '{REGION_INACTIVE}'
    WHEN NOT pair THEN '{WELL_NOT_IN_REGION}'
    WHEN source NOT IN ('sensor', 'manual', 'satellite') THEN '{INVALID_SOURCE}'
    END AS reason
  FROM u)
SELECT upload_id, line_no,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN lvl END AS water_level
FROM r
"""

VALIDATE_SINGLE_RAINFALL_SQL = f"""
WITH u AS (
  SELECT u.*, {_duck_strict('u.amount_mm')} AS amt, g.region_id IS NOT NULL AS found,
         coalesce(g.is_active, false) AS active
  FROM rainfall_uploads u LEFT JOIN regions g ON g.region_id = u.region_id),
r AS (
  SELECT *, CASE
    WHEN coalesce(region_id, '') = '' OR coalesce(amount_mm, '') = '' THEN '{MISSING_FIELDS}'
    WHEN amt IS NULL OR amt < 0 THEN '{AMOUNT_NOT_NON_NEGATIVE}'
    WHEN NOT found THEN '{REGION_NOT_FOUND}'
    WHEN NOT active THEN '{REGION_INACTIVE}'
    WHEN coalesce(source, '') <> ''
         AND source NOT IN ('sensor', 'manual', 'weather_station', 'third_party_api')
      THEN '{INVALID_SOURCE}'
    END AS reason
  FROM u)
SELECT upload_id, line_no,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN amt END AS amount_mm,
       CASE WHEN coalesce(source, '') = '' THEN 'manual' ELSE source END AS source
FROM r
"""
