"""Dimension maintenance as batch change sets, plus constraint audits.

Change requests are applied in (requested_at, request_id) order with
"later request wins" per field: each field's new value is the value of the
latest accepted request that sets it, found with ``max_by`` over an ordering
struct (a plain aggregate with partial aggregation, no per-key sort). The
result is the full dimension table after the changes, ready to be written
as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast import schemas
from wellcast.functions.numbers import DECIMAL_FULL, strict_finite_decimal, strip_space
from wellcast.operators.ingest import present, region_flags
from wellcast.sources.tables import read_table

ACCEPTED = "accepted"
REJECTED = "rejected"

# Reasons for rejected change requests.
MISSING_FIELDS = "Missing fields"
INVALID_CRITICAL_LEVEL = "Invalid critical_level"
DUPLICATE_REGION = "Duplicate region"
REGION_NOT_ACTIVE = "Region not found or inactive"
INVALID_DEPTH = "Invalid depth"
INVALID_STATUS = "Invalid status"
UNKNOWN_REGION = "Region not found"
UNKNOWN_WELL = "Well not found"
DUPLICATE_WELL = "Well exists already"

# Status of a new well when its request names none.
ACTIVE_WELL = "active"


def non_negative_decimal(text: Column) -> Column:
    """The text as a number when it is entirely a decimal and not below 0."""
    value = F.when(strip_space(text).rlike(DECIMAL_FULL), strict_finite_decimal(text))
    return F.when(value >= 0, value)


def validate_new_regions(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Region creation requests: required fields, level, no duplicate (name, state).

    A duplicate is a (name, state) pair equal, as exact text, to an existing
    region or to an earlier accepted request. Requests that pass the field
    rules and do not clash with a stored region compete per (name, state):
    the earliest by (requested_at, request_id) is accepted.
    """
    creates = requests.where(F.col("action") == "create")
    existing = regions.select("name", "state").distinct().withColumn("_exists", F.lit(True))
    level = non_negative_decimal(F.col("critical_level"))
    with_flags = creates.join(existing, ["name", "state"], "left")
    field_reason = (
        F.when(~(present("name") & present("state")) | F.col("critical_level").isNull(), F.lit(MISSING_FIELDS))
        .when(level.isNull(), F.lit(INVALID_CRITICAL_LEVEL))
        .when(F.col("_exists").isNotNull(), F.lit(DUPLICATE_REGION))
    )
    staged = with_flags.withColumn("_reason", field_reason)
    w = Window.partitionBy("name", "state").orderBy("requested_at", "request_id")
    # Earliest clean request of each (name, state) wins; later ones are
    # duplicates. ``row_number() <= 1`` is planned as a group limit.
    contenders = staged.where(F.col("_reason").isNull())
    winners = contenders.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 1)
    decided = contenders.join(winners.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit(DUPLICATE_REGION).alias("_dup")
    )
    out = staged.join(decided, "request_id", "left").withColumn(
        "reason", F.coalesce(F.col("_reason"), F.col("_dup"))
    )
    ok = F.col("reason").isNull()
    return out.select(
        "request_id",
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        "reason",
        "name",
        "state",
        F.when(ok, level).alias("critical_level"),
        F.when(ok, F.lit(True)).alias("is_active"),
    )


def validate_new_wells(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Well creation requests: active region, non-negative depth, known status."""
    creates = requests.where(F.col("action") == "create")
    joined = creates.join(region_flags(regions), "region_id", "left")
    status = F.col("status")
    reason = (
        F.when(~F.coalesce(F.col("_region_active"), F.lit(False)), F.lit(REGION_NOT_ACTIVE))
        .when(F.col("depth").isNull() | (F.col("depth") < 0), F.lit(INVALID_DEPTH))
        .when(status.isNotNull() & ~status.isin(*schemas.WELL_STATUSES), F.lit(INVALID_STATUS))
    )
    out = joined.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return out.select(
        "request_id",
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        "reason",
        "well_id",
        "region_id",
        "depth",
        F.when(ok, F.coalesce(status, F.lit(ACTIVE_WELL))).otherwise(status).alias("status"),
    )


def region_update_decisions(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Every region update request with its decision and reason."""
    updates = requests.where(F.col("action") == "update")
    known = regions.select("region_id", F.lit(True).alias("_known"))
    level = non_negative_decimal(F.col("critical_level"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_REGION))
        .when(F.col("critical_level").isNotNull() & level.isNull(), F.lit(INVALID_CRITICAL_LEVEL))
    )
    return updates.join(known, "region_id", "left").select(
        "request_id", "region_id", "name", "requested_at",
        level.alias("new_level"),
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("decision"),
        reason.alias("reason"),
    )


def apply_region_updates(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions after all accepted updates: renames and new critical levels."""
    decisions = region_update_decisions(requests, regions).where(F.col("decision") == ACCEPTED)
    order = F.struct("requested_at", "request_id")
    latest = decisions.groupBy("region_id").agg(
        F.max_by("name", F.when(present("name"), order)).alias("_name"),
        F.max_by("new_level", F.when(F.col("new_level").isNotNull(), order)).alias("_level"),
    )
    changed = regions.join(latest, "region_id", "left").withColumns({
        "name": F.coalesce("_name", "name"), "critical_level": F.coalesce("_level", "critical_level"),
    })
    return changed.select(*regions.columns)


def deactivate_regions(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Soft delete: is_active=false for requested ids; no row is removed."""
    ids = (
        requests.where(F.col("action") == "deactivate")
        .select("region_id").distinct().withColumn("_off", F.lit(True))
    )
    off = F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_active"))
    return regions.join(ids, "region_id", "left").withColumn("is_active", off).select(*regions.columns)


def unknown_deactivations(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Deactivation requests naming a region that does not exist."""
    return requests.where(F.col("action") == "deactivate").join(
        regions.select("region_id"), "region_id", "left_anti"
    ).select("request_id", "region_id", F.lit(UNKNOWN_REGION).alias("reason"))


def well_update_decisions(requests: DataFrame, wells: DataFrame) -> DataFrame:
    """Every well update request with its decision and reason."""
    updates = requests.where(F.col("action") == "update")
    known = wells.select("well_id", F.lit(True).alias("_known"))
    status = F.col("status")
    reason = (
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_WELL))
        .when(status.isNotNull() & ~status.isin(*schemas.WELL_STATUSES), F.lit(INVALID_STATUS))
        .when(F.col("depth") < 0, F.lit(INVALID_DEPTH))
    )
    return updates.join(known, "well_id", "left").select(
        "request_id", "well_id", "depth", "status", "requested_at",
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("decision"),
        reason.alias("reason"),
    )


def apply_well_updates(requests: DataFrame, wells: DataFrame) -> DataFrame:
    """Wells after all accepted updates; null fields leave stored values."""
    decisions = well_update_decisions(requests, wells).where(F.col("decision") == ACCEPTED)
    order = F.struct("requested_at", "request_id")
    latest = decisions.groupBy("well_id").agg(
        F.max_by("status", F.when(F.col("status").isNotNull(), order)).alias("_status"),
        F.max_by("depth", F.when(F.col("depth").isNotNull(), order)).alias("_depth"),
    )
    changed = wells.join(latest, "well_id", "left").withColumns({
        "depth": F.coalesce("_depth", "depth"), "status": F.coalesce("_status", "status"),
    })
    return changed.select(*wells.columns)


def delete_unused_wells(requests: DataFrame, wells: DataFrame, readings: DataFrame) -> DataFrame:
    """Deletion outcome per requested well: not_found, blocked or deleted.

    Readings are first reduced to the requested ids (semi join), then
    counted per well with partial aggregation, so a hot well costs one
    partial count per task.
    """
    ids = requests.where(F.col("action") == "delete").select("well_id").distinct()
    known = wells.select("well_id", F.lit(True).alias("_known"))
    counts = (
        readings.select("well_id").join(ids, "well_id", "left_semi")
        .groupBy("well_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = ids.join(known, "well_id", "left").join(counts, "well_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.select(
        "well_id",
        F.when(F.col("_known").isNull(), F.lit("not_found"))
        .when(n > 0, F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
        F.when(F.col("_known").isNotNull(), n).cast("bigint").alias("reading_count"),
    )


def check_enums(readings: DataFrame, rainfall: DataFrame, wells: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per stored value that breaks a declared enum or minimum."""
    def violations(df: DataFrame, table: str, key: str, column: str, bad: Column) -> DataFrame:
        return df.where(bad).select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("row_key"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
        )

    def off_enum(column: str, allowed: list[str]) -> Column:
        c = F.col(column)
        return c.isNotNull() & ~c.isin(*allowed)

    return (
        violations(readings, "water_readings", "reading_id", "source",
                   off_enum("source", schemas.READING_SOURCES + [schemas.UPLOAD_SOURCE]))
        .unionByName(violations(rainfall, "rainfall", "rain_id", "source",
                                off_enum("source", schemas.RAINFALL_SOURCES + [schemas.UPLOAD_SOURCE])))
        .unionByName(violations(rainfall, "rainfall", "rain_id", "amount_mm", F.col("amount_mm") < 0))
        .unionByName(violations(wells, "wells", "well_id", "status", off_enum("status", schemas.WELL_STATUSES)))
        .unionByName(violations(wells, "wells", "well_id", "depth", F.col("depth") < 0))
        .unionByName(violations(regions, "regions", "region_id", "critical_level", F.col("critical_level") < 0))
    )


def run_check_enums(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_enums(
        read_table(spark, source_dir, "water_readings"),
        read_table(spark, source_dir, "rainfall"),
        read_table(spark, source_dir, "wells"),
        read_table(spark, source_dir, "regions"),
    )


_DEC = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_TRIM = "regexp_replace(critical_level, '^\\s+|\\s+$', '', 'g')"
_LEVEL = (
    f"(CASE WHEN regexp_full_match({_TRIM}, '{_DEC}') AND NOT isinf(TRY_CAST({_TRIM} AS DOUBLE))"
    f" AND TRY_CAST({_TRIM} AS DOUBLE) >= 0 THEN TRY_CAST({_TRIM} AS DOUBLE) END)"
)

VALIDATE_NEW_REGIONS_SQL = f"""
WITH c AS (
  SELECT q.*, {_LEVEL} AS lvl,
    CASE WHEN coalesce(name, '') = '' OR coalesce(state, '') = '' OR critical_level IS NULL
           THEN '{MISSING_FIELDS}'
         WHEN {_LEVEL} IS NULL THEN '{INVALID_CRITICAL_LEVEL}'
         WHEN EXISTS (SELECT 1 FROM regions r WHERE r.name = q.name AND r.state = q.state)
           THEN '{DUPLICATE_REGION}' END AS r1
  FROM region_requests q WHERE action = 'create'),
d AS (
  SELECT request_id,
         row_number() OVER (PARTITION BY name, state ORDER BY requested_at, request_id) AS rk
  FROM c WHERE r1 IS NULL),
f AS (
  SELECT c.*, coalesce(r1, CASE WHEN d.rk > 1 THEN '{DUPLICATE_REGION}' END) AS reason
  FROM c LEFT JOIN d USING (request_id))
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason, name, state, CASE WHEN reason IS NULL THEN lvl END AS critical_level,
       CASE WHEN reason IS NULL THEN true END AS is_active
FROM f
"""

VALIDATE_NEW_WELLS_SQL = f"""
WITH c AS (
  SELECT q.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_id = q.region_id AND r.is_active)
           THEN '{REGION_NOT_ACTIVE}'
         WHEN depth IS NULL OR depth < 0 THEN '{INVALID_DEPTH}'
         WHEN status IS NOT NULL AND status NOT IN ('active', 'inactive', 'maintenance')
           THEN '{INVALID_STATUS}' END AS reason
  FROM well_requests q WHERE action = 'create')
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome,
       reason, well_id, region_id, depth,
       CASE WHEN reason IS NULL THEN coalesce(status, 'active') ELSE status END AS status
FROM c
"""

APPLY_REGION_UPDATES_SQL = f"""
WITH u AS (
  SELECT q.*, {_LEVEL} AS lvl FROM region_requests q
  WHERE action = 'update' AND q.region_id IN (SELECT region_id FROM regions)),
ok AS (SELECT * FROM u WHERE critical_level IS NULL OR lvl IS NOT NULL),
nm AS (SELECT region_id, arg_max(name, (requested_at, request_id)) AS name
       FROM ok WHERE coalesce(name, '') <> '' GROUP BY region_id),
lv AS (SELECT region_id, arg_max(lvl, (requested_at, request_id)) AS lvl
       FROM ok WHERE lvl IS NOT NULL GROUP BY region_id)
SELECT r.region_id, coalesce(nm.name, r.name) AS name, r.state,
       coalesce(lv.lvl, r.critical_level) AS critical_level, r.is_active
FROM regions r LEFT JOIN nm USING (region_id) LEFT JOIN lv USING (region_id)
"""

DEACTIVATE_REGIONS_SQL = """
SELECT region_id, name, state, critical_level,
       CASE WHEN region_id IN (SELECT region_id FROM region_requests WHERE action = 'deactivate'
                               AND region_id IS NOT NULL)
            THEN false ELSE is_active END AS is_active
FROM regions
"""

APPLY_WELL_UPDATES_SQL = """
WITH ok AS (
  SELECT * FROM well_requests q
  WHERE action = 'update' AND well_id IN (SELECT well_id FROM wells)
    AND (status IS NULL OR status IN ('active', 'inactive', 'maintenance'))
    AND (depth IS NULL OR depth >= 0)),
st AS (SELECT well_id, arg_max(status, (requested_at, request_id)) AS status
       FROM ok WHERE status IS NOT NULL GROUP BY well_id),
dp AS (SELECT well_id, arg_max(depth, (requested_at, request_id)) AS depth
       FROM ok WHERE depth IS NOT NULL GROUP BY well_id)
SELECT w.well_id, w.region_id, coalesce(dp.depth, w.depth) AS depth,
       coalesce(st.status, w.status) AS status
FROM wells w LEFT JOIN st USING (well_id) LEFT JOIN dp USING (well_id)
"""

DELETE_UNUSED_WELLS_SQL = """
WITH ids AS (SELECT DISTINCT well_id FROM well_requests WHERE action = 'delete'),
n AS (SELECT well_id, count(*) AS c FROM water_readings
      WHERE well_id IN (SELECT well_id FROM ids) GROUP BY well_id)
SELECT ids.well_id,
       CASE WHEN w.well_id IS NULL THEN 'not_found'
            WHEN coalesce(n.c, 0) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN w.well_id IS NULL THEN NULL ELSE coalesce(n.c, 0) END AS reading_count
FROM ids LEFT JOIN wells w ON w.well_id = ids.well_id LEFT JOIN n ON n.well_id = ids.well_id
"""

CHECK_ENUMS_SQL = """
SELECT 'water_readings' AS table_name, CAST(reading_id AS VARCHAR) AS row_key,
       'source' AS column_name, source AS value
FROM water_readings
WHERE source IS NOT NULL AND source NOT IN ('sensor', 'manual', 'satellite', 'csv_upload')
UNION ALL
SELECT 'rainfall', CAST(rain_id AS VARCHAR), 'source', source FROM rainfall
WHERE source IS NOT NULL
  AND source NOT IN ('sensor', 'manual', 'weather_station', 'third_party_api', 'csv_upload')
UNION ALL
SELECT 'rainfall', CAST(rain_id AS VARCHAR), 'amount_mm', CAST(amount_mm AS VARCHAR) FROM rainfall
WHERE amount_mm < 0
UNION ALL
SELECT 'wells', well_id, 'status', status FROM wells
WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive', 'maintenance')
UNION ALL
SELECT 'wells', well_id, 'depth', CAST(depth AS VARCHAR) FROM wells WHERE depth < 0
UNION ALL
SELECT 'regions', region_id, 'critical_level', CAST(critical_level AS VARCHAR) FROM regions
WHERE critical_level < 0
"""
