"""Declared schemas of the stored tables and the derived tables.

Tables are always read with these schemas (never inferred), so a change in a
file's physical types surfaces as a read error instead of a silent change in
results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()
DT = T.DateType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COEFFICIENT = _struct(("feature", S), ("weight", D))

REGIONS = _struct(
    ("region_id", S), ("name", S), ("state", S), ("critical_level", D),
    ("is_active", B), ("created_at", TS),
)
WELLS = _struct(
    ("well_id", S), ("region_id", S), ("depth", D), ("status", S), ("created_at", TS),
)
WATER_READINGS = _struct(
    ("reading_id", L), ("well_id", S), ("region_id", S), ("timestamp", TS),
    ("water_level", D), ("source", S), ("loaded_at", TS),
)
RAINFALL = _struct(
    ("rain_id", L), ("region_id", S), ("timestamp", TS), ("amount_mm", D),
    ("source", S), ("loaded_at", TS),
)
READING_UPLOADS = _struct(
    ("upload_id", S), ("line_no", INT), ("well_id", S), ("region_id", S),
    ("timestamp", S), ("water_level", S), ("source", S),
)
RAINFALL_UPLOADS = _struct(
    ("upload_id", S), ("line_no", INT), ("region_id", S), ("timestamp", S),
    ("amount_mm", S), ("source", S),
)
MODEL_RUNS = _struct(
    ("run_id", L), ("region_id", S), ("model_type", S), ("features", T.ArrayType(S)),
    ("training_rows", INT), ("test_rows", INT), ("mae", D), ("rmse", D),
    ("baseline_mae", D), ("coefficients", T.ArrayType(COEFFICIENT)),
    ("intercept", D), ("artifact_name", S), ("artifact_path", S),
    ("metadata_path", S), ("trained_at", TS), ("git_hash", S),
)
METRICS = _struct(("mae", D), ("rmse", D), ("baseline_mae", D))
MODEL_REGISTRY = _struct(
    ("region_id", S), ("run_id", L), ("artifact_path", S), ("metadata_path", S),
    ("promoted_at", S), ("metrics", METRICS), ("status", S),
)
FORECASTS = _struct(
    ("region_id", S), ("forecast_date", DT), ("predicted_level", D),
    ("model_version", S), ("horizon_step", INT), ("created_at", TS),
)
WELL_REQUESTS = _struct(
    ("request_id", L), ("action", S), ("well_id", S), ("region_id", S),
    ("depth", D), ("status", S), ("requested_at", TS),
)
REGION_REQUESTS = _struct(
    ("request_id", L), ("action", S), ("region_id", S), ("name", S), ("state", S),
    ("critical_level", S), ("requested_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "regions": REGIONS,
    "wells": WELLS,
    "water_readings": WATER_READINGS,
    "rainfall": RAINFALL,
    "reading_uploads": READING_UPLOADS,
    "rainfall_uploads": RAINFALL_UPLOADS,
    "model_runs": MODEL_RUNS,
    "model_registry": MODEL_REGISTRY,
    "forecasts": FORECASTS,
    "well_requests": WELL_REQUESTS,
    "region_requests": REGION_REQUESTS,
}

# Derived tables written by the daily jobs.
DAILY_GROUNDWATER = _struct(
    ("region_id", S), ("date", DT), ("avg_water_level", D), ("min_water_level", D),
    ("max_water_level", D), ("reading_count", L), ("reporting_wells_count", L),
)
REGION_DAY_FULL = _struct(
    ("date", DT), ("region_id", S), ("region_name", S), ("state", S),
    ("avg_water_level", D), ("min_water_level", D), ("max_water_level", D),
    ("reading_count", L), ("reporting_wells_count", L), ("data_completeness_score", D),
)
DAILY_RAINFALL = _struct(
    ("region_id", S), ("date", DT), ("total_rainfall_mm", D),
    ("max_single_reading_mm", D), ("rainfall_intensity_mm", D),
    ("unique_source_count", L), ("primary_source", S), ("data_sources", T.ArrayType(S)),
)
REGION_FEATURES = _struct(
    ("date", DT), ("region_id", S), ("target_water_level", D),
    ("feat_rainfall_1d_lag", D), ("feat_rainfall_3d_sum", D),
    ("feat_rainfall_7d_sum", D), ("feat_water_trend_7d", D),
    ("static_critical_level", D), ("day_of_year", INT), ("feat_sin_day", D),
    ("feat_cos_day", D),
)

# Inputs of the level model, in the order the coefficients are reported.
MODEL_FEATURES = [
    "feat_rainfall_1d_lag",
    "feat_rainfall_7d_sum",
    "feat_water_trend_7d",
    "feat_sin_day",
    "feat_cos_day",
]
TARGET = "target_water_level"

# Declared enumerations of the stored tables.
READING_SOURCES = ["sensor", "manual", "satellite"]
RAINFALL_SOURCES = ["sensor", "manual", "weather_station", "third_party_api"]
WELL_STATUSES = ["active", "inactive", "maintenance"]
# Source value given to rows that arrive through a file upload.
UPLOAD_SOURCE = "csv_upload"
