"""Model jobs: training with an append-only run log, the promotion gate with a
versioned registry, and the forecast with a merge into the forecast table.

Warehouse layout under ``out_dir``:

* ``model_runs/``           append-only log of trained models (one row each)
* ``model_registry/``       versioned table: one entry per region
* ``run_summary/``          JSON summary of the latest training run
* ``forecasts/``            versioned table of all forecasts
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast import schemas
from wellcast.operators.modeling import (
    ACTIVE,
    MODEL_TYPE,
    WEIGHT_COLUMNS,
    as_coefficients,
    forecast,
    promote_models,
    read_active_models,
    train_region_models,
)
from wellcast.operators.ranking import global_position
from wellcast.session import checkpointed, run_together
from wellcast.sinks.tables import (
    current_version,
    read_current,
    replace_overlap,
    table_exists,
    write_version,
)
from wellcast.sources.tables import read_table

RUNS = "model_runs"
REGISTRY = "model_registry"
SUMMARY = "run_summary"
FORECASTS = "forecasts"
ARTIFACT_DIR = "models/v1/artifacts"
METADATA_DIR = "models/v1/metadata"
NO_HASH = "nohash"


def read_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_RUNS).parquet(f"{out_dir}/{RUNS}")


def read_registry(spark: SparkSession, out_dir: str) -> DataFrame:
    current = read_current(spark, f"{out_dir}/{REGISTRY}", schemas.MODEL_REGISTRY)
    if current is None:
        return spark.createDataFrame([], schemas.MODEL_REGISTRY)
    return current


def read_forecasts(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_current(spark, f"{out_dir}/{FORECASTS}")
    return df.select(*[f.name for f in schemas.FORECASTS.fields])


def init_warehouse(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Seed a warehouse with the stored model runs, registry and forecasts.

    The three copies are independent and run as concurrent jobs.
    """
    tasks = []
    if not table_exists(spark, f"{out_dir}/{RUNS}"):
        runs = read_table(spark, source_dir, "model_runs")
        tasks.append(partial(runs.write.mode("append").parquet, f"{out_dir}/{RUNS}"))
    for table in (REGISTRY, FORECASTS):
        if current_version(spark, f"{out_dir}/{table}") is None:
            tasks.append(partial(write_version, spark, read_table(spark, source_dir, table), f"{out_dir}/{table}"))
    run_together(*tasks)


def training_job(
    spark: SparkSession,
    features: DataFrame,
    out_dir: str,
    code_version: str = NO_HASH,
    trained_at: dt.datetime | None = None,
) -> DataFrame:
    """Train all regions, append one run record per model, write the summary.

    Fails when the feature table is empty, and when a new artifact name
    already exists in the run log (records are never overwritten).
    """
    features = checkpointed(features)
    if features.isEmpty():
        raise ValueError("feature table is empty: nothing to train")
    now = (trained_at or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
    stamp = now.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    models = checkpointed(train_region_models(features))
    runs_path = f"{out_dir}/{RUNS}"
    first_id = 1
    existing = None
    if table_exists(spark, runs_path):
        existing = read_runs(spark, out_dir)
        first_id = (existing.agg(F.max("run_id")).first()[0] or 0) + 1
    numbered = global_position(models, [F.col("region_id")], "_i")
    base_name = F.concat_ws("_", F.col("region_id"), F.lit(stamp), F.lit(code_version))
    records = as_coefficients(numbered).select(
        (F.col("_i") + F.lit(first_id - 1)).cast("bigint").alias("run_id"),
        "region_id",
        F.lit(MODEL_TYPE).alias("model_type"),
        F.array(*[F.lit(f) for f in schemas.MODEL_FEATURES]).alias("features"),
        "training_rows", "test_rows", "mae", "rmse", "baseline_mae",
        "coefficients", "intercept",
        F.concat(base_name, F.lit(".pkl")).alias("artifact_name"),
        F.concat(F.lit(ARTIFACT_DIR + "/"), base_name, F.lit(".pkl")).alias("artifact_path"),
        F.concat(F.lit(METADATA_DIR + "/"), base_name, F.lit(".json")).alias("metadata_path"),
        F.lit(now.isoformat()).cast("timestamp").alias("trained_at"),
        F.lit(code_version).alias("git_hash"),
    )
    if existing is not None:
        clash = records.join(existing.select("artifact_name"), "artifact_name", "left_semi")
        if not clash.isEmpty():
            raise FileExistsError("a model with the same artifact name is already recorded")
    records.write.mode("append").parquet(runs_path)
    summary = records.select(
        "region_id", "run_id", "artifact_name", "artifact_path", "mae", "rmse", "baseline_mae",
        "training_rows", "test_rows",
    )
    summary.coalesce(1).write.mode("overwrite").json(f"{out_dir}/{SUMMARY}")
    return models.select("region_id", "training_rows", "test_rows", "intercept", *WEIGHT_COLUMNS,
                         "mae", "rmse", "baseline_mae")


def promotion_job(spark: SparkSession, out_dir: str, promoted_at: dt.datetime | None = None) -> DataFrame:
    """Gate the newest candidates; write a new registry version only when at
    least one region is promoted. Returns the per-region decisions."""
    runs = read_runs(spark, out_dir)
    registry = read_registry(spark, out_dir)
    decisions = checkpointed(promote_models(runs, registry))
    if decisions.where(F.col("decision") == "promoted").isEmpty():
        return decisions
    when = (promoted_at or dt.datetime.now(dt.timezone.utc)).isoformat()
    promoted = decisions.where(F.col("decision") == "promoted").join(
        runs.select("run_id", "artifact_path", "metadata_path"), "run_id"
    ).select(
        "region_id", "run_id", "artifact_path", "metadata_path",
        F.lit(when).alias("promoted_at"),
        F.struct("mae", "rmse", "baseline_mae").alias("metrics"),
        F.lit(ACTIVE).alias("status"),
    )
    kept = registry.join(promoted.select("region_id"), "region_id", "left_anti")
    new_registry = kept.unionByName(promoted.select(*kept.columns)).orderBy("region_id")
    write_version(spark, new_registry.coalesce(1), f"{out_dir}/{REGISTRY}")
    return decisions


def verify_forecast_write(spark: SparkSession, out_dir: str, batch: DataFrame) -> DataFrame:
    """Rows per batch region in the forecast table on the batch's dates.

    Raises when a written region has no rows.
    """
    table = read_forecasts(spark, out_dir)
    days = batch.select("forecast_date").distinct()
    regions = batch.select("region_id").distinct()
    counts = (
        table.join(days, "forecast_date", "left_semi")
        .join(regions, "region_id", "left_semi")
        .groupBy("region_id").agg(F.count(F.lit(1)).alias("rows"))
    )
    result = checkpointed(regions.join(counts, "region_id", "left").select(
        "region_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    ))
    if not result.where(F.col("rows") == 0).isEmpty():
        raise RuntimeError("forecast write check failed: a written region has no rows")
    return result


def forecast_job(spark: SparkSession, features: DataFrame, out_dir: str) -> DataFrame:
    """Forecast every region with a current model and merge into the table.

    Fails when no current model exists or when the read-back check fails.
    Returns the batch that was written.
    """
    models = read_active_models(read_registry(spark, out_dir), read_runs(spark, out_dir))
    batch = forecast(features, models).withColumn("created_at", F.current_timestamp())
    batch = checkpointed(batch.select(*[f.name for f in schemas.FORECASTS.fields]))
    replace_overlap(spark, batch, f"{out_dir}/{FORECASTS}")
    verify_forecast_write(spark, out_dir, batch)
    return batch
