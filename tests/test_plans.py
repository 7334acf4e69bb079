"""Physical plan properties the jobs rely on at scale: filters and column
lists reach the Parquet scan, no Python runs in the row-level paths, and
aggregates combine partially before their shuffles."""

from __future__ import annotations

import re

import pytest

from wellcast.operators import aggregates, features, ingest, lookups
from wellcast.plans import ingest as ingest_jobs
from wellcast.sources import tables


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


ROW_LEVEL = [
    aggregates.run_daily_groundwater,
    aggregates.run_daily_rainfall,
    features.run_region_features,
    ingest.readings_ingest_results,
    ingest.run_validate_single_readings,
    lookups.run_region_stats,
]


@pytest.mark.parametrize("run", ROW_LEVEL, ids=[f.__name__ for f in ROW_LEVEL])
def test_no_python_in_row_level_plans(spark, sf_dir, capsys, run):
    plan = _plan(run(spark, sf_dir), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_window_scan_pushes_filter_and_prunes_columns(spark, sf_dir, capsys):
    plan = _plan(tables.run_scan_readings_window(spark, sf_dir), capsys)
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "loaded_at" not in read and "reading_id" not in read


def test_daily_groundwater_reads_four_columns_and_aggregates_partially(spark, sf_dir, capsys):
    plan = _plan(aggregates.run_daily_groundwater(spark, sf_dir), capsys)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(c.split(":")[0] for c in read.split(",")) == ["region_id", "timestamp", "water_level", "well_id"]
    assert "IsNotNull(well_id)" in plan
    assert "partial_" in plan


def test_feature_table_skips_the_well_dimension(spark, sf_dir, capsys):
    plan = _plan(features.run_region_features(spark, sf_dir), capsys)
    # The mean-only daily aggregate never groups by well (the full daily
    # statistics do: their plan has this (region, day, well) key).
    assert not re.search(r"Keys \[3\]: \[region_id#\d+, date#\d+, well_id", plan)


def test_daily_groundwater_groups_by_well_first(spark, sf_dir, capsys):
    plan = _plan(aggregates.run_daily_groundwater(spark, sf_dir), capsys)
    assert re.search(r"Keys \[3\]: \[region_id#\d+, date#\d+, well_id", plan)


def test_error_sample_limits_before_the_shuffle(spark, sf_dir, capsys):
    plan = _plan(ingest_jobs.run_ingest_error_sample(spark, sf_dir), capsys)
    assert "WindowGroupLimit" in plan


def test_retention_limits_before_the_shuffle(spark, sf_dir, capsys):
    from wellcast.operators import artifacts

    plan = _plan(artifacts.run_select_expired_artifacts(spark, sf_dir), capsys)
    assert "WindowGroupLimit" in plan


def test_hot_well_of_upload_lines_is_split(spark):
    from pyspark.sql import functions as F

    from wellcast.operators.ingest import validate_readings

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # Half of the lines name one well.
        well = F.when(F.col("id") % 2 == 0, "w0").otherwise(F.concat(F.lit("w"), F.col("id") % 500))
        lines = spark.range(0, 200_000, 1, 8).select(
            F.lit("f").alias("upload_id"), F.col("id").cast("int").alias("line_no"), well.alias("well_id"),
            F.lit("r").alias("region_id"), F.lit(None).cast("string").alias("timestamp"),
            F.col("id").cast("string").alias("water_level"), F.lit("manual").alias("source"),
        )
        wells = spark.range(500).select(F.concat(F.lit("w"), "id").alias("well_id"), F.lit("r").alias("region_id"))
        checked = validate_readings(lines, wells)
        assert len(checked.collect()) == 200_000
        assert "skew=true" in checked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
