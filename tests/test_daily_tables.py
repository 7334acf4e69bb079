"""Cleaning, daily aggregates and features against independent DuckDB statements."""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from wellcast.operators import aggregates, cleaning, features
from wellcast.plans import daily
from wellcast.sources import tables

CASES = [
    (cleaning.run_clean_water_readings, cleaning.CLEAN_WATER_READINGS_SQL),
    (cleaning.run_clean_rainfall, cleaning.CLEAN_RAINFALL_SQL),
    (cleaning.run_clean_counts, cleaning.CLEAN_COUNTS_SQL),
    (aggregates.run_daily_groundwater, aggregates.DAILY_GROUNDWATER_SQL),
    (aggregates.run_daily_rainfall, aggregates.DAILY_RAINFALL_SQL),
    (aggregates.run_active_wells_per_region, aggregates.ACTIVE_WELLS_PER_REGION_SQL),
    (aggregates.run_region_day_full, aggregates.REGION_DAY_FULL_SQL),
    (features.run_region_features, features.REGION_FEATURES_SQL),
    (features.run_latest_features, features.LATEST_FEATURES_SQL),
    (features.run_joint_region_days, features.JOINT_REGION_DAYS_SQL),
    (tables.run_scan_readings_window, tables.SCAN_READINGS_WINDOW_SQL),
    (tables.run_scan_rainfall_window, tables.SCAN_RAINFALL_WINDOW_SQL),
    (tables.run_scan_regions, tables.SCAN_REGIONS_SQL),
    (daily.run_late_readings_restatement, daily.LATE_READINGS_RESTATEMENT_SQL),
    (daily.run_daily_summary_job, daily.DAILY_SUMMARY_JOB_SQL),
    (daily.run_groundwater_aggregation_job, daily.GROUNDWATER_AGGREGATION_JOB_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, run, sql):
    assert_same_rows(run(spark, sf_dir), duck.sql(sql).df())


def test_nightly_job_at_denser_scale(spark, data_root):
    from frames import duck_connection

    dense = str(data_root / "sf0.1")
    con = duck_connection(dense)
    want = con.sql(daily.DAILY_SUMMARY_JOB_SQL).df()
    con.close()
    assert len(want) > 0
    assert_same_rows(daily.run_daily_summary_job(spark, dense), want)


def test_window_scan_prunes_date_partitions(spark, sf_dir, capsys):
    from wellcast.functions.timeparse import utc_day
    from wellcast.session import new_work_dir

    root = new_work_dir(spark, "test-partitioned")
    readings = tables.read_table(spark, sf_dir, "water_readings")
    readings.withColumn("date", utc_day("timestamp")).write.partitionBy("date").parquet(
        f"{root}/water_readings.parquet"
    )
    stored = tables.read_table(spark, root, "water_readings")
    window = tables.scan_readings_window(stored, "2024-02-01", "2024-03-01")
    window.explain()
    assert "PartitionFilters: [isnotnull(date" in capsys.readouterr().out
    want = tables.scan_readings_window(readings, "2024-02-01", "2024-03-01")
    assert_same_rows(window, want.toPandas())
