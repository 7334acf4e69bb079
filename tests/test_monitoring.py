"""Alert periods, forecast errors, run states and repeated deliveries: against DuckDB and on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from wellcast.operators import cleaning
from wellcast.sinks.tables import read_current


def test_readings_are_shuffled_once_for_both_tables(spark, sf_dir, tmp_path):
    marked = cleaning.mark_redeliveries(spark.read.parquet(f"{sf_dir}/water_readings.parquet"))
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0
    assert marked._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    marked.write.parquet(str(tmp_path / "marked"))
    stored = spark.read.parquet(str(tmp_path / "marked"))
    for table in (cleaning.collapse_redeliveries(stored), cleaning.removed_redeliveries(stored)):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()


def test_negative_zero_is_the_level_zero(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "w", "r", at, -0.0, "x", at), (2, "w", "r", at, 0.0, "x", at)]
    readings = spark.createDataFrame(rows, "reading_id long, well_id string, region_id string, timestamp timestamp, water_level double, source string, loaded_at timestamp")
    (got,) = cleaning.collapse_redeliveries(cleaning.mark_redeliveries(readings)).collect()
    assert (got.reading_id, str(got.water_level), got.deliveries) == (1, "0.0", 2)
