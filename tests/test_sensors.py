"""Faulty levels, silent wells and the store of readings by well, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellcast.operators import sensors
from wellcast.plans import sensors as jobs
from wellcast.sinks.tables import read_current
from wellcast.sources.tables import read_table

READING = "reading_id long, well_id string, region_id string, timestamp timestamp, water_level double, source string"


def readings_of(spark, levels, well="w", first_id=0):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(first_id + i, well, "r", start + dt.timedelta(hours=i), v, None) for i, v in enumerate(levels)], READING)


def test_levels_beyond_ten_spreads_and_a_metre_are_quarantined(spark, tmp_path):
    # Median 10.2 and median deviation 0.1: the bounds are 8.2 and 12.2, and a level on them is sound.
    levels = [10.0, 10.1, 10.2, 10.2, 10.3, 10.3, 10.1, 12.2, 12.21, -9999.0, float("nan"), float("inf"), 10.2]
    got = jobs.sensor_fault_job(spark, readings_of(spark, levels), str(tmp_path)).collect()
    assert [(r.faulty_readings, round(r.avg_water_level, 6)) for r in got] == [(3, round(sum([10.0, 10.1, 10.2, 10.2, 10.3, 10.3, 10.1, 12.2, 10.2]) / 9, 6))]
    kept = read_current(spark, f"{tmp_path}/{jobs.FAULTY_READINGS}").collect()
    assert sorted((r.reading_id, r.median_level) for r in kept) == [(8, 10.2), (9, 10.2), (11, 10.2)]


def test_moving_all_levels_of_a_well_changes_no_verdict(spark):
    def faulty(levels):
        clean = readings_of(spark, levels).select("reading_id", "well_id", "water_level")
        return sorted(r.reading_id for r in sensors.mark_faulty_levels(clean, sensors.well_spreads(clean)).where("faulty").collect())

    levels = [1.1, 1.2, 1.3, 1.4, 3.25, 3.26, -0.75, -0.76]
    assert faulty(levels) == faulty([round(v + 1000.7, 2) for v in levels])


def test_a_day_of_faulty_levels_only_has_no_average(spark, tmp_path):
    day = readings_of(spark, [5.0] * 24 + [900.0])
    got = jobs.sensor_fault_job(spark, day, str(tmp_path)).collect()
    assert [(r.date, r.faulty_readings, r.avg_with_faults, r.avg_water_level) for r in got] == [(dt.date(2024, 1, 2), 1, 900.0, None)]
    assert read_current(spark, f"{tmp_path}/{jobs.CORRECTED_DAYS}").count() == 2
    empty = jobs.sensor_fault_job(spark, day.limit(0), f"{tmp_path}/empty")
    assert empty.count() == 0


def test_silences_run_between_reports_and_to_the_latest_reading(spark):
    hours = {"w": [0, 1, 2, 3, 3, 14, 15], "often": [0, 1, 2, 12], "once": [0], "retired": [0, 1, 30], "end": [100]}
    start = dt.datetime(2024, 1, 1)
    rows = [(w, start + dt.timedelta(hours=h), 1.0) for w, at in hours.items() for h in at]
    clean = spark.createDataFrame(rows, "well_id string, timestamp timestamp, water_level double")
    wells = spark.createDataFrame([(w, "r", "retired" if w == "retired" else None) for w in hours], "well_id string, region_id string, status string")
    got = sensors.well_outages(clean, wells).orderBy("well_id", "silent_from").collect()
    # A silence of exactly ten times the usual hour, as that of 'often' from 2 to 12, is no outage.
    assert [(r.well_id, r.silent_hours, r.silent_until is None, r.usual_hours) for r in got] == [
        ("often", 88.0, True, 1.0), ("w", 11.0, False, 1.0), ("w", 85.0, True, 1.0)
    ]


def test_a_well_is_read_from_its_own_folder(spark, small_dir, tmp_path):
    readings = read_table(spark, small_dir, "water_readings")
    jobs.write_reading_store(readings, str(tmp_path / "store"))
    busiest = readings.groupBy("well_id").count().orderBy(F.desc("count"), "well_id").first()
    history = jobs.well_history(spark, str(tmp_path / "store"), busiest.well_id)
    assert sorted(history.select("reading_id").collect()) == sorted(readings.where(F.col("well_id") == busiest.well_id).select("reading_id").collect())
    assert set(history.columns) == set(readings.columns)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(well_group" in plan and "EqualTo(well_id" in plan
    stored = jobs.stored_wells(spark, str(tmp_path / "store"))
    assert stored.agg(F.sum("readings")).first()[0] == readings.count()
