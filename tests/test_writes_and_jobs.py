"""Write semantics (day overwrite, staged upsert, overlap merge, versions) on
small hand-built rows, and the jobs built on them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellcast.operators.aggregates import run_approx_reporting_wells
from wellcast.plans import daily, orchestration
from wellcast.session import new_work_dir
from wellcast.sinks import tables as sinks

D1, D2, D3 = dt.date(2024, 6, 14), dt.date(2024, 6, 15), dt.date(2024, 6, 16)
SCHEMA = "region_id string, value double, date date"


def _rows(spark, path):
    return sorted(
        (r.region_id, r.value, r.date)
        for r in sinks.read_current(spark, path).collect()
    )


def test_overwrite_days_is_idempotent_and_clears_empty_days(spark):
    path = f"{new_work_dir(spark, 'test-days')}/t"
    start = spark.createDataFrame(
        [("a", 1.0, D1), ("a", 2.0, D2), ("b", 3.0, D2), ("a", 4.0, D3)], SCHEMA
    )
    sinks.write_version(spark, start, path)
    new = spark.createDataFrame([("a", 20.0, D2), ("c", 1.0, D1)], SCHEMA)
    for _ in range(2):
        sinks.overwrite_days(spark, new, path, [D2])
    # Only D2 was requested: the D1 row of the new frame is not written.
    assert _rows(spark, path) == [("a", 1.0, D1), ("a", 4.0, D3), ("a", 20.0, D2)]
    cleared = sinks.overwrite_days(spark, new.limit(0), path, [D3])
    assert cleared == [D3]
    assert _rows(spark, path) == [("a", 1.0, D1), ("a", 20.0, D2)]


def test_upsert_replaces_keys_and_keeps_others(spark):
    path = f"{new_work_dir(spark, 'test-upsert')}/t"
    old = spark.createDataFrame([("a", 1.0, D1), ("b", 2.0, D1), ("a", 3.0, D2)], SCHEMA)
    sinks.write_version(spark, old, path)
    new = spark.createDataFrame([("b", 20.0, D1), ("c", 5.0, D2)], SCHEMA)
    for _ in range(2):
        sinks.upsert(spark, new, path, ["region_id", "date"])
    assert _rows(spark, path) == [("a", 1.0, D1), ("a", 3.0, D2), ("b", 20.0, D1), ("c", 5.0, D2)]


def test_replace_overlap_removes_every_region_date_pair(spark):
    schema = "region_id string, predicted_level double, forecast_date date"
    path = f"{new_work_dir(spark, 'test-merge')}/f"
    old = spark.createDataFrame(
        [("a", 1.0, D1), ("b", 2.0, D2), ("b", 2.0, D2), ("c", 3.0, D2), ("a", 4.0, D3),
         ("b", 5.0, dt.date(2024, 7, 1))], schema
    )
    sinks.write_version(spark, old, path)
    # Batch pairs are (a, D2) and (b, D1): (a, D1) and (b, D2) clash too.
    batch = spark.createDataFrame([("a", 10.0, D2), ("b", 11.0, D1)], schema)
    sinks.replace_overlap(spark, batch, path)
    got = sorted((r.region_id, r.predicted_level, r.forecast_date)
                 for r in sinks.read_current(spark, path).collect())
    assert got == [("a", 4.0, D3), ("a", 10.0, D2), ("b", 5.0, dt.date(2024, 7, 1)),
                   ("b", 11.0, D1), ("c", 3.0, D2)]


def test_versioned_table(spark):
    root = f"{new_work_dir(spark, 'test-versions')}/reg"
    assert sinks.read_current(spark, root) is None
    sinks.write_version(spark, spark.createDataFrame([("a", 1.0, D1)], SCHEMA), root)
    sinks.write_version(spark, spark.createDataFrame([("b", 2.0, D1)], SCHEMA), root)
    assert [r.region_id for r in sinks.read_current(spark, root).collect()] == ["b"]


def test_backfill_equals_nightly_runs(spark, data_root):
    dense = str(data_root / "sf0.1")
    out = new_work_dir(spark, "test-backfill")
    first, last = dt.date(2024, 6, 10), dt.date(2024, 6, 16)
    filled = daily.backfill_daily_summary(spark, dense, out, first, last).collect()
    assert filled and all(first <= r.date <= last for r in filled)
    for day in [first, dt.date(2024, 6, 13), last]:
        night = new_work_dir(spark, "test-night")
        nightly = daily.daily_summary_job(spark, dense, night, day)
        assert sorted(map(tuple, nightly.collect())) == sorted(tuple(r) for r in filled if r.date == day)
        for table in (daily.GROUNDWATER, daily.RAINFALL):
            a = sinks.read_current(spark, f"{night}/{table}")
            b = sinks.read_current(spark, f"{out}/{table}").where(F.col("date") == F.lit(str(day)).cast("date"))
            assert a.count() == b.count() > 0
            assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_nightly_rerun_is_idempotent(spark, sf_dir):
    out = new_work_dir(spark, "test-rerun")
    daily.daily_summary_job(spark, sf_dir, out, D2)
    first = sorted(map(tuple, daily.read_groundwater(spark, out).collect()))
    daily.daily_summary_job(spark, sf_dir, out, D2)
    assert sorted(map(tuple, daily.read_groundwater(spark, out).collect())) == first
    assert all(r[1] == D2 for r in first)


def test_full_run_records_failure_and_skips(spark, sf_dir):
    out = new_work_dir(spark, "test-full")
    # No feature history in this warehouse: training has nothing to learn from.
    records = {r.stage: r for r in orchestration.full_run(spark, sf_dir, out, dt.date(1999, 1, 1)).collect()}
    assert records["daily_summary"].status == "success"
    assert records["train"].status == "failed"
    assert records["promote"].status == records["forecast"].status == "skipped"
    assert all(r.finished_at >= r.started_at for r in records.values())
    assert not orchestration.run_in_progress(spark, out)
    history = orchestration.run_history(spark, out).collect()
    assert len(history) == 1 and history[0].state == "failed" and "train" in history[0].detail


def test_full_run_refuses_while_running(spark, sf_dir):
    out = new_work_dir(spark, "test-lock")
    orchestration._log_state(spark, out, "other-run", "running")
    with pytest.raises(RuntimeError):
        orchestration.full_run(spark, sf_dir, out, D2)


def test_one_of_two_starts_runs_and_a_killed_run_frees_the_warehouse(spark):
    from concurrent.futures import ThreadPoolExecutor

    out, short = new_work_dir(spark, "test-lock"), dt.timedelta(seconds=8)

    def start(run_id):
        try:
            with orchestration.run_lock(spark, out, run_id, short):
                orchestration.time.sleep(12)  # longer than a claim lasts without renewal
                holder = orchestration.lock_holder(spark, out, short)
                # No end is recorded, as after a kill.
                return holder == run_id
        except RuntimeError:
            return None

    with ThreadPoolExecutor(2) as pool:
        assert sorted(map(str, pool.map(start, ["one", "two"]))) == ["None", "True"]
    orchestration.time.sleep(8)
    assert orchestration.lock_holder(spark, out, short) is None


def test_approx_reporting_wells_within_five_percent(spark, sf_dir, duck):
    exact = duck.sql("""
        SELECT region_id, date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE))::DATE AS month,
               count(DISTINCT well_id) AS n
        FROM water_readings
        WHERE well_id <> '' AND region_id <> '' AND water_level IS NOT NULL
        GROUP BY 1, 2""").df()
    got = {(r.region_id, r.month): r.approx_wells for r in run_approx_reporting_wells(spark, sf_dir).collect()}
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        estimate = got[(rec.region_id, rec.month.date())]
        assert abs(estimate - rec.n) <= max(1, 0.05 * rec.n)


def test_late_readings_match_brute_force(spark, sf_dir):
    pdf = daily.clean_water_readings(
        daily.read_table(spark, sf_dir, "water_readings"), keep=("loaded_at",)
    ).toPandas()
    got = {(r.region_id, r.date): (r.late_rows, r.changed)
           for r in daily.run_late_readings_restatement(spark, sf_dir).collect()}
    import pandas as pd

    run_at = pd.to_datetime(pdf["date"]) + pd.Timedelta(days=1, hours=2)
    pdf["late"] = pdf["loaded_at"].dt.tz_localize(None) > run_at
    late = pdf[pdf.late].groupby(["region_id", "date"]).size()
    assert {k: v[0] for k, v in got.items()} == late.to_dict()
    # A region-day whose readings all arrived late had no nightly row at all.
    all_late = pdf.groupby(["region_id", "date"])["late"].all()
    for key in all_late[all_late].index:
        assert got[key][1] is True


def test_ingest_rerun_appends_nothing_twice_and_ignores_uncommitted_rows(spark):
    from wellcast import schemas
    from wellcast.plans import ingest as jobs

    wells = spark.createDataFrame([("w1", "r1", 1.0, "active", None)], schemas.WELLS)
    lines = [("f1", i, "w1", "r1", None, str(i), None) for i in range(2, 12)] + [
        ("f2", 2, "w9", "r1", None, "1", None),
    ]
    uploads = spark.createDataFrame(lines, schemas.READING_UPLOADS)
    out = new_work_dir(spark, "test-ingest")
    first = jobs.ingest_readings(uploads, wells, out)
    assert first.count() == 11
    assert jobs.ingest_readings(uploads, wells, out).count() == 0
    assert jobs.read_loaded(spark, out, "water_readings").count() == 10
    assert jobs.read_loaded(spark, out, jobs.QUARANTINE).count() == 1
    # Rows appended by a run that stopped before its load-log entry stay unread.
    orphan = jobs.read_loaded(spark, out, "water_readings").limit(3).withColumn("load_id", F.lit("stopped-run"))
    orphan.write.mode("append").partitionBy("load_id").parquet(f"{out}/water_readings")
    assert jobs.read_loaded(spark, out, "water_readings").count() == 10


def test_failed_day_write_leaves_previous_rows(spark):
    path = f"{new_work_dir(spark, 'test-failed-write')}/t"
    start = spark.createDataFrame([("a", 1.0, D1), ("a", 2.0, D2)], SCHEMA)
    sinks.write_version(spark, start, path)
    # The new value of D2 cannot be computed: the write job fails.
    broken = spark.createDataFrame([("a", 5.0, D2)], SCHEMA).withColumn(
        "value", F.when(F.col("value") > 0, F.raise_error(F.lit("source row is corrupt"))).cast("double")
    )
    with pytest.raises(Exception):
        sinks.overwrite_days(spark, broken, path, [D2])
    assert _rows(spark, path) == [("a", 1.0, D1), ("a", 2.0, D2)]


def test_full_run_succeeds_after_a_failed_start(spark, data_root, monkeypatch):
    dense = str(data_root / "sf0.1")
    out = new_work_dir(spark, "test-full-run")
    daily.backfill_daily_summary(spark, dense, out, dt.date(2024, 1, 1), orchestration.FULL_RUN_DAY - dt.timedelta(days=1))

    def broken(*args):
        raise OSError("no storage")

    with monkeypatch.context() as patch:
        patch.setattr(orchestration, "init_warehouse", broken)
        with pytest.raises(OSError):
            orchestration.full_run(spark, dense, out, orchestration.FULL_RUN_DAY)
    stages = orchestration.full_run(spark, dense, out, orchestration.FULL_RUN_DAY).collect()
    assert [r.status for r in stages] == ["success"] * 4
    assert sorted(r.state for r in orchestration.run_history(spark, out).collect()) == ["failed", "success"]


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    from wellcast.sinks.tables import table_exists

    assert not table_exists(spark, str(tmp_path / "none"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        table_exists(spark, str(tmp_path / "broken"))


def test_stop_before_the_commit_leaves_the_old_day_readable(spark, monkeypatch):
    path = f"{new_work_dir(spark, 'test-stopped-write')}/t"
    sinks.write_version(spark, spark.createDataFrame([("a", 1.0, D1), ("a", 2.0, D2)], SCHEMA), path)
    new = spark.createDataFrame([("a", 20.0, D2)], SCHEMA)
    with monkeypatch.context() as patch:
        # The data files are complete; the job ends before the log names them.
        patch.setattr(spark, "createDataFrame", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            sinks.overwrite_days(spark, new, path, [D2])
    assert _rows(spark, path) == [("a", 1.0, D1), ("a", 2.0, D2)]
    sinks.overwrite_days(spark, new, path, [D2])
    assert _rows(spark, path) == [("a", 1.0, D1), ("a", 20.0, D2)]


def test_uploaded_line_reaches_the_nightly_aggregate(spark, small_dir):
    from wellcast import schemas
    from wellcast.plans import ingest
    from wellcast.sources.tables import read_table

    out = new_work_dir(spark, "test-upload-to-night")
    wells = read_table(spark, small_dir, "wells")
    well = wells.where("well_id <> '' and region_id <> ''").orderBy("well_id").first()
    # A made-up level far above all stored ones.
    line = ("f1", 2, well.well_id, well.region_id, f"{D2}T10:00:00Z", "98765.25", "manual")
    columns = ["upload_id", "line_no", "well_id", "region_id", "timestamp", "water_level", "source"]
    uploads = spark.createDataFrame([line], columns).select(*[F.col(f.name).cast(f.dataType) for f in schemas.READING_UPLOADS.fields])
    assert [r.status for r in ingest.ingest_readings(uploads, wells, out).collect()] == ["inserted"]
    daily.daily_summary_job(spark, small_dir, out, D2)
    highest = daily.read_groundwater(spark, out).where(F.col("region_id") == well.region_id).first()
    assert highest.max_water_level == 98765.25
