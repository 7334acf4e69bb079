"""Streaming ingest on small hand-built upload files: stop after the first
files, restart on the same checkpoint, and compare with the batch ingest."""

from __future__ import annotations

from wellcast import schemas
from wellcast.operators.ingest import READINGS_INGEST_COLUMNS, validate_readings
from wellcast.session import new_work_dir
from wellcast.streaming.ingest import read_stream_results, start_readings_ingest


def _lines(upload: str, n: int, start: int = 2):
    # Upload lines made up for the test; some levels and times are malformed.
    rows = []
    for i in range(start, start + n):
        level = ["12.5", "bad", "", " 7", "1e1"][i % 5]
        well = "w1" if i % 3 else "w9"
        rows.append((upload, i, well, "r1", "2024-01-01T00:00:00Z" if i % 4 else "2024", level, None))
    return rows


def test_restart_gives_batch_result_without_duplicates(spark):
    wells = spark.createDataFrame([("w1", "r1", 1.0, "active", None)], schemas.WELLS)
    work = new_work_dir(spark, "test-stream")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    waves = [[_lines("f1", 30)], [_lines("f2", 25), _lines("f3", 5)]]
    every = []
    for wave in waves:
        for rows in wave:
            every.extend(rows)
            spark.createDataFrame(rows, schemas.READING_UPLOADS).coalesce(1).write.mode("append").parquet(source)
        start_readings_ingest(spark, source, wells, out, ckpt, files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_readings_ingest(spark, source, wells, out, ckpt, files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, read_stream_results(spark, out, READINGS_INGEST_COLUMNS).collect()))
    batch = validate_readings(spark.createDataFrame(every, schemas.READING_UPLOADS), wells)
    want = sorted(map(tuple, batch.select(*READINGS_INGEST_COLUMNS).collect()))
    assert got == want
    assert len(got) == 60


def test_daily_rollup_emits_finished_days_and_drops_too_late_rows(spark):
    import datetime as dt

    from wellcast.streaming.rollup import start_daily_rollup

    work = new_work_dir(spark, "test-rollup")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"

    def at(day, hour=12):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    def reading(i, day, level, well="w1"):
        return (i, well, "r1", at(day), level, "sensor", at(day))

    waves = [
        [reading(1, 1, 10.0), reading(2, 1, 20.0, "w2"), reading(3, 2, 5.0)],
        [reading(4, 6, 7.0)],              # moves the watermark past days 1 and 2
        [reading(5, 1, 99.0), reading(6, 10, 1.0)],  # day 1 is closed: 5 is dropped
    ]
    for rows in waves:
        spark.createDataFrame(rows, schemas.WATER_READINGS).coalesce(1).write.mode("append").parquet(source)
        start_daily_rollup(spark, source, out, ckpt, files_per_trigger=1, lateness="1 day").awaitTermination()
    got = {(r.date, r.avg_water_level, r.reading_count, r.reporting_wells_count)
           for r in spark.read.parquet(out).collect()}
    assert (dt.date(2024, 1, 1), 15.0, 2, 2) in got
    assert (dt.date(2024, 1, 2), 5.0, 1, 1) in got
    assert all(count < 3 for _, _, count, _ in got)


def test_finished_rollup_days_equal_the_batch_statistics(spark, small_dir):
    from pyspark.sql import functions as F

    from wellcast.operators.aggregates import daily_groundwater
    from wellcast.operators.cleaning import clean_water_readings
    from wellcast.sources.tables import read_table
    from wellcast.streaming.rollup import start_daily_rollup

    readings = read_table(spark, small_dir, "water_readings")
    work = new_work_dir(spark, "test-rollup-batch")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    # Files arrive month by month in event-time order, so with a one-day
    # watermark no reading is late and every day but the open tail is final.
    months = sorted(r[0] for r in readings.select(F.trunc(F.to_date("timestamp"), "month")).distinct().collect())
    for month in months:
        part = readings.where(F.trunc(F.to_date("timestamp"), "month") == F.lit(month))
        part.coalesce(1).write.mode("append").parquet(source)
    start_daily_rollup(spark, source, out, ckpt, files_per_trigger=2, lateness="1 day").awaitTermination()
    streamed = spark.read.parquet(out)
    batch = daily_groundwater(clean_water_readings(readings))
    emitted = batch.join(streamed.select("region_id", "date"), ["region_id", "date"], "left_semi")
    assert streamed.count() == emitted.count() > 0.9 * batch.count()
    assert streamed.select(*batch.columns).exceptAll(emitted).count() == 0
