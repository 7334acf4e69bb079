"""From requests and uploads to the daily record, first at once and then with later arrivals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from test_changes import store
from wellcast import schemas
from wellcast.operators.aggregates import daily_rainfall
from wellcast.operators.cleaning import clean_rainfall
from wellcast.plans import rebuild
from wellcast.sinks.tables import read_current

T = dt.datetime(2024, 3, 1, 12)
DAY = dt.date(2024, 3, 1)


def lines(*levels: float, upload: str = "f", well: str = "w1", day: str = "2024-03-01") -> list[tuple]:
    return [(upload, i, well, "region-request-1", f"{day}T10:00:00Z", str(level), "sensor") for i, level in enumerate(levels, 2)]


@pytest.fixture
def tables():
    # Requests and uploads made up for the test.
    return {
        "regions": ([("r1", "old", "s", 1.0, True, T)], schemas.REGIONS),
        "region_requests": ([(1, "create", None, "new", "s", "2", T), (2, "update", "r1", "renamed", None, None, T)], schemas.REGION_REQUESTS),
        "wells": ([("w0", "r1", 1.0, "active", T), ("w9", "r1", 1.0, "active", T)], schemas.WELLS),
        "well_requests": ([(1, "create", "w1", "region-request-1", 3.0, None, T), (2, "delete", "w9", None, None, None, T)], schemas.WELL_REQUESTS),
        "water_readings": ([(1, "w0", "r1", T, 10.0, "sensor", T), (2, "w0", "r1", T, 20.0, "sensor", T)], schemas.WATER_READINGS),
        "rainfall": ([(1, "r1", T, 2.5, "sensor", T)], schemas.RAINFALL),
        "reading_uploads": (lines(4, 6), schemas.READING_UPLOADS),
        "rainfall_uploads": ([("g", 2, "region-request-1", None, "1.5", "")], schemas.RAINFALL_UPLOADS),
    }


def test_requests_and_uploads_reach_the_daily_record_once(spark, tmp_path, tables):
    source, out = store(spark, tmp_path / "source", **tables), str(tmp_path / "out")

    def run():
        rows = rebuild.ingest_rebuild_job(spark, source, out, F.lit(T)).collect()
        return {(r.region_id, r.date): (r.region_name, r.avg_water_level, r.reading_count, r.data_completeness_score, r.total_rainfall_mm) for r in rows}

    record = {("r1", DAY): ("renamed", 15.0, 2, 1.0, 2.5), ("region-request-1", DAY): ("new", 5.0, 2, 1.0, 1.5)}
    assert run() == record
    assert run() == record
    # A later upload touches its own day and no other.
    tables["reading_uploads"] = (lines(4, 6) + lines(8, upload="late") + lines(1, upload="next", day="2024-03-02"), schemas.READING_UPLOADS)
    store(spark, tmp_path / "source", reading_uploads=tables["reading_uploads"])
    record |= {("region-request-1", DAY): ("new", 6.0, 3, 1.0, 1.5), ("region-request-1", dt.date(2024, 3, 2)): ("new", 1.0, 1, 1.0, None)}
    assert run() == record
    assert read_current(spark, f"{out}/daily_region_rainfall").count() == 2


def test_rain_intensity_rounds_the_exact_quotient(spark):
    rain = spark.createDataFrame([(i, "r1", T, amount, "sensor", T) for i, amount in enumerate([0.21, 0.0, 0.0, 0.0, 0.0, 0.0])], schemas.RAINFALL)
    assert daily_rainfall(clean_rainfall(rain)).first().rainfall_intensity_mm == 0.04


def test_streamed_lines_count_once(spark, tmp_path, tables):
    from wellcast.streaming.warehouse import start_warehouse_ingest, uploaded_region_days

    tables["wells"][0].append(("w1", "r1", 1.0, "active", T))
    source, out = store(spark, tmp_path / "source", **tables), str(tmp_path / "out")

    def arrive(*levels: float, upload: str, region: str = "r1") -> None:
        rows = [(u, n, w, region, t, level, s) for u, n, w, _, t, level, s in lines(*levels, upload=upload)]
        spark.createDataFrame(rows, schemas.READING_UPLOADS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/arriving")

    def run(checkpoint: str) -> dict:
        start_warehouse_ingest(spark, f"{tmp_path}/arriving", "readings", source, out, f"{tmp_path}/{checkpoint}", 5, F.lit(T)).awaitTermination()
        record = {r.region_id: (r.avg_water_level, r.reading_count) for r in rebuild.daily_record(spark, source, out).collect()}
        days = {(r.region_id, r.date): tuple(r)[2:] for r in uploaded_region_days(spark, source, out).collect()}
        assert days == {("r1", DAY): (days["r1", DAY][0], 0, record["r1"][1], 2, record["r1"][0], 2.5)}
        return {**record, "new": days["r1", DAY][0]}

    arrive(30, 40, upload="a")
    assert run("one") == {"r1": (25.0, 4), "new": 2}
    # The same upload again with one more line, and one from an unknown place.
    arrive(30, 40, 50, upload="a")
    arrive(1, upload="b", region="r7")
    assert run("one") == {"r1": (30.0, 5), "new": 3}
    # A lost checkpoint delivers everything anew.
    assert run("two") == {"r1": (30.0, 5), "new": 3}
