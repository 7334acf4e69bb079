"""Small hand-built cases for the column functions, cleaning, daily aggregates
and the feature table."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wellcast import schemas
from wellcast.functions.numbers import parse_float_prefix, safe_cast_float, strict_finite_decimal
from wellcast.functions.timeparse import normalize_utc_midnight, utc_day
from wellcast.operators.aggregates import daily_groundwater, daily_rainfall
from wellcast.operators.cleaning import clean_water_readings
from wellcast.operators.features import region_features

UTC = dt.timezone.utc


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_utc_midnight_of_iso_text(spark):
    got = _one_col(spark, [
        "2024-01-01T15:30:00Z", "2024-01-01 12:00", "2024-01-01T02:00:00+05:30", "2024-01-05",
        None, "", "2024", "20240105", "31/01/2024 10:00", "2024-13-01T00:00:00", "2024-02-30",
        "2023-09-11T11:30:37.123456789Z", " 2024-01-01",
    ], normalize_utc_midnight)
    midnight = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2023, 12, 31),
                dt.datetime(2024, 1, 5)]
    # Collected timestamps are naive values in the session time zone (UTC here).
    assert got[:4] == midnight
    assert got[4:11] == [None] * 7
    assert got[11] is not None and got[12] is None


def test_utc_day_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_day("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


# Cell texts made up for the test, most of them deliberately malformed.
@pytest.mark.parametrize("text, prefix, whole, strict", [
    ("12.5abc", 12.5, None, None),
    ("12,5", 12.0, None, None),
    ("0x1A", 0.0, None, None),
    (" 12.5 ", 12.5, 12.5, 12.5),
    ("1.25e1", 12.5, 12.5, 12.5),
    ("12.5f", 12.5, None, None),
    ("bad", None, None, None),
    ("", None, None, None),
    ("-3", -3.0, None, -3.0),
    ("Infinity", math.inf, math.inf, None),
    ("-Infinityx", -math.inf, None, None),
    ("1e999", math.inf, math.inf, None),
    (".5", 0.5, 0.5, 0.5),
])
def test_number_readings(spark, text, prefix, whole, strict):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(
        parse_float_prefix("v").alias("p"), safe_cast_float("v", 0.0).alias("w"),
        strict_finite_decimal("v").alias("s"),
    ).first()
    assert (row.p, row.w, row.s) == (prefix, whole, strict)


def test_nan_text_passes_the_lower_bound(spark):
    df = spark.createDataFrame([("NaN",), (" nan ",), ("-inf",)], "v string")
    got = [r[0] for r in df.select(safe_cast_float("v", 0.0)).collect()]
    assert math.isnan(got[0]) and math.isnan(got[1]) and got[2] is None


def _reading(i, well, region, ts, level, source="sensor"):
    return (i, well, region, ts, level, source, ts)


def test_clean_keeps_valid_and_drops_missing_well(spark):
    ts = dt.datetime(2024, 1, 1, 15, 30, tzinfo=UTC)
    raw = spark.createDataFrame([
        _reading(1, "w1", "A", ts, 15.5),
        _reading(2, "", "A", ts, 1.0),
        _reading(3, "   ", "A", ts, float("nan"), None),
        _reading(4, "w1", "A", ts, None),
    ], schemas.WATER_READINGS)
    rows = {r.reading_id: r for r in clean_water_readings(raw).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].date == dt.date(2024, 1, 1) and rows[1].water_level == 15.5
    assert rows[3].source == "unknown"


def test_daily_groundwater_two_regions(spark):
    d = dt.date(2024, 1, 1)
    clean = spark.createDataFrame([
        (1, d, "A", "w1", 10.0, "s"), (2, d, "A", "w1", 20.0, "s"), (3, d, "A", "w2", 30.0, "s"),
        (4, d, "B", "w3", 5.0, "s"), (5, d, "B", "w3", float("nan"), "s"),
    ], "reading_id long, date date, region_id string, well_id string, water_level double, source string")
    got = {r.region_id: tuple(r)[2:] for r in daily_groundwater(clean).collect()}
    assert got["A"] == (20.0, 10.0, 30.0, 3, 2)
    assert got["B"] == (5.0, 5.0, 5.0, 1, 1)


def test_rain_intensity_and_sources(spark):
    d = dt.date(2024, 1, 1)
    clean = spark.createDataFrame([
        (1, d, "A", 10.0, "s1"), (2, d, "A", 50.0, "s2"), (3, d, "A", float("nan"), "s2"),
        (4, d, "B", float("nan"), "s1"),
    ], "rain_id long, date date, region_id string, amount_mm double, source string")
    got = {r.region_id: r for r in daily_rainfall(clean).collect()}
    a = got["A"]
    assert (a.total_rainfall_mm, a.max_single_reading_mm, a.rainfall_intensity_mm) == (60.0, 50.0, 30.0)
    assert (a.unique_source_count, a.primary_source, a.data_sources) == (2, "s2", ["s1", "s2"])
    b = got["B"]
    assert (b.total_rainfall_mm, b.max_single_reading_mm, b.rainfall_intensity_mm) == (0.0, None, None)


def test_ten_days_give_two_feature_rows(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    gw = spark.createDataFrame([("A", d, 10.0 + i) for i, d in enumerate(days)],
                               "region_id string, date date, avg_water_level double")
    rain = spark.createDataFrame([("A", d, 5.0) for d in days],
                                 "region_id string, date date, total_rainfall_mm double")
    regions = spark.createDataFrame([("A", "a", "s", 50.0, True, None)], schemas.REGIONS)
    rows = sorted(region_features(gw, rain, regions).collect(), key=lambda r: r.date)
    assert [r.date for r in rows] == days[8:]
    first = rows[0]
    assert first.feat_rainfall_1d_lag == 5.0 and first.feat_rainfall_3d_sum == 15.0
    assert first.feat_rainfall_7d_sum == 35.0 and first.feat_water_trend_7d == 7.0
    assert first.static_critical_level == 50.0 and first.day_of_year == 9
    assert all(v is not None for r in rows for v in r)


def test_feature_lags_count_rows_not_days(spark):
    # Day 5 is missing: the row after the gap still looks one row back.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12) if i != 5]
    gw = spark.createDataFrame([("A", d, float(i)) for i, d in enumerate(days)],
                               "region_id string, date date, avg_water_level double")
    rain = spark.createDataFrame([("A", d, float(i)) for i, d in enumerate(days)],
                                 "region_id string, date date, total_rainfall_mm double")
    regions = spark.createDataFrame([("A", "a", "s", 1.0, True, None)], schemas.REGIONS)
    rows = sorted(region_features(gw, rain, regions).collect(), key=lambda r: r.date)
    assert rows[0].date == days[8] and rows[0].feat_rainfall_1d_lag == 7.0
    assert rows[0].feat_water_trend_7d == 7.0


def test_enum_audit_flags_only_real_violations(spark):
    from wellcast.operators.dimensions import check_enums

    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    readings = spark.createDataFrame(
        [_reading(1, "w", "r", t, 1.0, "sensor"), _reading(2, "w", "r", t, 1.0, "Sensor"),
         _reading(3, "w", "r", t, 1.0, None), _reading(4, "w", "r", t, 1.0, "csv_upload")],
        schemas.WATER_READINGS,
    )
    rain = spark.createDataFrame(
        [(1, "r", t, -1.0, "radar", t), (2, "r", t, float("nan"), "manual", t)], schemas.RAINFALL
    )
    wells = spark.createDataFrame(
        [("w1", "r", -2.0, "Active ", None), ("w2", "r", None, None, None)], schemas.WELLS
    )
    regions = spark.createDataFrame([("r", "n", "s", -1.0, True, None)], schemas.REGIONS)
    got = sorted(tuple(r) for r in check_enums(readings, rain, wells, regions).collect())
    assert got == [
        ("rainfall", "1", "amount_mm", "-1.0"),
        ("rainfall", "1", "source", "radar"),
        ("regions", "r", "critical_level", "-1.0"),
        ("water_readings", "2", "source", "Sensor"),
        ("wells", "w1", "depth", "-2.0"),
        ("wells", "w1", "status", "Active "),
    ]


def test_well_creation_rules(spark):
    from wellcast.operators.dimensions import validate_new_wells

    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    regions = spark.createDataFrame(
        [("r1", "a", "s", 1.0, True, None), ("r2", "b", "s", 1.0, False, None)], schemas.REGIONS
    )
    requests = spark.createDataFrame(
        [
            (1, "create", "w1", "r1", 5.0, None, t),
            (2, "create", "w2", "r2", 5.0, None, t),
            (3, "create", "w3", "r1", -1.0, None, t),
            (4, "create", "w4", "r1", 5.0, "ACTIVE", t),
            (5, "update", "w5", "r9", 5.0, None, t),
            (6, "create", "w6", None, 5.0, "maintenance", t),
        ],
        schemas.WELL_REQUESTS,
    )
    got = {r.request_id: (r.outcome, r.reason, r.status) for r in validate_new_wells(requests, regions).collect()}
    assert got == {
        1: ("accepted", None, "active"),
        2: ("rejected", "Region not found or inactive", None),
        3: ("rejected", "Invalid depth", None),
        4: ("rejected", "Invalid status", "ACTIVE"),
        6: ("rejected", "Region not found or inactive", "maintenance"),
    }


def test_region_stats_text_and_never(spark):
    from wellcast.operators.lookups import region_stats

    t = dt.datetime(2024, 3, 5, 7, 8, 9, 987654, tzinfo=UTC)
    regions = spark.createDataFrame(
        [("r1", "a", "s", 1.0, True, None), ("r2", "b", "s", 1.0, True, None)], schemas.REGIONS
    )
    wells = spark.createDataFrame([("w1", "r1", 1.0, "inactive", None)], schemas.WELLS)
    readings = spark.createDataFrame([_reading(1, "w1", "r1", t, 1.0)], schemas.WATER_READINGS)
    got = {r.region_id: tuple(r)[1:] for r in region_stats(regions, wells, readings).collect()}
    assert got == {"r1": (1, 1, "2024-03-05T07:08:09.987Z"), "r2": (0, 0, "Never")}


def test_search_bounds_order_and_total(spark):
    from wellcast.operators.lookups import search_readings

    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [_reading(i, "w", "r1", base + dt.timedelta(hours=i // 2), float(i)) for i in range(10)]
    rows.append(_reading(99, "w", "r2", base, 1.0))
    readings = spark.createDataFrame(rows, schemas.WATER_READINGS)
    got = search_readings(readings, region_id="r1", start=base, end=base + dt.timedelta(hours=3), limit=3).collect()
    # Both ends are inclusive: hours 0..3 hold readings 0..7; ties go by id.
    assert [r.reading_id for r in got] == [0, 1, 2]
    assert {r.total_matching for r in got} == {8}
    newest = search_readings(readings, region_id="r1", descending=True, limit=2).collect()
    assert [r.reading_id for r in newest] == [9, 8]


def test_error_sample_keeps_first_twenty_per_file(spark):
    from wellcast.operators.ingest import ingest_error_sample

    rows = [("f1", i, "rejected", "x") for i in range(2, 40)] + [("f2", 5, "rejected", "y"), ("f2", 3, "inserted", None)]
    results = spark.createDataFrame(rows, "upload_id string, line_no int, status string, reason string")
    got = ingest_error_sample(results).collect()
    f1 = sorted(r.line_no for r in got if r.upload_id == "f1")
    assert f1 == list(range(2, 22))
    assert [(r.line_no, r.reason) for r in got if r.upload_id == "f2"] == [(5, "y")]


def test_timeline_keeps_every_row(spark):
    from wellcast.operators.lookups import timeline_union

    d = dt.date(2024, 1, 1)
    gw = spark.createDataFrame([("r1", d, 10.0), ("r2", d, 3.0)], "region_id string, date date, avg_water_level double")
    fc = spark.createDataFrame(
        [("r1", d, 11.0, "v", 1, None), ("r1", d, 11.0, "v", 1, None)], schemas.FORECASTS
    )
    got = sorted(((r.date, r.actual, r.predicted) for r in timeline_union(gw, fc, "r1").collect()), key=str)
    assert got == sorted([(d, None, 11.0), (d, None, 11.0), (d, 10.0, None)], key=str)


def test_time_forms_and_fractions(spark):
    from wellcast.functions.timeparse import parse_iso_instant

    # Microseconds since midnight of 2024-01-01, or None where the text is no valid time.
    second = 1_000_000
    cases = {
        "2024-01-01": 0,
        "2024-01-01T10:00": 36_000 * second,
        "2024-01-01 10:00:01": 36_001 * second,
        "2024-01-01T10:00:00.750Z": 36_000 * second + 750_000,
        "2024-01-01T10:00:00.1234567+05:30": 16_200 * second + 123_456,
        "2024-01-01T10:00.5": None,
        "2024-01-01\n": None,
        " 2024-01-01": None,
        "2024-02-30": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    start = F.lit(1_704_067_200 * second)
    got = {r.t: r.at for r in rows.select("t", (F.unix_micros(parse_iso_instant("t")) - start).alias("at")).collect()}
    assert got == cases


def test_mean_of_many_readings_is_rounded_once(spark):
    from wellcast.operators.aggregates import daily_groundwater, daily_mean_level

    # 30,001 readings whose mean is 1.01499997: rounding to six decimals first would give 1.02.
    total = 1.01499997 * 30_001
    rows = spark.range(30_000).select(F.lit("r").alias("region_id"), F.lit("2024-01-01").cast("date").alias("date"), F.concat(F.lit("w"), F.col("id") % 7).alias("well_id"), F.lit(1.01).alias("water_level"))
    last = rows.limit(1).withColumn("water_level", F.lit(round(total - 30_000 * 1.01, 2)))
    rows = rows.union(last)
    assert daily_groundwater(rows).first().avg_water_level == 1.01
    assert daily_mean_level(rows).first().avg_water_level == 1.01
