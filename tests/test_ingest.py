"""Upload parsing and ingest validation against independent DuckDB statements,
plus hand-made lines covering each rejection rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from wellcast import schemas
from wellcast.operators import ingest
from wellcast.plans import ingest as ingest_jobs

CASES = [
    (ingest.run_normalize_utc_midnight, ingest.NORMALIZE_UTC_MIDNIGHT_SQL),
    (ingest.run_parse_float_prefix, ingest.PARSE_FLOAT_PREFIX_SQL),
    (ingest.run_safe_cast_float, ingest.SAFE_CAST_FLOAT_SQL),
    (ingest.readings_ingest_results, ingest.CSV_READINGS_INGEST_SQL),
    (ingest.rainfall_ingest_results, ingest.CSV_RAINFALL_INGEST_SQL),
    (ingest.run_ingest_summary, ingest.INGEST_SUMMARY_SQL),
    (ingest_jobs.run_ingest_error_sample, ingest.INGEST_ERROR_SAMPLE_SQL),
    (ingest.run_validate_single_readings, ingest.VALIDATE_SINGLE_READINGS_SQL),
    (ingest.run_validate_single_rainfall, ingest.VALIDATE_SINGLE_RAINFALL_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, run, sql):
    assert_same_rows(run(spark, sf_dir), duck.sql(sql).df())


def test_reading_rules_in_order(spark):
    wells = spark.createDataFrame(
        [("w1", "r1", 10.0, "active", None), ("w2", "r2", 5.0, "inactive", None)], schemas.WELLS
    )
    # Upload lines made up for the test, several deliberately malformed.
    lines = [
        ("f", 2, "w1", "r1", "2024-01-01T10:00:00Z", "12.5abc", None),   # inserted, prefix read
        ("f", 3, "", "r1", None, "1", "sensor"),                        # missing well
        ("f", 4, "w1", "r2", None, "1", "sensor"),                      # wrong region
        ("f", 5, "W1", "r1", None, "1", "sensor"),                      # case matters
        ("f", 6, "w1", "r1", None, "bad", "sensor"),                    # no number
        ("f", 7, "w1", "r1", None, "1", "drone"),                       # unknown source
        ("f", 8, "w1", "r1", "2024", "1", "manual"),                    # bad time
        ("f", 9, "w2", "r2", "", " -Infinity", "csv_upload"),           # inactive well is fine
        ("f", 10, "w1", "r1", "not-a-date", "bad", "drone"),            # first rule wins
    ]
    uploads = spark.createDataFrame(lines, schemas.READING_UPLOADS)
    got = {
        r.line_no: (r.status, r.reason, r.water_level, r.source)
        for r in ingest.validate_readings(uploads, wells).collect()
    }
    assert got[2] == ("inserted", None, 12.5, "csv_upload")
    assert got[3][1] == ingest.MISSING_COLUMNS
    assert got[4][1] == ingest.WELL_REGION_MISMATCH
    assert got[5][1] == ingest.WELL_REGION_MISMATCH
    assert got[6][1] == ingest.INVALID_LEVEL
    assert got[7][1] == ingest.INVALID_SOURCE
    assert got[8][1] == ingest.INVALID_TIMESTAMP
    assert got[9] == ("inserted", None, float("-inf"), "csv_upload")
    assert got[10][1] == ingest.INVALID_LEVEL


def test_strict_rain_rules(spark):
    regions = spark.createDataFrame(
        [("r1", "A", "S", 1.0, True, None), ("r2", "B", "S", 1.0, False, None)], schemas.REGIONS
    )
    # Made-up rain lines, one per rule.
    lines = [
        ("f", 2, "r1", None, "2.5", None),
        ("f", 3, "r1", None, "-1", "sensor"),
        ("f", 4, "r9", None, "1", "sensor"),
        ("f", 5, "r2", None, "1", "sensor"),
        ("f", 6, "r1", None, "1", "radar"),
        ("f", 7, "r1", None, "NaN", "sensor"),
        ("f", 8, None, None, "1", "sensor"),
    ]
    uploads = spark.createDataFrame(lines, schemas.RAINFALL_UPLOADS)
    got = {r.line_no: (r.status, r.reason, r.amount_mm, r.source)
           for r in ingest.validate_single_rainfall(uploads, regions).collect()}
    assert got[2] == ("accepted", None, 2.5, "manual")
    assert got[3][1] == ingest.AMOUNT_NOT_NON_NEGATIVE
    assert got[4][1] == ingest.REGION_NOT_FOUND
    assert got[5][1] == ingest.REGION_INACTIVE
    assert got[6][1] == ingest.INVALID_SOURCE
    assert got[7][1] == ingest.AMOUNT_NOT_NON_NEGATIVE
    assert got[8][1] == ingest.MISSING_FIELDS


def test_headers_of_delivered_files(spark):
    from wellcast.sources.uploads import delivered_headers

    # Made-up upload files, some of them deliberately malformed.
    files = [
        (1, " region_id ,\tamount_mm\t\nr1,2"),
        (2, '"region_id,amount_mm"\n"r1,2"'),
        (3, "region_id;amount_mm\nr1;2"),
        (4, "\ufeffregion_id,Source\r\nr1,radar\r\n"),
        (5, ""),
        (6, "region_id,amount_mm"),
    ]
    got = {r.file_id: (r.refused, r.header_columns) for r in delivered_headers(spark.createDataFrame(files, "file_id long, content string")).collect()}
    assert got == {
        1: (False, ["region_id", "amount_mm"]),
        2: (True, ["region_id,amount_mm"]),
        3: (False, ["region_id;amount_mm"]),
        4: (False, ["region_id", "Source"]),
        5: (False, []),
        6: (False, ["region_id", "amount_mm"]),
    }


def test_rain_csv_files_end_to_end(spark, tmp_path):
    from wellcast.plans.ingest import RAINFALL, SUMMARY, ingest_folder
    from wellcast.session import new_work_dir

    folder = tmp_path / "uploads"
    folder.mkdir()
    # Made-up upload files: one well-formed with padded header names, one
    # whose whole header was sent as one quoted field.
    (folder / "good.csv").write_text(
        " region_id ,timestamp, amount_mm ,source\n"
        "r1,2024-01-01T10:00:00Z,2.5,sensor\n"
        "r1,,-1,\n"
        "r2,2024-01-01,1,radar\n"
    )
    # Other column order, an optional column left out, a blank in the name.
    (folder / "short file.csv").write_text("amount_mm,region_id,source\n4,r1,manual\n")
    (folder / "no amount.csv").write_text("region_id,source\nr1,manual\n")
    (folder / "bad.csv").write_text('"region_id,timestamp,amount_mm,source"\nr1,2024-01-01,1,sensor\n')
    regions = spark.createDataFrame(
        [("r1", "A", "S", 1.0, True, None), ("r2", "B", "S", 1.0, True, None)], schemas.REGIONS
    )
    out = new_work_dir(spark, "test-csv")

    def name(upload_id):
        return upload_id.rpartition("#")[0].rpartition("/")[2]

    def load():
        rows = ingest_folder(spark, str(folder), RAINFALL, regions, out).collect()
        return {(name(r.upload_id), r.line_no): (r.status, r.reason) for r in rows}

    assert load() == {
        ("short%20file.csv", 2): ("inserted", None),
        ("no%20amount.csv", 2): ("rejected", ingest.MISSING_COLUMNS),
        ("good.csv", 2): ("inserted", None),
        ("good.csv", 3): ("rejected", ingest.INVALID_AMOUNT),
        ("good.csv", 4): ("rejected", ingest.INVALID_SOURCE),
    }
    summary = {name(r.upload_id): (r.total_processed, r.inserted, r.failed, r.reason is not None) for r in spark.read.parquet(f"{out}/{SUMMARY}").collect()}
    assert summary == {"bad.csv": (0, 0, 0, True), "no%20amount.csv": (1, 0, 1, False), "short%20file.csv": (1, 1, 0, False), "good.csv": (3, 1, 2, False)}
    # Unchanged files are not loaded again; the same name with new content is.
    (folder / "good.csv").write_text("region_id,timestamp,amount_mm,source\nr1,2024-01-02,7,sensor\n")
    assert load() == {("good.csv", 2): ("inserted", None)}


def test_delivered_files_as_written(spark, tmp_path):
    import datetime as dt

    from test_changes import store
    from wellcast.plans.ingest import SUMMARY, read_loaded, upload_files_ingest

    came = dt.datetime(2024, 5, 1, 12)
    # Made-up upload files with quoted line breaks, other column orders and other odd forms.
    readings = (
        '\ufeffnotes,water_level,region_id,well_id,timestamp\r\n"cable wet\nread ""twice"", late",12.5,r1,w1,2024-01-01T10:00:00.250Z\r\n'
        "\r\n,7abc,r1,w1,\r\nshort,1\r\n,bad,r1,w1,\r\n,3,r1,w9,"
    )
    files = [
        (1, "in/a b.csv", "readings", came, readings),
        (2, "in/a b.csv", "readings", came, readings),
        (3, "in/rain#1%.csv", "rainfall", came, " amount_mm , region_id\n2,r1\n-1,r1\n4,r2"),
        (4, "in/q.csv", "rainfall", came, '"region_id,amount_mm"\n"r1,2"\n'),
        (5, "in/q.csv", "readings", came, '"well_id,region_id,water_level"\n"w1,r1,2"\n'),
        (6, "in/empty.csv", "rainfall", came, ""),
        (7, "in/header.csv", "readings", came, "well_id,region_id,water_level"),
        (8, "in/padded.csv", "readings", came, " well_id,region_id,water_level\nw1,r1,2\n"),
    ]
    source = store(
        spark, tmp_path / "source", upload_files=(files, "file_id long, path string, kind string, arrived_at timestamp, content string"),
        wells=([("w1", "r1", 1.0, "active", came)], schemas.WELLS), regions=([("r1", "A", "S", 1.0, True, came), ("r2", "B", "S", 1.0, False, came)], schemas.REGIONS),
    )
    out = str(tmp_path / "out")
    found = {(r.file_id, r.row_no): (r.reason, r.well_id, r.value, r.timestamp, r.source) for r in upload_files_ingest(spark, source, out).collect()}
    none = (None, None, None, None)
    lines = [
        (None, "w1", 12.5, dt.datetime(2024, 1, 1, 10, 0, 0, 250_000), "csv_upload"), (None, "w1", 7.0, came, "csv_upload"),
        (ingest.MISSING_COLUMNS, *none), (ingest.INVALID_LEVEL, *none), (ingest.WELL_REGION_MISMATCH, *none),
    ]
    assert found == {
        **{(file, row): line for file in (1, 2) for row, line in enumerate(lines, 1)},
        (3, 1): (None, None, 2.0, came, "csv_upload"), (3, 2): (ingest.INVALID_AMOUNT, *none), (3, 3): (ingest.REGION_NOT_ACTIVE, *none),
        (5, 1): (ingest.MISSING_COLUMNS, *none), (8, 1): (ingest.MISSING_COLUMNS, *none),
    }
    assert spark.read.parquet(f"{out}/{SUMMARY}").count() == len(files)
    assert upload_files_ingest(spark, source, out).isEmpty()
    assert (read_loaded(spark, out, "water_readings").count(), read_loaded(spark, out, "rainfall").count()) == (4, 1)


def test_manual_entries_are_stored_once(spark, tmp_path):
    import datetime as dt

    from test_changes import store
    from wellcast.plans.ingest import QUARANTINE, manual_entry_job, read_loaded

    t = dt.datetime(2025, 1, 1)
    # Entries made up for the test, some of them deliberately malformed.
    readings = [("f", 2, "w1", "r1", "", "1.5", "sensor"), ("f", 3, "w1", "r1", "2024", "1.5", "sensor"), ("f", 4, "w1", "r1", None, "1.5x", "sensor"), ("f", 5, "w1", "r1", "2024-02-01T01:00:00+01:00", "2", "manual")]
    rain = [("f", 2, "r1", None, "3", ""), ("f", 3, "r1", None, "-3", "sensor")]
    source = store(
        spark, tmp_path / "source", reading_uploads=(readings, schemas.READING_UPLOADS), rainfall_uploads=(rain, schemas.RAINFALL_UPLOADS),
        wells=([("w1", "r1", 1.0, "active", t)], schemas.WELLS), regions=([("r1", "A", "S", 1.0, True, t)], schemas.REGIONS),
    )
    out, entered = str(tmp_path / "out"), F.lit(t)
    found = {tuple(r) for r in manual_entry_job(spark, source, out, entered).collect()}
    assert found == {
        ("reading", "f", 2, "w1", "r1", t, 1.5, "sensor"), ("reading", "f", 5, "w1", "r1", dt.datetime(2024, 2, 1), 2.0, "manual"),
        ("rain", "f", 2, None, "r1", t, 3.0, "manual"),
    }
    assert manual_entry_job(spark, source, out, entered).isEmpty()
    refused = {(r.kind, r.line_no): r.reason for r in read_loaded(spark, out, QUARANTINE).collect()}
    assert refused == {("manual readings", 3): ingest.INVALID_TIMESTAMP, ("manual readings", 4): ingest.LEVEL_NOT_NUMBER, ("manual rainfall", 3): ingest.AMOUNT_NOT_NON_NEGATIVE}
