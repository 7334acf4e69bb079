"""Artifact name parsing, retention and model reports."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import assert_same_rows
from wellcast.operators import artifacts as a

CASES = [
    (a.run_parse_artifact_names, a.PARSE_ARTIFACT_NAMES_SQL),
    (a.run_select_expired_artifacts, a.SELECT_EXPIRED_ARTIFACTS_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, run, sql):
    assert_same_rows(run(spark, sf_dir), duck.sql(sql).df())


def test_parse_names(spark):
    names = ["region-001_20230311_090312_84e523c.pkl", "my_region_20240101_000000_abc.pkl",
             "bad.pkl", "region-002_20231341_090312_x.pkl", "r_20240101_120000_h"]
    df = spark.createDataFrame([(n,) for n in names], "artifact_name string")
    got = {r.artifact_name: (r.parsed, r.region_id, r.trained_time, r.hash)
           for r in a.parse_artifact_names(df).collect()}
    assert got["my_region_20240101_000000_abc.pkl"][:2] == (True, "my_region")
    assert got["region-001_20230311_090312_84e523c.pkl"][3] == "84e523c"
    assert got["bad.pkl"] == (False, None, None, None)
    assert got["region-002_20231341_090312_x.pkl"][0] is False
    assert got["r_20240101_120000_h"][0] is True


def test_retention_keeps_newest_three_and_protected(spark):
    base = dt.datetime(2024, 1, 1)
    names = [f"r1_2024010{d}_000000_h.pkl" for d in range(1, 6)] + ["r2_20240101_000000_h.pkl", "junk.pkl"]
    runs = spark.createDataFrame(
        [(i, "r", n, base) for i, n in enumerate(names)],
        "run_id long, region_id string, artifact_name string, trained_at timestamp",
    )
    registry = spark.createDataFrame(
        [("r1", 1, "models\\v1\\artifacts\\r1_20240101_000000_h.pkl", "active")],
        "region_id string, run_id long, artifact_path string, status string",
    )
    got = {r.artifact_name: r.reason for r in a.select_expired_artifacts(runs, registry).collect()}
    assert got == {"r1_20240102_000000_h.pkl": "retention", "junk.pkl": "unrecognized"}


def test_explain_report_orders_by_impact(spark):
    models = spark.createDataFrame(
        [("r1", 14.9935, [("feat_rainfall_1d_lag", 0.0022), ("feat_sin_day", 0.1358),
                          ("feat_water_trend_7d", -0.0145), ("feat_cos_day", 0.0)])],
        "region_id string, intercept double, coefficients array<struct<feature:string,weight:double>>",
    )
    report = a.explain_models(models).collect()[0].report
    first, *lines = report.strip().split("\n")
    assert first.startswith("r1: ") and "14.99" in first
    order = ["feat_sin_day", "feat_water_trend_7d", "feat_rainfall_1d_lag", "feat_cos_day"]
    assert [line.rpartition("(`")[2].rstrip("`)") for line in lines] == order
    assert "up by 0.1358 m" in lines[0] and "down by 0.0145 m" in lines[1]


def test_written_report_is_markdown_text(spark, tmp_path):
    models = spark.createDataFrame(
        [("r2", 1.0, [("feat_sin_day", 0.5)]), ("r1", 2.0, [("feat_cos_day", -0.25)])],
        "region_id string, intercept double, coefficients array<struct<feature:string,weight:double>>",
    )
    path = str(tmp_path / "report")
    a.write_explain_report(models, path)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert text.startswith(a.REPORT_TITLE)
    assert text.index("r1: ") < text.index("r2: ")
    assert "down by 0.2500 m" in text
