"""Period reports against a direct aggregation, and after a later load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from test_changes import store
from wellcast import schemas
from wellcast.plans import periods
from wellcast.plans.ingest import ingest_readings


def test_reports_equal_a_direct_aggregation(spark, sf_dir, duck):
    expected = {tuple(r[:4]): r[4:] for r in duck.execute(periods.PERIOD_REPORT_SQL).fetchall()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in periods.run_period_report_job(spark, sf_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (*values, wells) in found.items():
        *exact, exact_wells = expected[key]
        assert [-1 if v is None else v for v in values] == pytest.approx([-1 if v is None else v for v in exact], rel=1e-9) and abs(wells - exact_wells) <= max(1, 0.05 * exact_wells), key


def test_new_loads_are_added_once(spark, tmp_path):
    t = dt.datetime(2024, 5, 3)
    source = store(
        spark, tmp_path / "source", regions=([("r1", "a", "s", 1.0, True, t)], schemas.REGIONS), rainfall=([(1, "r1", t, float("nan"), None, t)], schemas.RAINFALL),
        water_readings=([(1, "w1", "r1", t, 1.0, "sensor", t), (2, "w1", "r9", t, 9.0, "sensor", t)], schemas.WATER_READINGS),
    )
    wells, out = spark.createDataFrame([("w2", "r1", 1.0, None, t)], schemas.WELLS), str(tmp_path / "out")

    def year() -> tuple:
        return tuple(periods.period_report_job(spark, source, out).where("period_type = 'year' and area = 'all'").first())[4:]

    assert year() == (1, 1.0, 1.0, 1.0, 0.0, 1)
    ingest_readings(spark.createDataFrame([("f", 2, "w2", "r1", "2024-07-01", "4", None)], schemas.READING_UPLOADS), wells, out)
    assert year() == year() == (2, 2.5, 1.0, 4.0, 0.0, 2)
    assert spark.read.parquet(f"{out}/{periods.PARTIALS}").where(F.col("load_id") != periods.STORED).count() == 1
