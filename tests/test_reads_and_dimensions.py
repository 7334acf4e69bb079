"""Read-side queries and dimension change sets against independent DuckDB statements."""

from __future__ import annotations

import pytest
from wellcast import schemas
from wellcast.operators import dimensions, lookups
from wellcast.operators.ranking import global_position


def test_global_position_matches_a_sort(spark):
    rows = [(i % 7 if i % 5 else None, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g int, k string").repartition(6)
    from pyspark.sql import functions as F

    got = [
        (r.g, r.k, r.position)
        for r in global_position(df, [F.col("g").asc_nulls_first(), F.col("k")]).collect()
    ]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert sorted(got, key=lambda r: r[2]) == [(g, k, i + 1) for i, (g, k) in enumerate(want)]


def test_wells_by_region_refuses_unknown_region(spark):
    regions = spark.createDataFrame([("r1", "A", "S", 1.0, True, None)], schemas.REGIONS)
    wells = spark.createDataFrame([("w1", "r1", 1.0, "active", None)], schemas.WELLS)
    with pytest.raises(LookupError):
        lookups.wells_by_region(wells, regions, "r9")


def test_search_limit_rules():
    assert lookups.capped_limit(None) == 500
    assert lookups.capped_limit(5000) == 2000
    with pytest.raises(ValueError):
        lookups.capped_limit(0)


def test_region_updates_later_request_wins(spark):
    import datetime as dt

    regions = spark.createDataFrame(
        [("r1", "Old", "S", 5.0, True, None), ("r2", "Two", "S", 1.0, True, None)], schemas.REGIONS
    )
    t = dt.datetime(2024, 1, 1)
    reqs = spark.createDataFrame(
        [
            (1, "update", "r1", "New", None, "7", t),
            (2, "update", "r1", "", None, "8.5", t + dt.timedelta(hours=1)),
            (3, "update", "r1", "Bad", None, "high", t + dt.timedelta(hours=2)),
            (4, "update", "r9", "X", None, None, t),
            (5, "update", "r2", None, None, "-4", t),
        ],
        schemas.REGION_REQUESTS,
    )
    got = {r.region_id: (r.name, r.critical_level)
           for r in dimensions.apply_region_updates(reqs, regions).collect()}
    assert got == {"r1": ("New", 8.5), "r2": ("Two", 1.0)}


def test_global_position_with_a_hot_value(spark):
    from pyspark.sql import functions as F

    # Two thirds of the rows share one status value; ids break the ties.
    rows = [("active" if i % 3 else ("inactive" if i % 2 else None), f"w{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "status string, well_id string").repartition(7)
    got = global_position(df, [F.col("status").asc_nulls_first(), F.col("well_id")]).collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert sorted((r.position, r.status, r.well_id) for r in got) == [
        (i + 1, s, w) for i, (s, w) in enumerate(want)
    ]
