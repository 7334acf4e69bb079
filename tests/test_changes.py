"""Change requests against a simulation that applies them one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wellcast import schemas
from wellcast.plans import changes
from wellcast.sinks import tables as sinks

T0 = dt.datetime(2024, 1, 1)


def store(spark, folder, **tables) -> str:
    """Small tables as a source folder; each is (rows, schema)."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def simulated_regions(regions: list[tuple], requests: list[tuple]) -> dict:
    table = {r[0]: [r[1], r[2], r[3], r[4], None] for r in regions}
    for request_id, action, region_id, name, state, level, _ in sorted(requests, key=lambda r: (r[6], r[0])):
        number = float(level) if level and level.replace(".", "", 1).isdigit() else None
        if action == "create" and name and state and number is not None and all((r[0], r[1]) != (name, state) for r in table.values()):
            table[f"region-request-{request_id}"] = [name, state, number, True, request_id]
        elif action == "update" and region_id in table and (level is None or number is not None):
            table[region_id][0] = name or table[region_id][0]
            table[region_id][2] = table[region_id][2] if number is None else number
        elif action == "deactivate" and region_id in table:
            table[region_id][3] = False
    return {k: tuple(v) for k, v in table.items()}


def test_regions_equal_a_simulation(spark, tmp_path):
    draw = random.Random(1)
    regions = [(f"r{i}", f"n{i}", f"s{i % 2}", None if i == 3 else 5.0, i != 2, T0) for i in range(6)]
    ids = [*(f"r{i}" for i in range(8)), *(f"region-request-{i}" for i in range(0, 200, 7))]
    requests = [
        (i, draw.choice(["create", "create", "update", "update", "deactivate", "drop"]), draw.choice(ids), draw.choice(["n0", "n1", "n2", "n3", "N3", "n4 ", "", None]),
         draw.choice(["s0", "s1", None]), draw.choice(["3", "4.5", "4.5", "-4", "high", "", None, None]), T0 + dt.timedelta(hours=draw.randint(0, 90)))
        for i in range(200)
    ]
    source = store(spark, tmp_path / "source", regions=(regions, schemas.REGIONS), region_requests=(requests, schemas.REGION_REQUESTS))
    out = str(tmp_path / "out")
    found = changes.region_changes_job(spark, source, out).collect()
    assert len(found) == len({r.region_id for r in found})
    assert {r.region_id: (r.name, r.state, r.critical_level, r.is_active, r.created_by) for r in found} == simulated_regions(regions, requests)
    decided = changes.decided_requests(spark, out, "regions")
    assert decided.count() == 200 and decided.where("action = 'drop'").where("reason is null").isEmpty()
    # A second run finds nothing new and leaves the version alone.
    version = sinks.current_version(spark, f"{out}/regions")
    assert sorted(map(str, changes.region_changes_job(spark, source, out).collect())) == sorted(map(str, found))
    assert sinks.current_version(spark, f"{out}/regions") == version


def test_freed_name_can_be_taken_later(spark, tmp_path):
    requests = [
        (1, "create", None, "north", "s", "1", T0),
        (2, "update", "r1", "south", None, None, T0 + dt.timedelta(hours=1)),
        (3, "create", None, "north", "s", "2", T0 + dt.timedelta(hours=2)),
        (4, "create", None, "north", "s", "3", T0 + dt.timedelta(hours=3)),
    ]
    source = store(spark, tmp_path / "source", regions=([("r1", "north", "s", 1.0, True, T0)], schemas.REGIONS), region_requests=(requests, schemas.REGION_REQUESTS))
    found = {r.region_id: (r.name, r.critical_level) for r in changes.region_changes_job(spark, source, str(tmp_path / "out")).collect()}
    assert found == {"r1": ("south", 1.0), "region-request-3": ("north", 2.0)}


def simulated_wells(wells: list[tuple], requests: list[tuple], active: set[str], used: set[str]) -> dict:
    table = {w[0]: [w[1], w[2], w[3]] for w in wells}
    known = (None, "active", "inactive", "maintenance")
    for _, action, well_id, region_id, depth, status, _ in sorted(requests, key=lambda r: (r[6], r[0])):
        if action == "create" and well_id not in table and region_id in active and depth is not None and depth >= 0 and status in known:
            table[well_id] = [region_id, depth, status or "active"]
        elif action == "update" and well_id in table and status in known and (depth is None or depth >= 0):
            table[well_id][1:] = [table[well_id][1] if depth is None else depth, status or table[well_id][2]]
        elif action == "delete" and well_id not in used:
            table.pop(well_id, None)
    return {k: tuple(v) for k, v in table.items()}


@pytest.fixture
def well_source(spark, tmp_path):
    draw = random.Random(2)
    wells = [(f"w{i}", "r1", None if i == 2 else 5.0, [None, "Active ", "active"][i % 3], T0) for i in range(6)]
    requests = [
        (i, draw.choice(["create", "create", "update", "delete", "move"]), f"w{draw.randint(0, 11)}", draw.choice(["r1", "r2", "r3", "r9", None]),
         draw.choice([1.0, 2.0, 3.0, -1.0, None]), draw.choice([None, None, "active", "maintenance", "ACTIVE"]), T0 + dt.timedelta(hours=draw.randint(0, 90)))
        for i in range(300)
    ]
    readings = [(i, w, "r1", T0, 1.0, "sensor", T0) for i, w in enumerate(["w1", "w1", "w7", "W2"])]
    regions = [("r1", "a", "s", 1.0, True, T0), ("r2", "b", "s", 1.0, True, T0), ("r3", "c", "s", 1.0, False, T0)]
    source = store(
        spark, tmp_path / "source", wells=(wells, schemas.WELLS), well_requests=(requests, schemas.WELL_REQUESTS),
        water_readings=(readings, schemas.WATER_READINGS), regions=(regions, schemas.REGIONS),
    )
    return source, simulated_wells(wells, requests, {"r1", "r2"}, {"w1", "w7"})


def test_wells_equal_a_simulation(spark, tmp_path, well_source):
    source, expected = well_source
    out = str(tmp_path / "out")
    found = changes.well_changes_job(spark, source, out).collect()
    assert {r.well_id: (r.region_id, r.depth, r.status) for r in found} == expected and len(found) == len(expected)
    blocked = changes.decided_requests(spark, out, "wells").where("reason = 'Well has readings'").select("well_id", "reading_count").distinct().collect()
    assert {tuple(r) for r in blocked} == {("w1", 2), ("w7", 1)}
    assert sorted(map(str, changes.well_changes_job(spark, source, out).collect())) == sorted(map(str, found))


def test_stopped_run_decides_its_requests_again(spark, tmp_path, well_source, monkeypatch):
    source, expected = well_source
    out = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(changes, "write_version", lambda *args: (_ for _ in ()).throw(OSError("no storage")))
        with pytest.raises(OSError):
            changes.well_changes_job(spark, source, out)
    assert changes.decided_requests(spark, out, "wells") is None
    assert {r.well_id for r in changes.well_changes_job(spark, source, out).collect()} == expected.keys()
