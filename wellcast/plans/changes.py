"""Jobs that apply change requests and publish the region and well tables.

A run takes the requests that no earlier run has decided, and writes under
``out_dir``:

* ``regions/`` or ``wells/``   the table after all requests, as a new version
* ``request_decisions/``       every decided request, with the reason if it was rejected

Decisions carry the version they led to and count only once that version is
current. So both appear in one step: a run that stops early leaves the old
table, and its requests are decided anew by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators import changes
from wellcast.plans.warehouse import dimension, measurements
from wellcast.session import checkpointed, new_work_dir
from wellcast.sinks.tables import VERSION_LOG, current_version, new_version, read_current, table_exists, write_version
from wellcast.sources.tables import read_table

DECISIONS = "request_decisions"


def decided_requests(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """Decisions on requests for ``regions`` or ``wells`` that took effect, or None."""
    path, log = f"{out_dir}/{DECISIONS}/{table}", f"{out_dir}/{table}/{VERSION_LOG}"
    if not (table_exists(spark, path) and table_exists(spark, log)):
        return None
    return spark.read.parquet(path).join(spark.read.parquet(log).select("version"), "version", "left_semi")


def _undecided(spark: SparkSession, requests: DataFrame, out_dir: str, table: str) -> DataFrame:
    decided = decided_requests(spark, out_dir, table)
    return requests if decided is None else requests.join(decided.select("request_id"), "request_id", "left_anti")


def _publish(spark: SparkSession, judged: DataFrame, changed: DataFrame, out_dir: str, table: str) -> None:
    version = new_version()
    decisions = judged.withColumns({"version": F.lit(version), "decided_at": F.current_timestamp()})
    decisions.coalesce(1).write.mode("append").parquet(f"{out_dir}/{DECISIONS}/{table}")
    write_version(spark, changed, f"{out_dir}/{table}", version)


def region_changes_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Apply all new region requests in order. Returns the published region table."""
    requests = _undecided(spark, read_table(spark, source_dir, "region_requests"), out_dir, "regions")
    regions = dimension(spark, source_dir, out_dir, "regions")
    judged = checkpointed(changes.judge_region_requests(requests, regions))
    if current_version(spark, f"{out_dir}/regions") is None or not judged.isEmpty():
        _publish(spark, judged, changes.apply_region_decisions(judged, regions), out_dir, "regions")
    return read_current(spark, f"{out_dir}/regions")


def well_changes_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Apply all new well requests in order. Returns the published well table.

    Wells are created in the regions of the warehouse, and its committed
    uploads protect a well from deletion as stored readings do.
    """
    requests = _undecided(spark, read_table(spark, source_dir, "well_requests"), out_dir, "wells")
    wells, regions = (dimension(spark, source_dir, out_dir, t) for t in ("wells", "regions"))
    readings = measurements(spark, source_dir, out_dir, "water_readings", lambda rows: rows.select("well_id"))
    judged = checkpointed(changes.judge_well_requests(requests, wells, regions, readings))
    if current_version(spark, f"{out_dir}/wells") is None or not judged.isEmpty():
        _publish(spark, judged, changes.apply_well_decisions(judged, wells), out_dir, "wells")
    return read_current(spark, f"{out_dir}/wells")


def run_region_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table = region_changes_job(spark, source_dir, new_work_dir(spark, "region-changes"))
    return table.select("region_id", "name", "state", "critical_level", "is_active", "created_by")


def run_well_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return well_changes_job(spark, source_dir, new_work_dir(spark, "well-changes")).select("well_id", "region_id", "depth", "status")
