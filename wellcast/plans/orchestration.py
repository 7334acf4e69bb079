"""Orchestrated run: daily summary, training, promotion and forecast in order.

Stages hand off through the tables they write in one warehouse folder. The
run stops at the first failing stage; later stages are recorded as
'skipped'. The final state and finish time of every run are always recorded,
also when a stage fails.

One run at a time works on a warehouse. A run claims it with a row in the run
log, waits until a claim made at the same time must be visible too, and goes on
only if its claim is the oldest. While it works it renews the claim; a killed
run stops doing so, and its claim expires.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import traceback
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators.features import load_features
from wellcast.operators.modeling import FORECAST_SQL
from wellcast.plans import daily
from wellcast.plans.models import (
    forecast_job,
    init_warehouse,
    promotion_job,
    read_forecasts,
    training_job,
    verify_forecast_write,
)
from wellcast.session import new_work_dir
from wellcast.sinks.tables import table_exists

RUN_LOG = "_run_log"
STAGES = ["daily_summary", "train", "promote", "forecast"]
OPEN_STATES = ("running", "renewed")
IN_PROGRESS = "a run is already in progress in this warehouse"
EXPIRY = dt.timedelta(minutes=20)
SETTLE_SECONDS = 2.0
RUN_RECORD_SCHEMA = (
    "ordinal int, stage string, status string, started_at timestamp, finished_at timestamp"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _log_state(spark: SparkSession, out_dir: str, run_id: str, state: str, detail: str = "") -> None:
    row = [(run_id, state, detail, _now())]
    # Each entry has a folder of its own, as two writers can't append to one folder at the same time.
    entry = f"{out_dir}/{RUN_LOG}/entry={uuid.uuid4().hex}"
    spark.createDataFrame(row, "run_id string, state string, detail string, at timestamp").coalesce(1).write.parquet(entry)


def lock_holder(spark: SparkSession, out_dir: str, expiry: dt.timedelta = EXPIRY) -> str | None:
    """The run with the oldest claim that has neither ended nor expired, or None."""
    path = f"{out_dir}/{RUN_LOG}"
    if not table_exists(spark, path):
        return None
    claims = spark.read.parquet(path).groupBy("run_id").agg(
        F.min("at").alias("claimed_at"), F.max("at").alias("renewed_at"), F.bool_or(~F.col("state").isin(*OPEN_STATES)).alias("ended")
    )
    live = claims.where(~F.col("ended") & (F.col("renewed_at") > F.lit(_now() - expiry)))
    oldest = live.orderBy("claimed_at", "run_id").first()
    return oldest.run_id if oldest else None


def run_in_progress(spark: SparkSession, out_dir: str) -> bool:
    """Whether a run holds the warehouse."""
    return lock_holder(spark, out_dir) is not None


@contextmanager
def run_lock(spark: SparkSession, out_dir: str, run_id: str, expiry: dt.timedelta = EXPIRY, settle: float = SETTLE_SECONDS) -> Iterator[None]:
    """Hold the warehouse for ``run_id``, or raise if another run does.

    ``settle`` must exceed the time in which a written claim becomes visible to
    others, clock differences included. The caller records the end of the run;
    a refused run is recorded here.
    """
    if lock_holder(spark, out_dir, expiry):
        raise RuntimeError(IN_PROGRESS)
    _log_state(spark, out_dir, run_id, "running")
    time.sleep(settle)
    if lock_holder(spark, out_dir, expiry) != run_id:
        _log_state(spark, out_dir, run_id, "refused", IN_PROGRESS)
        raise RuntimeError(IN_PROGRESS)
    done = threading.Event()

    def renew() -> None:
        while not done.wait(expiry.total_seconds() / 4):
            _log_state(spark, out_dir, run_id, "renewed")

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield
    finally:
        done.set()
        keeper.join()


def run_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per run of the warehouse: start, end, final state and detail.

    A run without an end row is still in progress (state 'running').
    """
    log = spark.read.parquet(f"{out_dir}/{RUN_LOG}")
    started = log.where(F.col("state") == "running").select("run_id", F.col("at").alias("started_at"))
    ended = log.where(~F.col("state").isin(*OPEN_STATES)).select(
        "run_id", F.col("at").alias("finished_at"), F.col("state").alias("final_state"), "detail"
    )
    return started.join(ended, "run_id", "left").select(
        "run_id", "started_at", "finished_at",
        F.coalesce(F.col("final_state"), F.lit("running")).alias("state"), "detail",
    )


def full_run(spark: SparkSession, source_dir: str, out_dir: str, day) -> DataFrame:
    """Run the four stages for day D and return one record per stage."""
    run_id = uuid.uuid4().hex
    with run_lock(spark, out_dir, run_id):
        return _run_stages(spark, source_dir, out_dir, day, run_id)


def _run_stages(spark: SparkSession, source_dir: str, out_dir: str, day, run_id: str) -> DataFrame:
    stages: list[tuple[str, Callable[[], object]]] = [
        ("daily_summary", lambda: daily.daily_summary_job(spark, source_dir, out_dir, day).count()),
        ("train", lambda: training_job(spark, daily.read_features(spark, out_dir), out_dir).count()),
        ("promote", lambda: promotion_job(spark, out_dir).count()),
        ("forecast", lambda: forecast_job(spark, daily.read_features(spark, out_dir), out_dir).count()),
    ]
    records = []
    failed = False
    final_state, detail = "failed", "stopped before its end"
    try:
        init_warehouse(spark, source_dir, out_dir)
        for ordinal, (name, stage) in enumerate(stages, start=1):
            if failed:
                now = _now()
                records.append((ordinal, name, "skipped", now, now))
                continue
            started = _now()
            try:
                stage()
                records.append((ordinal, name, "success", started, _now()))
            except Exception:
                failed = True
                detail = f"{name}: {traceback.format_exc(limit=3)}"
                records.append((ordinal, name, "failed", started, _now()))
        if not failed:
            final_state, detail = "success", ""
    finally:
        _log_state(spark, out_dir, run_id, final_state, detail)
    return spark.createDataFrame(records, RUN_RECORD_SCHEMA)


FULL_RUN_DAY = dt.date(2024, 6, 15)


def run_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full run for the published day in a fresh warehouse whose daily tables
    already hold all earlier days."""
    out_dir = new_work_dir(spark, "full-run")
    daily.backfill_daily_summary(spark, source_dir, out_dir, daily.BACKFILL_FIRST, FULL_RUN_DAY - dt.timedelta(days=1))
    return full_run(spark, source_dir, out_dir, FULL_RUN_DAY)


def run_train_region_models(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "train")
    return training_job(spark, load_features(spark, source_dir), out_dir)


def run_promote_models(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "promote")
    init_warehouse(spark, source_dir, out_dir)
    return promotion_job(spark, out_dir)


def _forecast_in_warehouse(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    out_dir = new_work_dir(spark, "forecast")
    init_warehouse(spark, source_dir, out_dir)
    batch = forecast_job(spark, load_features(spark, source_dir), out_dir)
    return out_dir, batch


def run_forecast_7d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, batch = _forecast_in_warehouse(spark, source_dir)
    return batch.select("region_id", "forecast_date", "horizon_step", "predicted_level", "model_version")


def run_replace_forecast_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir, _ = _forecast_in_warehouse(spark, source_dir)
    return read_forecasts(spark, out_dir).select(
        "region_id", "forecast_date", "predicted_level", "horizon_step"
    )


def run_verify_forecast_write(spark: SparkSession, source_dir: str) -> DataFrame:
    out_dir, batch = _forecast_in_warehouse(spark, source_dir)
    return verify_forecast_write(spark, out_dir, batch)


def _forecast_sqls() -> tuple[str, str]:
    merged = f"""
WITH b AS ({FORECAST_SQL})
SELECT region_id, forecast_date, predicted_level, horizon_step FROM forecasts
WHERE NOT (region_id IN (SELECT region_id FROM b) AND forecast_date IN (SELECT forecast_date FROM b))
UNION ALL
SELECT region_id, forecast_date, predicted_level, horizon_step FROM b
"""
    verify = f"""
WITH b AS ({FORECAST_SQL}), m AS ({merged})
SELECT r.region_id, count(m.region_id) AS rows
FROM (SELECT DISTINCT region_id FROM b) r
LEFT JOIN m ON m.region_id = r.region_id AND m.forecast_date IN (SELECT forecast_date FROM b)
GROUP BY r.region_id
"""
    return merged, verify


REPLACE_FORECAST_OVERLAP_SQL, VERIFY_FORECAST_WRITE_SQL = _forecast_sqls()
