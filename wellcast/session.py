"""Spark session setup and shared storage locations.

Every job in this library is a lazy DataFrame plan; the settings below are
the ones the plans rely on:

* ``spark.sql.session.timeZone=UTC`` so that printed timestamps and
  ``date_format`` output are UTC (the day keys themselves are computed in a
  time-zone independent way, see :mod:`wellcast.functions.timeparse`).
* Adaptive query execution with skew-join splitting and partition
  coalescing, because the readings table has one very hot well.
* ``partitionOverwriteMode=dynamic`` so that writing a set of ``date``
  partitions replaces exactly those partitions.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Jobs may ask for the checkpoint folder from several threads at once.
_CHECKPOINT_LOCK = threading.Lock()

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "wellcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                # Static settings of an already running context stay as they are.
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When the setting is
    missing and Spark runs in local mode (a single machine, as in tests), a
    fresh temporary folder becomes the context's checkpoint folder; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    with _CHECKPOINT_LOCK:
        ctx_dir = sc.getCheckpointDir()
        if ctx_dir:
            return ctx_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running jobs"
            )
        # spark.checkpoint.dir cannot change in a running session; the
        # context's checkpoint folder can, and later calls find it there.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellcast-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run.

    The folder is created by the first write into it.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later steps, so that it is computed
    once and a lost executor does not force a recomputation from the raw
    tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(*tasks) -> list:
    """Run independent Spark actions as concurrent jobs of one session.

    Each task is a zero-argument callable (a write, a count); results are
    returned in order, and the first failure is raised after all finished.
    Small independent writes overlap instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
