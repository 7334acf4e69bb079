"""Writing derived tables on plain Parquet, each write in one atomic step.

A table is a folder of whole versions, ``v=<version>``, and a log of them,
``_versions``. A version becomes current when its row is appended to the log,
after all its data has been written. Readers see a write as a whole or not at
all, and a write that stops early changes nothing.

The tables kept this way are small against the measurements they come from: a
row for each region and day, region, well, model or forecast. Changing part of
one (:func:`overwrite_days`, :func:`upsert`, :func:`replace_overlap`) writes
what stays and what is new as the next version. Superseded versions stay on
disk for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcast.session import checkpointed

VERSION_LOG = "_versions"


def new_version() -> str:
    """A name that sorts by time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table; any fault but a missing one is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_version(spark: SparkSession, df: DataFrame, root: str, version: str | None = None, rebalance: bool = True) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    Rows are shuffled into files of a good size first; a large table whose
    tasks already hold enough rows is spared that with ``rebalance=False``.
    """
    version = version or new_version()
    (df.hint("rebalance") if rebalance else df).write.mode("errorifexists").parquet(f"{root}/v={version}")
    log = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], "version string, written_at timestamp")
    log.coalesce(1).write.mode("append").parquet(f"{root}/{VERSION_LOG}")
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    if not table_exists(spark, f"{root}/{VERSION_LOG}"):
        return None
    row = spark.read.parquet(f"{root}/{VERSION_LOG}").agg(F.max("version")).first()
    return row[0] if row else None


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a table, or None when it has none."""
    version = current_version(spark, root)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/v={version}")


def overwrite_days(spark: SparkSession, df: DataFrame, root: str, days: list, date_col: str = "date") -> list[dt.date]:
    """Replace the rows of ``days`` by those of ``df``; other days stay.

    Returns the requested days that held rows before and are empty now.
    Rerunning a day gives the same table.
    """
    wanted = F.col(date_col).isin([F.lit(str(d)).cast("date") for d in days])
    new, old = df.where(wanted), read_current(spark, root)
    if old is None:
        write_version(spark, new, root)
        return []
    version = write_version(spark, old.where(~wanted).unionByName(new, allowMissingColumns=True), root)
    held = old.where(wanted).select(date_col).distinct()
    filled = spark.read.parquet(f"{root}/v={version}").where(wanted).select(date_col)
    return sorted(r[0] for r in held.join(filled, date_col, "left_anti").collect())


def upsert(spark: SparkSession, new_rows: DataFrame, root: str, keys: list[str]) -> None:
    """Add ``new_rows``; they replace the rows with the same ``keys``.

    Columns that only the old or only the new rows have are null in the others.
    """
    old = read_current(spark, root)
    if old is not None:
        new_rows = checkpointed(new_rows)
        new_rows = old.join(new_rows.select(*keys), keys, "left_anti").select(*old.columns).unionByName(new_rows, allowMissingColumns=True)
    write_version(spark, new_rows, root)


def replace_overlap(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    region_col: str = "region_id",
    date_col: str = "forecast_date",
) -> None:
    """Merge a forecast batch: remove old rows whose region is among the
    batch's regions and whose date is among the batch's dates (any pair of
    the two sets), then add the batch.
    """
    old = read_current(spark, root)
    if old is not None:
        batch = checkpointed(batch)
        regions = batch.select(region_col).distinct().withColumn("_batch_region", F.lit(True))
        days = batch.select(date_col).distinct().withColumn("_batch_day", F.lit(True))
        flagged = old.join(days, date_col, "left").join(regions, region_col, "left")
        kept = flagged.where(F.col("_batch_day").isNull() | F.col("_batch_region").isNull())
        batch = kept.select(*old.columns).unionByName(batch)
    write_version(spark, batch, root)
