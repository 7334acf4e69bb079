"""Change requests for regions and wells, judged one after another.

Requests take effect in the order of (requested_at, request_id). Each is judged
against the table as its predecessors left it, so a name that a region gives up
may be taken by a later one, and a deleted well may be created again.

Both functions return one row per request with the first rule it breaks;
``apply_region_decisions`` and ``apply_well_decisions`` turn the accepted ones
into the new table.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast import schemas
from wellcast.operators import dimensions as dims
from wellcast.operators.ingest import present, region_flags

UNKNOWN_ACTION = "Unknown action"
WELL_IN_USE = "Well has readings"
CREATED_ID = "region-request-"

REGION_COLUMNS = ["region_id", "name", "state", "critical_level", "is_active", "created_at", "created_by"]
WELL_COLUMNS = ["well_id", "region_id", "depth", "status", "created_at"]


def _order() -> Column:
    return F.struct("requested_at", "request_id")


def _judge_state(regions: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """Reasons for the requests of one state, null when accepted."""
    names = dict(zip(regions["region_id"], regions["name"], strict=True))
    holders = Counter(names.values())
    reasons = []
    for r in requests.sort_values(["requested_at", "request_id"]).itertuples():
        reason = r.fault
        if r.action == "create":
            reason = reason or (dims.DUPLICATE_REGION if holders[r.name] else None)
            if not reason:
                names[f"{CREATED_ID}{r.request_id}"] = r.name
                holders[r.name] += 1
        elif r.region_id not in names:
            reason = reason if reason == UNKNOWN_ACTION else dims.UNKNOWN_REGION
        elif r.action == "update" and not reason and r.name:
            holders[names[r.region_id]] -= 1
            holders[r.name] += 1
            names[r.region_id] = r.name
        reasons.append((r.request_id, reason))
    return pd.DataFrame(reasons, columns=["request_id", "reason"])


def judge_region_requests(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """``requests`` with ``level``, the critical level as a number, and ``reason``.

    A name must be free within its state when a region is created, and no
    request moves a region to another state. So the requests of a state are
    judged in order, and the states in parallel.
    """
    level = dims.non_negative_decimal(F.col("critical_level"))
    given = F.col("critical_level").isNotNull()
    create, update = (F.col("action") == a for a in ("create", "update"))
    fault = (
        F.when(create & ~(present("name") & present("state") & given), F.lit(dims.MISSING_FIELDS))
        .when((create | update) & given & level.isNull(), F.lit(dims.INVALID_CRITICAL_LEVEL))
        .when(~F.col("action").isin("create", "update", "deactivate"), F.lit(UNKNOWN_ACTION))
    )
    checked = requests.withColumns({"level": level, "fault": fault})
    created = checked.where(create).select(F.concat(F.lit(CREATED_ID), "request_id").alias("region_id"), F.col("state").alias("_home"))
    homes = regions.select("region_id", F.col("state").alias("_home")).union(created).groupBy("region_id").agg(F.first("_home").alias("_home"))
    placed = checked.join(homes, "region_id", "left").withColumn("_home", F.coalesce(F.when(create, F.col("state")).otherwise(F.col("_home")), F.lit("")))
    known = regions.select("region_id", "name", F.coalesce("state", F.lit("")).alias("_home"))
    asked = placed.select("_home", "request_id", "requested_at", "action", "region_id", "name", "fault")
    reasons = known.groupBy("_home").cogroup(asked.toDF(*asked.columns).groupBy("_home")).applyInPandas(_judge_state, "request_id long, reason string")
    return checked.drop("fault").join(reasons, "request_id")


def apply_region_decisions(judged: DataFrame, regions: DataFrame) -> DataFrame:
    """The region table after the accepted requests; ``created_by`` names the request that made a region."""
    accepted = judged.where(F.col("reason").isNull())
    created = accepted.where(F.col("action") == "create").select(
        F.concat(F.lit(CREATED_ID), "request_id").alias("region_id"), "name", "state", F.col("level").alias("critical_level"),
        F.lit(True).alias("is_active"), F.col("requested_at").alias("created_at"), F.col("request_id").alias("created_by"),
    )
    if "created_by" not in regions.columns:
        regions = regions.withColumn("created_by", F.lit(None).cast("long"))
    changes = accepted.where(F.col("action") != "create").groupBy("region_id").agg(
        F.max_by("name", F.when((F.col("action") == "update") & present("name"), _order())).alias("_name"),
        F.max_by("level", F.when((F.col("action") == "update") & F.col("level").isNotNull(), _order())).alias("_level"),
        F.bool_or(F.col("action") == "deactivate").alias("_off"),
    )
    changed = regions.select(*REGION_COLUMNS).unionByName(created).join(changes, "region_id", "left").withColumns({
        "name": F.coalesce("_name", "name"),
        "critical_level": F.coalesce("_level", "critical_level"),
        "is_active": F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_active")),
    })
    return changed.select(*REGION_COLUMNS)


def judge_well_requests(requests: DataFrame, wells: DataFrame, regions: DataFrame, readings: DataFrame) -> DataFrame:
    """``requests`` with ``reason`` and, for deletions, ``reading_count``.

    Whether a well exists when a request comes follows from the last request
    before it that settles the matter: after a valid creation it exists, and
    after a deletion that no reading blocks it doesn't. So a running window
    over the requests of a well replaces a step-by-step simulation.
    """
    deletions = requests.where(F.col("action") == "delete").select("well_id").distinct()
    counts = readings.select("well_id").join(deletions, "well_id", "left_semi").groupBy("well_id").agg(F.count("*").alias("_readings"))
    stored = wells.select("well_id").distinct().withColumn("_stored", F.lit(True))
    joined = requests.join(region_flags(regions), "region_id", "left").join(stored, "well_id", "left").join(counts, "well_id", "left")

    action, status, depth = F.col("action"), F.col("status"), F.col("depth")
    used = F.coalesce("_readings", F.lit(0))
    odd_status = status.isNotNull() & ~status.isin(*schemas.WELL_STATUSES)
    create_fault = (
        F.when(~F.coalesce(F.col("_region_active"), F.lit(False)), F.lit(dims.REGION_NOT_ACTIVE))
        .when(depth.isNull() | (depth < 0), F.lit(dims.INVALID_DEPTH))
        .when(odd_status, F.lit(dims.INVALID_STATUS))
    )
    settles = F.when((action == "create") & create_fault.isNull(), F.lit(True)).when((action == "delete") & (used == 0), F.lit(False))
    before = Window.partitionBy("well_id").orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last("_settles", ignorenulls=True).over(before), F.col("_stored"), F.lit(False))
    reason = (
        F.when(~action.isin("create", "update", "delete"), F.lit(UNKNOWN_ACTION))
        .when(action == "create", F.coalesce(create_fault, F.when(F.col("_exists"), F.lit(dims.DUPLICATE_WELL))))
        .when(~F.col("_exists"), F.lit(dims.UNKNOWN_WELL))
        .when((action == "delete") & (used > 0), F.lit(WELL_IN_USE))
        .when((action == "update") & odd_status, F.lit(dims.INVALID_STATUS))
        .when((action == "update") & (depth < 0), F.lit(dims.INVALID_DEPTH))
    )
    judged = joined.withColumn("_settles", settles).withColumn("_exists", exists)
    return judged.select(*requests.columns, reason.alias("reason"), F.when(action == "delete", used).alias("reading_count"))


def apply_well_decisions(judged: DataFrame, wells: DataFrame) -> DataFrame:
    """The well table after the accepted requests.

    The newest value wins. A creation sets every column, so nothing of a
    deleted well is left in its successor.
    """
    created, settled = F.col("action") == "create", F.col("action").isin("create", "delete")
    status = F.when(created, F.coalesce("status", F.lit(dims.ACTIVE_WELL))).otherwise(F.col("status"))
    accepted = judged.where(F.col("reason").isNull()).withColumn("status", status)
    changes = accepted.groupBy("well_id").agg(
        F.max_by("action", F.when(settled, _order())).alias("_last"),
        *[F.max_by(c, F.when(created, _order())).alias(f"_{c}") for c in ("region_id", "requested_at")],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), _order())).alias(f"_{c}") for c in ("depth", "status")],
    )
    joined = wells.join(changes, "well_id", "full_outer").where(F.coalesce("_last", F.lit("")) != "delete")
    kept = {c: F.coalesce(f"_{c}", c) for c in ("region_id", "depth", "status")}
    return joined.withColumns({**kept, "created_at": F.coalesce("_requested_at", "created_at")}).select(*WELL_COLUMNS)
