"""Per-region daily feature table for the level model.

Daily groundwater and rain rows are joined on (region_id, date), limited to
active regions with a critical level, and given row-based lag / rolling
features per region. Lags count joined rows, not calendar days.

Plan: the windows run over *daily* rows (one per region and day), which are
tiny next to the readings; the two daily aggregates are shuffled by
(region_id, date), joined, and re-partitioned once by region_id for all the
windows together. The region table is one row per region and is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.operators.aggregates import (
    DAILY_GROUNDWATER_SQL,
    DAILY_RAINFALL_SQL,
    daily_groundwater,
    daily_mean_level,
    daily_rain_total,
    daily_rainfall,
)
from wellcast.operators.cleaning import clean_rainfall, clean_water_readings
from wellcast.sources.tables import read_table

FEATURE_COLUMNS = [
    "date", "region_id", "target_water_level", "feat_rainfall_1d_lag",
    "feat_rainfall_3d_sum", "feat_rainfall_7d_sum", "feat_water_trend_7d",
    "static_critical_level", "day_of_year", "feat_sin_day", "feat_cos_day",
]
DOUBLE_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("date", "region_id", "day_of_year")]
# Feature rows need 8 earlier joined rows (the 7-day trend looks 8 rows back).
HISTORY_ROWS = 8
DAYS_PER_YEAR = 365.0


def season_sin(day_of_year) -> F.Column:
    return F.sin(F.lit(2 * math.pi) * day_of_year / F.lit(DAYS_PER_YEAR))


def season_cos(day_of_year) -> F.Column:
    return F.cos(F.lit(2 * math.pi) * day_of_year / F.lit(DAYS_PER_YEAR))


def critical_levels(regions: DataFrame) -> DataFrame:
    """Critical level of every active region that has one (one row per region)."""
    return regions.where(
        F.col("is_active") & F.col("critical_level").isNotNull()
    ).select("region_id", F.col("critical_level").alias("static_critical_level"))


def joined_region_days(gw: DataFrame, rain: DataFrame) -> DataFrame:
    """(region_id, date) pairs present in both daily tables."""
    return gw.select("region_id", "date", "avg_water_level").join(
        rain.select("region_id", "date", "total_rainfall_mm"), ["region_id", "date"], "inner"
    )


def _windowed(joined: DataFrame) -> DataFrame:
    w = Window.partitionBy("region_id").orderBy("date")
    rain = F.col("total_rainfall_mm")
    level = F.col("avg_water_level")

    def trailing_sum(n: int) -> F.Column:
        frame = w.rowsBetween(-n, -1)
        return F.when(F.count(F.lit(1)).over(frame) == n, F.sum(rain).over(frame))

    doy = F.dayofyear("date")
    return joined.select(
        "date",
        "region_id",
        level.alias("target_water_level"),
        F.lag(rain, 1).over(w).alias("feat_rainfall_1d_lag"),
        trailing_sum(3).alias("feat_rainfall_3d_sum"),
        trailing_sum(7).alias("feat_rainfall_7d_sum"),
        (F.lag(level, 1).over(w) - F.lag(level, HISTORY_ROWS).over(w)).alias(
            "feat_water_trend_7d"
        ),
        "static_critical_level",
        doy.alias("day_of_year"),
        season_sin(doy).alias("feat_sin_day"),
        season_cos(doy).alias("feat_cos_day"),
    )


def region_features(gw: DataFrame, rain: DataFrame, regions: DataFrame) -> DataFrame:
    """Feature rows per region; each region starts at its 9th joined row.

    Rows with any null feature are dropped and doubles are rounded half-even
    to 4 decimals.
    """
    joined = joined_region_days(gw, rain).join(
        critical_levels(regions), "region_id", "inner"
    )
    feats = _windowed(joined).dropna()
    return feats.select(
        *[
            F.bround(F.col(c), 4).alias(c) if c in DOUBLE_FEATURES else F.col(c)
            for c in FEATURE_COLUMNS
        ]
    )


def features_from_tables(readings: DataFrame, rainfall: DataFrame, regions: DataFrame) -> DataFrame:
    """Clean, aggregate and build features from the stored tables.

    Only the daily mean level and rain total are needed, so both sides are
    single-step aggregates rather than the full daily statistics.
    """
    gw = daily_mean_level(clean_water_readings(readings))
    rain = daily_rain_total(clean_rainfall(rainfall))
    return region_features(gw, rain, regions)


def load_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature table computed over the whole stored tables."""
    return features_from_tables(
        read_table(spark, source_dir, "water_readings"),
        read_table(spark, source_dir, "rainfall"),
        read_table(spark, source_dir, "regions"),
    )


def latest_features(features: DataFrame) -> DataFrame:
    """Newest feature row per region.

    ``max_by`` over a struct is an ordinary aggregate with partial
    aggregation, so no sort of each region's rows is needed.
    """
    latest = features.groupBy("region_id").agg(
        F.max_by(F.struct(*FEATURE_COLUMNS), F.col("date")).alias("row")
    )
    return latest.select("row.*")


def joint_region_days(gw: DataFrame, rain: DataFrame) -> DataFrame:
    """Per region: days with groundwater, days with rain and days with both."""
    g = gw.select("region_id", "date", F.lit(1).alias("g"))
    r = rain.select("region_id", "date", F.lit(1).alias("r"))
    both = g.join(r, ["region_id", "date"], "full_outer")
    is_joint = F.col("g").isNotNull() & F.col("r").isNotNull()
    return both.groupBy("region_id").agg(
        F.count("g").alias("gw_days"),
        F.count("r").alias("rain_days"),
        F.count_if(is_joint).alias("joint_days"),
        F.min(F.when(is_joint, F.col("date"))).alias("first_joint_date"),
        F.max(F.when(is_joint, F.col("date"))).alias("last_joint_date"),
    )


def run_region_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_features(spark, source_dir)


def run_latest_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_features(load_features(spark, source_dir))


def run_joint_region_days(spark: SparkSession, source_dir: str) -> DataFrame:
    gw = daily_groundwater(clean_water_readings(read_table(spark, source_dir, "water_readings")))
    rain = daily_rainfall(clean_rainfall(read_table(spark, source_dir, "rainfall")))
    return joint_region_days(gw, rain)


def region_features_sql(gw_sql: str, rain_sql: str) -> str:
    """DuckDB statement of the feature table over two daily-table statements."""
    return f"""
WITH gw AS ({gw_sql}), rf AS ({rain_sql}),
j AS (
  SELECT gw.region_id, gw.date, gw.avg_water_level AS lvl, rf.total_rainfall_mm AS rain,
         r.critical_level AS crit
  FROM gw JOIN rf ON gw.region_id = rf.region_id AND gw.date = rf.date
  JOIN regions r ON r.region_id = gw.region_id AND r.is_active AND r.critical_level IS NOT NULL
),
w AS (
  SELECT region_id, date, lvl, crit,
    lag(rain, 1) OVER (PARTITION BY region_id ORDER BY date) AS lag1,
    CASE WHEN count(*) OVER (PARTITION BY region_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
         THEN sum(rain) OVER (PARTITION BY region_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS s3,
    CASE WHEN count(*) OVER (PARTITION BY region_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN sum(rain) OVER (PARTITION BY region_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS s7,
    lag(lvl, 1) OVER (PARTITION BY region_id ORDER BY date)
      - lag(lvl, 8) OVER (PARTITION BY region_id ORDER BY date) AS trend,
    CAST(dayofyear(date) AS INTEGER) AS doy
  FROM j
)
SELECT date, region_id,
  round_even(lvl, 4) AS target_water_level,
  round_even(lag1, 4) AS feat_rainfall_1d_lag,
  round_even(s3, 4) AS feat_rainfall_3d_sum,
  round_even(s7, 4) AS feat_rainfall_7d_sum,
  round_even(trend, 4) AS feat_water_trend_7d,
  round_even(crit, 4) AS static_critical_level,
  doy AS day_of_year,
  round_even(sin(2 * pi() * doy / CAST(365 AS DOUBLE)), 4) AS feat_sin_day,
  round_even(cos(2 * pi() * doy / CAST(365 AS DOUBLE)), 4) AS feat_cos_day
FROM w
WHERE lvl IS NOT NULL AND lag1 IS NOT NULL AND s3 IS NOT NULL AND s7 IS NOT NULL
  AND trend IS NOT NULL AND crit IS NOT NULL
"""


REGION_FEATURES_SQL = region_features_sql(DAILY_GROUNDWATER_SQL, DAILY_RAINFALL_SQL)

LATEST_FEATURES_SQL = f"""
WITH f AS ({REGION_FEATURES_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY date DESC) AS rn FROM f
) WHERE rn = 1
"""


JOINT_REGION_DAYS_SQL = f"""
WITH gw AS ({DAILY_GROUNDWATER_SQL}), rf AS ({DAILY_RAINFALL_SQL}),
b AS (
  SELECT coalesce(gw.region_id, rf.region_id) AS region_id,
         coalesce(gw.date, rf.date) AS date,
         gw.region_id IS NOT NULL AS g, rf.region_id IS NOT NULL AS r
  FROM gw FULL OUTER JOIN rf ON gw.region_id = rf.region_id AND gw.date = rf.date
)
SELECT region_id,
       count(*) FILTER (WHERE g) AS gw_days,
       count(*) FILTER (WHERE r) AS rain_days,
       count(*) FILTER (WHERE g AND r) AS joint_days,
       min(date) FILTER (WHERE g AND r) AS first_joint_date,
       max(date) FILTER (WHERE g AND r) AS last_joint_date
FROM b GROUP BY region_id
"""
