"""Daily regional aggregates and small dimension aggregates.

Plans: every aggregate here is a hash aggregate with a map-side partial step,
so the shuffle carries one row per (key, task) rather than one per reading.
The readings table has a very hot well; grouping by (region_id, date) spreads
it over its days, and AQE splits any skewed partition that remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.numbers import (
    exact_part,
    fits_exact,
    nan_to_null,
    round_half_even,
)
from wellcast.operators.cleaning import clean_rainfall, clean_water_readings
from wellcast.sources.tables import read_table

DAY_KEY = ["region_id", "date"]


WELL_DAY_KEY = ["region_id", "date", "well_id"]
GROUNDWATER_STATS = [
    "avg_water_level", "min_water_level", "max_water_level", "reading_count", "reporting_wells_count",
]


def level_partials(level: Column, prefix: str = "") -> list[Column]:
    """Per (region, day, well) partial aggregates of a level column.

    NaN counts as missing. The exact decimal sum, a double sum for values
    that do not fit the decimal type, the count, min and max, and the number
    of cleaned rows (a well reports when it has at least one).
    """
    lvl = nan_to_null(level)
    return [
        F.sum(exact_part(lvl)).alias(f"{prefix}sum"),
        F.sum(lvl).alias(f"{prefix}dsum"),
        F.count(lvl).alias(f"{prefix}n"),
        F.count_if(lvl.isNotNull() & ~fits_exact(lvl)).alias(f"{prefix}big"),
        F.min(lvl).alias(f"{prefix}min"),
        F.max(lvl).alias(f"{prefix}max"),
    ]


def _mean(exact_sum: Column, double_sum: Column, n: Column, n_big: Column) -> Column:
    """Mean from an exact decimal sum, or from the double sum when some value
    did not fit the decimal type; null when there is no value.

    The sum is narrowed first: a quotient of decimals of full precision keeps
    only six decimals, which would round the mean twice.
    """
    return F.when(n > 0, F.when(n_big > 0, double_sum / n).otherwise(exact_sum.cast("decimal(28,6)") / n.cast("decimal(12,0)")))


def level_stats(prefix: str = "", rows: Column | None = None) -> list[Column]:
    """Per (region, day) statistics from :func:`level_partials` rows.

    ``rows`` is the per-well row count that decides whether a well
    reports; by default every partial row is a reporting well.
    """
    n = F.sum(f"{prefix}n")
    mean = _mean(F.sum(f"{prefix}sum"), F.sum(f"{prefix}dsum"), n, F.sum(f"{prefix}big"))
    wells = F.count(F.lit(1)) if rows is None else F.count_if(rows > 0)
    return [
        round_half_even(mean, 2).alias(f"{prefix}avg_water_level"),
        round_half_even(F.min(f"{prefix}min"), 2).alias(f"{prefix}min_water_level"),
        round_half_even(F.max(f"{prefix}max"), 2).alias(f"{prefix}max_water_level"),
        n.alias(f"{prefix}reading_count"),
        wells.alias(f"{prefix}reporting_wells_count"),
    ]


def daily_groundwater(clean: DataFrame) -> DataFrame:
    """Level statistics per (region_id, date) over cleaned readings.

    NaN levels are skipped by mean, min, max and the reading count; the
    distinct well count covers every cleaned row of the group.

    Two aggregation steps: per (region, day, well) and then per
    (region, day). The first has partial aggregation before its shuffle, so
    a hot well costs one row per task and day; the second counts the wells
    as rows, which replaces a distinct count.
    """
    per_well = clean.groupBy(*WELL_DAY_KEY).agg(*level_partials(F.col("water_level")))
    return per_well.groupBy(*DAY_KEY).agg(*level_stats())


def mean_level(level: Column) -> Column:
    """Aggregate: mean of a level column as in :func:`daily_groundwater`
    (NaN skipped, exact decimal sum, half-even to 2 decimals)."""
    lvl = nan_to_null(level)
    n = F.count(lvl)
    mean = _mean(
        F.sum(exact_part(lvl)), F.sum(lvl), n, F.count_if(lvl.isNotNull() & ~fits_exact(lvl))
    )
    return round_half_even(mean, 2)


def daily_mean_level(clean: DataFrame) -> DataFrame:
    """Only the mean level per (region_id, date), as in :func:`daily_groundwater`.

    One aggregation with partial aggregation and no well dimension: the
    cheaper input for consumers that need only the mean (the feature table).
    The mean is computed by the same exact formula.
    """
    return clean.groupBy(*DAY_KEY).agg(mean_level(F.col("water_level")).alias("avg_water_level"))


def daily_rainfall(clean: DataFrame) -> DataFrame:
    """Rain totals per (region_id, date) over cleaned rain rows.

    Two aggregation steps: first per (region, day, source) - which also gives
    the per-source frequencies the primary source needs - then per
    (region, day). Both have partial aggregation, and the second step only
    sees one row per source.
    """
    amount = nan_to_null("amount_mm")
    per_source = clean.groupBy(*DAY_KEY, "source").agg(
        F.sum(exact_part(amount)).alias("s_exact"),
        F.sum(F.when(~fits_exact(amount), amount)).alias("s_big"),
        F.max(amount).alias("s_max"),
        F.count(amount).alias("s_n"),
        F.count(F.lit(1)).alias("s_rows"),
    )
    # Amounts too large for the exact type (if any) are added in double.
    big = F.sum("s_big")
    total = F.when(big.isNotNull(), F.coalesce(F.sum("s_exact").cast("double"), F.lit(0.0)) + big).otherwise(
        F.sum("s_exact")
    )
    intensity = _mean(F.sum("s_exact"), total.cast("double"), F.sum("s_n"), F.count("s_big"))
    return per_source.groupBy(*DAY_KEY).agg(
        round_half_even(F.coalesce(total, F.lit(0)), 2).alias("total_rainfall_mm"),
        round_half_even(F.max("s_max"), 2).alias("max_single_reading_mm"),
        round_half_even(intensity, 2).alias("rainfall_intensity_mm"),
        F.count("source").alias("unique_source_count"),
        # Most frequent source; ties go to the smallest string.
        F.min_by("source", F.struct(-F.col("s_rows"), F.col("source"))).alias("primary_source"),
        F.array_sort(F.collect_list("source")).alias("data_sources"),
    )


def daily_rain_total(clean: DataFrame) -> DataFrame:
    """Only total_rainfall_mm per (region_id, date), as in :func:`daily_rainfall`.

    One aggregation without the source level: the cheaper input for the
    feature table, which uses nothing else of the daily rain row.
    """
    amount = nan_to_null("amount_mm")
    big = F.sum(F.when(~fits_exact(amount), amount))
    exact = F.sum(exact_part(amount))
    total = F.when(big.isNotNull(), F.coalesce(exact.cast("double"), F.lit(0.0)) + big).otherwise(exact)
    return clean.groupBy(*DAY_KEY).agg(
        round_half_even(F.coalesce(total, F.lit(0)), 2).alias("total_rainfall_mm")
    )


def active_wells_per_region(wells: DataFrame) -> DataFrame:
    """Active wells per region; a null status is the declared default 'active'."""
    status = F.col("status")
    return (
        wells.where(status.isNull() | (status == "active"))
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("active_wells"))
    )


def region_day_full(
    clean_readings: DataFrame, regions: DataFrame, wells: DataFrame
) -> DataFrame:
    """Daily groundwater record for known regions, with names and completeness."""
    return with_region_details(daily_groundwater(clean_readings), regions, wells)


def with_region_details(gw: DataFrame, regions: DataFrame, wells: DataFrame) -> DataFrame:
    """Daily groundwater statistics of known regions, with names and completeness.

    ``regions`` and the per-region well counts are one row per region, so
    both joins are broadcast hash joins after the aggregate.
    """
    names = regions.select(
        "region_id", F.col("name").alias("region_name"), "state"
    )
    total = active_wells_per_region(wells)
    joined = gw.join(names, "region_id", "inner").join(
        total, "region_id", "left"
    )
    total_wells = F.coalesce(F.col("active_wells"), F.lit(1))
    return joined.select(
        "date", "region_id", "region_name", "state",
        "avg_water_level", "min_water_level", "max_water_level",
        "reading_count", "reporting_wells_count",
        F.bround(F.col("reporting_wells_count") / total_wells, 4).alias(
            "data_completeness_score"
        ),
    )


def approx_reporting_wells(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting wells per region and month.

    The sketch is a fixed-size buffer per group, so partial aggregation keeps
    the shuffle small however many readings a month holds.
    """
    month = F.trunc("date", "month").alias("month")
    return clean.groupBy("region_id", month).agg(
        F.approx_count_distinct("well_id", rsd=relative_sd).alias("approx_wells")
    )


def run_daily_groundwater(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_groundwater(
        clean_water_readings(read_table(spark, source_dir, "water_readings"))
    )


def run_daily_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_rainfall(clean_rainfall(read_table(spark, source_dir, "rainfall")))


def run_active_wells_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_wells_per_region(read_table(spark, source_dir, "wells"))


def run_region_day_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_day_full(
        clean_water_readings(read_table(spark, source_dir, "water_readings")),
        read_table(spark, source_dir, "regions"),
        read_table(spark, source_dir, "wells"),
    )


def run_approx_reporting_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_reporting_wells(
        clean_water_readings(read_table(spark, source_dir, "water_readings"))
    )


# NaN tests in these statements compare the text form: DuckDB's isnan() can be
# folded away after a Parquet null filter. Means and sums are taken over
# exact decimals and rounded half-even as decimals, so a mean of exactly
# 36.995 gives 37.0.
_CLEAN_READINGS = """
SELECT reading_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       region_id, well_id, water_level, coalesce(source, 'unknown') AS source
FROM water_readings
WHERE well_id <> '' AND region_id <> '' AND water_level IS NOT NULL
  AND "timestamp" IS NOT NULL
"""

_CLEAN_RAIN = """
SELECT rain_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       region_id, amount_mm, coalesce(source, 'unknown') AS source
FROM rainfall
WHERE region_id <> '' AND amount_mm IS NOT NULL
  AND (isnan(amount_mm) OR amount_mm >= 0) AND "timestamp" IS NOT NULL
"""

DAILY_GROUNDWATER_SQL = f"""
WITH c AS ({_CLEAN_READINGS}),
v AS (SELECT *, CASE WHEN CAST(water_level AS VARCHAR) IN ('nan', '-nan') THEN NULL
                      ELSE water_level END AS lvl FROM c)
SELECT region_id, date,
       round_even(CAST(avg(TRY_CAST(lvl AS DECIMAL(38,10))) AS DECIMAL(38,10)), 2)::DOUBLE
         AS avg_water_level,
       round_even(min(lvl), 2) AS min_water_level,
       round_even(max(lvl), 2) AS max_water_level,
       count(lvl) AS reading_count,
       count(DISTINCT well_id) AS reporting_wells_count
FROM v GROUP BY region_id, date
"""

DAILY_RAINFALL_SQL = f"""
WITH c AS ({_CLEAN_RAIN}),
v AS (SELECT *, CASE WHEN CAST(amount_mm AS VARCHAR) IN ('nan', '-nan') THEN NULL
                      ELSE amount_mm END AS amt FROM c),
freq AS (
  SELECT region_id, date, source, count(*) AS n,
         row_number() OVER (PARTITION BY region_id, date ORDER BY count(*) DESC, source) AS rk
  FROM v GROUP BY region_id, date, source
)
SELECT v.region_id, v.date,
       round_even(coalesce(sum(TRY_CAST(amt AS DECIMAL(38,10))), 0), 2)::DOUBLE AS total_rainfall_mm,
       round_even(max(amt), 2) AS max_single_reading_mm,
       round_even(CAST(sum(TRY_CAST(amt AS DECIMAL(38,10)))::DOUBLE / nullif(count(amt), 0)
                       AS DECIMAL(38,10)), 2)::DOUBLE
         AS rainfall_intensity_mm,
       count(DISTINCT v.source) AS unique_source_count,
       any_value(f.source) AS primary_source,
       list_sort(list_distinct(list(v.source))) AS data_sources
FROM v JOIN freq f ON f.region_id = v.region_id AND f.date = v.date AND f.rk = 1
GROUP BY v.region_id, v.date
"""

ACTIVE_WELLS_PER_REGION_SQL = """
SELECT region_id, count(*) AS active_wells
FROM wells WHERE status IS NULL OR status = 'active'
GROUP BY region_id
"""

REGION_DAY_FULL_SQL = f"""
WITH gw AS ({DAILY_GROUNDWATER_SQL}),
aw AS ({ACTIVE_WELLS_PER_REGION_SQL})
SELECT gw.date, gw.region_id, r.name AS region_name, r.state,
       avg_water_level, min_water_level, max_water_level,
       reading_count, reporting_wells_count,
       round_even(reporting_wells_count / coalesce(aw.active_wells, 1), 4)
         AS data_completeness_score
FROM gw JOIN regions r ON r.region_id = gw.region_id
LEFT JOIN aw ON aw.region_id = gw.region_id
"""


def _window_filter(sql: str, table: str, start: str, end: str) -> str:
    """The statement over only the rows of ``table`` with start <= timestamp < end."""
    window = (
        f"(SELECT * FROM {table} WHERE \"timestamp\" >= TIMESTAMPTZ '{start} 00:00:00+00' "
        f"AND \"timestamp\" < TIMESTAMPTZ '{end} 00:00:00+00') AS {table}"
    )
    return sql.replace(f"FROM {table}\n", f"FROM {window}\n")


def daily_groundwater_sql(start: str, end: str) -> str:
    return _window_filter(DAILY_GROUNDWATER_SQL, "water_readings", start, end)


def daily_rainfall_sql(start: str, end: str) -> str:
    return _window_filter(DAILY_RAINFALL_SQL, "rainfall", start, end)
