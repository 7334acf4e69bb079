"""Health of the sensors: levels that can't be true for their well, and wells that fell silent.

Both judge a well by its own median. Medians are taken over distinct values with
their counts, so a well with many readings costs one row for each value it
reported, and its rows are sorted, not collected. Levels are compared as
decimals: adding the same amount to all levels of a well changes no verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.functions.numbers import exact_sum, nan_to_null
from wellcast.operators.cleaning import CLEAN_WATER_READINGS_SQL, clean_water_readings
from wellcast.sources.tables import read_table

# Error codes and infinities beyond this are taken as this large; their order stays.
LARGEST_LEVEL = 1e15
LEVEL_TYPE = "decimal(24,8)"
SPREADS, ALLOWANCE_M = 10, 1
USUAL_TIMES = 10
MICROS_PER_HOUR = 3_600_000_000


def with_twice_median(counted: DataFrame, value: str, name: str) -> DataFrame:
    """``counted`` (well_id, ``value``, n, ...) with twice the median of ``value`` per well.

    Each value counts ``n`` times. Twice the median is the sum of the middle two
    values, which needs no division.
    """
    well = Window.partitionBy("well_id")
    placed = counted.withColumn("_upto", F.sum("n").over(well.orderBy(value))).withColumn("_all", F.sum("n").over(well))

    def at(position: str) -> Column:
        return F.min(F.when(F.col("_upto") > F.expr(position), F.col(value))).over(well)

    return placed.withColumn(name, at("(_all - 1) div 2") + at("_all div 2")).drop("_upto", "_all")


def _exact_level() -> Column:
    level = nan_to_null("water_level")
    bounded = F.when(level > LARGEST_LEVEL, LARGEST_LEVEL).when(level < -LARGEST_LEVEL, -LARGEST_LEVEL).otherwise(level)
    return bounded.cast(LEVEL_TYPE)


def well_spreads(clean: DataFrame) -> DataFrame:
    """One row per well with a level: twice its median, and four times its median deviation from it."""
    levels = clean.select("well_id", _exact_level().alias("level")).where("level is not null").groupBy("well_id", "level").agg(F.count(F.lit(1)).alias("n"))
    centred = with_twice_median(levels, "level", "twice_median").select(
        "well_id", "n", "twice_median", F.abs(F.col("level") + F.col("level") - F.col("twice_median")).alias("deviation")
    )
    return with_twice_median(centred, "deviation", "spread").groupBy("well_id").agg(F.max("twice_median").alias("twice_median"), F.max("spread").alias("spread"))


def mark_faulty_levels(clean: DataFrame, spreads: DataFrame) -> DataFrame:
    """Cleaned readings with ``faulty`` and their well's ``median_level``.

    A level is faulty when it is further from the median of its well than ten
    times the median deviation and one metre. NaN is no level and never faulty.
    """
    level = _exact_level()
    deviation = F.abs(level + level - F.col("twice_median"))
    faulty = deviation + deviation > F.col("spread") * SPREADS + 4 * ALLOWANCE_M
    return clean.join(spreads, "well_id", "left").select(
        *clean.columns, F.coalesce(faulty, F.lit(False)).alias("faulty"), (F.col("twice_median").cast("double") / 2).alias("median_level")
    )


def corrected_region_days(marked: DataFrame) -> DataFrame:
    """Per (region_id, date): faulty readings, the mean level with and without them, and the range and number of the others."""
    level = nan_to_null("water_level")
    sound = F.when(~F.col("faulty"), level)
    return marked.groupBy("region_id", "date").agg(
        F.count_if("faulty").alias("faulty_readings"),
        F.try_divide(exact_sum(level), F.count(level)).alias("avg_with_faults"),
        F.try_divide(exact_sum(sound), F.count(sound)).alias("avg_water_level"),
        F.min(sound).alias("min_water_level"),
        F.max(sound).alias("max_water_level"),
        F.count(sound).alias("reading_count"),
    )


def well_outages(clean: DataFrame, wells: DataFrame) -> DataFrame:
    """Silences of active wells that lasted more than ten times the usual time between two reports.

    ``clean`` needs its ``timestamp``. Reports at one time count once. The last
    silence of a well runs to the latest reading of the table and has no end.
    Wells with fewer than two reports have no usual time and are left out.
    """
    active = wells.where("status is null or status = 'active'").select("well_id", F.col("region_id").alias("home"))
    reports = clean.where(~F.isnan("water_level")).select("well_id", "timestamp").distinct().join(active, "well_id")
    latest = clean.select(F.max("timestamp")).scalar()
    following = F.lead("timestamp").over(Window.partitionBy("well_id").orderBy("timestamp"))
    silences = reports.withColumn("silent_until", following).withColumn(
        "micros", F.unix_micros(F.coalesce("silent_until", latest)) - F.unix_micros("timestamp")
    )
    gaps = silences.where("silent_until is not null").groupBy("well_id", "micros").agg(F.count(F.lit(1)).alias("n"))
    usual = with_twice_median(gaps, "micros", "twice_usual").groupBy("well_id").agg(F.max("twice_usual").alias("twice_usual"))
    return silences.join(usual, "well_id").where(F.col("micros") * 2 > F.col("twice_usual") * USUAL_TIMES).select(
        "well_id", F.col("timestamp").alias("silent_from"), "silent_until", (F.col("micros") / MICROS_PER_HOUR).alias("silent_hours"),
        (F.col("twice_usual") / (2 * MICROS_PER_HOUR)).alias("usual_hours"), F.col("home").alias("region_id"),
    )


def run_well_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_water_readings(read_table(spark, source_dir, "water_readings"), keep=("timestamp",))
    return well_outages(clean, read_table(spark, source_dir, "wells"))


SENSOR_FAULTS_SQL = f"""
WITH c AS (SELECT well_id, region_id, date, water_level::DECIMAL(18,6) AS level FROM ({CLEAN_WATER_READINGS_SQL}) WHERE NOT isnan(water_level)),
ranked AS (SELECT well_id, level, row_number() OVER (PARTITION BY well_id ORDER BY level) AS i, count(*) OVER (PARTITION BY well_id) AS n FROM c),
medians AS (SELECT well_id, sum(CASE WHEN i = (n + 1) // 2 THEN level END) + sum(CASE WHEN i = n // 2 + 1 THEN level END) AS m2 FROM ranked GROUP BY ALL),
deviations AS (SELECT well_id, m2, abs(2 * level - m2) AS d2 FROM c JOIN medians USING (well_id)),
placed AS (SELECT *, row_number() OVER (PARTITION BY well_id ORDER BY d2) AS i, count(*) OVER (PARTITION BY well_id) AS n FROM deviations),
spreads AS (SELECT well_id, m2, sum(CASE WHEN i = (n + 1) // 2 THEN d2 END) + sum(CASE WHEN i = n // 2 + 1 THEN d2 END) AS d4 FROM placed GROUP BY ALL),
judged AS (SELECT region_id, date, level, 2 * abs(2 * level - m2) > 10 * d4 + 4 AS faulty FROM c JOIN spreads USING (well_id))
SELECT region_id, date, count(*) FILTER (faulty) AS faulty_readings, sum(level)::DOUBLE / count(*) AS avg_with_faults,
       sum(level) FILTER (NOT faulty)::DOUBLE / nullif(count(*) FILTER (NOT faulty), 0) AS avg_water_level
FROM judged GROUP BY ALL HAVING count(*) FILTER (faulty) > 0
"""

WELL_OUTAGES_SQL = """
WITH c AS (SELECT * FROM water_readings WHERE well_id <> '' AND region_id <> '' AND water_level IS NOT NULL AND "timestamp" IS NOT NULL),
reports AS (SELECT DISTINCT well_id, epoch_us("timestamp") AS t FROM c WHERE CAST(water_level AS VARCHAR) NOT IN ('nan', '-nan')),
silences AS (SELECT well_id, t, lead(t) OVER (PARTITION BY well_id ORDER BY t) AS t_next FROM reports),
usual AS (SELECT well_id, median(t_next - t) AS usual FROM silences WHERE t_next IS NOT NULL GROUP BY ALL),
timed AS (SELECT *, coalesce(t_next, (SELECT max(epoch_us("timestamp")) FROM c)) - t AS lasted FROM silences JOIN usual USING (well_id))
SELECT well_id, make_timestamptz(t) AS silent_from, make_timestamptz(t_next) AS silent_until, lasted / 3.6e9 AS silent_hours,
       usual / 3.6e9 AS usual_hours, w.region_id
FROM timed JOIN wells w USING (well_id)
WHERE lasted > 10 * usual AND (w.status IS NULL OR w.status = 'active')
"""
