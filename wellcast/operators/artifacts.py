"""Model artifact names, retention and plain-language model reports.

Artifact names have the form ``<region>_<yyyyMMdd>_<HHmmss>_<hash>.pkl``.
Retention keeps the newest three artifacts per region and everything the
registry currently uses; it only lists what to archive, it never deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.operators.modeling import CURRENT_STATUSES, coefficient_ranking, current_models
from wellcast.sources.tables import read_table

KEEP_PER_REGION = 3
RETENTION = "retention"
UNRECOGNIZED = "unrecognized"

# What each model input measures, and the unit of one step of it.
FEATURE_NOTES = [
    ("feat_rainfall_1d_lag", "rain on the previous day", "1 mm more"),
    ("feat_rainfall_7d_sum", "rain over the past week", "1 mm more"),
    ("feat_water_trend_7d", "change of the level over the past week", "1 m more"),
    ("feat_sin_day", "time of year, spring against autumn", "a full step"),
    ("feat_cos_day", "time of year, winter against summer", "a full step"),
]
# A region's opening line (id, intercept) and the line of one input (rank,
# what it measures, step, up or down, change in metres, feature name).
REGION_FORMAT = "%s: with all inputs at zero the model expects a level of %.3f m."
FEATURE_FORMAT = "%d. %s: %s moves the forecast %s by %.4f m (`%s`)"


def file_base_name(path: Column) -> Column:
    """Last component of a path written with '/' or '\\' separators."""
    return F.regexp_extract(path, r"[^/\\]+$", 0)


def parse_artifact_name(name: Column) -> Column:
    """Struct(parsed, region_id, trained_time, hash) of an artifact file name.

    The final extension is removed and the rest split on '_': the last three
    parts are date, time and hash, everything before them the region id.
    Fewer than four parts, or a date and time that do not form a real UTC
    instant, give parsed=false and null fields.
    """
    stem = F.regexp_replace(name, r"\.[^._/\\]*$", "")
    parts = F.split(stem, "_")
    n = F.size(parts)
    ok_shape = n >= 4
    stamp = F.concat_ws("_", F.element_at(parts, n - 2), F.element_at(parts, n - 1))
    when_ok = F.when(ok_shape & stamp.rlike(r"^\d{8}_\d{6}$"), stamp)
    trained = F.try_to_timestamp(F.concat(when_ok, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))
    parsed = ok_shape & trained.isNotNull()
    return F.struct(
        parsed.alias("parsed"),
        F.when(parsed, F.array_join(F.slice(parts, 1, n - 3), "_")).alias("region_id"),
        F.when(parsed, trained).alias("trained_time"),
        F.when(parsed, F.element_at(parts, n)).alias("hash"),
    )


def parse_artifact_names(runs: DataFrame) -> DataFrame:
    """One row per distinct artifact name with its parsed parts."""
    names = runs.select("artifact_name").distinct()
    return names.select("artifact_name", parse_artifact_name(F.col("artifact_name")).alias("p")).select(
        "artifact_name", "p.parsed", "p.region_id", "p.trained_time", "p.hash"
    )


def select_expired_artifacts(runs: DataFrame, registry: DataFrame, keep: int = KEEP_PER_REGION) -> DataFrame:
    """Artifacts to archive: beyond the newest ``keep`` of their region, or
    unparseable, and in both cases not used by a current registry entry.

    The newest ``keep`` per region come from ``row_number() <= keep``, which
    Spark plans with a partial window group limit before the shuffle, so a
    region with very many artifacts is never sorted as a whole.
    """
    parsed = parse_artifact_names(runs)
    protected = (
        registry.where(F.col("status").isin(*CURRENT_STATUSES) & F.col("artifact_path").isNotNull())
        .select(file_base_name(F.col("artifact_path")).alias("artifact_name"))
        .distinct()
    )
    w = Window.partitionBy("region_id").orderBy(F.col("trained_time").desc(), F.col("artifact_name"))
    newest = (
        parsed.where(F.col("parsed"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= keep)
        .select("artifact_name")
    )
    expired = parsed.join(newest, "artifact_name", "left_anti").join(protected, "artifact_name", "left_anti")
    return expired.select(
        "artifact_name",
        "region_id",
        F.when(F.col("parsed"), F.lit(RETENTION)).otherwise(F.lit(UNRECOGNIZED)).alias("reason"),
    )


def feature_line(rank: Column, feature: Column, weight: Column, measures: Column, step: Column) -> Column:
    """One weight in plain language; a feature without a note goes by its name."""
    return F.format_string(
        FEATURE_FORMAT,
        rank,
        F.coalesce(measures, feature),
        F.coalesce(step, F.lit("one unit more")),
        F.when(weight > 0, F.lit("up")).otherwise(F.lit("down")),
        F.abs(weight),
        feature,
    )


def explain_models(models: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """One text per region: the intercept, then a line per feature, strongest first."""
    spark = spark or models.sparkSession
    notes = spark.createDataFrame(FEATURE_NOTES, "feature string, measures string, step string")
    ranked = coefficient_ranking(models).join(notes, "feature", "left")
    sentences = ranked.select(
        "region_id", "rank",
        feature_line(*map(F.col, ("rank", "feature", "weight", "measures", "step"))).alias("sentence"),
    )
    per_region = sentences.groupBy("region_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "sentence"))).alias("_lines")
    )
    header = models.select(
        "region_id",
        F.format_string(
            REGION_FORMAT, F.col("region_id"), F.coalesce(F.col("intercept"), F.lit(0.0))
        ).alias("_head"),
    )
    joined = header.join(per_region, "region_id", "left")
    body = F.array_join(F.transform(F.coalesce(F.col("_lines"), F.array()), lambda x: x["sentence"]), "\n")
    return joined.select(
        "region_id",
        F.concat_ws("\n", F.col("_head"), body, F.lit("")).alias("report"),
    )


def run_parse_artifact_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_artifact_names(read_table(spark, source_dir, "model_runs"))


def run_select_expired_artifacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return select_expired_artifacts(
        read_table(spark, source_dir, "model_runs"), read_table(spark, source_dir, "model_registry")
    )


def run_explain_models(spark: SparkSession, source_dir: str) -> DataFrame:
    models = current_models(
        read_table(spark, source_dir, "model_registry"), read_table(spark, source_dir, "model_runs")
    )
    return explain_models(models, spark)


_STEM = "regexp_replace(artifact_name, '\\.[^._/\\\\]*$', '')"

PARSE_ARTIFACT_NAMES_SQL = f"""
WITH n AS (SELECT DISTINCT artifact_name FROM model_runs),
p AS (SELECT artifact_name, string_split({_STEM}, '_') AS parts FROM n),
q AS (
  SELECT artifact_name, parts, len(parts) AS k,
    CASE WHEN len(parts) >= 4
              AND regexp_full_match(parts[len(parts) - 2] || '_' || parts[len(parts) - 1],
                                    '\\d{{8}}_\\d{{6}}')
         THEN try_strptime(parts[len(parts) - 2] || '_' || parts[len(parts) - 1] || '+0000',
                           '%Y%m%d_%H%M%S%z') END AS t
  FROM p)
SELECT artifact_name, t IS NOT NULL AS parsed,
       CASE WHEN t IS NOT NULL THEN array_to_string(parts[1:k - 3], '_') END AS region_id,
       t AS trained_time,
       CASE WHEN t IS NOT NULL THEN parts[k] END AS hash
FROM q
"""

SELECT_EXPIRED_ARTIFACTS_SQL = f"""
WITH a AS ({PARSE_ARTIFACT_NAMES_SQL}),
prot AS (
  SELECT DISTINCT regexp_extract(artifact_path, '[^/\\\\]+$', 0) AS artifact_name
  FROM model_registry WHERE status IN ('active', 'prod') AND artifact_path IS NOT NULL),
r AS (
  SELECT *, CASE WHEN parsed THEN row_number() OVER (
            PARTITION BY region_id ORDER BY trained_time DESC, artifact_name) END AS rk
  FROM a)
SELECT artifact_name, region_id,
       CASE WHEN parsed THEN 'retention' ELSE 'unrecognized' END AS reason
FROM r
WHERE (NOT parsed OR rk > 3) AND artifact_name NOT IN (SELECT artifact_name FROM prot)
"""


REPORT_TITLE = "# What drives each region's forecast"


def write_explain_report(models: DataFrame, path: str, spark: SparkSession | None = None) -> None:
    """Write the model report as markdown text: a title, then one block per
    region in region order. The blocks are one row per region, so the single
    output file stays small."""
    spark = spark or models.sparkSession
    blocks = explain_models(models, spark).select("region_id", "report")
    title = spark.createDataFrame([("", REPORT_TITLE)], "region_id string, report string")
    title.unionByName(blocks).orderBy("region_id").select("report").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
