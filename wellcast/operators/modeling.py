"""Per-region linear level models: split, fit, score, evaluate, gate, forecast.

Fitting is distributed: ordinary least squares with an intercept needs only
the per-region means and the centred cross-moments of the five features and
the target (15 + 5 sums), which are ordinary Spark aggregates with partial
aggregation. Only the resulting one row per region reaches Python, where a
5x5 system is solved (minimum-norm solution when singular). Scoring,
metrics, the persistence baseline and the forecast are column expressions,
windows and joins.

Per-region windows (chronological split, baseline lag) run over feature
rows, one per region and day, never over raw readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellcast.functions.numbers import round_half_even
from wellcast.operators.features import (
    REGION_FEATURES_SQL,
    latest_features,
    load_features,
    season_cos,
    season_sin,
)
from wellcast.schemas import MODEL_FEATURES, TARGET
from wellcast.session import checkpointed
from wellcast.sources.tables import read_table

MIN_HISTORY_ROWS = 90
TRAIN_FRACTION_NUM, TRAIN_FRACTION_DEN = 4, 5  # 80 percent train
HORIZON_DAYS = 7
CURRENT_STATUSES = ["active", "prod"]  # 'prod' is the legacy spelling of active
ACTIVE = "active"
MODEL_TYPE = "LinearRegression"
# Label written with every forecast row.
MODEL_VERSION = "v1.0-linear-baseline"
WEIGHT_COLUMNS = ["w_" + f.removeprefix("feat_") for f in MODEL_FEATURES]


# ---------------------------------------------------------------- split
def with_region_counts(features: DataFrame) -> DataFrame:
    """Add the row number by date and the row count of each region."""
    w = Window.partitionBy("region_id").orderBy("date")
    return features.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("region_id"))
    )


def chrono_split(features: DataFrame, min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Features with ``part``: the first floor(0.8 n) rows of a region are
    'train', the rest 'test'. Regions under ``min_rows`` rows are left out."""
    counted = with_region_counts(features)
    if min_rows:
        counted = counted.where(F.col("_n") >= min_rows)
    # Integer arithmetic: (4 n) div 5 without a floating-point product.
    n_train = F.expr(f"(_n * {TRAIN_FRACTION_NUM}) div {TRAIN_FRACTION_DEN}")
    return counted.withColumn(
        "part", F.when(F.col("_rn") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_rn", "_n")


def min_history_filter(features: DataFrame, min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Feature rows per region and whether the region can be trained."""
    return features.groupBy("region_id").agg(F.count(F.lit(1)).alias("feature_rows")).withColumn(
        "eligible", F.col("feature_rows") >= min_rows
    )


# ---------------------------------------------------------------- fit
def _moments(train: DataFrame) -> DataFrame:
    """Per region: n, means, and centred cross-moments (two passes)."""
    cols = MODEL_FEATURES + [TARGET]
    means = train.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols]
    )
    centred = train.join(means, "region_id").select(
        "region_id", *[(F.col(c) - F.col(f"m_{c}")).alias(f"d_{c}") for c in cols]
    )
    sums = []
    for i, a in enumerate(MODEL_FEATURES):
        for b in MODEL_FEATURES[i:]:
            sums.append(F.sum(F.col(f"d_{a}") * F.col(f"d_{b}")).alias(f"s_{a}__{b}"))
        sums.append(F.sum(F.col(f"d_{a}") * F.col(f"d_{TARGET}")).alias(f"s_{a}__y"))
    return centred.groupBy("region_id").agg(*sums).join(means, "region_id")


SOLUTION_SCHEMA = T.StructType(
    [T.StructField("region_id", T.StringType()), T.StructField("intercept", T.DoubleType())]
    + [T.StructField(w, T.DoubleType()) for w in WEIGHT_COLUMNS]
)


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations of each region's centred system."""
    k = len(MODEL_FEATURES)
    out = []
    for _, row in pdf.iterrows():
        a = np.zeros((k, k))
        b = np.zeros(k)
        for i, fi in enumerate(MODEL_FEATURES):
            for j in range(i, k):
                fj = MODEL_FEATURES[j]
                a[i, j] = a[j, i] = row[f"s_{fi}__{fj}"]
            b[i] = row[f"s_{fi}__y"]
        # lstsq on the normal equations gives the minimum-norm solution when
        # the centred features are linearly dependent.
        w = np.linalg.lstsq(a, b, rcond=None)[0]
        means = np.array([row[f"m_{f}"] for f in MODEL_FEATURES])
        intercept = row[f"m_{TARGET}"] - float(means @ w)
        out.append([row["region_id"], intercept, *w.tolist()])
    return pd.DataFrame(out, columns=[f.name for f in SOLUTION_SCHEMA.fields])


def fit_linear_models(train: DataFrame) -> DataFrame:
    """OLS with intercept per region: region_id, intercept, w_* columns."""
    moments = _moments(train)
    return moments.groupBy("region_id").applyInPandas(_solve, schema=SOLUTION_SCHEMA)


def linear_prediction(weights: dict[str, Column], intercept: Column) -> Column:
    expr = intercept
    for feature, weight in weights.items():
        expr = expr + weight * F.col(feature)
    return expr


def persistence_errors(test: DataFrame) -> DataFrame:
    """Absolute error of predicting each test row by the previous test row."""
    w = Window.partitionBy("region_id").orderBy("date")
    return test.withColumn("_prev", F.lag(TARGET, 1).over(w)).withColumn(
        "_naive_err", F.abs(F.col(TARGET) - F.col("_prev"))
    )


def train_region_models(features: DataFrame, min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """One model per region with at least ``min_rows`` feature rows.

    Columns: region_id, training_rows, test_rows, intercept, w_* weights,
    and mae, rmse, baseline_mae on the test part (half-even, 4 decimals).
    """
    # The split feeds four aggregations; materialise it once (feature rows
    # are one per region and day) and cut the lineage back to the readings.
    split = checkpointed(chrono_split(features, min_rows))
    train = split.where(F.col("part") == "train")
    models = fit_linear_models(train)
    test = persistence_errors(split.where(F.col("part") == "test"))
    weights = {f: F.col(w) for f, w in zip(MODEL_FEATURES, WEIGHT_COLUMNS)}
    scored = test.join(models, "region_id").withColumn(
        "_err", F.col(TARGET) - linear_prediction(weights, F.col("intercept"))
    )
    metrics = scored.groupBy("region_id").agg(
        F.count(F.lit(1)).cast("int").alias("test_rows"),
        round_half_even(F.avg(F.abs("_err")), 4).alias("mae"),
        round_half_even(F.sqrt(F.avg(F.col("_err") * F.col("_err"))), 4).alias("rmse"),
        round_half_even(F.avg("_naive_err"), 4).alias("baseline_mae"),
    )
    counts = train.groupBy("region_id").agg(F.count(F.lit(1)).cast("int").alias("training_rows"))
    return models.join(counts, "region_id").join(metrics, "region_id").select(
        "region_id", "training_rows", "test_rows", "intercept", *WEIGHT_COLUMNS,
        "mae", "rmse", "baseline_mae",
    )


def as_coefficients(models: DataFrame) -> DataFrame:
    """Wide w_* columns to the stored list of (feature, weight) structs."""
    return models.withColumn(
        "coefficients",
        F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(w).alias("weight"))
            for f, w in zip(MODEL_FEATURES, WEIGHT_COLUMNS)
        ]),
    )


# ---------------------------------------------------------------- registry models
def current_models(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Registry entries with a current status joined to their training run."""
    current = registry.where(F.col("status").isin(*CURRENT_STATUSES)).select(
        "region_id", "run_id", "status"
    )
    return current.join(
        runs.select("run_id", "artifact_name", "intercept", "coefficients"), "run_id"
    ).select("region_id", "run_id", "status", "artifact_name", "intercept", "coefficients")


def read_active_models(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Current models; raises when there is none."""
    models = current_models(registry, runs)
    if models.isEmpty():
        raise LookupError("no current model in the registry")
    return models


def coefficient_prediction(coefficients: Column, intercept: Column, features: dict[str, Column]) -> Column:
    """intercept + sum of weight * feature over a stored coefficient list.

    A feature missing from the list weighs 0; unknown names are ignored.
    """
    def term(acc, c):
        value = F.lit(0.0)
        for name, col in features.items():
            value = F.when(c["feature"] == name, col).otherwise(value)
        return acc + F.coalesce(c["weight"], F.lit(0.0)) * value

    return intercept + F.aggregate(coefficients, F.lit(0.0), term)


def score_models(features: DataFrame, models: DataFrame) -> DataFrame:
    """Prediction of each feature row by its region's current model.

    ``models`` holds one row per region and is broadcast.
    """
    joined = features.join(models.select("region_id", "intercept", "coefficients"), "region_id")
    feats = {f: F.col(f) for f in MODEL_FEATURES}
    return joined.select(
        "region_id", "date",
        F.col(TARGET).alias("actual"),
        coefficient_prediction(F.col("coefficients"), F.col("intercept"), feats).alias("prediction"),
    )


def _test_part(features: DataFrame) -> DataFrame:
    return chrono_split(features, min_rows=0).where(F.col("part") == "test")


def regression_metrics(features: DataFrame, models: DataFrame) -> DataFrame:
    """MAE and RMSE of current models per region over the test part of all its feature rows."""
    err = F.col("actual") - F.col("prediction")
    return score_models(_test_part(features), models).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("n"),
        round_half_even(F.avg(F.abs(err)), 4).alias("mae"),
        round_half_even(F.sqrt(F.avg(err * err)), 4).alias("rmse"),
    )


def persistence_baseline(features: DataFrame, min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Error of predicting each test row by the previous test row's level."""
    test = chrono_split(features, min_rows).where(F.col("part") == "test")
    errs = persistence_errors(test)
    return errs.groupBy("region_id").agg(
        (F.count(F.lit(1)) - 1).alias("scored_rows"),
        round_half_even(F.avg("_naive_err"), 4).alias("baseline_mae"),
    )


def evaluate_models(features: DataFrame, models: DataFrame) -> DataFrame:
    """Re-evaluate current models on the test part of fresh features.

    Regions need a model and at least two test rows. improvement_pct uses
    the rounded metrics; PASS when mae < baseline_mae strictly.
    """
    test = persistence_errors(_test_part(features))
    feats = {f: F.col(f) for f in MODEL_FEATURES}
    scored = test.join(models.select("region_id", "intercept", "coefficients"), "region_id")
    err = F.col(TARGET) - coefficient_prediction(F.col("coefficients"), F.col("intercept"), feats)
    per_region = scored.withColumn("_err", err).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        round_half_even(F.avg(F.abs("_err")), 4).alias("mae"),
        round_half_even(F.sqrt(F.avg(F.col("_err") * F.col("_err"))), 4).alias("rmse"),
        round_half_even(F.avg("_naive_err"), 4).alias("baseline_mae"),
    ).where(F.col("test_rows") >= 2)
    mae, base = F.col("mae"), F.col("baseline_mae")
    return per_region.select(
        "region_id", "test_rows", "mae", "rmse", "baseline_mae",
        F.when(base.isNotNull() & (base != 0), round_half_even((F.lit(1.0) - mae / base) * 100, 2))
        .alias("improvement_pct"),
        F.when(mae < base, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def evaluation_summary(evaluation: DataFrame) -> DataFrame:
    """One row: regions evaluated, regions passed, details sorted by region.

    The detail list has one entry per region, so its size is bounded by the
    region count.
    """
    detail = F.struct("region_id", "mae", "baseline_mae", "improvement_pct", "status")
    return evaluation.agg(
        F.count(F.lit(1)).alias("regions_evaluated"),
        F.count_if(F.col("status") == "PASS").alias("regions_passed"),
        F.array_sort(F.collect_list(detail)).alias("details"),
    )


def registry_feature_regions(registry: DataFrame, features: DataFrame) -> DataFrame:
    """Regions with a current model and/or features, and whether usable."""
    current = registry.where(F.col("status").isin(*CURRENT_STATUSES)).select(
        "region_id", F.lit(True).alias("_model")
    ).distinct()
    counts = features.groupBy("region_id").agg(F.count(F.lit(1)).alias("_rows"))
    both = current.join(counts, "region_id", "full_outer")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    has_model = F.coalesce(F.col("_model"), F.lit(False))
    return both.select(
        "region_id", has_model.alias("has_model"), rows.alias("feature_rows"),
        (has_model & (rows > 0)).alias("usable"),
    )


# ---------------------------------------------------------------- gate
def latest_candidates(runs: DataFrame) -> DataFrame:
    """Newest model run per region (latest trained_at, ties to larger run_id)."""
    latest = runs.groupBy("region_id").agg(
        F.max_by(
            F.struct("run_id", "mae", "rmse", "baseline_mae"),
            F.struct("trained_at", "run_id"),
        ).alias("c")
    )
    return latest.select("region_id", "c.*")


def promote_models(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Gate each region's newest candidate against its persistence baseline.

    Passing candidates replace the entry ('promoted'); failing ones leave the
    entry as it is ('rejected'); entries without a candidate are 'unchanged'.
    """
    cand = latest_candidates(runs).select(
        "region_id",
        F.col("run_id").alias("c_run_id"),
        F.col("mae").alias("c_mae"),
        F.col("rmse").alias("c_rmse"),
        F.col("baseline_mae").alias("c_base"),
        F.lit(True).alias("_cand"),
    )
    entries = registry.select(
        "region_id", "run_id", "status",
        F.col("metrics.mae").alias("mae"),
        F.col("metrics.rmse").alias("rmse"),
        F.col("metrics.baseline_mae").alias("baseline_mae"),
        F.lit(True).alias("_entry"),
    )
    both = entries.join(cand, "region_id", "full_outer")
    passed = F.coalesce(F.col("c_mae") < F.col("c_base"), F.lit(False))
    has_cand = F.col("_cand").isNotNull()

    def pick(new: Column, old: Column) -> Column:
        return F.when(has_cand & passed, new).otherwise(old)

    return both.select(
        "region_id",
        pick(F.col("c_run_id"), F.col("run_id")).alias("run_id"),
        pick(F.lit(ACTIVE), F.col("status")).alias("status"),
        F.when(~has_cand, F.lit("unchanged"))
        .when(passed, F.lit("promoted")).otherwise(F.lit("rejected")).alias("decision"),
        pick(F.col("c_mae"), F.col("mae")).alias("mae"),
        pick(F.col("c_rmse"), F.col("rmse")).alias("rmse"),
        pick(F.col("c_base"), F.col("baseline_mae")).alias("baseline_mae"),
    ).orderBy("region_id")


# ---------------------------------------------------------------- forecast
def forecast(features: DataFrame, models: DataFrame, horizon: int = HORIZON_DAYS,
             model_version: str = MODEL_VERSION) -> DataFrame:
    """Seven-day forecast per region from its newest feature row.

    Step 1 uses the row's lagged rain, weekly rain and trend; later steps use
    rain 0 and the same trend. Season terms come from each forecast date.
    Regions need both a current model and features.
    """
    latest = latest_features(features).join(
        models.select("region_id", "intercept", "coefficients"), "region_id"
    )
    steps = latest.withColumn("horizon_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    first = F.col("horizon_step") == 1
    target_date = F.date_add(F.col("date"), F.col("horizon_step"))
    doy = F.dayofyear(target_date)
    feats = {
        "feat_rainfall_1d_lag": F.when(first, F.col("feat_rainfall_1d_lag")).otherwise(F.lit(0.0)),
        "feat_rainfall_7d_sum": F.when(first, F.col("feat_rainfall_7d_sum")).otherwise(F.lit(0.0)),
        "feat_water_trend_7d": F.col("feat_water_trend_7d"),
        "feat_sin_day": season_sin(doy),
        "feat_cos_day": season_cos(doy),
    }
    pred = coefficient_prediction(F.col("coefficients"), F.col("intercept"), feats)
    return steps.select(
        "region_id",
        target_date.alias("forecast_date"),
        F.col("horizon_step").cast("int").alias("horizon_step"),
        round_half_even(pred, 4).alias("predicted_level"),
        F.lit(model_version).alias("model_version"),
    )


# ---------------------------------------------------------------- explain
def coefficient_ranking(models: DataFrame) -> DataFrame:
    """Each model's features ranked by |weight| (ties in stored order)."""
    exploded = models.select(
        "region_id", F.posexplode("coefficients").alias("_pos", "_c")
    ).select("region_id", "_pos", F.col("_c.feature").alias("feature"), F.col("_c.weight").alias("weight"))
    w = Window.partitionBy("region_id").orderBy(F.abs("weight").desc(), F.col("_pos"))
    return exploded.select(
        "region_id", "feature", "weight",
        F.row_number().over(w).alias("rank"),
        F.when(F.col("weight") > 0, F.lit("INCREASES")).otherwise(F.lit("DECREASES")).alias("direction"),
        F.abs("weight").alias("magnitude"),
    )


def run_train_region_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return train_region_models(load_features(spark, source_dir))


def _models(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_models(
        read_table(spark, source_dir, "model_registry"), read_table(spark, source_dir, "model_runs")
    )


def run_read_active_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_active_models(
        read_table(spark, source_dir, "model_registry"), read_table(spark, source_dir, "model_runs")
    )


def run_score_registry_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_models(load_features(spark, source_dir), _models(spark, source_dir))


def run_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return regression_metrics(load_features(spark, source_dir), _models(spark, source_dir))


def run_evaluate_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluate_models(load_features(spark, source_dir), _models(spark, source_dir))


def run_evaluation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation_summary(run_evaluate_models(spark, source_dir))


def run_coefficient_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return coefficient_ranking(_models(spark, source_dir))


def run_registry_feature_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_feature_regions(
        read_table(spark, source_dir, "model_registry"), load_features(spark, source_dir)
    )


def run_min_history_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return min_history_filter(load_features(spark, source_dir))


def run_chrono_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return chrono_split(load_features(spark, source_dir)).select("region_id", "date", "part")


def run_persistence_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return persistence_baseline(load_features(spark, source_dir))


def run_promote_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return promote_models(
        read_table(spark, source_dir, "model_runs"), read_table(spark, source_dir, "model_registry")
    )


def run_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast(load_features(spark, source_dir), _models(spark, source_dir))



# DuckDB statements of the same results (independent check in the tests).
_CURRENT_SQL = """
SELECT g.region_id, g.run_id, g.status, r.artifact_name, r.intercept, r.coefficients
FROM model_registry g JOIN model_runs r ON r.run_id = g.run_id
WHERE g.status IN ('active', 'prod')
"""


def _prediction_sql(rain1: str, rain7: str, trend: str, sin: str, cos: str) -> str:
    return f"""(m.intercept + coalesce(list_sum(list_transform(m.coefficients, lambda c:
      coalesce(c.weight, 0) * CASE c.feature
        WHEN 'feat_rainfall_1d_lag' THEN {rain1} WHEN 'feat_rainfall_7d_sum' THEN {rain7}
        WHEN 'feat_water_trend_7d' THEN {trend} WHEN 'feat_sin_day' THEN {sin}
        WHEN 'feat_cos_day' THEN {cos} ELSE 0 END)), 0))"""


_SCORE = _prediction_sql(
    "f.feat_rainfall_1d_lag", "f.feat_rainfall_7d_sum", "f.feat_water_trend_7d",
    "f.feat_sin_day", "f.feat_cos_day",
)

READ_ACTIVE_MODELS_SQL = _CURRENT_SQL

SCORE_REGISTRY_MODELS_SQL = f"""
WITH f AS ({REGION_FEATURES_SQL}), m AS ({_CURRENT_SQL})
SELECT f.region_id, f.date, f.target_water_level AS actual, CAST({_SCORE} AS DOUBLE) AS prediction
FROM f JOIN m ON m.region_id = f.region_id
"""

_SPLIT_ALL = f"""
SELECT *, CASE WHEN rn <= (4 * n) // 5 THEN 'train' ELSE 'test' END AS part FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY region_id) AS n
  FROM ({REGION_FEATURES_SQL}))
"""

CHRONO_SPLIT_SQL = f"SELECT region_id, date, part FROM ({_SPLIT_ALL}) WHERE n >= 90"

MIN_HISTORY_FILTER_SQL = f"""
SELECT region_id, count(*) AS feature_rows, count(*) >= 90 AS eligible
FROM ({REGION_FEATURES_SQL}) GROUP BY region_id
"""

PERSISTENCE_BASELINE_SQL = f"""
WITH t AS (
  SELECT region_id, target_water_level
         - lag(target_water_level) OVER (PARTITION BY region_id ORDER BY date) AS d
  FROM ({_SPLIT_ALL}) WHERE n >= 90 AND part = 'test')
SELECT region_id, count(*) - 1 AS scored_rows, round_even(avg(abs(d)), 4) AS baseline_mae
FROM t GROUP BY region_id
"""

REGRESSION_METRICS_SQL = f"""
WITH s AS ({SCORE_REGISTRY_MODELS_SQL}),
t AS (SELECT region_id, date FROM ({_SPLIT_ALL}) WHERE part = 'test')
SELECT s.region_id, count(*) AS n,
       round_even(avg(abs(actual - prediction)), 4) AS mae,
       round_even(sqrt(avg((actual - prediction) * (actual - prediction))), 4) AS rmse
FROM s JOIN t ON t.region_id = s.region_id AND t.date = s.date
GROUP BY s.region_id
"""

EVALUATE_MODELS_SQL = f"""
WITH s AS ({SCORE_REGISTRY_MODELS_SQL}),
t AS (SELECT region_id, date FROM ({_SPLIT_ALL}) WHERE part = 'test'),
e AS (
  SELECT s.region_id, actual - prediction AS err,
         actual - lag(actual) OVER (PARTITION BY s.region_id ORDER BY s.date) AS d
  FROM s JOIN t ON t.region_id = s.region_id AND t.date = s.date),
g AS (
  SELECT region_id, count(*) AS test_rows,
         round_even(avg(abs(err)), 4) AS mae,
         round_even(sqrt(avg(err * err)), 4) AS rmse,
         round_even(avg(abs(d)), 4) AS baseline_mae
  FROM e GROUP BY region_id HAVING count(*) >= 2)
SELECT region_id, test_rows, mae, rmse, baseline_mae,
       CASE WHEN baseline_mae <> 0 THEN round_even((1 - mae / baseline_mae) * 100, 2) END
         AS improvement_pct,
       CASE WHEN mae < baseline_mae THEN 'PASS' ELSE 'FAIL' END AS status
FROM g
"""

EVALUATION_SUMMARY_SQL = f"""
SELECT count(*) AS regions_evaluated, count(*) FILTER (WHERE status = 'PASS') AS regions_passed,
       list({{'region_id': region_id, 'mae': mae, 'baseline_mae': baseline_mae,
              'improvement_pct': improvement_pct, 'status': status}} ORDER BY region_id) AS details
FROM ({EVALUATE_MODELS_SQL})
"""

COEFFICIENT_RANKING_SQL = f"""
WITH x AS (
  SELECT region_id, unnest(coefficients) AS c, generate_subscripts(coefficients, 1) AS pos
  FROM ({_CURRENT_SQL}))
SELECT region_id, c.feature AS feature, c.weight AS weight,
       CAST(row_number() OVER (PARTITION BY region_id ORDER BY abs(c.weight) DESC, pos) AS INTEGER)
         AS rank,
       CASE WHEN c.weight > 0 THEN 'INCREASES' ELSE 'DECREASES' END AS direction,
       abs(c.weight) AS magnitude
FROM x
"""

REGISTRY_FEATURE_REGIONS_SQL = f"""
WITH m AS (SELECT DISTINCT region_id FROM model_registry WHERE status IN ('active', 'prod')),
f AS (SELECT region_id, count(*) AS n FROM ({REGION_FEATURES_SQL}) GROUP BY region_id)
SELECT coalesce(m.region_id, f.region_id) AS region_id,
       m.region_id IS NOT NULL AS has_model,
       coalesce(f.n, 0) AS feature_rows,
       m.region_id IS NOT NULL AND coalesce(f.n, 0) > 0 AS usable
FROM m FULL OUTER JOIN f ON f.region_id = m.region_id
"""

PROMOTE_MODELS_SQL = """
WITH latest AS (
  SELECT region_id, arg_max(run_id, (trained_at, run_id)) AS c_run FROM model_runs GROUP BY region_id),
c AS (
  SELECT l.region_id, l.c_run, r.mae AS c_mae, r.rmse AS c_rmse, r.baseline_mae AS c_base
  FROM latest l JOIN model_runs r ON r.run_id = l.c_run),
j AS (
  SELECT coalesce(g.region_id, c.region_id) AS region_id, g.run_id, g.status,
         g.metrics.mae AS mae, g.metrics.rmse AS rmse, g.metrics.baseline_mae AS base,
         c.region_id IS NOT NULL AS has_c, coalesce(c.c_mae < c.c_base, false) AS passed,
         c.c_run, c.c_mae, c.c_rmse, c.c_base
  FROM model_registry g FULL OUTER JOIN c ON c.region_id = g.region_id)
SELECT region_id,
       CASE WHEN has_c AND passed THEN c_run ELSE run_id END AS run_id,
       CASE WHEN has_c AND passed THEN 'active' ELSE status END AS status,
       CASE WHEN NOT has_c THEN 'unchanged' WHEN passed THEN 'promoted' ELSE 'rejected' END
         AS decision,
       CASE WHEN has_c AND passed THEN c_mae ELSE mae END AS mae,
       CASE WHEN has_c AND passed THEN c_rmse ELSE rmse END AS rmse,
       CASE WHEN has_c AND passed THEN c_base ELSE base END AS baseline_mae
FROM j ORDER BY region_id
"""

_STEP = _prediction_sql(
    "CASE WHEN s = 1 THEN f.feat_rainfall_1d_lag ELSE 0 END",
    "CASE WHEN s = 1 THEN f.feat_rainfall_7d_sum ELSE 0 END",
    "f.feat_water_trend_7d",
    "sin(2 * pi() * dayofyear(f.date + s::INTEGER) / CAST(365 AS DOUBLE))",
    "cos(2 * pi() * dayofyear(f.date + s::INTEGER) / CAST(365 AS DOUBLE))",
)

FORECAST_SQL = f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY date DESC) AS rn
    FROM ({REGION_FEATURES_SQL})) WHERE rn = 1),
m AS ({_CURRENT_SQL}),
x AS (SELECT f.*, m.intercept, m.coefficients, s
      FROM f JOIN m ON m.region_id = f.region_id, range(1, 8) r(s))
SELECT x.region_id, CAST(x.date + x.s::INTEGER AS DATE) AS forecast_date,
       CAST(x.s AS INTEGER) AS horizon_step,
       round_even(CAST({_STEP.replace('m.', 'x.').replace('f.', 'x.')} AS DOUBLE), 4)
         AS predicted_level,
       '{MODEL_VERSION}' AS model_version
FROM x
"""
