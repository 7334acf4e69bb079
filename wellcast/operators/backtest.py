"""Would monthly retraining have paid? Each month is scored by a model of all earlier history.

A least-squares model needs only the number of rows, the sums of the columns and
of their products. These are added up once per region and month and then run along
the months, so the history is read once, however many months are tested. Features
carry four decimals, so all sums are exact decimals: their order doesn't matter,
and later data never changes an earlier month.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.operators.features import load_features
from wellcast.operators.modeling import MIN_HISTORY_ROWS, WEIGHT_COLUMNS, linear_prediction
from wellcast.schemas import MODEL_FEATURES, TARGET
from wellcast.session import checkpointed

MOMENT_TYPE = "decimal(15,4)"
COLUMNS = [*MODEL_FEATURES, TARGET]
PAIRS = [(i, j) for i in range(len(MODEL_FEATURES)) for j in range(i, len(COLUMNS))]
SUMS = [f"sum_{i}" for i in range(len(COLUMNS))] + [f"sum_{i}_{j}" for i, j in PAIRS]
# Below this share of the largest one, an eigenvalue of a correlation matrix is rounding.
SINGULAR = 1e-12


def monthly_moments(features: DataFrame) -> DataFrame:
    """Per region and month: rows, sums of features and target, and sums of their products.

    ``beyond`` counts rows with a value that is infinite or 1e11 or more.
    """
    exact = [F.when(F.abs(c) < 1e11, F.col(c)).otherwise(0.0).cast(MOMENT_TYPE) for c in COLUMNS]
    beyond = F.greatest(*(F.abs(c) for c in COLUMNS)) >= 1e11
    sums = [F.sum(x) for x in exact] + [F.sum(exact[i] * exact[j]) for i, j in PAIRS]
    return features.groupBy("region_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(beyond).alias("beyond"), *(s.alias(name) for s, name in zip(sums, SUMS, strict=True))
    )


def moments_before(monthly: DataFrame) -> DataFrame:
    """The moments of all months before each month of a region; ``test_rows`` are the month's own rows."""
    before = Window.partitionBy("region_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(
        "region_id", "month", F.col("rows").alias("test_rows"), F.sum("rows").over(before).alias("training_rows"),
        *(F.sum(c).over(before).alias(c) for c in ("beyond", *SUMS)),
    )


def solve_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least squares with intercept from each row's moments, with the smallest weights where features depend on each other."""
    k = len(MODEL_FEATURES)
    for rows in batches:
        centred = np.zeros((len(rows), k, k + 1))
        with decimal.localcontext(prec=100):
            n = rows["training_rows"].map(decimal.Decimal)
            for i, j in PAIRS:
                about_mean = (rows[f"sum_{i}_{j}"] - rows[f"sum_{i}"] * rows[f"sum_{j}"] / n).astype(float)
                centred[:, i, j] = about_mean
                if j < k:
                    centred[:, j, i] = about_mean
            means = np.stack([(rows[f"sum_{i}"] / n).astype(float) for i in range(k + 1)], 1)
        a, b = centred[:, :, :k], centred[:, :, k:]
        size = np.sqrt(np.diagonal(a, axis1=1, axis2=2))
        varied = size > 0
        size = np.where(varied, size, 1.0)
        correlation = a / size[:, :, None] / size[:, None, :]
        independent = (np.linalg.eigvalsh(correlation) > SINGULAR).sum(1) == varied.sum(1)
        scaled = (np.linalg.pinv(correlation, SINGULAR, hermitian=True) @ (b / size[:, :, None]))[:, :, 0] / size
        smallest = (np.linalg.pinv(a, SINGULAR, hermitian=True) @ b)[:, :, 0]
        weights = np.where(independent[:, None], scaled, smallest)
        weights[rows["beyond"].to_numpy() > 0] = np.nan
        found = rows[["region_id", "month", "training_rows", "test_rows"]].copy()
        found["intercept"] = means[:, k] - (means[:, :k] * weights).sum(1)
        found[WEIGHT_COLUMNS] = weights
        yield found


def walk_forward_backtest(features: DataFrame, min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Errors of each region's month under a model of all its earlier feature rows, next to the persistence baseline.

    Months with fewer than ``min_rows`` earlier rows are left out. The baseline
    predicts the level of the region's previous row. A month whose history holds
    a value of 1e11 or more has no model: its errors are null, and it doesn't
    beat the baseline.
    """
    features = checkpointed(features.select("region_id", "date", *COLUMNS))
    trainable = moments_before(monthly_moments(features)).where(F.col("training_rows") >= min_rows)
    weights = ", ".join(f"{w} double" for w in WEIGHT_COLUMNS)
    models = trainable.mapInPandas(solve_moments, f"region_id string, month date, training_rows long, test_rows long, intercept double, {weights}")
    previous = F.lag(TARGET).over(Window.partitionBy("region_id").orderBy("date"))
    rows = features.withColumn("naive_error", F.abs(F.col(TARGET) - previous)).withColumn("month", F.trunc("date", "month"))
    predicted = linear_prediction({f: F.col(w) for f, w in zip(MODEL_FEATURES, WEIGHT_COLUMNS, strict=True)}, F.col("intercept"))
    scored = rows.join(models, ["region_id", "month"]).withColumn("error", F.col(TARGET) - predicted)
    months = scored.groupBy("region_id", "month").agg(
        F.max("training_rows").alias("training_rows"), F.max("test_rows").alias("test_rows"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("naive_error").alias("baseline_mae"),
    )
    return months.withColumn("beats_baseline", F.coalesce(F.col("mae") < F.col("baseline_mae"), F.lit(False)))


def run_walk_forward_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return walk_forward_backtest(load_features(spark, source_dir))
