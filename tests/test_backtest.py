"""Monthly retraining: against least squares on each month's own history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from wellcast.operators import backtest
from wellcast.operators.features import load_features
from wellcast.schemas import MODEL_FEATURES, TARGET


def refit_each_month(features: pd.DataFrame, min_rows: int) -> dict:
    found = {}
    for region, rows in features.groupby("region_id"):
        rows = rows.sort_values("date")
        months = pd.to_datetime(rows["date"]).dt.to_period("M")
        x, y = rows[MODEL_FEATURES].to_numpy(float), rows[TARGET].to_numpy(float)
        naive = np.abs(np.diff(y, prepend=np.nan))
        for month in months.unique():
            past, now = (months < month).to_numpy(), (months == month).to_numpy()
            if past.sum() >= min_rows:
                middle = x[past].mean(0)
                w = np.linalg.lstsq(x[past] - middle, y[past] - y[past].mean(), rcond=None)[0]
                error = y[now] - y[past].mean() - (x[now] - middle) @ w
                found[region, month.start_time.date()] = (past.sum(), now.sum(), np.abs(error).mean(), np.sqrt((error**2).mean()), naive[now].mean())
    return found


def as_dict(result) -> dict:
    return {(r.region_id, r.month): (r.training_rows, r.test_rows, r.mae, r.rmse, r.baseline_mae) for r in result.collect()}


def assert_close(got: dict, want: dict) -> None:
    assert got.keys() == want.keys() and want
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-7, abs=1e-7), key


def test_equals_refitting_on_the_stored_tables(spark, data_root):
    features = load_features(spark, str(data_root / "sf0.1"))
    assert_close(as_dict(backtest.walk_forward_backtest(features)), refit_each_month(features.toPandas(), 90))


def made_up_features(spark, days: int, change=lambda row: row):
    rng = np.random.default_rng(5)
    rows = []
    for d in range(days):
        values = [round(float(v), 4) for v in rng.normal(0, [1, 3, 7, 0.2, 0.5, 0.5])]
        rows.append(change(["r", dt.date(2024, 1, 1) + dt.timedelta(d), *values[:5], round(values[0] * 2 + 40 + values[5] / 10, 4)]))
    names = ["region_id string", "date date", *(f"{c} double" for c in [*MODEL_FEATURES, TARGET])]
    return spark.createDataFrame([tuple(r) for r in rows], ", ".join(names))


def test_dependent_and_constant_features_get_the_smallest_weights(spark):
    def change(row):
        return [*row[:3], row[2], 0.0, *row[5:]]

    features = made_up_features(spark, 100, change)
    assert_close(as_dict(backtest.walk_forward_backtest(features, 30)), refit_each_month(features.toPandas(), 30))


def test_later_days_never_change_a_month(spark):
    long = as_dict(backtest.walk_forward_backtest(made_up_features(spark, 120), 30))
    short = as_dict(backtest.walk_forward_backtest(made_up_features(spark, 91), 30))
    assert short and all(long[key] == values for key, values in short.items())


def test_values_no_decimal_holds_and_empty_tables(spark):
    features = made_up_features(spark, 70, lambda row: [*row[:2], 1e300 if row[1].day == 3 and row[1].month == 1 else row[2], *row[3:]])
    got = backtest.walk_forward_backtest(features, 30).collect()
    assert len(got) == 2 and all(r.mae is None and r.beats_baseline is False for r in got)
    assert backtest.walk_forward_backtest(features.limit(0)).count() == 0
