"""Model queries: DuckDB statements where coefficients are stored, brute-force
numpy least squares for training, and hand-made gate and forecast cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from frames import assert_same_rows
from wellcast import schemas
from wellcast.operators import modeling as m
from wellcast.operators.features import load_features

CASES = [
    (m.run_read_active_models, m.READ_ACTIVE_MODELS_SQL),
    (m.run_score_registry_models, m.SCORE_REGISTRY_MODELS_SQL),
    (m.run_chrono_split, m.CHRONO_SPLIT_SQL),
    (m.run_min_history_filter, m.MIN_HISTORY_FILTER_SQL),
    (m.run_persistence_baseline, m.PERSISTENCE_BASELINE_SQL),
    (m.run_regression_metrics, m.REGRESSION_METRICS_SQL),
    (m.run_evaluate_models, m.EVALUATE_MODELS_SQL),
    (m.run_evaluation_summary, m.EVALUATION_SUMMARY_SQL),
    (m.run_coefficient_ranking, m.COEFFICIENT_RANKING_SQL),
    (m.run_registry_feature_regions, m.REGISTRY_FEATURE_REGIONS_SQL),
    (m.run_promote_models, m.PROMOTE_MODELS_SQL),
    (m.run_forecast, m.FORECAST_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, run, sql):
    assert_same_rows(run(spark, sf_dir), duck.sql(sql).df())


def test_training_matches_numpy_least_squares(spark, sf_dir):
    feats = load_features(spark, sf_dir)
    got = {r.region_id: r for r in m.train_region_models(feats).collect()}
    pdf = feats.toPandas().sort_values(["region_id", "date"])
    expected = 0
    for rid, g in pdf.groupby("region_id"):
        n = len(g)
        if n < m.MIN_HISTORY_ROWS:
            assert rid not in got
            continue
        expected += 1
        k = (4 * n) // 5
        train, test = g.iloc[:k], g.iloc[k:]
        x = np.c_[np.ones(k), train[schemas.MODEL_FEATURES].to_numpy()]
        coef = np.linalg.lstsq(x, train[schemas.TARGET].to_numpy(), rcond=None)[0]
        pred = np.c_[np.ones(len(test)), test[schemas.MODEL_FEATURES].to_numpy()] @ coef
        err = test[schemas.TARGET].to_numpy() - pred
        row = got[rid]
        assert (row.training_rows, row.test_rows) == (k, n - k)
        weights = [row[w] for w in m.WEIGHT_COLUMNS]
        assert np.allclose([row.intercept, *weights], coef, rtol=1e-6, atol=1e-8)
        assert row.mae == pytest.approx(round(np.abs(err).mean(), 4), abs=1.01e-4)
        assert row.rmse == pytest.approx(round(np.sqrt((err ** 2).mean()), 4), abs=1.01e-4)
        naive = np.abs(np.diff(test[schemas.TARGET].to_numpy())).mean()
        assert row.baseline_mae == pytest.approx(round(naive, 4), abs=1.01e-4)
    assert expected == len(got) > 0


def test_singular_features_give_minimum_norm_fit(spark):
    # Two identical regressors: the fit splits their weight equally.
    rows = []
    for i in range(100):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        x = float(i % 13)
        rows.append((d, "r1", 2.0 * x + 1.0, x, 0.0, x, 0.0, 0.0))
    cols = ["date", "region_id", "target_water_level", "feat_rainfall_1d_lag",
            "feat_rainfall_7d_sum", "feat_water_trend_7d", "feat_sin_day", "feat_cos_day"]
    feats = spark.createDataFrame(rows, cols)
    fit = m.fit_linear_models(feats).collect()[0]
    assert fit.w_rainfall_1d_lag == pytest.approx(1.0)
    assert fit.w_water_trend_7d == pytest.approx(1.0)
    assert fit.intercept == pytest.approx(1.0)


def test_gate_decisions(spark):
    t = dt.datetime(2024, 5, 1)

    def metrics(mae, base):
        return {"mae": mae, "rmse": mae, "baseline_mae": base}

    registry = spark.createDataFrame(
        [
            ("A", 1, None, None, "x", metrics(0.5, 0.6), "active"),
            ("B", 2, None, None, "x", metrics(0.5, 0.6), "prod"),
            ("C", 3, None, None, "x", None, "active"),
        ],
        schemas.MODEL_REGISTRY,
    )

    def run(run_id, region, mae, base, at):
        return (run_id, region, "LinearRegression", [], 1, 1, mae, None, base, [], 0.0,
                "a.pkl", "p", "q", at, "h")

    runs = spark.createDataFrame(
        [
            run(10, "A", 0.4, 0.5, t),                          # better: promoted
            run(11, "B", 0.5, 0.5, t),                          # equal: rejected, kept
            run(12, "D", 0.9, 0.5, t),                          # new region, fails
            run(13, "A", 0.1, 0.5, t - dt.timedelta(days=1)),   # older candidate ignored
        ],
        schemas.MODEL_RUNS,
    )
    got = {r.region_id: (r.run_id, r.status, r.decision) for r in m.promote_models(runs, registry).collect()}
    assert got == {
        "A": (10, "active", "promoted"),
        "B": (2, "prod", "rejected"),
        "C": (3, "active", "unchanged"),
        "D": (None, None, "rejected"),
    }


def test_forecast_steps_reuse_trend_and_zero_rain(spark):
    feats = spark.createDataFrame(
        [(dt.date(2024, 12, 30), "r1", 10.0, 2.0, 6.0, 8.0, 0.5, 1.0, 365, 0.0, 1.0)],
        schemas.REGION_FEATURES,
    )
    models = spark.createDataFrame(
        [("r1", 1, "active", "a.pkl", 1.0,
          [("feat_rainfall_1d_lag", 1.0), ("feat_rainfall_7d_sum", 0.5),
           ("feat_water_trend_7d", 2.0), ("unknown_feature", 100.0)])],
        "region_id string, run_id long, status string, artifact_name string, intercept double, "
        "coefficients array<struct<feature:string,weight:double>>",
    )
    rows = sorted(m.forecast(feats, models).collect(), key=lambda r: r.horizon_step)
    assert [r.horizon_step for r in rows] == list(range(1, 8))
    assert rows[0].forecast_date == dt.date(2024, 12, 31)
    assert rows[1].forecast_date == dt.date(2025, 1, 1)
    assert rows[0].predicted_level == pytest.approx(1.0 + 2.0 + 4.0 + 1.0)
    assert all(r.predicted_level == pytest.approx(2.0) for r in rows[1:])
