"""The one-pass grid fit against NumPy least squares, singular designs and R² edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.constants import TARGET, feature_columns
from panelcast.operators import backtest as bt
from panelcast.operators.regression import min_norm_solve


def test_min_norm_solution_of_a_singular_design():
    rng = np.random.default_rng(1)
    x1 = rng.normal(size=50)
    x = np.column_stack([x1, 2 * x1])
    y = 1 + 5 * x1
    xc, yc = x - x.mean(0), y - y.mean()
    beta = min_norm_solve(xc.T @ xc, xc.T @ yc)
    assert np.allclose(beta, [1.0, 2.0])
    assert np.isclose(y.mean() - beta @ x.mean(0), 1.0)


def _synthetic(spark, n_per_season=40, seasons=(2019, 2020, 2021), planted=True, seed=3):
    rng = np.random.default_rng(seed)
    cols = feature_columns()
    rows = []
    for s in seasons:
        for i in range(n_per_season):
            x = rng.normal(50, 20, size=len(cols))
            y = 1.0 + 0.05 * x[15] - 0.02 * x[19] + (rng.normal(0, 0.5) if not planted else 0.0)
            rows.append((1 + i % 3, s, float(y), *[float(v) for v in x]))
    schema = "region bigint, season int, " + TARGET + " double, " + ", ".join(f"{c} double" for c in cols)
    df = spark.createDataFrame(rows, schema).withColumn("week_start", F.make_date(F.col("season"), F.lit(9), F.lit(1)))
    return df.repartition(5), rows


def test_grid_matches_numpy_lstsq(spark):
    df, rows = _synthetic(spark, planted=False)
    models = bt.fit_models(df).collect()
    assert len(models) == 2 * 4
    arr = np.array([r[1:] for r in rows], dtype=float)
    for m in models:
        train = arr[arr[:, 0] < m.season_cutoff]
        x = train[:, 2:][:, m.feature_index]
        a = np.column_stack([np.ones(len(x)), x])
        sol, *_ = np.linalg.lstsq(a, train[:, 1], rcond=None)
        assert np.allclose([m.intercept, *m.coefs], sol, rtol=1e-8, atol=1e-9)
        assert m.n_train == len(train)


def test_planted_signal_is_recovered(spark):
    df, _ = _synthetic(spark, planted=True)
    full = [m for m in bt.fit_models(df).collect() if m.lag_rule == "lag1+lag2+lag3+lag4"]
    for m in full:
        assert np.isclose(m.coefs[15], 0.05) and np.isclose(m.coefs[19], -0.02) and np.isclose(m.intercept, 1.0)


def test_test_season_targets_do_not_move_coefficients(spark):
    df, _ = _synthetic(spark, planted=False)
    moved = df.withColumn(TARGET, F.when(F.col("season") >= 2021, F.col(TARGET) * 7 + 3).otherwise(F.col(TARGET)))
    a = {(m.season_cutoff, m.lag_rule): m.coefs for m in bt.fit_models(df).collect() if m.season_cutoff == 2021}
    b = {(m.season_cutoff, m.lag_rule): m.coefs for m in bt.fit_models(moved).collect() if m.season_cutoff == 2021}
    for k in a:
        assert np.allclose(a[k], b[k])


def test_predictions_and_r2_against_numpy(spark):
    df, rows = _synthetic(spark, planted=False)
    models = bt.fit_models(df)
    preds = bt.predictions(df, models).collect()
    assert len(preds) == 4 * (2 * 40 + 40)
    by_model = {}
    for p in preds:
        by_model.setdefault((p.season_cutoff, p.lag_rule), []).append(p)
    for ps in by_model.values():
        y = np.array([p.actual for p in ps])
        yhat = np.array([p.predicted for p in ps])
        r2 = 1 - ((y - yhat) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert all(np.isclose(p.r2_model, r2) for p in ps)
        assert all(np.isclose(p.sq_error, (p.predicted - p.actual) ** 2) for p in ps)


@pytest.mark.parametrize(
    "actual,predicted,expected",
    [((1.0, 2.0, 3.0), (11.0, 12.0, 13.0), -149.0), ((1.0, 1.0), (1.0, 1.0), 1.0), ((1.0, 1.0), (2.0, 1.0), 0.0), ((1.0,), (2.0,), None)],
)
def test_r2_edges(spark, actual, predicted, expected):
    rows = [(2000, "lag4", a, p, (p - a) ** 2) for a, p in zip(actual, predicted)]
    df = spark.createDataFrame(rows, "season_cutoff int, lag_rule string, actual double, predicted double, sq_error double")
    got = bt.model_r2(df).first().r2
    assert (got is None and expected is None) or np.isclose(got, expected)


def test_cutoffs_need_two_seasons(spark):
    one = spark.createDataFrame([(2020,)], "season int")
    two = spark.createDataFrame([(2020,), (2022,)], "season int")
    assert bt.season_cutoffs(one).count() == 0
    assert [r.season_cutoff for r in bt.season_cutoffs(two).orderBy("season_cutoff").collect()] == [2021, 2022]


def test_small_spread_keeps_its_slope_and_constants_get_none():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(0, 30, 400), rng.normal(0, 1e-5, 400), np.full(400, 7.0)])
    y = 2 * x[:, 0] + 3e5 * x[:, 1]
    xc, yc = x - x.mean(0), y - y.mean()
    assert np.allclose(min_norm_solve(xc.T @ xc, xc.T @ yc), [2, 3e5, 0], rtol=1e-6)
