"""The backtest on the test tables against a brute-force NumPy fit of the reference feature table,
and the reports built on it against SQL over the same predictions."""

import duckdb
import numpy as np
import pytest

from compare import diff, duck
from panelcast.constants import TARGET, feature_columns
from panelcast.operators import backtest as bt
from panelcast.plans import common, modelling

RULES = {"lag4": 4, "lag3+lag4": 3, "lag2+lag3+lag4": 2, "lag1+lag2+lag3+lag4": 1}


@pytest.fixture(scope="module")
def reference_features(sf0001):
    return duck(sf0001).execute(modelling.FEATURE_TABLE_SQL).df()


@pytest.fixture(scope="module")
def spark_backtest(spark, sf0001):
    features = common.materialize(common.features(spark, sf0001))
    models = common.materialize(bt.fit_models(features))
    preds = bt.predictions(features, models).toPandas()
    coefs = bt.coefficients(models).toPandas()
    return preds, coefs


def test_predictions_match_brute_force(reference_features, spark_backtest):
    preds, coefs = spark_backtest
    f = reference_features
    cols = feature_columns()
    expected = []
    for cutoff in range(int(f.season.min()) + 1, int(f.season.max()) + 1):
        train, test = f[f.season < cutoff], f[f.season >= cutoff]
        for rule, m in RULES.items():
            use = cols[5 * (m - 1):]
            # minimum-norm slopes of the centred problem; the intercept follows from the means
            x, y_train = train[use].to_numpy(), train[TARGET].to_numpy()
            slopes, *_ = np.linalg.lstsq(x - x.mean(0), y_train - y_train.mean(), rcond=None)
            sol = np.concatenate([[y_train.mean() - slopes @ x.mean(0)], slopes])
            yhat = sol[0] + test[use].to_numpy() @ sol[1:]
            y = test[TARGET].to_numpy()
            r2 = 1 - ((y - yhat) ** 2).sum() / ((y - y.mean()) ** 2).sum()
            for (_, row), p in zip(test.iterrows(), yhat):
                expected.append((cutoff, rule, int(row.region), row.week_start.date() if hasattr(row.week_start, "date") else row.week_start, p, r2))
            got = coefs[(coefs.season_cutoff == cutoff) & (coefs.lag_rule == rule)]
            assert len(got) == len(use)
            assert np.allclose(sorted(got.coef), sorted(sol[1:]), rtol=1e-6, atol=1e-9)
    got = [(r.season_cutoff, r.lag_rule, int(r.region), r.week_start, r.predicted, r.r2_model) for r in preds.itertuples()]
    assert diff(got, expected) is None


def test_coefficients_come_in_published_order(spark, sf0001):
    from panelcast.plans.modelling import backtest_coefficients

    rows = [(r.season_cutoff, r.lag_rule, -r.coef) for r in backtest_coefficients(spark, sf0001).collect()]
    assert rows == sorted(rows) and len(rows) > 100
