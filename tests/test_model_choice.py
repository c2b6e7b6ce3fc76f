"""Term screening, penalised and nonlinear models against plain NumPy, on made-up panels."""

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.constants import TARGET, feature_columns
from panelcast.operators import penalised

NAMES = feature_columns()


def panel(spark, rate, n=3000, seasons=4, seed=1):
    """A made-up feature table with evenly spread lags; ``rate`` gives the illness rate of its columns."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 100, (n, len(NAMES)))
    season = np.sort(rng.integers(2018, 2018 + seasons, n))
    y = rate(x, rng)
    rows = [(k % 10, dt.date(2018, 8, 5) + dt.timedelta(days=k), int(s), float(t), *map(float, v)) for k, (s, t, v) in enumerate(zip(season, y, x))]
    schema = f"region bigint, week_start date, season int, {TARGET} double, " + ", ".join(f"{c} double" for c in NAMES)
    return spark.createDataFrame(rows, schema), season, x, y


def test_the_nonlinear_model_learns_curves_and_joint_effects(spark):
    for rate in (lambda x, _: (x[:, 7] - x[:, 7].mean()) ** 2, lambda x, _: x[:, 3] * x[:, 12]):
        rows = penalised.nonlinear_predictions(panel(spark, rate)[0]).collect()
        rmse = lambda c: np.sqrt(np.mean([r[c] ** 2 for r in rows]))
        assert rmse("abs_error") < 0.5 * rmse("linear_abs_error")


def test_later_rates_change_no_nonlinear_or_lasso_model(spark):
    df = panel(spark, lambda x, rng: x[:, 0] + 0.01 * x[:, 1] ** 2 + rng.normal(0, 5, len(x)), n=1200)[0]
    changed = df.withColumn(TARGET, F.when(F.col("season") >= 2020, F.col(TARGET) * -3).otherwise(F.col(TARGET)))
    predictions = [{(r.season_cutoff, r.week_start): r.predicted for r in penalised.nonlinear_predictions(d).where("season_cutoff <= 2020").collect()} for d in (df, changed)]
    assert predictions[0] == pytest.approx(predictions[1]) and predictions[0]
    models = [penalised.fit_lasso(d).where("season_cutoff = 2020").first() for d in (df, changed)]
    assert models[0].penalty == models[1].penalty and models[0].dense_coefs == pytest.approx(models[1].dense_coefs)


def plain_lasso(x, y, penalty, steps=20_000):
    """Proximal gradient steps on the rows themselves."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    z, t = (x - mean) / spread, y - y.mean()
    step, beta = 1 / np.linalg.eigvalsh(z.T @ z / len(y)).max(), np.zeros(x.shape[1])
    for _ in range(steps):
        moved = beta - step * (z.T @ (z @ beta - t)) / len(y)
        beta = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
    return y.mean() - mean @ (beta / spread), beta / spread


def test_lasso_matches_plain_optimisation(spark):
    df, season, x, y = panel(spark, lambda x, rng: 0.05 * x[:, 2] - 0.02 * x[:, 9] + rng.normal(0, 1, len(x)), n=800)
    models = {r.season_cutoff: r for r in penalised.fit_lasso(df).collect()}
    assert sorted(models) == [2020, 2021]
    for cutoff, model in models.items():
        missed = {}
        for p in penalised.PENALTIES:
            missed[p] = 0.0
            for s in range(2019, cutoff):
                intercept, coefs = plain_lasso(x[season < s], y[season < s], p)
                missed[p] += ((y[season == s] - intercept - x[season == s] @ coefs) ** 2).sum()
        assert model.penalty == min(missed, key=missed.get)
        intercept, coefs = plain_lasso(x[season < cutoff], y[season < cutoff], model.penalty)
        assert model.intercept == pytest.approx(intercept, abs=1e-8) and model.dense_coefs == pytest.approx(coefs, abs=1e-9)


def test_constant_lags_and_few_seasons(spark):
    df = panel(spark, lambda x, rng: x[:, 0], n=300, seasons=3)[0].withColumn(NAMES[5], F.lit(7.0))
    assert all(r.dense_coefs[5] == 0 for r in penalised.fit_lasso(df).collect())
    assert penalised.nonlinear_predictions(df).where("isnan(predicted) OR predicted IS NULL").count() == 0
    for few in (df.where("season = 2018"), df.limit(0)):
        assert penalised.fit_lasso(few).collect() == penalised.nonlinear_predictions(few).collect() == []


def predictions(x, y, old):
    """Least squares on the rows ``old``, with the shortest coefficients where rows are few; the intercept doesn't count."""
    mean, rate = x[old].mean(axis=0), y[old].mean()
    return rate + (x - mean) @ np.linalg.lstsq(x[old] - mean, y[old] - rate, rcond=1e-12)[0]


def test_search_adds_what_least_squares_on_rows_says(spark, sf0001):
    from panelcast.constants import LAG_RULES, SYMPTOM_COLUMNS, lag_column
    from panelcast.operators.features import lag_features
    from panelcast.operators.value_added import value_added, with_rate_lags
    from panelcast.plans import common

    rows = common.materialize(with_rate_lags(lag_features(common.means(spark, sf0001))).na.drop())
    table, found = rows.toPandas(), {(r.season_cutoff, r.lag_rule, r.features): r for r in value_added(rows).collect()}
    seasons = range(table["season"].min() + 1, table["season"].max() + 1)
    assert len(found) == len(seasons) * 12 > 0
    for cutoff in seasons:
        old = (table["season"] < cutoff).to_numpy()
        for rule in LAG_RULES:
            for kind, terms in (("rates", ["wili"]), ("search", SYMPTOM_COLUMNS), ("both", ["wili", *SYMPTOM_COLUMNS])):
                y = table[TARGET].to_numpy()
                error = (y - predictions(table[[lag_column(t, k) for t in terms for k in rule]].to_numpy(), y, old))[~old]
                r = found[cutoff, "+".join(f"lag{k}" for k in rule), kind]
                r2 = 1 - (error**2).sum() / ((y[~old] - y[~old].mean()) ** 2).sum()
                assert (r.n_train, r.n_test, r.rmse, r.r2) == pytest.approx((old.sum(), (~old).sum(), np.sqrt(np.mean(error**2)), r2), rel=1e-6, abs=1e-7)


def test_reconciled_forecasts_weigh_any_number_of_patients(spark):
    from panelcast.operators.reconcile import reconciled_forecasts

    features = panel(spark, lambda x, rng: x[:, 0] + rng.normal(0, 5, len(x)), n=600)[0].withColumn("week_start", F.expr("date_add(date'2018-08-05', int(datediff(week_start, date'2018-08-05') / 10))"))
    found = []
    for unit in (1, 10**9):
        surv = features.select("region", "week_start", ((F.col("region") + 1) * F.lit(unit)).alias("num_patients"))
        found.append({(r.season_cutoff, r.week_start, r.series): r.predicted for r in reconciled_forecasts(features, surv).collect()})
    assert found[0] and found[1] == pytest.approx(found[0])
