"""Forecasts, rescaled interest and backtest reports on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from panelcast.constants import SYMPTOM_COLUMNS, TARGET, feature_columns
from panelcast.operators import backtest as bt
from panelcast.operators import forecast as fc
from panelcast.operators import interest as intr
from panelcast.operators import surveillance as surv

SUNDAY = date(2020, 1, 5)


def week(k: int) -> date:
    return SUNDAY + timedelta(weeks=k)


def made_features(spark, seasons=(2018, 2019, 2020), n=60):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(len(seasons) * n, 20))
    y = x @ rng.normal(size=20) + 0.3 * rng.normal(size=len(x)) + 5
    names = feature_columns()
    rows = [(1, week(i), int(seasons[i // n]), float(y[i]), *map(float, x[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, f"region bigint, week_start date, season int, {TARGET} double, " + ", ".join(f"{c} double" for c in names)), x, y, n


def test_season_pairs_equal_least_squares(spark):
    features, x, y, n = made_features(spark)
    found = {(r.train_season, r.test_season): r for r in bt.season_pairs(features).where("lag_rule = 'lag4'").collect()}
    assert set(found) == {(a, b) for a in (2018, 2019, 2020) for b in (2018, 2019, 2020) if a != b}
    last = slice(15, 20)
    for (train, test), r in found.items():
        a, b = slice((train - 2018) * n, (train - 2017) * n), slice((test - 2018) * n, (test - 2017) * n)
        beta = np.linalg.lstsq(np.column_stack([np.ones(n), x[a, last]]), y[a], rcond=None)[0]
        error = np.column_stack([np.ones(n), x[b, last]]) @ beta - y[b]
        assert (r.n_train, r.n_test) == (n, n)
        assert r.rmse == pytest.approx(np.sqrt(np.mean(error**2)))
        assert r.r2 == pytest.approx(1 - np.sum(error**2) / np.sum((y[b] - y[b].mean()) ** 2))


def test_one_season_has_no_pairs(spark):
    features, *_ = made_features(spark, seasons=(2018,))
    assert bt.season_pairs(features).collect() == []


def test_first_rate_is_the_latest_request_of_lag_zero(spark):
    t = datetime(2020, 1, 1)
    rows = [(1, SUNDAY, 0, t, 1, 1.0), (1, SUNDAY, 0, t, 2, 2.0), (1, SUNDAY, 1, t + timedelta(9), 3, 9.0), (2, SUNDAY, 1, t, 4, 3.0)]
    clean = spark.createDataFrame(rows, "region bigint, week_start date, lag int, requested_at timestamp_ntz, response_id bigint, wili double")
    assert [tuple(r) for r in surv.first_rates(clean).collect()] == [(1, SUNDAY, 2.0)]


def test_rescaling_undoes_the_scale_of_each_delivery(spark):
    def delivery(run, weeks, scale):
        return [(run, "XX", week(k), None if scale is None else scale * (k + 1.0), 7.0 if run != 1 else None) for k in weeks]

    schema = "run_id int, state string, date date, flu double, cough double"
    wide = spark.createDataFrame(delivery(0, range(4), 1.0) + delivery(1, range(1, 5), 2.0) + delivery(2, range(2, 6), 0.5) + delivery(3, range(20, 22), 3.0), schema)
    found = {(r.run_id, r.date): r for r in intr.rescale(wide, intr.scale_factors(wide, ("flu", "cough")), ("flu", "cough")).collect()}
    for (run, day), r in found.items():
        k = (day - SUNDAY).days // 7
        assert r.flu == pytest.approx((k + 1.0) * (1 if run < 3 else 6))  # run 3 shares no week, so it keeps run 2's factor of 2
        assert r.cough == (None if run == 1 else 7.0)


def test_forecasts_reach_as_far_as_their_smallest_lag(spark):
    features, x, y, _ = made_features(spark)
    areas = "region bigint, date timestamp_ntz, " + ", ".join(f"{t} double" for t in SYMPTOM_COLUMNS)
    at = lambda k: datetime.combine(week(k), datetime.min.time())
    interest = spark.createDataFrame([(1, at(k), *[float(k + j + d) for j in range(5)]) for k in range(10) for d in (-1, 1)], areas)
    reported = spark.createDataFrame([(1, week(8), 1.0), (1, week(9), None), (2, week(3), None)], "region bigint, week_start date, wili double")
    found = {(r.lag_rule, r.weeks_ahead): r for r in fc.forecast(features, reported, interest).collect()}
    reach = {rule: max(w for r, w in found if r == rule) for rule, _ in found}
    assert reach == {"lag4": 5, "lag3+lag4": 4, "lag2+lag3+lag4": 3, "lag1+lag2+lag3+lag4": 2}
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x[:, 15:]]), y, rcond=None)[0]
    assert found["lag4", 5].predicted == pytest.approx(beta @ [1.0, *[9.0 + j for j in range(5)]])
    assert found["lag4", 5].last_reported == week(8)
