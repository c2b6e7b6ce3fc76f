"""Area estimates, forecast ranges, replayed forecasts and chosen terms against plain pandas and NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from panelcast.operators import ranges
from panelcast.sources.sinks import read_published


def weeks(n):
    return dt.timedelta(days=7 * n)


def season(day):
    return day.year - (day.month < 8)


def least_squares(x, y):
    """Intercept and the shortest coefficients."""
    mean = x.mean(axis=0)
    coefs = np.linalg.lstsq(x - mean, y - y.mean(), rcond=1e-9)[0]
    return y.mean() - mean @ coefs, coefs


def test_ranges_take_the_misses_of_earlier_seasons_only(spark):
    """Made-up misses with many ties and zeros."""
    rng = np.random.default_rng(5)
    rows = [
        (dt.date(s, 9, 1) + weeks(w), region, cutoff, rule, 2.0, 2.0 + miss, abs(miss))
        for rule in ("lag4", "lag3+lag4") for s in range(2018, 2023) for cutoff in {2018, s} for region in (1, 2)
        for w, miss in enumerate(np.round(rng.normal(0, 1, 3 if s == 2018 else 20), 1).tolist())
    ]
    df = spark.createDataFrame(rows, "week_start date, region bigint, season_cutoff int, lag_rule string, actual double, predicted double, abs_error double")
    found = ranges.forecast_ranges(df).collect()
    used = [r for r in rows if season(r[0]) == r[2]]
    assert len(found) == len(used)
    for r in found:
        missed = sorted(e for week, _, cutoff, rule, _, _, e in used if rule == r.lag_rule and season(week) < r.season)
        k = -(-9 * (len(missed) + 1) // 10)
        if k > len(missed):
            assert (r.lower, r.upper, r.is_inside) == (None, None, None)
        else:
            margin = missed[k - 1]
            assert (r.lower, r.upper) == (r.predicted - margin, r.predicted + margin) and r.is_inside == (r.lower <= r.actual <= r.upper)
    assert {r.season for r in found if r.lower is None} == {2018, 2019} and {r.is_inside for r in found} == {None, True, False}
