"""What search interest adds to forecasts that already know past illness rates."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import LAG_RULES, LAGS, SYMPTOM_COLUMNS, TARGET, lag_column
from panelcast.operators.regression import CONSTANT_RTOL, min_norm_solve, moments_by_season, pool, rule_label, season_moments, squared_error

COMPARED = "season_cutoff int, lag_rule string, features string, n_train bigint, n_test bigint, rmse double, r2 double"


def with_rate_lags(rows: DataFrame) -> DataFrame:
    """``rows`` with the region's illness rate 1 to 4 rows earlier."""
    order = Window.partitionBy("region").orderBy("week_start")
    return rows.select("*", *[F.lag(TARGET, k).over(order).alias(lag_column("wili", k)) for k in LAGS])


def value_added(rows: DataFrame) -> DataFrame:
    """Out-of-sample error of models on rate lags, on search lags and on both, per cutoff and lag rule.

    All models and their errors come from one table of season moments, which is all
    that reaches the Spark driver.
    """
    columns = [lag_column(t, k) for t in ("wili", *SYMPTOM_COLUMNS) for k in LAGS] + [TARGET]
    seasons = moments_by_season(season_moments(rows, columns).toPandas(), len(columns))
    out = []
    for cutoff in range(min(seasons, default=0) + 1, max(seasons, default=0) + 1):
        n, mean, scatter = pool([m for s, m in seasons.items() if s < cutoff], len(columns))
        tested = [m for s, m in seasons.items() if s >= cutoff]
        n_test, test_mean, test_scatter = pool(tested, len(columns))
        for rule in LAG_RULES:
            for features, terms in (("rates", ("wili",)), ("search", SYMPTOM_COLUMNS), ("both", ("wili", *SYMPTOM_COLUMNS))):
                used = [columns.index(lag_column(t, k)) for t in terms for k in rule]
                coefs = np.zeros(len(columns) - 1)
                coefs[used] = min_norm_solve(scatter[np.ix_(used, used)], scatter[used, -1], n * (CONSTANT_RTOL * mean[used]) ** 2)
                error = sum(squared_error(m, float(mean[-1] - coefs @ mean[:-1]), coefs) for m in tested)
                constant = test_scatter[-1, -1] <= n_test * (CONSTANT_RTOL * test_mean[-1]) ** 2
                exact = error <= n_test * (CONSTANT_RTOL * test_mean[-1]) ** 2
                r2 = None if n_test < 2 else float(exact) if constant else float(1 - error / test_scatter[-1, -1])
                out.append((cutoff, rule_label(rule), features, int(n), int(n_test), math.sqrt(error / n_test), r2))
    return rows.sparkSession.createDataFrame(out, COMPARED)
