"""Penalised regressions on stored season moments: a lasso, and a quadratic model with joint effects.

Both gather their moments in one pass over the rows. What reaches the Spark
driver is one matrix per season, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.constants import LAG_RULES, TARGET, feature_columns
from panelcast.operators.backtest import season_cutoffs
from panelcast.operators.regression import (
    CONSTANT_RTOL, MOMENT_SCHEMA, Moments, fit_grid, gram_rows, min_norm_solve, moments_by_season, pool, score, season_moments, squared_error,
)

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
LASSO_MODELS = "season_cutoff int, penalty double, intercept double, dense_coefs array<double>"
#: How many rows' worth of evidence the quadratic model needs before it bends much.
RIDGE = 50.0


def _standardised(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Population deviations of the features (0 where constant), their correlations, and covariances with the target."""
    n, mean, scatter = moments
    own = np.diag(scatter)[:-1] / n
    spread = np.where(own > (CONSTANT_RTOL * mean[:-1]) ** 2, np.sqrt(np.maximum(own, 0)), 0.0)
    inverse = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    return spread, scatter[:-1, :-1] / n * np.outer(inverse, inverse), scatter[:-1, -1] / n * inverse


def _plain(moments: Moments, spread: np.ndarray, beta: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients for unscaled features."""
    coefs = np.divide(beta, spread, out=np.zeros_like(beta), where=spread > 0)
    return float(moments[1][-1] - coefs @ moments[1][:-1]), coefs


def lasso(moments: Moments, penalty: float, sweeps: int = 100_000) -> tuple[float, np.ndarray]:
    """Intercept and coefficients that minimise half the mean squared error plus the penalised sum of their sizes.

    Coordinate descent on standardised columns. Now and then the equations of the
    columns in use are solved outright; if signs and the other columns agree, that is the answer.
    """
    spread, r, c = _standardised(moments)
    used = np.flatnonzero(spread > 0)
    beta = np.zeros(len(c))
    for sweep in range(sweeps):
        moved = 0.0
        for j in used:
            pull = c[j] - r[j] @ beta + beta[j]
            new = np.sign(pull) * max(abs(pull) - penalty, 0.0)
            moved, beta[j] = max(moved, abs(new - beta[j])), new
        if sweep % 20 == 0 or moved < 1e-14:
            active = np.flatnonzero(beta)
            exact = np.zeros(len(c))
            exact[active] = np.linalg.lstsq(r[np.ix_(active, active)], c[active] - penalty * np.sign(beta[active]), rcond=None)[0]
            rest = np.setdiff1d(used, active)
            if (exact[active] * beta[active] > 0).all() and (np.abs(c - r @ exact)[rest] <= penalty * (1 + 1e-12)).all():
                beta = exact
                break
        if moved < 1e-14:
            break
    return _plain(moments, spread, beta)


def fit_lasso(features: DataFrame, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """One lasso per cutoff, on all lag columns of earlier seasons.

    The penalty is the one that would have served best so far: each earlier season
    but the first is predicted from those before it. Ties go to the larger penalty.
    Cutoffs run from the first season + 2 to the last.
    """
    columns = [*feature_columns(), TARGET]
    seasons = moments_by_season(season_moments(features, columns).toPandas(), len(columns))
    first, last = (min(seasons), max(seasons)) if seasons else (0, 0)
    before = lambda season: pool([m for s, m in seasons.items() if s < season], len(columns))
    missed, models = dict.fromkeys(sorted(penalties, reverse=True), 0.0), []
    for cutoff in range(first + 1, last + 1):
        known = before(cutoff)
        fitted = {p: lasso(known, p) for p in missed}
        if cutoff > first + 1:
            best = min(missed, key=missed.get)
            models.append((cutoff, best, fitted[best][0], fitted[best][1].tolist()))
        if cutoff in seasons:
            missed = {p: error + squared_error(seasons[cutoff], *fitted[p]) for p, error in missed.items()}
    return features.sparkSession.createDataFrame(models, LASSO_MODELS)


def lasso_coefficients(models: DataFrame) -> DataFrame:
    """``(season_cutoff, penalty, feature, coef)`` of every lasso."""
    names = F.array(*[F.lit(c) for c in feature_columns()])
    return models.select("season_cutoff", "penalty", F.inline(F.arrays_zip(names.alias("feature"), F.col("dense_coefs").alias("coef"))))


def _products(x: np.ndarray) -> np.ndarray:
    """The columns of ``x`` and all their products, squares included."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x, x[:, i] * x[:, j]])


def nonlinear_predictions(features: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """The backtest of a quadratic model on all lag columns, beside the errors of the four-lag linear model.

    What least squares leaves unexplained is fitted by the lags, their squares and their products, so the
    model learns curves and joint effects. Lags count from their means in the first season. In the second
    part, lags outside the range seen in training are moved to its edge, since squares run away there.
    """
    names = feature_columns()
    rows = features.select("season", TARGET, *names)
    ranges = rows.groupBy("season").agg(F.array(*[F.min(c) for c in names]).alias("low"), F.array(*[F.max(c) for c in names]).alias("high"), *[F.avg(c).alias(c) for c in names])
    ranges = {r.season: r for r in ranges.collect()}
    if len(ranges) < 2:
        centre = np.zeros(len(names))
    else:
        centre = np.array([ranges[min(ranges)][c] for c in names])
    dim = len(names) * (len(names) + 3) // 2 + 1

    def expanded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.column_stack([_products(batch[names].to_numpy(float) - centre), batch[TARGET]])
            yield pd.DataFrame(values, columns=[f"d{k}" for k in range(dim)]).assign(season=batch["season"].to_numpy())

    gram = gram_rows(dim)
    moments = rows.mapInPandas(lambda batches: gram(expanded(batches)), MOMENT_SCHEMA).groupBy("season", "i", "j").agg(F.sum("v").alias("v"))
    seasons = moments_by_season(moments.toPandas(), dim)
    models = {}
    for cutoff in range(min(seasons, default=0) + 1, max(seasons, default=0) + 1):
        known = pool([m for s, m in seasons.items() if s < cutoff], dim)
        n, mean, scatter = known
        straight = np.zeros(dim - 1)
        lags = slice(len(names))
        straight[lags] = min_norm_solve(scatter[lags, lags], scatter[lags, -1], n * (CONSTANT_RTOL * centre) ** 2)
        # What the straight line misses, as moments of its residuals.
        bend = np.eye(dim)
        bend[-1, :-1] = -straight
        missed = n, bend @ mean, bend @ scatter @ bend.T
        spread, r, c = _standardised(missed)
        intercept, coefs = _plain(missed, spread, np.linalg.solve(r + ridge / n * np.eye(len(c)), c))
        seen = [found for season, found in ranges.items() if season < cutoff]
        models[cutoff] = intercept, straight[lags], coefs, np.min([f.low for f in seen], axis=0), np.max([f.high for f in seen], axis=0)
    sent = features.sparkSession.sparkContext.broadcast((centre, models))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre, models = sent.value
        for batch in batches:
            predicted = np.zeros(len(batch))
            for cutoff, at in batch.groupby("season_cutoff").indices.items():
                intercept, straight, coefs, low, high = models[cutoff]
                x = batch[names].to_numpy(float)[at]
                predicted[at] = intercept + (x - centre) @ straight + _products(np.clip(x, low, high) - centre) @ coefs
            yield batch.drop(columns=names).assign(predicted=predicted)

    linear = fit_grid(features, season_cutoffs(features), rules=LAG_RULES[-1:])
    scored = score(features, linear).select(
        "season_cutoff", "region", "week_start", F.col(TARGET).alias("actual"), F.abs(F.col("predicted") - F.col(TARGET)).alias("linear_abs_error"), *names
    )
    schema = "season_cutoff int, region bigint, week_start date, actual double, linear_abs_error double, predicted double"
    out = scored.mapInPandas(predict, schema)
    return out.select("season_cutoff", "region", "week_start", "actual", "predicted", F.abs(F.col("predicted") - F.col("actual")).alias("abs_error"), "linear_abs_error")
