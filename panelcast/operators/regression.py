"""Ordinary least squares for a whole grid of expanding-window models from one pass.

Fitting every (cutoff, lag rule) model on its own would read the training rows
once per model. Instead:

1. per season, the mean of every column (a partial aggregation);
2. per partition and season, the Gram matrix of ``[1, z - season mean]`` where
   ``z`` holds the features and the target, computed with NumPy over Arrow
   batches, then summed across partitions by Spark; centring on the season
   mean keeps the sums free of cancellation;
3. per cutoff, the season moments of earlier seasons are pooled exactly
   (parallel-axis rule) and each lag rule's normal equations are solved.

Step 3 sees at most ``seasons x (p + 1)(p + 2) / 2`` rows whatever the size of
the data, so no training rows ever gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.constants import LAG_RULES, LAGS, SYMPTOM_COLUMNS, TARGET, feature_columns

MOMENT_SCHEMA = "season int, i int, j int, v double"

MODEL_SCHEMA = (
    "season_cutoff int, lag_rule string, min_lag int, lags array<int>, feature_index array<int>, "
    "features array<string>, intercept double, coefs array<double>, dense_coefs array<double>, n_train bigint"
)

# Relative eigenvalue floor below which a direction of the correlation matrix counts
# as null: the fit then returns the minimum-norm coefficients.
EIGEN_RTOL = 1e-12
# A column whose spread is under this share of its mean is constant up to rounding.
CONSTANT_RTOL = 1e-13


def gram_rows(dim: int):
    """For ``mapInPandas``: per season, the upper triangle of the Gram matrix of a constant and the columns ``d0``, ``d1`` and so on."""
    names = [f"d{k}" for k in range(dim)]

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            dev = pdf[names].to_numpy(dtype=float)
            aug = np.hstack([np.ones((dev.shape[0], 1)), dev])
            for season, idx in pdf.groupby("season").indices.items():
                block = aug[idx]
                g = block.T @ block
                acc[int(season)] = acc.get(int(season), 0) + g
        iu, ju = np.triu_indices(dim + 1)
        for season, g in acc.items():
            yield pd.DataFrame({"season": season, "i": iu, "j": ju, "v": g[iu, ju]})

    return gram


def season_moments(rows: DataFrame, columns: Sequence[str], season: str = "season") -> DataFrame:
    """Long rows ``(season, i, j, v)`` of per-season moments of ``columns``.

    Rows with a missing value in ``columns`` are left out. ``i = -1`` rows
    hold the season mean of column ``j``; the other rows hold
    the upper triangle of the Gram matrix of ``[1, deviations]`` (index 0 is
    the constant, so ``(0, 0)`` is the row count and ``(0, j)`` the summed
    deviations, which are zero up to rounding).
    """
    cols = list(columns)
    rows = rows.na.drop(how="any", subset=cols)
    means = rows.groupBy(season).agg(*[F.avg(c).alias(f"m{k}") for k, c in enumerate(cols)])
    dev = rows.join(F.broadcast(means), season).select(
        F.col(season).cast("int").alias("season"),
        *[(F.col(c) - F.col(f"m{k}")).cast("double").alias(f"d{k}") for k, c in enumerate(cols)],
    )
    gram = (
        dev.mapInPandas(gram_rows(len(cols)), MOMENT_SCHEMA)
        .groupBy("season", "i", "j")
        .agg(F.sum("v").alias("v"))
    )
    mean_rows = means.select(
        F.col(season).cast("int").alias("season"),
        F.inline(F.array(*[F.struct(F.lit(-1).alias("i"), F.lit(k).alias("j"), F.col(f"m{k}").cast("double").alias("v"))
                           for k in range(len(cols))])),
    )
    return gram.unionByName(mean_rows)


Moments = tuple[float, np.ndarray, np.ndarray]


def moments_by_season(pdf: pd.DataFrame, dim: int) -> dict[int, Moments]:
    """Row count, mean and scatter matrix of each season with rows, from the long rows of ``season_moments``."""
    parts = {}
    for season, grp in pdf.groupby("season"):
        mean_rows = grp[grp["i"] < 0]
        mu = np.zeros(dim)
        mu[mean_rows["j"].to_numpy()] = mean_rows["v"].to_numpy()
        g = np.zeros((dim + 1, dim + 1))
        gr = grp[grp["i"] >= 0]
        g[gr["i"].to_numpy(), gr["j"].to_numpy()] = gr["v"].to_numpy()
        g = np.triu(g) + np.triu(g, 1).T
        n, s1 = g[0, 0], g[0, 1:]
        if n > 0:
            parts[int(season)] = n, mu + s1 / n, g[1:, 1:] - np.outer(s1, s1) / n
    return parts


def pool(parts: Iterable[Moments], dim: int) -> Moments:
    """The moments of all rows together (parallel-axis rule)."""
    parts = list(parts)
    if not parts:
        return 0.0, np.zeros(dim), np.zeros((dim, dim))
    n_tot = sum(n for n, _, _ in parts)
    mean = sum(n * m for n, m, _ in parts) / n_tot
    return n_tot, mean, sum(c + n * np.outer(m - mean, m - mean) for n, m, c in parts)


def squared_error(part: Moments, intercept: float, coefs: np.ndarray) -> float:
    """Summed squared error of a linear model over the rows behind ``part``, whose last column is the target."""
    n, mean, scatter = part
    weights = np.append(-coefs, 1.0)
    return max(0.0, float(weights @ scatter @ weights)) + n * float(weights @ mean - intercept) ** 2


def min_norm_solve(sxx: np.ndarray, sxy: np.ndarray, least: np.ndarray | float = 0.0, rtol: float = EIGEN_RTOL) -> np.ndarray:
    """Solution of ``sxx b = sxy`` for a symmetric positive semi-definite ``sxx``; the shortest one if there are many.

    Rank is judged on columns scaled to unit variance, so that a column of small
    spread counts as much as any other. Columns whose own entry in ``sxx`` is at
    most ``least`` are constant.
    """
    own = np.diag(sxx)
    varies = own > least
    scale = np.where(varies, np.sqrt(np.where(varies, own, 1.0)), 1.0)
    w, v = np.linalg.eigh(np.where(np.outer(varies, varies), sxx, 0.0) / np.outer(scale, scale))
    keep = w > rtol * max(float(w.max(initial=0.0)), 0.0)
    target = np.where(varies, sxy, 0.0) / scale
    beta = (v[:, keep] @ ((v[:, keep].T @ target) / w[keep])) / scale
    if not keep.all():  # take out what lies along the directions that change no prediction
        free, _ = np.linalg.qr(v[:, ~keep] / scale[:, None])
        beta = beta - free @ (free.T @ beta)
    return beta


def rule_label(lags: Sequence[int]) -> str:
    return "+".join(f"lag{k}" for k in sorted(lags))


def _solver(rules: Sequence[Sequence[int]], lags: Sequence[int], terms: Sequence[str], dim: int):
    names = feature_columns(lags, terms)

    def solve(key, pdf):
        cutoff = int(key[0])
        n, mean, scatter = pool(moments_by_season(pdf, dim).values(), dim)
        out = []
        for rule in rules:
            ks = sorted(rule)
            idx = [lags.index(k) * len(terms) + t for k in ks for t in range(len(terms))]
            y = dim - 1
            if n > 0:
                beta = min_norm_solve(scatter[np.ix_(idx, idx)], scatter[idx, y], n * (CONSTANT_RTOL * mean[idx]) ** 2)
                intercept = float(mean[y] - beta @ mean[idx])
                coefs = [float(b) for b in beta]
                dense = np.zeros(dim - 1)
                dense[idx] = beta
                dense_coefs = [float(b) for b in dense]
            else:
                intercept, coefs, dense_coefs = None, None, None
            out.append({
                "season_cutoff": cutoff, "lag_rule": rule_label(ks), "min_lag": ks[0], "lags": ks,
                "feature_index": idx, "features": [names[i] for i in idx],
                "intercept": intercept, "coefs": coefs, "dense_coefs": dense_coefs, "n_train": int(round(n)),
            })
        return pd.DataFrame(out, columns=[c.split()[0] for c in MODEL_SCHEMA.split(", ")])

    return solve


def fit_grid(
    features: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[Sequence[int]] = LAG_RULES,
    lags: Sequence[int] = LAGS,
    terms: Sequence[str] = SYMPTOM_COLUMNS,
    target: str = TARGET,
) -> DataFrame:
    """One OLS model per cutoff and lag rule, trained on seasons before the cutoff.

    The fit has an intercept, is unscaled and unpenalised, pools all regions,
    and returns minimum-norm coefficients when the design is singular.
    ``cutoffs`` holds ``season_cutoff``; both it and the moment table are
    bounded by the number of seasons, so the theta join between them is cheap.
    """
    cols = feature_columns(lags, terms) + [target]
    moments = season_moments(features, cols)
    per_cutoff = moments.join(F.broadcast(cutoffs), F.col("season") < F.col("season_cutoff"))
    return per_cutoff.groupBy("season_cutoff").applyInPandas(_solver(rules, list(lags), list(terms), len(cols)), MODEL_SCHEMA)


def fit_seasons(
    features: DataFrame,
    rules: Sequence[Sequence[int]] = LAG_RULES,
    lags: Sequence[int] = LAGS,
    terms: Sequence[str] = SYMPTOM_COLUMNS,
    target: str = TARGET,
) -> DataFrame:
    """As ``fit_grid``, but one model per lag rule and ``train_season``, trained on that season alone."""
    cols = feature_columns(lags, terms) + [target]
    solve = _solver(rules, list(lags), list(terms), len(cols))
    return season_moments(features, cols).groupBy("season").applyInPandas(solve, MODEL_SCHEMA).withColumnRenamed("season_cutoff", "train_season")


def score(
    rows: DataFrame,
    models: DataFrame,
    lags: Sequence[int] = LAGS,
    terms: Sequence[str] = SYMPTOM_COLUMNS,
    tested: Column | None = None,
) -> DataFrame:
    """Rows that each model is tested on, with that model's prediction.

    By default these are the rows of seasons at or after the model's cutoff;
    ``tested`` is another condition on a row and a model. The model table has
    one row per cutoff (or season) and rule, so it is broadcast and the rows
    stream through a nested-loop join without a shuffle. Each model carries a dense coefficient vector (zero for
    features its rule leaves out), so the prediction is a plain sum of
    products that stays inside generated code.
    """
    names = feature_columns(lags, terms)
    if tested is None:
        tested = F.col("season") >= F.col("season_cutoff")
    joined = rows.join(F.broadcast(models), tested)
    dot = F.col("intercept")
    for j, c in enumerate(names):
        dot = dot + F.col("dense_coefs")[j] * F.col(c)
    return joined.withColumn("predicted", dot)
