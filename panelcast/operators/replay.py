"""Forecasts as they would have been made in every past week.

After each issue of surveillance the models are fitted to the rates known by then. An issue
changes few rates, so only what it changes is summed; running totals then give the moments
behind every issue's models, and no rate is read once per issue.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import LAG_RULES, LAGS, SYMPTOM_COLUMNS, feature_columns
from panelcast.functions.calendar import epiweek_start, season_of
from panelcast.operators.forecast import weeks_ahead_features
from panelcast.operators.regression import CONSTANT_RTOL, min_norm_solve, rule_label, score

_CHANGES = "issue int, lag_rule string, season int, i int, v double"
_MODELS = "issue int, lag_rule string, intercept double, dense_coefs array<double>"


def _changes(versions: DataFrame, rules: Sequence[Sequence[int]], centre: np.ndarray) -> DataFrame:
    """What each issue adds to the moments of a lag rule's training rows, by season.

    ``i`` counts through the upper triangle of the Gram matrix of a constant and the rule's
    columns, then through their products with the rate.
    """
    names = feature_columns()
    columns = {rule_label(r): [names.index(c) for c in feature_columns(sorted(r))] for r in rules}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[names].to_numpy(float) - centre
            for rule in rules:
                label = rule_label(rule)
                whole = pdf["known"].map(set(rule).issubset).to_numpy(bool)
                used = np.hstack([np.ones((len(x), 1)), x[:, columns[label]]])
                upper = np.triu_indices(used.shape[1])
                for (issue, season), at in pdf[whole].groupby(["issue", "season"]).groups.items():
                    part, added = used[at], pdf.loc[at, ["added", "rate_change"]].to_numpy(float)
                    v = np.concatenate([(part.T @ (part * added[:, :1]))[upper], part.T @ added[:, 1]])
                    yield pd.DataFrame({"issue": issue, "lag_rule": label, "season": season, "i": np.arange(len(v)), "v": v})

    return versions.mapInPandas(run, _CHANGES).groupBy("issue", "lag_rule", "season", "i").agg(F.sum("v").alias("v"))


def _solver(rules: Sequence[Sequence[int]], centre: np.ndarray):
    names, rules = feature_columns(), {rule_label(r): sorted(r) for r in rules}

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        """The models of one lag rule after every issue that changed its training rows."""
        label = pdf["lag_rule"].iloc[0]
        used = [names.index(c) for c in feature_columns(rules[label])]
        dim = len(used) + 1
        upper, triangle = np.triu_indices(dim), dim * (dim + 1) // 2
        total, rows, out = np.zeros(triangle + dim), {}, []
        for issue, changed in pdf.sort_values("issue").groupby("issue"):
            np.add.at(total, changed["i"].to_numpy(), changed["v"].to_numpy())
            for season, n in changed.loc[changed["i"] == 0, ["season", "v"]].itertuples(index=False):
                rows[season] = rows.get(season, 0) + round(n)
            intercept = dense = None
            if sum(n > 0 for n in rows.values()) > 1:
                gram = np.zeros((dim, dim))
                gram[upper] = gram[upper[::-1]] = total[:triangle]
                n, mean, with_rate = gram[0, 0], gram[0, 1:] / gram[0, 0], total[triangle:]
                least = n * (CONSTANT_RTOL * (mean + centre[used])) ** 2
                coefs = min_norm_solve(gram[1:, 1:] - n * np.outer(mean, mean), with_rate[1:] - with_rate[0] * mean, least)
                intercept = float(with_rate[0] / n - coefs @ (mean + centre[used]))
                dense = np.zeros(len(names))
                dense[used] = coefs
            out.append((issue, label, intercept, dense))
        return pd.DataFrame(out, columns=["issue", "lag_rule", "intercept", "dense_coefs"])

    return solve


def replay(history: DataFrame, means: DataFrame, rules: Sequence[Sequence[int]] = LAG_RULES) -> DataFrame:
    """``(issue, lag_rule, region, week_start, weeks_ahead, predicted, actual)`` for every issue in ``history``.

    ``history`` holds every version of each region-week's rate, ``means`` the regions' weekly interest;
    both are read more than once, so callers should pass materialised tables. A rule forecasts as many
    weeks after the issue's own week as its smallest lag allows. ``actual`` is the latest published rate.
    Issues after which fewer than two seasons are known have no forecasts, nor do issues that name no week.
    """
    centre = means.agg(*[F.coalesce(F.avg(t), F.lit(0.0)) for t in SYMPTOM_COLUMNS]).first()
    centre = np.tile(np.array(centre, float), len(LAGS))
    features = weeks_ahead_features(means).na.fill(0.0, feature_columns())

    order = Window.partitionBy("region", "week_start").orderBy("valid_from")
    before, rate = F.lag("wili").over(order), F.coalesce("wili", F.lit(0.0))
    versions = history.select(
        "region", "week_start", F.col("valid_from").alias("issue"), season_of("week_start").alias("season"),
        (F.col("wili").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("added"),
        (rate - F.coalesce(before, F.lit(0.0))).alias("rate_change"),
    ).where("added != 0 OR rate_change != 0")
    changes = _changes(versions.join(features, ["region", "week_start"]), rules, centre)
    models = changes.groupBy("lag_rule").applyInPandas(_solver(rules, centre), _MODELS)

    # An issue that changes no training row of a rule goes on with the model before it.
    labels = F.array(*[F.struct(F.lit(rule_label(r)).alias("lag_rule"), F.array(*map(F.lit, sorted(r))).alias("lags")) for r in rules])
    issues = history.select(F.col("valid_from").alias("issue")).distinct().select("issue", F.inline(labels))
    latest = F.last("model", ignorenulls=True).over(Window.partitionBy("lag_rule").orderBy("issue"))
    models = issues.join(models.select("issue", "lag_rule", F.struct("intercept", "dense_coefs").alias("model")), ["issue", "lag_rule"], "left")
    models = models.select("issue", "lag_rule", "lags", latest.alias("model")).select("issue", "lag_rule", "lags", "model.*").where("intercept IS NOT NULL")
    models = models.withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.array_min("lags"))))
    models = models.withColumn("forecast_week", F.date_add(epiweek_start("issue"), F.col("weeks_ahead") * 7))

    has_lags = (F.col("week_start") == F.col("forecast_week")) & (F.size(F.array_except("lags", "known")) == 0)
    actual = history.where("valid_to IS NULL").select("region", "week_start", F.col("wili").alias("actual"))
    return score(features, models, tested=has_lags).join(actual, ["region", "week_start"], "left").select(
        "issue", "lag_rule", "region", "week_start", "weeks_ahead", "predicted", "actual"
    )
