"""Forecasts of illness rates for weeks that surveillance has not reported yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.constants import LAG_RULES, LAGS, SYMPTOM_COLUMNS, feature_columns, lag_column
from panelcast.operators.regression import fit_grid, score


def last_reported(surveillance: DataFrame) -> DataFrame:
    """Each region's latest week with an illness rate."""
    return surveillance.where(F.col("wili").isNotNull()).groupBy("region").agg(F.max("week_start").alias("last_reported"))


def weekly_interest(interest: DataFrame, terms: Sequence[str] = SYMPTOM_COLUMNS) -> DataFrame:
    """Mean of every term over a region's areas on each Sunday; Sundays that lack a term are left out."""
    means = interest.groupBy("region", F.to_date("date").alias("day")).agg(*[F.avg(t).alias(t) for t in terms])
    return means.where(F.dayofweek("day") == 1).na.drop(subset=list(terms))


def weeks_ahead_features(means: DataFrame, lags: Sequence[int] = LAGS, terms: Sequence[str] = SYMPTOM_COLUMNS) -> DataFrame:
    """Lag columns of every week that interest reaches, also weeks past the latest interest.

    Each mean is sent ``k`` weeks ahead for every lag ``k``, so a week gets its lags in one
    aggregation. ``known`` lists the lags that a week has.
    """
    sent = means.withColumn("k", F.explode(F.array(*[F.lit(k) for k in lags])))
    found = sent.groupBy("region", F.date_add("day", F.col("k") * 7).alias("week_start")).agg(
        F.collect_set("k").alias("known"),
        *[F.max(F.when(F.col("k") == k, F.col(t))).alias(lag_column(t, k)) for k in lags for t in terms],
    )
    return found


def fit_on_all(features: DataFrame, rules: Sequence[Sequence[int]] = LAG_RULES) -> DataFrame:
    """One model per lag rule, trained on all of ``features``; none without rows."""
    after_all = features.agg((F.max("season") + 1).cast("int").alias("season_cutoff"))
    return fit_grid(features, after_all, rules).drop("season_cutoff")


def forecast(features: DataFrame, surveillance: DataFrame, interest: DataFrame, rules: Sequence[Sequence[int]] = LAG_RULES) -> DataFrame:
    """Predicted rate per region, lag rule and week after the region's last report.

    One model per rule is trained on all of ``features``. A rule forecasts the weeks for which all
    its lags are known, so one whose smallest lag is ``k`` reaches ``k`` weeks past the latest interest.
    """
    models = fit_on_all(features, rules)
    weeks = weeks_ahead_features(weekly_interest(interest)).join(last_reported(surveillance), "region").where("week_start > last_reported")
    has_lags = F.size(F.array_except("lags", "known")) == 0
    return score(weeks.na.fill(0.0, feature_columns()), models, tested=has_lags).select(
        "region", "week_start", "lag_rule", "last_reported",
        (F.datediff("week_start", "last_reported") / 7).cast("int").alias("weeks_ahead"), "predicted",
    )
