"""The expanding-window backtest: cutoffs, the model grid, predictions, coefficients and R².

For each season cutoff ``c`` and lag rule, a model is trained on seasons before
``c`` and tested on every season from ``c`` on. Cutoffs run from the first
season + 1 to the last season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.constants import LAG_RULES, LAGS, SYMPTOM_COLUMNS, TARGET
from panelcast.functions.labels import feature_label, lag_of_feature, lag_window_label
from panelcast.operators.regression import fit_grid, fit_seasons, score

PREDICTION_COLUMNS = (
    "week_start", "region", "season_cutoff", "lag_rule", "actual", "predicted",
    "abs_error", "sq_error", "r2_model", "lag_window",
)


def season_cutoffs(features: DataFrame) -> DataFrame:
    """Every integer from the smallest season + 1 to the largest; none for one season or none.

    ``sequence`` would count down when its start passes its stop, hence the guard.
    """
    lo, hi = F.col("lo"), F.col("hi")
    span = features.agg(F.min("season").cast("int").alias("lo"), F.max("season").cast("int").alias("hi"))
    return span.select(F.explode(F.when(lo < hi, F.sequence(lo + 1, hi))).alias("season_cutoff"))


def _rules_column(rules: Sequence[Sequence[int]]):
    return F.array(*[F.array(*[F.lit(int(k)) for k in sorted(r)]) for r in rules])


def _split_sizes(features: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Train and test row counts per cutoff, from per-season counts.

    Both sides have one row per season, so the theta joins are tiny.
    """
    counts = features.groupBy("season").agg(F.count(F.lit(1)).alias("n"))

    def side(cond, name):
        return (
            cutoffs.join(F.broadcast(counts), cond(F.col("season"), F.col("season_cutoff")), "left")
            .groupBy("season_cutoff")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(name))
        )

    return side(lambda s, c: s < c, "n_train").join(side(lambda s, c: s >= c, "n_test"), "season_cutoff")


def model_grid(
    features: DataFrame,
    rules: Sequence[Sequence[int]] = LAG_RULES,
    terms: Sequence[str] = SYMPTOM_COLUMNS,
) -> DataFrame:
    """One row per cutoff and lag rule with its labels, features, and train and test sizes."""
    cutoffs = season_cutoffs(features)
    term_arr = F.array(*[F.lit(t) for t in terms])
    names = F.flatten(F.transform(
        F.col("lags"),
        lambda k: F.transform(term_arr, lambda t: F.concat(t, F.lit("_region_avg_lag"), k.cast("string"))),
    ))
    return (
        cutoffs.select("season_cutoff", F.explode(_rules_column(rules)).alias("lags"))
        .join(_split_sizes(features, cutoffs), "season_cutoff")
        .select(
            "season_cutoff",
            F.array_join(F.transform("lags", lambda k: F.concat(F.lit("lag"), k.cast("string"))), "+").alias("lag_rule"),
            lag_window_label(F.array_min("lags"), F.array_max("lags")).alias("lag_window"),
            names.alias("features"),
            "n_train",
            "n_test",
        )
    )


def train_test_split(features: DataFrame) -> DataFrame:
    """Every feature row under every cutoff, as train (earlier season) or test (that season or later)."""
    cutoffs = season_cutoffs(features).agg(F.collect_list("season_cutoff")).scalar()
    return features.select("region", "week_start", "season", F.explode(cutoffs).alias("season_cutoff")).select(
        "season_cutoff", "region", "week_start", "season",
        F.when(F.col("season") < F.col("season_cutoff"), F.lit("train")).otherwise(F.lit("test")).alias("role"),
    )


def fit_models(features: DataFrame, rules: Sequence[Sequence[int]] = LAG_RULES) -> DataFrame:
    """The fitted grid: one row per cutoff and rule with intercept, coefficients and labels."""
    models = fit_grid(features, season_cutoffs(features), rules, LAGS, SYMPTOM_COLUMNS, TARGET)
    return models.withColumn("lag_window", lag_window_label(F.col("min_lag"), F.array_max("lags")))


def r2_expression(n, sse, sst):
    """Out-of-sample R² = 1 - SSE/SST; 1 or 0 for a constant target; null under two rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )


def fit_quality(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: rows, SSE and R² (not squared correlation)."""
    n = F.count(F.lit(1))
    stats = predictions.groupBy(*keys).agg(
        n.alias("n_test"),
        F.sum("sq_error").alias("sse"),
        # Merged variances of a constant target keep rounding noise; its extremes don't.
        F.when(F.min("actual") == F.max("actual"), 0.0).otherwise(F.var_pop("actual") * n).alias("sst"),
    )
    return stats.select(*keys, "n_test", "sse", r2_expression(F.col("n_test"), F.col("sse"), F.col("sst")).alias("r2"))


def model_r2(predictions: DataFrame) -> DataFrame:
    """Per model: test rows, SSE and R² pooled over regions and test seasons."""
    return fit_quality(predictions, ["season_cutoff", "lag_rule"])


def season_pairs(features: DataFrame, rules: Sequence[Sequence[int]] = LAG_RULES) -> DataFrame:
    """How well a model trained on one season alone predicts each other season, earlier ones included."""
    scored = score(features, fit_seasons(features, rules), tested=F.col("season") != F.col("train_season"))
    error = F.col("predicted") - F.col(TARGET)
    scored = scored.select(
        "train_season", F.col("season").alias("test_season"), "lag_rule", "n_train", F.col(TARGET).alias("actual"), (error * error).alias("sq_error")
    )
    return fit_quality(scored, ["train_season", "test_season", "lag_rule", "n_train"]).select(
        "train_season", "test_season", "lag_rule", "n_train", "n_test", F.sqrt(F.col("sse") / F.col("n_test")).alias("rmse"), "r2"
    )


def predictions(features: DataFrame, models: DataFrame) -> DataFrame:
    """One row per model and test row with the errors and the model's pooled R².

    R² is a per-model aggregate (one partial aggregation), joined back as a
    broadcast of one row per model.
    """
    scored = score(features, models).select(
        "week_start", "region", "season_cutoff", "lag_rule", "lag_window",
        F.col(TARGET).alias("actual"), "predicted",
    )
    err = F.col("predicted") - F.col("actual")
    scored = scored.withColumn("abs_error", F.abs(err)).withColumn("sq_error", err * err)
    r2 = model_r2(scored).select("season_cutoff", "lag_rule", F.col("r2").alias("r2_model"))
    return scored.join(F.broadcast(r2), ["season_cutoff", "lag_rule"]).select(*PREDICTION_COLUMNS)


def coefficients(models: DataFrame) -> DataFrame:
    """One row per model and lagged feature (intercept excluded), with its term label and lag."""
    return models.select(
        "season_cutoff", "lag_rule", "lag_window",
        F.inline(F.arrays_zip(F.col("features").alias("name"), F.col("coefs").alias("coef"))),
    ).select(
        "season_cutoff", "lag_rule",
        feature_label("name").alias("feature"),
        lag_of_feature("name").alias("lag"),
        "coef", "lag_window",
    )


def backtest(features: DataFrame, rules: Sequence[Sequence[int]] = LAG_RULES) -> tuple[DataFrame, DataFrame]:
    """Predictions and coefficients of the whole grid on one feature table.

    The feature table is read by several branches (moments, scoring, R²);
    callers should pass a materialised table (see ``plans``).
    """
    models = fit_models(features, rules)
    return predictions(features, models), coefficients(models)
