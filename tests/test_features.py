"""Region-week means, row and calendar lags, and the reference grain on hand-sized panels."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import panel as pnl

D = dt.date


def _panel(spark):
    rows = [
        (2, D(2024, 1, 7), 1.0, 10.0, 1.0), (2, D(2024, 1, 7), 3.0, 30.0, 2.0),
        (2, D(2024, 1, 14), 1.0, 20.0, 1.0), (2, D(2024, 1, 14), 3.0, 40.0, 2.0),
        (2, D(2024, 1, 28), 1.0, 50.0, 1.0), (2, D(2024, 1, 28), 3.0, None, 2.0),
    ]
    df = spark.createDataFrame(rows, "region bigint, week_start date, wili double, flu double, food_delivery double")
    df = df.select("*", *[F.lit(1.0).alias(c) for c in ("fever", "cough", "flu_symptoms", "sore_throat")], F.lit(0.0).alias("takeout"))
    return df.orderBy(F.rand(7))


def test_means_skip_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 7), float("nan")), (1, D(2024, 1, 7), 2.0)], "region bigint, week_start date, wili double")
    assert pnl.region_week_means(df, ["wili"]).first().wili_region_avg == 2.0


def test_row_and_calendar_lags(spark):
    means = pnl.region_week_means(_panel(spark))
    rows = {r.week_start.day: r.flu_region_avg_lag1 for r in feat.lag_features(means).collect()}
    assert rows == {7: None, 14: 20.0, 28: 30.0}
    cal = {r.week_start.day: r.flu_region_avg_lag1 for r in feat.calendar_lag_features(means).collect()}
    assert cal == {7: None, 14: 20.0, 28: None}


def test_reference_grain_lags_by_week_then_controls(spark):
    base = feat.reference_grain_means(_panel(spark))
    order = [F.col("week_start"), F.col("food_delivery").asc_nulls_first(), F.col("takeout").asc_nulls_first()]
    rows = feat.lag_features(base, order=order).orderBy("week_start", "food_delivery").collect()
    assert [r.flu_region_avg_lag1 for r in rows] == [None, 20.0, 20.0, 30.0, 30.0, 50.0]


def test_positional_lags_equal_the_window(spark, sf0001):
    from compare import diff
    from panelcast.plans import common

    panel = common.combined(spark, sf0001).cache()
    positional = feat.feature_table_reference_grain(panel)
    ties = [F.col(c).asc_nulls_first() for c in feat.PANEL_CONTROLS]
    window = feat.lag_features(feat.reference_grain_means(panel), order=[F.col("week_start"), *ties])
    window = feat.complete_rows(window).select(*positional.columns).collect()
    positional = positional.collect()
    assert len(window) > 0 and diff(window, positional) is None
