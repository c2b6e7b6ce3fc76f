"""Calendar, season, label and term expressions on hand-sized inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions import (
    epiweek_of,
    epiweek_start,
    epiweek_valid,
    feature_label,
    lag_of_feature,
    lag_rule_label,
    lag_window_label,
    normalize_term,
    season_of,
    term_key,
)

EPIWEEKS = [
    (200920, dt.date(2009, 5, 17)),
    (201453, dt.date(2014, 12, 28)),
    (201501, dt.date(2015, 1, 4)),
    (202001, dt.date(2019, 12, 29)),
    (202053, dt.date(2020, 12, 27)),
    (202101, dt.date(2021, 1, 3)),
    (202401, dt.date(2023, 12, 31)),
    (202153, None),
    (202100, None),
]


def test_epiweek_start_and_validity(spark):
    df = spark.createDataFrame([(e,) for e, _ in EPIWEEKS], "ew int")
    got = {r.ew: (r.start, r.valid) for r in df.select("ew", epiweek_start("ew").alias("start"), epiweek_valid("ew").alias("valid")).collect()}
    for code, start in EPIWEEKS:
        assert got[code] == (start, start is not None), code


def _mmwr_week1(year: int) -> dt.date:
    jan4 = dt.date(year, 1, 4)
    return jan4 - dt.timedelta(days=(jan4.weekday() + 1) % 7)


def test_epiweek_round_trip_over_decades(spark):
    """Every Sunday of 1990-2040 maps to a valid code whose start is that Sunday."""
    start, end = dt.date(1989, 12, 31), dt.date(2040, 12, 30)
    df = spark.range(0, (end - start).days // 7 + 1).select(
        F.date_add(F.lit(start), (F.col("id") * 7).cast("int")).alias("sunday")
    )
    out = df.select("sunday", epiweek_of("sunday").alias("ew")).select(
        "sunday", "ew", epiweek_start("ew").alias("back")
    )
    bad = out.where(F.col("back").isNull() | (F.col("back") != F.col("sunday"))).count()
    assert bad == 0
    # independent check of the week count per year
    rows = out.groupBy((F.col("ew") / 100).cast("int").alias("y")).count().collect()
    for r in rows:
        if 1991 <= r.y <= 2039:
            expected = (_mmwr_week1(r.y + 1) - _mmwr_week1(r.y)).days // 7
            assert r["count"] == expected, r.y


@pytest.mark.parametrize(
    "day,season",
    [("2021-07-25", 2020), ("2021-07-31", 2020), ("2021-08-01", 2021), ("2022-01-02", 2021), ("2024-02-29", 2023)],
)
def test_season(spark, day, season):
    assert spark.range(1).select(season_of(F.to_date(F.lit(day))).alias("s")).first().s == season


def test_labels(spark):
    row = spark.range(1).select(
        lag_rule_label(F.array(F.lit(4), F.lit(3))).alias("rule"),
        lag_window_label(F.lit(3)).alias("w3"),
        lag_window_label(F.lit(4)).alias("w4"),
        feature_label(F.lit("sore_throat_region_avg_lag3")).alias("label"),
        lag_of_feature(F.lit("sore_throat_region_avg_lag3")).alias("lag"),
    ).first()
    assert row.rule == "lag3+lag4"
    assert row.w3 == "3-4 Weeks Before" and row.w4 == "4 Weeks Before"
    assert row.label == "Sore Throat" and row.lag == 3


def test_term_normalisation_keeps_accents(spark):
    df = spark.createDataFrame([(" Flu Symptoms\t",), ("SÍNTOMAS DE GRIPE ",), ("fièvre",)], "t string")
    got = [(r.n, r.k) for r in df.select(normalize_term("t").alias("n"), term_key("t").alias("k")).collect()]
    assert got == [("flu symptoms", "flu_symptoms"), ("síntomas de gripe", "síntomas_de_gripe"), ("fièvre", "fièvre")]


def test_calendar_properties_on_random_dates(spark):
    """For any date: its epiweek starts on the Sunday on or before it, and the code round-trips."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2090, 12, 31)), min_size=1, max_size=200))
    def check(days):
        df = spark.createDataFrame([(d,) for d in days], "d date")
        rows = df.select(
            "d", epiweek_of("d").alias("ew"), epiweek_start(epiweek_of("d")).alias("start"), season_of("d").alias("season")
        ).collect()
        for r in rows:
            assert r.start <= r.d < r.start + dt.timedelta(days=7)
            assert r.start.weekday() == 6
            assert r.season == (r.d.year if r.d.month >= 8 else r.d.year - 1)

    check()
