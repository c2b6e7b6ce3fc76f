"""Shared building blocks: the cleaned tables every plan starts from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features as feat
from panelcast.operators import interest as intr
from panelcast.operators import panel as pnl
from panelcast.operators import surveillance as surv
from panelcast.operators.regions import region_pairs
from panelcast.sources import tables
from panelcast.sources.sinks import materialize


def surveillance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned surveillance: one row per region and week, latest issue winning."""
    return surv.surveillance(tables.responses(spark, source_dir))


def clean_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return surv.clean_records(surv.records(tables.responses(spark, source_dir)))


def pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_pairs(tables.region_states(spark, source_dir))


def interest_by_run(
    spark: SparkSession, source_dir: str, drop_partial: bool = False, kept: Callable[[DataFrame], DataFrame] = lambda points: points
) -> DataFrame:
    """Every run's delivery, or the part that ``kept`` leaves of its points, as wide rows keyed by (run_id, state, date)."""
    return intr.wide_by_run(
        tables.trend_points(spark, source_dir),
        tables.trend_fetches(spark, source_dir),
        pairs(spark, source_dir),
        drop_partial=drop_partial,
        kept=kept,
    )


def refreshed_interest(spark: SparkSession, source_dir: str, per_key: bool = False, drop_partial: bool = False) -> DataFrame:
    """The interest table after the full build and every weekly refresh.

    Most points repeat weeks that are stored already, so they go before the wide rows are made,
    and where areas share one mark, before their fetches are looked up.
    """
    points, fetches = tables.trend_points(spark, source_dir), tables.trend_fetches(spark, source_dir)
    areas = pairs(spark, source_dir)
    latest = intr.run_latest_dates(points, fetches, areas, drop_partial=drop_partial, per_key=per_key)
    if not per_key:
        latest = materialize(latest)
        points = intr.without_stored_weeks(points, fetches, latest)
    newer = lambda points: intr.newer_than_earlier_runs(points, latest, per_key)
    return intr.wide_by_run(points, fetches, areas, drop_partial=drop_partial, kept=newer).drop("run_id")


def combined(spark: SparkSession, source_dir: str, interest: DataFrame | None = None) -> DataFrame:
    """The combined panel; ``interest`` saves computing the refreshed interest table where a caller has it."""
    interest = refreshed_interest(spark, source_dir) if interest is None else interest
    return pnl.combined_panel(surveillance(spark, source_dir), pairs(spark, source_dir), interest)


def means(spark: SparkSession, source_dir: str, interest: DataFrame | None = None) -> DataFrame:
    return pnl.region_week_means(combined(spark, source_dir, interest))


def features(spark: SparkSession, source_dir: str, lags: str = "rows", interest: DataFrame | None = None) -> DataFrame:
    """The modelling table: ``rows`` lags, ``calendar`` lags, or ``reference`` (the grain that keeps the area controls)."""
    if lags == "reference":
        return feat.feature_table_reference_grain(materialize(combined(spark, source_dir, interest)))
    m = means(spark, source_dir, interest)
    return feat.feature_table_calendar(m) if lags == "calendar" else feat.feature_table(m)
