"""The combined panel: surveillance aligned with area interest, and region-week means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.constants import MEASURES, PANEL_CONTROLS, SYMPTOM_COLUMNS, TERMS, avg_column, term_column


def _interest_by_region(interest: DataFrame, pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Interest rows keyed by the map's region, area and week (the table's own region is ignored)."""
    return interest.select("state", F.to_date("date").alias("week_start"), *columns).join(pairs, "state")


def combined_panel(surv: DataFrame, pairs: DataFrame, interest: DataFrame) -> DataFrame:
    """Surveillance beside the interest of every area of its region, per week.

    The big side, interest, first takes its region from the map and then meets
    the region-week surveillance table, so it is shuffled at most once and not
    at all when the smaller sides are broadcast at run time. There is no state
    column, as in the published view, so equal rows may repeat.
    """
    cols = list(SYMPTOM_COLUMNS) + list(PANEL_CONTROLS)
    return _interest_by_region(interest, pairs, cols).join(
        surv.select("region", "week_start", "wili").hint("shuffle_hash"), ["region", "week_start"]
    ).select("region", "week_start", "wili", *cols)


def state_week_panel(surv: DataFrame, pairs: DataFrame, interest: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """As :func:`combined_panel`, keyed by region, area and week, with every term column."""
    cols = [term_column(t) for t in terms]
    return _interest_by_region(interest, pairs, cols).join(
        surv.select("region", "week_start", "wili").hint("shuffle_hash"), ["region", "week_start"]
    ).select("region", "state", "week_start", "wili", *cols)


def _mean(c: str):
    """Mean that skips nulls and NaN alike (NaN would otherwise poison ``avg``)."""
    return F.avg(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(avg_column(c))


def region_week_means(panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Plain mean of each measure over a region-week's panel rows; repeated rows each count."""
    return panel.groupBy("region", "week_start").agg(*[_mean(m) for m in measures])


def attach_region_avgs(panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Every panel row with its region-week means beside it.

    The means are one partial aggregation; the region-week table is far
    smaller than the panel, so it is hashed and the panel is never sorted.
    """
    return panel.join(region_week_means(panel, measures).hint("shuffle_hash"), ["region", "week_start"])


def interest_by_region_week(panel: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Mean of every term, controls included, over each region-week's area rows (nulls and NaN skipped).

    Lets the controls, which should stay flat through flu seasons, be set
    beside the symptom terms.
    """
    return panel.groupBy("region", "week_start").agg(*[_mean(term_column(t)) for t in terms])
