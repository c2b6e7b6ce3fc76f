"""Modelling features: season and lagged region-week means of the symptom terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import LAGS, MEASURES, PANEL_CONTROLS, SYMPTOM_COLUMNS, avg_column, lag_column
from panelcast.functions.calendar import season_of
from panelcast.operators.panel import attach_region_avgs
from panelcast.session import checkpoint_root


def _means_columns(measures: Sequence[str] = MEASURES) -> list[str]:
    return [avg_column(m) for m in measures]


def lag_features(
    means: DataFrame,
    lags: Sequence[int] = LAGS,
    terms: Sequence[str] = SYMPTOM_COLUMNS,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Season plus each term mean ``k`` rows earlier within its region.

    Lags count rows ordered by week (and by ``order`` when given, for tables
    holding several rows per week), run across seasons, and are null when the
    region has fewer earlier rows. All lags share one window specification, so
    they plan as a single Window operator over one shuffle by region.
    """
    w = Window.partitionBy("region").orderBy(*(order or [F.col("week_start")]))
    lagged = [F.lag(avg_column(t), k).over(w).alias(lag_column(t, k)) for k in lags for t in terms]
    return means.select(*means.columns, season_of("week_start").alias("season"), *lagged)


def calendar_lag_features(
    means: DataFrame, lags: Sequence[int] = LAGS, terms: Sequence[str] = SYMPTOM_COLUMNS
) -> DataFrame:
    """Season plus each term mean exactly ``7k`` days earlier in the same region (null if absent).

    Each lag is a range frame of width zero at ``-7k`` days over the region's
    day numbers, so a missing week leaves a gap instead of stretching the lag.
    """
    day = F.unix_date("week_start")
    base = Window.partitionBy("region").orderBy(day)
    lagged = [
        F.max(avg_column(t)).over(base.rangeBetween(-7 * k, -7 * k)).alias(lag_column(t, k))
        for k in lags
        for t in terms
    ]
    return means.select(*means.columns, season_of("week_start").alias("season"), *lagged)


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows with no null or NaN in any column."""
    return features.na.drop(how="any")


def feature_table(means: DataFrame) -> DataFrame:
    """The modelling table: region-week means, season and row lags, complete rows only."""
    return complete_rows(lag_features(means))


def feature_table_calendar(means: DataFrame) -> DataFrame:
    """The modelling table with lags counted in calendar weeks."""
    return complete_rows(calendar_lag_features(means))


def reference_grain_means(panel: DataFrame, controls: Sequence[str] = PANEL_CONTROLS) -> DataFrame:
    """Region-week means beside the two area-level controls, exact duplicates removed.

    The controls vary by area, so a region-week keeps one row per distinct
    control pair and regions with more areas weigh more in a fit.
    """
    return attach_region_avgs(panel).select("region", "week_start", *controls, *_means_columns()).distinct()


def positional_lag_features(
    rows: DataFrame,
    tie_order: Sequence[Column],
    lags: Sequence[int] = LAGS,
    terms: Sequence[str] = SYMPTOM_COLUMNS,
) -> DataFrame:
    """Row lags within each region for tables holding several rows per region and week.

    Same result as :func:`lag_features` ordered by week then ``tie_order``,
    without gathering a whole region in one window task (a region may hold a
    large share of the rows). Each row gets its position in the region: the
    rows of earlier weeks (running sum over a per region-week count table,
    whose windows hold one row per week) plus its rank within its own week.
    Each row is then emitted as itself and as the source of the rows ``k``
    positions later, and one aggregation on (region, position), hashed on both
    keys, gathers every row's lagged values.
    """
    counts = rows.groupBy("region", "week_start").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("region").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("region", "week_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("region", "week_start").orderBy(*tie_order)
    placed = rows.join(offsets, ["region", "week_start"]).select(
        "region",
        (F.col("_offset") + F.row_number().over(within)).alias("_pos"),
        F.struct(*rows.columns).alias("_row"),
        F.struct(*[F.col(avg_column(t)).alias(t) for t in terms]).alias("_v"),
    )
    # each row once as itself (k = 0) and once per lag k as the source of position + k
    shifted = placed.select(
        "region",
        F.inline(F.array(*[
            F.struct(
                (F.col("_pos") + k).alias("_pos"), F.lit(k).alias("_k"),
                (F.col("_row") if k == 0 else F.lit(None).cast(placed.schema["_row"].dataType)).alias("_row"),
                F.col("_v").alias("_v"),
            )
            for k in [0, *lags]
        ])),
    )
    gathered = shifted.groupBy("region", "_pos").agg(
        F.max("_row").alias("_row"),
        *[F.max(F.when(F.col("_k") == k, F.col("_v").getField(t))).alias(lag_column(t, k)) for k in lags for t in terms],
    )
    cols = [lag_column(t, k) for k in lags for t in terms]
    return gathered.where(F.col("_row").isNotNull()).select(
        *[F.col("_row").getField(c).alias(c) for c in rows.columns], season_of(F.col("_row").getField("week_start")).alias("season"), *cols
    )


def feature_table_reference_grain(panel: DataFrame, controls: Sequence[str] = PANEL_CONTROLS) -> DataFrame:
    """The modelling table at the reference grain: lags over rows ordered by week, then the controls."""
    base = reference_grain_means(panel, controls)
    checkpoint_root(base.sparkSession)
    base = base.checkpoint(eager=True)
    ties = [F.col(c).asc_nulls_first() for c in controls]
    out = complete_rows(positional_lag_features(base, ties))
    head = ["region", "week_start", *_means_columns(), "season"]
    lags = [lag_column(t, k) for k in LAGS for t in SYMPTOM_COLUMNS]
    return out.select(*head, *lags, *controls)
