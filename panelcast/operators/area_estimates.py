"""Weekly illness rates of single areas, of which surveillance reports only the region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import LAGS, SYMPTOM_COLUMNS
from panelcast.operators.forecast import fit_on_all


def area_estimates(features: DataFrame, surv: DataFrame, pairs: DataFrame, interest: DataFrame) -> DataFrame:
    """``(region, state, week_start, region_wili, estimate)`` of every area with interest rows.

    An area's interest counts as its distance from the area's own mean, since areas are on scales of
    their own. The region's rate is moved by what the regional model says of the area's distance from
    the other areas, 1 to 4 weeks earlier. An area that lacks a value counts as average there, so a
    region's estimates always average to its rate. Weeks for which no area has some value are left out.
    """
    slopes = fit_on_all(features, rules=[LAGS]).select("dense_coefs").scalar()
    own = Window.partitionBy("state")
    term = lambda t: F.nanvl(F.col(t), F.lit(None).cast("double"))
    apart = interest.select("state", F.to_date("date").alias("day"), *[(term(t) - F.avg(term(t)).over(own)).alias(t) for t in SYMPTOM_COLUMNS])
    apart = apart.join(pairs, "state")
    regional = apart.groupBy("region", "day").agg(*[F.avg(t).alias(f"mean_{t}") for t in SYMPTOM_COLUMNS]).na.drop()

    def effect(k: int):
        """What the week's interest adds to an area's rate ``k`` weeks later."""
        at = list(LAGS).index(k) * len(SYMPTOM_COLUMNS)
        parts = [F.col("slopes")[at + i] * F.coalesce(F.col(t) - F.col(f"mean_{t}"), F.lit(0.0)) for i, t in enumerate(SYMPTOM_COLUMNS)]
        return sum(parts[1:], parts[0])

    later = lambda *more: F.inline(F.array(*[F.struct(F.date_add("day", 7 * k).alias("week_start"), *[m(k) for m in more]) for k in LAGS]))
    moved = apart.join(regional, ["region", "day"]).withColumn("slopes", slopes)
    moved = moved.select("region", "state", later(lambda k: effect(k).alias("effect"))).groupBy("region", "state", "week_start").agg(F.sum("effect").alias("effect"))
    known = regional.select("region", later()).groupBy("region", "week_start").count().where(F.col("count") == len(LAGS))

    rates = surv.where("wili IS NOT NULL").select("region", "week_start", F.col("wili").alias("region_wili"))
    areas = apart.select("region", "state").distinct()
    rows = rates.join(known.drop("count"), ["region", "week_start"]).where(slopes.isNotNull()).join(areas, "region")
    estimate = F.col("region_wili") + F.coalesce("effect", F.lit(0.0))
    return rows.join(moved, ["region", "state", "week_start"], "left").select("region", "state", "week_start", "region_wili", estimate.alias("estimate"))
