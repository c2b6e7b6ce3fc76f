"""Regional and national forecasts that agree with each other.

A region weighs as much as the patients it reported before the cutoff. The nation's
row of a week is the weighted mean of its regions, and has a model of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.constants import LAG_RULES, TARGET, feature_columns
from panelcast.operators.backtest import season_cutoffs
from panelcast.operators.regression import fit_grid, fit_seasons, score


def reconciled_forecasts(features: DataFrame, surv: DataFrame) -> DataFrame:
    """``(season_cutoff, week_start, series, actual, base, predicted)`` of every test week, region and the nation.

    ``base`` is what the four-lag model of the series says. ``predicted`` changes the bases as little as
    possible, in squares, so that the nation equals the weighted mean of the regions. Regions that reported
    no patients before a cutoff are left out.
    """
    names, rule = feature_columns(), LAG_RULES[-1:]
    cutoffs = season_cutoffs(features)
    patients = surv.select("region", "week_start", F.coalesce("num_patients", F.lit(0)).alias("patients"))
    known = features.select("region", "week_start", "season").join(patients, ["region", "week_start"]).groupBy("region", "season").agg(F.sum("patients").alias("patients"))
    sizes = known.join(F.broadcast(cutoffs), F.col("season") < F.col("season_cutoff")).groupBy("season_cutoff", "region").agg(F.sum("patients").alias("size"))
    sizes = sizes.where("size > 0").withColumn("size", F.col("size").cast("double"))  # squares of patient counts exceed a bigint

    mean = lambda c: (F.sum(F.col("size") * F.col(c)) / F.sum("size")).alias(c)
    nation = features.join(sizes, "region").groupBy("season_cutoff", "week_start", "season").agg(F.sum("size").alias("total"), *[mean(c) for c in (TARGET, *names)])
    learned = nation.where("season < season_cutoff").drop("season").withColumnRenamed("season_cutoff", "season")
    ahead = (F.col("season_cutoff") == F.col("train_season")) & (F.col("season") >= F.col("season_cutoff"))
    national = score(nation, fit_seasons(learned, rules=rule), tested=ahead).select(
        "season_cutoff", "week_start", "total", F.col(TARGET).alias("actual"), F.col("predicted").alias("base")
    )

    regional = score(features, fit_grid(features, cutoffs, rules=rule)).select(
        "season_cutoff", "region", "week_start", F.col(TARGET).alias("actual"), F.col("predicted").alias("base")
    )
    regional = regional.join(sizes, ["season_cutoff", "region"])
    regions = regional.groupBy("season_cutoff", "week_start").agg(F.sum(F.col("size") * F.col("base")).alias("bases"), F.sum(F.col("size") * F.col("size")).alias("squares"))
    # The nation's distance from the regions' mean, shared out by weight.
    share = (F.col("base") - F.col("bases") / F.col("total")) / (1 + F.col("squares") / F.col("total") / F.col("total"))
    national = national.join(regions, ["season_cutoff", "week_start"]).withColumn("share", share)
    moved = regional.join(national.select("season_cutoff", "week_start", "total", "share"), ["season_cutoff", "week_start"])
    columns = ["season_cutoff", "week_start"]
    return moved.select(
        *columns, F.concat(F.lit("hhs"), F.col("region").cast("string")).alias("series"), "actual", "base",
        (F.col("base") + F.col("share") * F.col("size") / F.col("total")).alias("predicted"),
    ).unionByName(national.select(*columns, F.lit("nat").alias("series"), "actual", "base", (F.col("base") - F.col("share")).alias("predicted")))
