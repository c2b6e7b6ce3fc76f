"""Ranges around forecasts, as wide as the misses of earlier seasons were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import season_of


def _margins(errors: DataFrame, tenths: int) -> DataFrame:
    """Per lag rule and season, the k-th smallest ``abs_error`` of the rule's earlier seasons, k being ``tenths`` tenths of n + 1, rounded up.

    Errors are counted in bins of about 0.1% width first, so that only the bin that holds the
    k-th one is put in order, not all errors of a rule.
    """
    key = ["lag_rule", "season"]
    errors = errors.withColumn("bin", F.when(F.col("abs_error") > 0, F.floor(F.log("abs_error") * 1000)).otherwise(F.lit(-(2**62))))
    counts = errors.groupBy("lag_rule", F.col("season").alias("missed"), "bin").agg(F.count(F.lit(1)).alias("n"))
    binned = counts.join(errors.select(*key).distinct(), "lag_rule").where("missed < season").groupBy(*key, "bin").agg(F.sum("n").alias("n"))
    of_season = Window.partitionBy(*key)
    up_to = F.sum("n").over(of_season.orderBy("bin"))
    ranked = binned.withColumn("k", F.ceil((F.sum("n").over(of_season) + 1) * tenths / 10)).withColumn("up_to", up_to)
    chosen = ranked.where("k BETWEEN up_to - n + 1 AND up_to").select(*key, "bin", (F.col("k") - F.col("up_to") + F.col("n")).alias("k"))

    inside = errors.select("lag_rule", F.col("season").alias("missed"), "bin", "abs_error").join(F.broadcast(chosen), ["lag_rule", "bin"]).where("missed < season")
    values = inside.groupBy(*key, "k", "abs_error").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("up_to", F.sum("n").over(of_season.orderBy("abs_error"))).where("up_to >= k")
    return values.groupBy(*key).agg(F.min("abs_error").alias("margin"))


def forecast_ranges(predictions: DataFrame, tenths: int = 9) -> DataFrame:
    """Every forecast of a model's first unseen season with a range that should hold ``tenths`` of ten true rates.

    Only misses of earlier seasons set a range, so it is what could have been published at the time.
    While there are too few, the range and ``is_inside`` are null. ``predictions`` is read several
    times, so callers should pass a materialised table.
    """
    first = predictions.withColumn("season", season_of("week_start")).where("season = season_cutoff")
    rows = first.join(F.broadcast(_margins(first.select("lag_rule", "season", "abs_error"), tenths)), ["lag_rule", "season"], "left")
    rows = rows.withColumn("lower", F.col("predicted") - F.col("margin")).withColumn("upper", F.col("predicted") + F.col("margin"))
    return rows.select(
        "lag_rule", "region", "week_start", "season", "predicted", "lower", "upper", "actual", F.col("actual").between(F.col("lower"), F.col("upper")).alias("is_inside")
    )
