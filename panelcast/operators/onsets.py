"""When each flu season starts, in illness rates and in every search term."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import MEASURES, avg_column
from panelcast.functions.calendar import season_of


def season_onsets(means: DataFrame, measures: Sequence[str] = MEASURES, deviations: float = 2.0, weeks: int = 3) -> DataFrame:
    """Onset of every region, season and measure, and its lead over the onset of the illness rate.

    A week is high above the mean plus ``deviations`` standard deviations of the region's
    earlier summers (May to September, before the season's August). The onset is the first of
    ``weeks`` high weeks in a row. Without two summer values there is no threshold, so no onset.
    """
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(avg_column(m)).alias("value")) for m in measures])
    long = means.select("region", "week_start", season_of("week_start").alias("season"), F.inline(each)).where("value IS NOT NULL")
    summer = F.when(F.month("week_start").between(5, 9), F.col("value"))
    earlier = Window.partitionBy("region", "measure").orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
    level = F.avg(summer).over(earlier) + deviations * F.stddev_pop(summer).over(earlier)
    long = long.withColumn("threshold", F.when(F.count(summer).over(earlier) >= 2, level))

    high = F.col("value") - F.col("threshold") > 1e-9 * F.abs("threshold")
    ahead = Window.partitionBy("region", "measure", "season").orderBy(F.unix_date("week_start")).rangeBetween(0, 7 * (weeks - 1))
    starts = long.withColumn("starts", F.sum(high.cast("int")).over(ahead) == weeks)
    onsets = starts.groupBy("region", "season", "measure").agg(
        F.max("threshold").alias("threshold"), F.min(F.when(F.col("starts"), F.col("week_start"))).alias("onset_week")
    )
    illness = F.max(F.when(F.col("measure") == "wili", F.col("onset_week"))).over(Window.partitionBy("region", "season"))
    return onsets.withColumn("lead_weeks", (F.datediff(illness, "onset_week") / 7).cast("int"))
