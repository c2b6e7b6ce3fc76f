"""The region map: region ids with the list of areas (states) inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_pairs(region_states: DataFrame) -> DataFrame:
    """Distinct (region, state) pairs; an area listed twice counts once, an empty list gives none."""
    return (
        region_states.select(F.col("region_id").alias("region"), F.explode("states").alias("state"))
        .distinct()
    )


def region_map_issues(region_states: DataFrame, fetched_states: DataFrame) -> DataFrame:
    """Findings about the region map, one row each.

    ``listed_twice``: a state repeated inside one region's list.
    ``empty_region``: a region whose list is empty.
    ``in_several_regions``: each region of a state that two or more regions list.
    ``unmapped_area``: a fetched state that no region lists.
    """
    listed = region_states.select("region_id", F.explode("states").alias("state"))
    twice = (
        listed.groupBy("region_id", "state").count().where("count > 1")
        .select(F.lit("listed_twice").alias("issue"), "region_id", "state")
    )
    empty = region_states.where(F.size("states") == 0).select(
        F.lit("empty_region").alias("issue"), "region_id", F.lit(None).cast("string").alias("state")
    )
    pairs = listed.distinct()
    shared = pairs.groupBy("state").agg(F.count("*").alias("n")).where("n >= 2").select("state")
    several = pairs.join(shared, "state").select(
        F.lit("in_several_regions").alias("issue"), "region_id", "state"
    )
    unmapped = (
        fetched_states.select("state").distinct()
        .join(pairs.select("state"), "state", "left_anti")
        .select(F.lit("unmapped_area").alias("issue"), F.lit(None).cast("bigint").alias("region_id"), "state")
    )
    return twice.unionByName(empty).unionByName(several).unionByName(unmapped)
