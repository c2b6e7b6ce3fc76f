"""Connected components of a link table, and blocks that keep large groups out of one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

#: Members of a large group that every block of it is compared with.
ANCHORS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Alternates two steps that hang each node on its smallest neighbour, first
    the larger neighbours and then the smaller ones, until nothing moves. Each
    step writes at most as many links as it read. Null ends and loops count as
    no link; an empty table gives an empty one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    links, seen = _settle(links.where("real").drop("real").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links, now = _settle(moved.distinct())
        if now == seen:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Stores the links; their number and sum of hashes tell whether they changed."""
    seen = Observation()
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    out = stored(links.observe(seen, F.count(F.lit(1)).alias("n"), digest.alias("digest")), "links")
    return out, (seen.get.get("n"), seen.get.get("digest"))


def linked_within_groups(members: DataFrame, group: str, member: str, compare: Callable) -> DataFrame:
    """``(node, component)`` of the members that ``compare`` links within their groups.

    ``members`` has the columns ``group`` and ``member``, ``blocks`` (the size of the
    group in blocks, alike for all its members) and what ``compare`` needs.
    ``compare`` takes Arrow batches sorted by ``group``, ``i`` and ``j``, and links
    (``a``, ``b``) members that share all three.

    A group of up to one block is compared whole. A larger one is dealt over
    blocks, and a few of its members, the anchors, are copied to all of them. What
    ends up in the group's largest component need not be compared again, so only
    the rest then meets every other block. Every pair of members is compared or
    already connected, and no task holds more than two blocks.
    """
    # Read up to four times below, so it is worked out once.
    members = stored(members.withColumn("blocks", F.greatest(F.lit(1), F.ceil("blocks")).cast("int")), "members")
    large = members.where("blocks > 1")
    smallest = F.array(*(F.min_by(member, F.xxhash64(F.col(member), F.lit(k))) for k in range(ANCHORS)))
    anchors = stored(large.groupBy(group).agg(smallest.alias("anchors")), "anchors")
    own = F.pmod(F.xxhash64(member), "blocks").cast("int")
    dealt = F.when(F.array_contains("anchors", F.col(member)), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    first = members.join(anchors, group, "left").withColumn("i", F.explode(dealt)).withColumn("j", F.col("i"))
    found = connected_components(_compared(first.drop("anchors", "blocks"), group, member, compare))
    if anchors.isEmpty():
        return found

    named = large.join(found.withColumnRenamed("node", member), member, "left").withColumn("component", F.coalesce("component", member))
    sizes = named.groupBy(group, "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy(group).agg(F.max_by("component", "n").alias("main"), F.max("n").alias("linked"), F.sum("n").alias("n"))
    sizes = stored(sizes.where("linked < n"), "unlinked")
    if sizes.isEmpty():
        return found
    rest = F.ceil(F.col("blocks") * (1 - F.col("linked") / F.col("n"))).cast("int")
    named = named.join(sizes, group).withColumn("rest", rest).withColumn("settled", F.col("component") == F.col("main"))
    own = F.when(F.col("settled"), F.col("rest") + F.pmod(F.xxhash64(member), "blocks")).otherwise(F.pmod(F.xxhash64(member), "rest")).cast("int")
    meets = F.sequence(F.lit(0), F.col("rest") - 1 + F.when(F.col("settled"), 0).otherwise(F.col("blocks")))
    pairs = F.transform(meets, lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    second = named.withColumn("own", own).select("*", F.inline(pairs)).select(*members.drop("blocks").columns, "i", "j")
    return connected_components(found.toDF("a", "b").unionByName(_compared(second, group, member, compare)))


def _compared(dealt: DataFrame, group: str, member: str, compare: Callable) -> DataFrame:
    # Members are linked to the first they reach. One order for all groups makes groups of the same members give the same links.
    order = F.xxhash64(F.col(member), F.lit(0))
    return dealt.repartition(group, "i", "j").sortWithinPartitions(group, "i", "j", order).mapInArrow(compare, "a bigint, b bigint")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cuts sorted batches so that no group of equal ``keys`` is split; yields rows and group starts."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts[:-1]
        rest = table.slice(starts[-1]) if len(starts) else None
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.zeros(1, np.int64)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
