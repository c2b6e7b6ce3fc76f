"""Mixing sources to target weights by capped water-filling, in DataFrame operations only.

Each source should get a share of the mix in proportion to its weight, but no
document is repeated more than ``epochs`` times. So sources that can't fill
their share are clamped at that many epochs, and what they leave goes to the
others by weight, until all are within reach. Whole repetitions take every
document; the fraction that is left takes documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def text_size() -> Column:
    """Words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives the sources, in code point order and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))


def water_fill(sources: DataFrame, total: Column, epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources (source, source_size, weight)``, one row per source.

    In order of how soon sources fill up, clamping one raises the level that the
    rest would stand at as long as it can't reach that level; so the highest
    such level is the one at which the mix holds ``total``.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = epochs * F.col("source_size")
    filled = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("_level", (total - filled) / rest)
    level = F.max("_level").over(Window.partitionBy())
    return levels.withColumn("target", F.coalesce(F.least(full, level * F.col("weight")), full)).drop("_level")


def plan_mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), percent: float = 150, epochs: float = 2, seed: int = 7) -> DataFrame:
    """One row per source: its size, target, whole repetitions and which documents get one more.

    Those are the documents that fit in what is left of the target as they come
    in order of their seeded hash. Each of ``ranges`` takes the documents of at
    most ``left`` words between the hashes ``after`` and ``next``.
    """
    keys = docs.select(F.col("source"), F.col("doc_id").cast("bigint").alias("doc_id"), size.cast("bigint").alias("size"))
    keys = stored(keys.withColumn("hash", draw(seed)), "sizes")
    slot = F.shiftright("hash", 51)
    slots = keys.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("size"))
    sources = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = F.sum("source_size").over(Window.partitionBy()) * percent / 100
    plan = water_fill(cycled_weights(sources, weights), total, epochs)
    plan = plan.withColumn("whole", F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)).cast("int"))
    plan = plan.withColumn("more", F.col("target") - F.col("whole") * F.col("source_size"))

    # Less than a word is nothing to take.
    ranges, state = None, plan.where("more >= 1").select(F.col("source").alias("s"), F.lit(-1).cast("bigint").alias("after"), F.col("more").alias("left"))
    while ranges is None or not state.isEmpty():
        taken = stored(_next_range(keys, state), "ranges")
        ranges = taken if ranges is None else ranges.union(taken)
        state = taken.where("next is not null and rest >= 1").select("s", F.col("next").alias("after"), F.col("rest").alias("left"))
    ranges = ranges.groupBy("s").agg(F.collect_list(F.struct("after", "next", "left")).alias("ranges"))
    plan = plan.join(ranges, F.col("source").eqNullSafe(F.col("s")), "left")
    return plan.select("source", "source_size", "target", "whole", "ranges")


def _next_range(keys: DataFrame, state: DataFrame) -> DataFrame:
    """Per source of ``state (s, after, left)``, the documents after a hash that fit before the first that does not.

    Adds ``next``, the hash of that document or null, and ``rest``, what is then
    left. Sources without a document that could fit are left out.
    """
    slot = F.shiftright("hash", 51)
    fit = keys.join(state, F.col("source").eqNullSafe(F.col("s"))).where("hash > after and size > 0 and size <= left").withColumn("slot", slot)
    slots = fit.groupBy("s", "after", "left", "slot").agg(F.sum("size").alias("size"))
    slots = slots.withColumn("upto", F.sum("size").over(Window.partitionBy("s").orderBy("slot")))
    # The slot in which the rest ends, and then the first document in that slot that does not fit.
    edge = slots.groupBy("s", "after", "left").agg(F.min(F.when(F.col("upto") > F.col("left"), F.struct(F.col("slot").alias("last"), (F.col("upto") - F.col("size")).alias("before")))).alias("edge"))
    ends = edge.select(F.col("s").alias("t"), "edge.*")
    inside = fit.select("s", "slot", "hash", "size", "left").join(ends, F.col("s").eqNullSafe(F.col("t")) & (F.col("slot") == F.col("last")))
    inside = inside.withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy("hash")))
    over = F.col("upto") > F.col("left")
    stop = inside.groupBy(F.col("s").alias("t")).agg(F.min(F.when(over, F.col("hash"))).alias("next"), F.coalesce(F.max(F.when(~over, F.col("upto"))), F.min("before")).alias("sum"))
    return edge.join(stop, F.col("s").eqNullSafe(F.col("t")), "left").select("s", "after", "left", "next", (F.col("left") - F.col("sum")).alias("rest"))


def draw(seed: int) -> Column:
    """A seeded hash of ``doc_id`` from 0 to 2^63 - 1; equal ids share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), 1)


def mix(docs: DataFrame, size: Column | None = None, seed: int = 7, **limits) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each, and its source's ``source_size`` and ``target``.

    ``size`` is what a document counts for, the words of ``text`` by default.
    Null is a source of its own, the last. Null, empty and blank texts have no
    words and change nothing. Rows with equal ``doc_id`` and size are taken alike. Columns
    of ``docs`` with the names of the added ones are replaced.
    """
    size = text_size() if size is None else size
    plan = stored(plan_mix(docs, size, seed=seed, **limits), "mix").withColumnRenamed("source", "_source")
    docs = docs.withColumns({"_size": size.cast("bigint"), "_hash": draw(seed)}).drop("copies", "source_size", "target")
    inside = lambda r: (F.col("_hash") > r["after"]) & (r["next"].isNull() | (F.col("_hash") < r["next"])) & (F.col("_size") <= r["left"])
    extra = F.coalesce(F.exists("ranges", inside), F.lit(False))
    out = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return out.withColumn("copies", F.col("whole") + extra.cast("int")).drop("_source", "_size", "_hash", "whole", "ranges")
