"""SimHash fingerprints and a search for near ones, in DataFrame operations only.

Each pair of neighbouring words votes with its hash on every bit of the
fingerprint, as often as it occurs. Two texts agree on a bit with a probability
that follows from the angle between their term vectors.

Search cuts fingerprints into blocks. Within ``radius`` differing bits, some two
blocks must agree if there are two more blocks than bits, so a table for each
choice of two blocks finds all near fingerprints by equality.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[\x20\x09-\x0D]+"
LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (64 bits) of each text; the keys should tell rows apart.

    Equal texts have equal fingerprints. A text without words has fingerprint 0.
    """
    words = texts.select(*keys, F.filter(F.split(text, WORDS), lambda w: w != "").alias("_words"))
    pairs = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))
    # The last word has no pair, unless it is the only one.
    pairs = F.slice(pairs, F.lit(1), F.greatest(F.size("_words") - 1, F.lit(1)))
    terms = words.select(*keys, F.explode_outer(pairs).alias("_term"))
    # Two bits are counted in one sum, 32 bits apart: each half holds up to four billion votes.
    votes = [F.sum(F.shiftrightunsigned("_term", k).bitwiseAND(F.lit(LANES))).alias(f"_v{k}") for k in range(32)]
    counted = terms.groupBy(*keys).agg(F.count("_term").alias("_n"), *votes)
    bit = lambda votes, k: F.when(2 * votes > F.col("_n"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0))
    halves = [(F.col(f"_v{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{k}", 32)) for k in range(32)]
    bits = [bit(v, k + 32 * half) for k, pair in enumerate(halves) for half, v in enumerate(pair)]
    return counted.select(*keys, F.coalesce(sum(bits[1:], bits[0]), F.lit(0)).cast("bigint").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of the term vectors as two fingerprints tell it, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * (3.141592653589793 / 64)))


def near_fingerprints(queries: DataFrame, among: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``(query, fingerprint)`` of distinct fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``; repeats and nulls are left out first.
    """
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    part = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(blocks)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in (part[a] | part[b] for a, b in combinations(range(blocks), 2))]
    tables = F.array(*(F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(masks)))
    keyed = lambda df: df.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", F.inline(tables))
    pairs = keyed(queries).withColumnRenamed("fingerprint", "query").join(keyed(among), ["table", "key"])
    apart = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*(F.when(apart.bitwiseAND(F.lit(m)) == 0, F.lit(k)) for k, m in enumerate(masks)))
    return pairs.where((F.bit_count(apart) <= radius) & (F.col("table") == first)).select("query", "fingerprint")


def with_next(docs: DataFrame, docs_per_range: int = 1000) -> DataFrame:
    """``(doc_id, text, next_id, next_text)``: each document beside the next by ``doc_id``, the first after the last.

    Documents are dealt by ranges of ids with about equally many each. The first
    document of a range is also sent to the range before it, so no task sees more
    than its range. Ids must be unique and not null; null texts are empty.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(1, min(1 << 16, docs.count() // docs_per_range))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 1 << 17)).first()[0] or []
    cuts = sorted(set(cuts)) if ranges > 1 else []
    docs = docs.withColumn("range", _rank(F.col("doc_id"), cuts))
    firsts = docs.groupBy("range").agg(F.min("doc_id").alias("first_id"))
    everywhere = Window.orderBy("range")  # one small row per range
    before = F.coalesce(F.lag("range").over(everywhere), F.max("range").over(Window.partitionBy()))
    firsts = firsts.select("first_id", before.alias("before"))
    # At most 65,536 rows of two numbers, so every executor can hold them.
    copies = docs.join(F.broadcast(firsts), F.col("doc_id") == F.col("first_id")).select("doc_id", "text", F.col("before").alias("range"), F.lit(1).alias("copy"))
    ordered = Window.partitionBy("range").orderBy("copy", "doc_id")
    both = docs.withColumn("copy", F.lit(0)).unionByName(copies)
    both = both.select("doc_id", "text", "copy", F.lead("doc_id").over(ordered).alias("next_id"), F.lead("text").over(ordered).alias("next_text"))
    return both.where("copy = 0").drop("copy")


def _rank(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    at = F.lit(cuts)
    return F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(F.get(at, low + step - 1) <= value, low + step).otherwise(low))
