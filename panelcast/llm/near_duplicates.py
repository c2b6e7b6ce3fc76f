"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

A document is the set of its distinct runs of five words, or as many as asked for
(A-Z folded, words split at ASCII white space). Documents whose sets have a Jaccard similarity of
at least 0.8 are linked, and linked documents form groups.

1. Equal sets are collapsed to one representative, so copies cost nothing later.
2. 200 MinHash samples per set give 40 band keys of 5 samples each; a pair at
   0.8 misses all bands with probability 1.2e-7. The samples are also folded
   into an odd sketch, a bitmap in which each sample flips one bit. The XOR of
   two sketches has few bits exactly when the sets are very similar.
3. Members of a band bucket are compared by sketch; pairs that may reach the
   threshold (five standard deviations of slack) form candidate groups.
4. The whole texts of a candidate group are compared exactly, and the links
   that hold give the final groups.

Large buckets and groups are dealt over blocks; what is linked there isn't compared
again. A task holds at most two blocks and writes one row per document at most,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import linked_within_groups, whole_groups
from panelcast.llm.storage import stored
from panelcast.llm.words import SMALL_SLICE, distinct_windows, mix, roots, slices, words_of

BANDS, ROWS = 40, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
BLOCK_DOCS = 500
BLOCK_SHINGLES = 500_000

_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def sketch_limit(percent: int) -> int:
    """Most differing sketch bits that a pair at ``percent`` similarity is expected to show, plus five deviations."""
    t = percent / 100
    unlike = SAMPLES * (1 - t) + 5 * math.sqrt(SAMPLES * t * (1 - t))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * unlike / SKETCH_BITS)))


def minhash(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SAMPLES`` minima per set; every set holds at least one value."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * a + b, starts[:-1]) for a, b in zip(FACTORS, SHIFTS)], axis=1)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Folds each row of samples into a bitmap: a sample flips the bit that it hashes to."""
    place = mix(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    at = place.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(len(samples), SKETCH_BITS), axis=1)


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS)).copy()
    for k in range(ROWS):
        keys = mix(keys + samples[:, k::ROWS])
    return keys.view(np.int64)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SMALL_SLICE):
                values, starts = distinct_windows(words_of(part["text"], lower=True), shingle_words)
                n = np.diff(starts)
                full = np.flatnonzero(n)
                keys = [None] * len(n)
                bitmaps = [None] * len(n)
                sets = [None] * len(n)
                if len(full):
                    samples = minhash(values, np.append(starts[full], starts[-1]))
                    bands, odd = band_keys(samples), odd_sketches(samples)
                    for k, i in enumerate(full):
                        keys[i], bitmaps[i] = bands[k], odd[k].tobytes()
                        sets[i] = xxhash.xxh3_128_digest(values[starts[i] : starts[i + 1]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
                )

    return run


def _similar_sketches(limit: int):
    """Per bucket, links every document to the smallest one it reaches over similar sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["band", "i", "j"]):
            ids = table["doc_id"].to_numpy()
            bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            near = np.arange(len(ids))
            for gap in range(1, len(ids)):
                near = near[near + gap < len(ids)]
                near = near[group[near] == group[near + gap]]
                if not len(near):
                    break
                alike = near[np.bitwise_count(bits[near] ^ bits[near + gap]).sum(axis=1, dtype=np.int32) <= limit]
                left.append(alike)
                right.append(alike + gap)
            root = roots(len(ids), np.concatenate(left), np.concatenate(right))
            hung = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[hung]), pa.array(ids[root[hung]])], ["a", "b"])

    return run


def overlaps(values: np.ndarray, starts: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Exact intersection sizes of all sets of one block pair."""
    n = len(starts) - 1
    owner = np.repeat(np.arange(n), np.diff(starts))
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[code]
    owner, code = owner[keep], place[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((n, n), np.float64)
    for first in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(code, [first, first + columns])
        held = np.zeros((n, min(columns, int(shared.sum()) - first)), np.float32)
        held[owner[a:b], code[a:b] - first] = 1
        total += held @ held.T
    return total


def _confirmed(shingle_words: int, percent: int):
    """Per candidate group, links documents whose whole sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["candidate", "i", "j"]):
            a, b = [], []
            for start, stop in zip(starts, np.append(starts[1:], table.num_rows)):
                part = table.slice(start, stop - start)
                ids = part["doc_id"].to_numpy()
                values, own = distinct_windows(words_of(part["text"].combine_chunks(), lower=True), shingle_words)
                size, both = np.diff(own), overlaps(values, own)
                x, y = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size - both), 1))
                root = roots(len(ids), x, y)
                hung = np.flatnonzero(root != np.arange(len(ids)))
                a.append(ids[hung])
                b.append(ids[root[hung]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at least
    ``percent`` similarity; ``kept`` marks the document that stands for its group.
    A text with fewer than ``shingle_words`` words is one run. Null, empty and
    blank texts have no runs and are linked with nothing. Repeated rows come
    back repeated. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    made = "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, sketch binary"
    signed = stored(docs.mapInArrow(_signatures(shingle_words), made), "signatures")
    first = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    distinct = signed.join(first, "set_id").where("doc_id = first").dropDuplicates(["doc_id"])

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = banded.join(shared, "band").join(distinct.select("doc_id", "sketch"), "doc_id")
    met = met.withColumn("blocks", F.col("n") / BLOCK_DOCS).drop("n")
    candidates = linked_within_groups(met, "band", "doc_id", _similar_sketches(sketch_limit(percent)))

    grouped = candidates.toDF("doc_id", "candidate").join(distinct.select("doc_id", "n_shingles"), "doc_id")
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)
    grouped = grouped.join(grouped.groupBy("candidate").agg(blocks.alias("blocks")), "candidate").drop("n_shingles")
    groups = linked_within_groups(grouped.join(docs, "doc_id"), "candidate", "doc_id", _confirmed(shingle_words, percent))

    named = first.join(groups.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("set_id", F.coalesce("component", "first").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
