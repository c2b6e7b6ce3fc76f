"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

The classifier is linear in the presence of hashed words. It is trained by
non-negative positive-unlabelled learning: unlabelled text is a mixture of toxic
and clean text in the proportion of the class prior, so the loss on clean text is
the loss on unlabelled text minus the share that toxic documents explain. That
difference can't be negative in truth; where the estimate is, it counts as zero
and the step is turned back, which stops the model from memorising the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.llm.storage import in_small_batches
from panelcast.llm.words import mix, slices, words_of

BUCKETS = 1 << 18
LETTERS = re.compile(r"[\W\d_]+")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words, letters only, and where each text's begin."""
    words = words_of(texts)
    plain = (LETTERS.sub("", w.lower()) for w in words.vocabulary.to_pylist())
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in plain), np.uint64, len(words.vocabulary))
    bucket = (mix(hashed) >> np.uint64(46)).astype(np.int64)
    n = len(words.starts) - 1
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
    found = np.unique(words.owners * BUCKETS + bucket[words.codes])
    return found % BUCKETS, np.searchsorted(found, np.arange(n + 1) * BUCKETS)


def margins(weights: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The linear score of each text; the last weight is the intercept."""
    total = np.concatenate(([0.0], np.cumsum(weights[buckets])))
    return total[starts[1:]] - total[starts[:-1]] + weights[-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def telling(positive: tuple, unlabelled: tuple, prior: float, least: float = 3.0) -> np.ndarray:
    """How many standard deviations more toxic texts hold each word than the prior explains; 0 under ``least``.

    Only such words get a weight, and the more telling ones learn faster. The
    rest would let the model tell the few toxic texts apart by their rare words.
    """
    texts = [max(len(side[1]) - 1, 1) for side in (positive, unlabelled)]
    held, everywhere = (np.bincount(side[0], minlength=BUCKETS) for side in (positive, unlabelled))
    expected = everywhere * (texts[0] / texts[1])
    excess = (held - expected) / np.sqrt(expected + 1)
    return np.where(np.abs(excess) >= least, excess, 0.0)


def fit(positive: tuple, unlabelled: tuple, prior: float, steps: int = 300, rate: float = 0.3, decay: float = 1e-6) -> np.ndarray:
    """Weights that minimise the non-negative risk under logistic loss, by Adam over the whole sample."""
    scale = telling(positive, unlabelled, prior)
    used = np.flatnonzero(scale)
    code, scale = np.cumsum(scale != 0) - 1, scale[used] / max(np.abs(scale).max(), 1.0)
    sides = []
    for buckets, starts in (positive, unlabelled):
        keep = np.isin(buckets, used, kind="table") if len(used) else np.zeros(len(buckets), bool)
        sides.append((code[buckets[keep]], np.concatenate(([0], np.cumsum(keep)))[starts]))
    n_pos, n_all = len(positive[1]) - 1, len(positive[1]) + len(unlabelled[1]) - 2
    codes = np.concatenate((sides[0][0], sides[1][0]))
    starts = np.concatenate((sides[0][1], sides[1][1][1:] + sides[0][1][-1]))
    sizes, values = np.diff(starts), scale[codes]
    weights, m, v = np.zeros((3, len(used) + 1))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p = sigmoid(margins(np.append(weights[:-1] * scale, weights[-1]), codes, starts))
        loss = -np.log(np.maximum(1 - p, 1e-12))  # of calling a text clean
        clean = loss[n_pos:].mean() - prior * loss[:n_pos].mean()
        slope = np.concatenate((-prior * p[:n_pos] / n_pos, p[n_pos:] / (n_all - n_pos)))
        if clean >= 0:
            slope[:n_pos] += prior * (p[:n_pos] - 1) / n_pos
        else:
            slope = -slope
        gradient = np.append(np.bincount(codes, np.repeat(slope, sizes) * values, len(used)), slope.sum()) + decay * np.append(weights[:-1], 0)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        weights -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    out = np.zeros(BUCKETS + 1)
    out[used], out[-1] = weights[:-1] * scale, weights[-1]
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            buckets, starts = features(part["text"])
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], lists], ["doc_id", "toxic", "buckets"])


def train(docs: DataFrame, labels: DataFrame, most_positive: int = 4000, most_unlabelled: int = 12000) -> np.ndarray | None:
    """Fits on the documents in ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` covers.

    The prior is the toxic share of all labels. The sample is drawn by a hash of
    ``doc_id`` and holds about ``most_positive`` confirmed toxic texts, and about
    ``most_unlabelled`` of all texts with their labels hidden. None without both kinds.
    """
    labels = labels.where("toxic is not null").selectExpr("cast(doc_id as bigint) doc_id", "cast(toxic as int) toxic")
    n, toxic = labels.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not n or not toxic or toxic == n:
        return None
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    shown = labels.where((F.col("toxic") == 1) & (drawn < most_positive / toxic))
    hidden = labels.where(drawn < most_unlabelled / n).withColumn("toxic", F.lit(0))
    sample = F.broadcast(shown.unionByName(hidden))  # ids only, as many as the two bounds allow
    chosen = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").join(sample, "doc_id")
    sample = chosen.mapInArrow(_features, "doc_id bigint, toxic int, buckets array<int>").toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    sides = []
    for kind in (1, 0):
        lists = sample.filter(pc.equal(sample["toxic"], kind))["buckets"].combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        sides.append((lists.flatten().to_numpy().astype(np.int64), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))))
    return fit(*sides, toxic / n) if all(len(s[1]) > 1 for s in sides) else None


def score_toxicity(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, replacing a column of that name.

    Without weights (nothing to learn from) every score is 0. Null and empty
    texts get the score of a text without words.
    """
    docs = docs.drop("toxicity")
    if weights is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = sigmoid(margins(sent.value, *features(part["text"])))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, "toxicity"])

    return in_small_batches(docs).mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
