"""Document quality: simple counts, and how much a text resembles trusted text.

The second part compares two hashed n-gram distributions (words and word pairs
in a fixed number of buckets): that of trusted documents and that of the whole
corpus. A document's score is the mean, over its words, of the log-likelihood
ratio between them. Its own n-grams are taken out of both distributions first,
so a trusted document gets no better score than an equally good unseen one.
Every document is then held against one threshold; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import stored
from panelcast.llm.words import Words, mix, slices, sums, words_of

BUCKETS = 1 << 16
SYMBOLS = r"[#*$%&|<>]"
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, the words that lie in a run of ``size`` words which the text holds at least twice."""
    n = len(words.codes)
    if n < size:
        return np.zeros(len(words.starts) - 1, np.int64)
    owner, key = words.owners, words.codes
    for k in range(1, size):  # number the distinct runs, one word longer each time
        key = key[:-1] * (len(words.vocabulary) + 1) + words.codes[k:]
        key = np.unique(key, return_inverse=True)[1] if k < size - 1 else key
    whole = owner[: n - size + 1] == owner[size - 1 :]
    at = np.flatnonzero(whole)
    order = at[np.lexsort((key[at], owner[at]))]
    same = (key[order[1:]] == key[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = twice.copy()
    for k in range(1, size):
        covered[k:] |= twice[:-k]
    return sums(covered.astype(np.int64), words.starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines = lists.flatten().dictionary_encode()
    starts, codes = lists.offsets.to_numpy(), lines.indices.to_numpy().astype(np.int64)
    worded = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keep = worded[codes] if len(codes) else np.zeros(0, bool)
    all_lines = np.bincount(owner[keep], minlength=len(texts))
    distinct = np.unique(owner[keep] * (len(worded) + 1) + codes[keep]) // (len(worded) + 1)
    return all_lines - np.bincount(distinct, minlength=len(texts))


def text_counts(texts: pa.Array, words: Words) -> list[np.ndarray]:
    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    per_word = chars[words.codes] if len(chars) else np.zeros(0, np.int64)
    return [words.counts, sums(per_word, words.starts), symbols, repeated_lines(texts), repeated_words(words)]


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each belongs to."""
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed, owner = words.hashes()[words.codes], words.owners
    pairs = mix(hashed[:-1] * np.uint64(3) + hashed[1:])[owner[1:] == owner[:-1]]
    grams = np.concatenate((mix(hashed), pairs)) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return grams.astype(np.int64), np.concatenate((owner, owner[1:][owner[1:] == owner[:-1]]))


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch):
            grams, owner = ngram_buckets(words_of(part["text"]))
            trusted = part["trusted"].to_numpy(zero_copy_only=False)
            corpus += np.bincount(grams, minlength=BUCKETS)
            target += np.bincount(grams[trusted[owner]], minlength=BUCKETS)
    found = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(corpus[found]), pa.array(target[found])], ["bucket", "corpus", "target"])


def _scored(sent):
    def ratio(target: np.ndarray, corpus: np.ndarray, n_target: np.ndarray, n_corpus: np.ndarray) -> np.ndarray:
        return np.log((target + 0.5) / (n_target + BUCKETS / 2)) - np.log((corpus + 0.5) / (n_corpus + BUCKETS / 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = sent.value
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"])
                grams, owner = ngram_buckets(words)
                key, own = np.unique(owner * BUCKETS + grams, return_counts=True)
                owner, grams = key // BUCKETS, key % BUCKETS
                size = np.bincount(owner, own, len(words.counts))[owner]
                seen = ratio(np.maximum(target[grams] - own, 0), corpus[grams] - own, np.maximum(target.sum() - size, 0), corpus.sum() - size)
                new = ratio(target[grams], corpus[grams] - own, target.sum(), corpus.sum() - size)
                per_word = [np.bincount(owner, own * x, len(words.counts)) / np.maximum(words.counts, 1) for x in (seen, new)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, text_counts(part["text"], words)), *map(pa.array, per_word)],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "if_trusted", "if_new"],
                )

    return run


def score_quality(docs: DataFrame, trusted: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Counts, ``log_ratio``, ``base_failed`` and ``kept`` for every row of ``docs (doc_id, text)``.

    ``trusted (doc_id)`` names the documents of the target distribution. A
    document fails the base rules with under 50 words, or with over half of its
    words in repeated three-word runs. Otherwise it is kept if its ``log_ratio``
    is at most ``deviations`` standard deviations below the mean of the trusted
    documents that pass the base rules. With no such documents, all that pass are
    kept. Null, empty and blank texts have no words and fail. Repeated rows come
    back repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    trusted = trusted.selectExpr("cast(doc_id as bigint) doc_id").distinct().withColumn("trusted", F.lit(True))
    flagged = docs.join(trusted.hint("merge"), "doc_id", "left").select(  # one plan at every size
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted")
    )
    counted = flagged.mapInArrow(_bucket_counts, "bucket bigint, corpus bigint, target bigint")
    counted = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    both = np.zeros((2, BUCKETS), np.int64)  # at most one row per bucket reaches the driver
    both[:, counted["bucket"].to_numpy()] = counted["corpus"].to_numpy(), counted["target"].to_numpy()

    scored = docs.mapInArrow(_scored(spark.sparkContext.broadcast(both)), f"doc_id bigint, {COUNTS}, if_trusted double, if_new double")
    scored = scored.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    scored = stored(scored.join(trusted, "doc_id", "left"), "quality")
    scored = scored.withColumn("log_ratio", F.when(F.col("trusted"), F.col("if_trusted")).otherwise(F.col("if_new")))
    mean, spread = scored.where("trusted and not base_failed").agg(F.avg("log_ratio"), F.coalesce(F.stddev_pop("log_ratio"), F.lit(0.0))).first()
    least = -np.inf if mean is None else round(mean - deviations * spread, 6)
    kept = ~F.col("base_failed") & (F.col("log_ratio") >= F.lit(float(least)))
    return scored.drop("if_trusted", "if_new", "trusted").withColumn("kept", kept)
