"""Words of whole texts as exact integer codes, one Arrow slice at a time.

A word is a run of characters other than ASCII white space. Strings are touched
once, by Arrow; everything after that works on NumPy arrays of word codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
#: For passes that hold many numbers for each word.
SMALL_SLICE = 1 << 20


@dataclass
class Words:
    """Words of several texts: text ``i`` owns ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, as_list(self.vocabulary.cast(pa.binary())), repeat(seed)), np.uint64, len(self.vocabulary))


def as_list(strings: pa.Array) -> list:
    """The strings as Python objects, made all at once; ``to_pylist`` makes a scalar for each first, which takes many times as long."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about ``max_bytes``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Splits texts into words; null and blank texts have none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    # Folded before the cast: Arrow's ascii_lower misreads a slice that was cast to large strings.
    lists = pc.ascii_split_whitespace((pc.ascii_lower(texts) if lower else texts).cast(pa.large_string()))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    offsets = offsets - offsets[0]
    if blank >= 0:
        keep = codes != blank
        offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
        codes = codes[keep]
    return Words(codes, offsets, encoded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the start of each text's runs.

    A shorter text with at least one word has one run: all its words.
    """
    n = words.counts
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    starts = np.concatenate(([0], np.cumsum(runs)))
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    at = np.arange(starts[-1]) + np.repeat(words.starts[:-1] - starts[:-1], runs)
    end = np.repeat(words.starts[1:], runs)
    hashed, out = words.hashes(seed)[words.codes], np.zeros(starts[-1], np.uint64)
    for k in range(size):
        inside = at + k < end
        out = mix(out + np.where(inside, hashed[np.where(inside, at + k, at)], np.uint64(k)))
    return out, starts


def distinct_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``windows``, each text's runs sorted and without repeats."""
    values, starts = windows(words, size)
    sets = [np.unique(values[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return np.concatenate(sets) if sets else values, np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[starts[1:]] - total[starts[:-1]]


def gather(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenates the pieces of ``values`` that ``codes`` name, piece ``i`` being ``lengths[i]`` long."""
    begin = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    ends = np.cumsum(taken)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[codes] - ends + taken, taken)]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes can reach over the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
