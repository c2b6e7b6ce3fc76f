"""Short codes for vectors: a codebook per part, searched in order of component sums.

A vector is scaled to integers and cut into equal consecutive parts. Each part is
named by the nearest entry of its codebook. Since the squared distance of two
parts is at least the squared gap of their component sums over their width,
entries are sorted by that sum and tried outward from the part's own sum, until
the gap alone is more than the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Larger components would overflow 64-bit distances.
LARGEST = 65_536
SLICE_ROWS = 4096


def nearest(values: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry and its squared distance for ``values (rows, parts, width)``; ties go to the lower entry.

    ``books`` has the shape ``(parts, entries, width)``. Both hold integers.
    """
    rows, parts, width = values.shape
    order = np.argsort(books.sum(axis=2), axis=1, kind="stable")
    sums = np.take_along_axis(books.sum(axis=2), order, axis=1)
    own = values.sum(axis=2)
    start = np.stack([np.searchsorted(sums[p], own[:, p]) for p in range(parts)], axis=1).ravel()
    points, own, part = values.reshape(-1, width), own.ravel(), np.tile(np.arange(parts), rows)
    best, entry = np.full(len(own), 2**62 // width), np.full(len(own), books.shape[1])
    ahead = {1: np.arange(len(own)), -1: np.arange(len(own))}
    for away in range(books.shape[1]):
        for side in (1, -1):
            at = ahead[side]
            place = start[at] + away if side > 0 else start[at] - 1 - away
            inside = (place >= 0) & (place < books.shape[1])
            at, place = at[inside], place[inside]
            near = (sums[part[at], place] - own[at]) ** 2 <= best[at] * width
            at, place = at[near], place[near]
            tried = order[part[at], place]
            distance = ((points[at] - books[part[at], tried]) ** 2).sum(axis=1)
            better = (distance < best[at]) | ((distance == best[at]) & (tried < entry[at]))
            best[at[better]], entry[at[better]] = distance[better], tried[better]
            ahead[side] = at
        if not len(ahead[1]) and not len(ahead[-1]):
            break
    return entry.reshape(rows, parts), best.reshape(rows, parts)


def usable(vectors: DataFrame, column: str = "embedding", parts: int = PARTS) -> DataFrame:
    """Rows whose vector cuts into equal parts and holds only finite components up to ``LARGEST`` in size."""
    sound = F.forall(column, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))  # NaN is above every number
    return vectors.where((F.size(column) > 0) & (F.size(column) % parts == 0) & sound)


def _integers(batches: Iterator[pa.RecordBatch], column: str, width: int, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            flat = part[column].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, np.floor(flat * SCALE).astype(np.int64).reshape(part.num_rows, parts, width)


def train(vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of shape ``(parts, entries, width)`` for ``vectors (vec_id, column)``.

    They start as the parts of the vectors with the smallest ``vec_id``. Each round
    replaces every entry by the mean, rounded down, of the parts nearest to it.
    All vectors take part in every round; per task, only sums leave it. Vectors that
    are not ``usable``, or not as long as the first one, are left out. Without vectors, the
    books have no entries.
    """
    vectors = usable(vectors, column, parts).select("vec_id", column)
    first = lambda df: [r[0] for r in df.orderBy("vec_id", column).limit(entries).select(column).collect()]
    seeds = first(vectors)
    if not seeds:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(seeds[0])
    vectors = vectors.where(F.size(column) == size)
    if any(len(s) != size for s in seeds):
        seeds = first(vectors)
    width = size // parts
    books = np.floor(np.array(seeds, np.float64) * SCALE).astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        totals, counts = _sums(vectors.select(column), column, books)
        used = counts > 0
        books[used] = totals[used] // counts[used][:, None]
    return books


def _sums(vectors: DataFrame, column: str, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per part and entry, the sum and the number of the parts nearest to it."""
    parts, entries, width = books.shape
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for _, values in _integers(batches, column, width, parts):
            code = (nearest(values, sent.value)[0] + np.arange(parts) * entries).ravel()
            np.add.at(totals, code, np.column_stack((values.reshape(-1, width), np.ones(len(code), np.int64))))
        cell, total = np.arange(totals.size), totals.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(cell[total != 0]), pa.array(total[total != 0])], ["cell", "total"])

    found = vectors.mapInArrow(run, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(parts * entries * (width + 1), np.int64)
    out[found["cell"].to_numpy()] = found["total"].to_numpy()
    out = out.reshape(parts, entries, width + 1)
    return out[..., :width], out[..., width]


def encode(vectors: DataFrame, books: np.ndarray, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, a byte per part, and ``error``, the squared distance to the coded vector.

    The vector itself and input columns of these two names go. Vectors that the books don't fit are
    left out, as in ``train``; repeated rows come back repeated. Books hold at most 256 entries.
    """
    parts, _, width = books.shape
    vectors = usable(vectors, column, parts).where(F.size(column) == parts * width).drop("code", "error")
    sent = vectors.sparkSession.sparkContext.broadcast(books)
    kept = [c for c in vectors.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _integers(batches, column, width, parts):
            code, error = nearest(values, sent.value)
            codes = pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), codes, pa.array(error.sum(axis=1))], [*kept, "code", "error"])

    schema = vectors.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    return vectors.mapInArrow(run, schema)


def decode(codes: list[bytes], books: np.ndarray) -> np.ndarray:
    """The scaled vectors that codes stand for."""
    entry = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, len(books))
    return books[np.arange(len(books)), entry].reshape(len(entry), -1)
