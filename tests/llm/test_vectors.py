import math
import random

import numpy as np

from panelcast.llm import vector_codes


def nearest_by_trying_all(part, book):
    found = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
    return found.index(min(found)), min(found)


def codes_of(vectors, rounds=2, parts=16):
    """The definition in plain Python: every part against every entry."""
    width = len(vectors[0]) // parts
    cut = [[[math.floor(256 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:64]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut:
                groups.setdefault(nearest_by_trying_all(v[p], books[p])[0], []).append(v[p])
            for k, members in groups.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest_by_trying_all(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, [(bytes(k for k, _ in f), sum(e for _, e in f)) for f in found]


def test_codes_match_trying_all_entries(spark):
    # Coarse steps make many entries equally near; some rows are unusable.
    rng = random.Random(4)
    vectors = [[rng.choice((-1, 1)) * rng.randrange(6) / 256 for _ in range(32)] for _ in range(700)]
    rows = [(k, v, k % 3 or None) for k, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [0.5] * 31 + [None], 1), (-3, [0.5] * 31 + [float("nan")], 1), (-4, [0.5] * 31 + [float("-inf")], 1), (-5, [], 1), (900, [0.1] * 48, 1), (901, [0.1] * 5, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").withColumnRenamed("label", "error").repartition(5)
    books = vector_codes.train(df)
    expected, codes = codes_of(vectors)
    assert books.tolist() == expected
    found = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode(df, books).collect()}
    assert found == dict(enumerate(codes))
    whole = vector_codes.decode([c for c, _ in codes], books)
    assert [int(e) for e in ((np.floor(np.array(vectors) * 256) - whole) ** 2).sum(axis=1)] == [e for _, e in codes]


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert vector_codes.encode(none, vector_codes.train(none)).collect() == []
