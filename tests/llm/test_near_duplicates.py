import random
import re

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import near_duplicates, recurring_lines
from panelcast.llm.components import connected_components, linked_within_groups
from panelcast.llm.near_duplicates import minhash, odd_sketches, sketch_limit
from panelcast.llm.storage import stored


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size=5):
    """Every pair compared, then the smallest id that each document reaches."""
    sets = {d: shingles(t, size) for d, t in rows}
    low = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {d: (len(sets[d]), low[d], low[d] == d) for d in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("size", [4, 5])
def test_odd_rows_match_all_pairs(docs, rows, size):
    found = near_duplicates.near_duplicates(docs, shingle_words=size)
    assert found.count() == len(rows)
    assert result(found) == groups([r[:2] for r in rows], size)


def test_drifting_copies_match_all_pairs_in_blocks(spark, monkeypatch):
    # Made-up copies that drift apart: neighbours are alike, the ends are not.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    rng, text, rows = random.Random(5), [f"w{k}" for k in range(90)], []
    for k in range(60):
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = f"v{rng.randrange(10**6)}"
        rows.append((rng.randrange(10**9), " ".join(text)))
    assert result(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))) == groups(rows)


def test_texts_of_many_megabytes_in_one_partition(spark):
    # Upper-case letters, and far more text than workers take at once.
    rng, rows = random.Random(11), []
    for k in range(12):
        words = [f"W{rng.randrange(10**6)}" for _ in range(90_000)]
        rows.append((2 * k, " ".join(words)))
        words[:: 40 if k % 2 else 7] = ["x"] * len(words[:: 40 if k % 2 else 7])
        rows.append((2 * k + 1, " ".join(words).lower()))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    assert result(near_duplicates.near_duplicates(docs)) == groups(rows)


def test_a_large_group_with_outliers_in_blocks(spark, monkeypatch):
    # Made-up copies of one text; some resemble only each other, some only one member.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 20)
    rng, base = random.Random(12), [f"w{k}" for k in range(200)]
    rows = []
    for k in range(300):
        text = list(base)
        text[k % 200] = f"own{k}"
        if k % 30 == 0:
            text[20:26] = [f"far{k % 60}x{j}" for j in range(6)]
            text[100:112] = [f"off{k}x{j}" for j in range(12)]
        rows.append((rng.randrange(10**9), " ".join(text)))
    assert result(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))) == groups(rows)


def test_no_rows(no_docs):
    assert near_duplicates.near_duplicates(no_docs).collect() == []


def test_sketches_tell_similar_sets_apart():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 2**63, 500, dtype=np.uint64)
    differ = {}
    for share in (0.8, 0.3):
        kept = round(500 * 2 * share / (1 + share))
        other = np.concatenate((one[:kept], rng.integers(0, 2**63, 500 - kept, dtype=np.uint64)))
        a, b = odd_sketches(minhash(np.concatenate((one, other)), np.array([0, 500, 1000])))
        differ[share] = int(np.bitwise_count(a ^ b).sum())
    assert differ[0.8] <= sketch_limit(80) < differ[0.3]


@pytest.mark.parametrize("links, expected", [([], {}), ([(1, 1), (None, 2)], {}), ([(k, k + 1) for k in range(1, 40)] + [(90, 80), (80, 90)], {k: 1 for k in range(1, 41)} | {80: 80, 90: 80})])
def test_components(spark, links, expected):
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == expected


@pytest.mark.parametrize("passed", [near_duplicates._signatures(5), recurring_lines._lines(8)])
def test_a_pass_over_words_takes_a_megabyte_of_text_at_a_time(passed):
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(30)), "text": [f"{k} some words again " * 5000 for k in range(30)]})
    parts = [set(part["doc_id"].to_pylist()) for part in passed(iter([batch]))]
    assert set().union(*parts) == set(range(30)) and max(map(len, parts)) * len(batch["text"][0].as_py()) <= 2**20


def test_members_of_groups_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def chained(batches):
        for batch in batches:
            ids = batch["id"]
            yield pa.RecordBatch.from_arrays([ids.slice(1), ids.slice(0, max(len(ids) - 1, 0))], ["a", "b"])

    members = spark.range(100).selectExpr("1L g", "id", "3 blocks").mapInArrow(counted, "g bigint, id bigint, blocks int")
    assert {r.component for r in linked_within_groups(members, "g", "id", chained).collect()} == {0}
    assert seen.value == 100


def test_whole_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('some text ', 500) text")
    found = [r["size"] for r in stored(texts.mapInArrow(sizes, "size bigint"), "sizes").collect()]
    assert sum(found) >= 15_000_000 and max(found) < 4_100_000
