"""Lines that recur across documents, found with a log-template tree of fixed depth.

A line's leaf is its number of tokens and its first three tokens, with tokens
that hold a digit, an address or a link read as a variable field (unless most
of the line is such). Lines of one leaf that agree in nearly all fields are
linked, and linked lines form a template. So a leaf holds any number of
templates, and lines that fit none of them change nothing.

Two lines that may differ in ``k`` fields agree on at least one of ``k + 1`` parts
of their fields. Only different lines with a part in common are compared.

A template recurs when it stands in several documents. Short lines recur by
chance as well, so they have to be equal and to stand in more documents, the
more the shorter they are. Short lines without a letter, such as rules and
closing brackets, give a text its form and stay.

All documents but that with the smallest ``doc_id`` lose the lines of a recurring
template. A group of near-duplicates counts as one document: a template has to
stand in other documents too, and then all members lose it alike. So copies stay
copies, and their removal still finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import linked_within_groups, whole_groups
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.storage import stored
from panelcast.llm.words import SMALL_SLICE, mix, slices, sums, words_of

DEPTH, FIELDS = 3, 16
BLOCK_LINES = 10_000
VARIABLE = r"[0-9]|@|://|^www\."


def _lines(long_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SMALL_SLICE):
                lists = pc.split_pattern(pc.fill_null(part["text"].cast(pa.large_string()), ""), "\n")
                starts = lists.offsets.to_numpy()
                words = words_of(lists.flatten())
                variable = pc.match_substring_regex(words.vocabulary, VARIABLE).to_numpy(zero_copy_only=False)[words.codes]
                letters = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False)[words.codes]
                token, owner, n = words.hashes()[words.codes], words.owners, words.counts
                token[variable & (2 * sums(variable.astype(np.int64), words.starts) <= n)[owner]] = 0
                place = np.arange(len(token)) - words.starts[owner]
                leaf = mix(n.astype(np.uint64))
                for k in range(DEPTH):
                    has = n > k
                    leaf[has] = mix(leaf[has] + token[words.starts[:-1][has] + k])
                # Tokens of a field are summed with their places mixed in; up to 16 tokens, a field is a token.
                field = owner * FIELDS + place * np.minimum(FIELDS, n[owner]) // n[owner]
                fields = np.zeros(len(n) * FIELDS, np.uint64)
                np.add.at(fields, field, mix(token + place.astype(np.uint64) + np.uint64(1)))
                fields = fields.reshape(-1, FIELDS)
                line = leaf.copy()
                for k in range(FIELDS):
                    line = mix(line + fields[:, k])
                text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                told = np.flatnonzero((n >= long_words) | (sums(letters.astype(np.int64), words.starts) > 0))
                short = (fields[told] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(text[told])), pa.array((np.arange(len(n)) - starts[text])[told].astype(np.int32)),
                        pa.array(n[told].astype(np.int32)), pa.array(leaf[told].view(np.int64)), pa.array(line[told].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(told) + 1, dtype=np.int32) * FIELDS), pa.array(short.ravel())),
                    ],
                    ["doc_id", "place", "n_words", "leaf", "line", "fields"],
                )

    return run


def _parts(constant: float):
    """A key for each part of a line's fields; there is one part more than fields may differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, fields = batch["leaf"].to_numpy().view(np.uint64), batch["fields"].flatten().to_numpy().view(np.uint32).reshape(-1, FIELDS)
            used = np.minimum(FIELDS, batch["n_words"].to_numpy())
            slack = used - np.ceil(constant * used).astype(np.int32)
            for part in range(int(slack.max(initial=0)) + 1):
                own = np.flatnonzero((slack > 0) & (slack >= part))
                key = mix(leaf[own] + np.uint64(part))
                for k in range(FIELDS):
                    inside = k % (slack[own] + 1) == part
                    key[inside] = mix(key[inside] + fields[own[inside], k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["line"].take(pa.array(own)), pa.array(slack[own])], ["part", "line", "slack"])

    return run


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group, links each line to the first that it reaches over lines that differ in at most ``slack`` fields."""
    for table, starts in whole_groups(batches, ["part", "i", "j"]):
        lines, slack = table["line"].to_numpy(), table["slack"].to_numpy()
        fields = table["fields"].combine_chunks().flatten().to_numpy().reshape(-1, FIELDS)
        a, b = [], []
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(lines)]):
            left = np.arange(start, stop)
            while len(left) > 1:
                first, left = left[0], left[1:]
                reached = [first]
                while reached and len(left):
                    near = (fields[left] != fields[reached.pop()]).sum(axis=1) <= slack[start]
                    reached += left[near].tolist()
                    a.append(left[near])
                    b.append(np.full(len(a[-1]), first))
                    left = left[~near]
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(lines[np.concatenate(a)]), pa.array(lines[np.concatenate(b)])], ["a", "b"])


def _templates(lines: DataFrame, constant: float) -> DataFrame:
    """``(line, template)`` of every line that is linked with a different one."""
    spread = lines.groupBy("leaf").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low != high").select("leaf")
    varied = stored(lines.join(spread, "leaf").select("line", "leaf", "n_words", "fields").dropDuplicates(["line"]), "varied-lines")
    parts = varied.mapInArrow(_parts(constant), "part bigint, line bigint, slack int")
    shared = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = parts.join(shared, "part").join(varied.select("line", "fields"), "line")
    met = met.withColumn("blocks", F.col("n") / BLOCK_LINES).drop("n")
    return linked_within_groups(met, "part", "line", _alike).toDF("line", "template")


def _recurring(lines: DataFrame, owner: str) -> DataFrame:
    """``lines`` whose template stands in at least ``least`` owners, and ``first_doc``, the smallest of these."""
    common = lines.groupBy("template").agg(F.min(owner).alias("first_doc"), F.max(owner).alias("last"), F.count(F.lit(1)).alias("n"), F.max("least").alias("need"))
    common = common.where("first_doc < last and n >= need")
    # Two owners are told by the smallest and largest id; only templates that need more have theirs counted.
    counted = lines.where("least > 2").join(common.where("need > 2").select("template"), "template")
    counted = counted.select("template", owner).distinct().groupBy("template").agg(F.count(F.lit(1)).alias("owners"))
    common = common.join(counted, "template", "left").where("need <= 2 or owners >= need")
    return lines.join(common.select("template", "first_doc"), "template")


def recurring_lines(docs: DataFrame, least_docs: int = 2, long_words: int = 8, constant: float = 0.75) -> DataFrame:
    """``(doc_id, place, n_words, least, template, first_doc)`` of every line that recurs.

    ``place`` counts a text's lines from 0. ``least_docs`` documents have to hold a
    line of ``long_words`` words or more; one of half as many words needs four times
    the documents; ``least`` is that number. ``constant`` is the share of fields in
    which two long lines must agree to be linked.
    """
    schema = "doc_id bigint, place int, n_words int, leaf bigint, line bigint, fields array<int>"
    lines = stored(docs.selectExpr("cast(doc_id as bigint) doc_id", "text").where("doc_id is not null").mapInArrow(_lines(long_words), schema), "lines")
    named = _templates(lines.where(F.col("n_words") >= long_words), constant)
    keyed = lines.drop("leaf", "fields").join(named, "line", "left").withColumn("template", F.coalesce("template", "line")).drop("line")
    return _recurring(keyed.withColumn("least", F.ceil(least_docs * F.pow(F.greatest(F.lit(1.0), long_words / F.col("n_words")), F.lit(2)))), "doc_id")


def drop_recurring_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Columns of these two names are replaced. Null texts have no lines and stay
    null. ``n_chars``, where present, is not recomputed here. Repeated rows come
    back repeated, each treated alike; rows without a ``doc_id`` stay whole.
    """
    groups = near_duplicates(docs.where("doc_id is not null")).where("not kept").select("doc_id", "component_id").distinct()
    found = recurring_lines(docs, **limits).drop("first_doc").join(groups, "doc_id", "left")
    found = stored(found.withColumn("owner", F.coalesce("component_id", "doc_id")), "recurring-lines")
    gone = _recurring(found, "owner").where("owner != first_doc")
    gone = gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("_places")).withColumnRenamed("doc_id", "_doc_id")
    out = docs.join(gone, F.col("doc_id") == F.col("_doc_id"), "left").withColumn("_lines", F.split("text", "\n", -1))
    out = out.withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0))).withColumn("n_dropped", F.coalesce(F.size("_places"), F.lit(0)))
    # What stands between one dropped line and the next is taken as a whole.
    before, after = F.concat(F.array(F.lit(-1)), "_places"), F.concat("_places", F.array("n_lines"))
    kept = F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice("_lines", a + 2, b - a - 1))), "\n")
    return out.withColumn("text", F.when(F.col("_places").isNotNull(), kept).otherwise(F.col("text"))).drop("_doc_id", "_places", "_lines")
