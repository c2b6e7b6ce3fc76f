"""Token-id files compressed by a grammar, readable at any position.

Documents are encoded in ascending ``doc_id`` order and cut into shards of about
a million ids. In each shard, frequent neighbouring ids are replaced by new
symbols, again and again (Re-Pair); the file keeps the rules, the length that
each rule expands to, and the remaining symbols. The lengths locate any id
without expanding what lies before it. Shards are rows of a Parquet table.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.words import as_list, gather, slices, sums, words_of

SHARD_IDS = 1_000_000
KEPT_WORDS = 1_000_000
#: Most rules made in one pass over a shard, and the least count that earns a rule.
PASS_RULES, LEAST_COUNT = 2000, 16

SHARDS = (
    "part int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_symbols array<int>, doc_tokens array<int>, "
    "first_rule int, rules binary, rule_lengths binary, symbols binary"
)


class _Letters(dict):
    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, letter: str) -> str:
        found = self[letter] = "".join(piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(letter))
        return found


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that drops white space; words are encoded once."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        ids = self._encode
        if ids(" a\n\tb ") != ids("a") + ids("b"):
            raise ValueError("this tokenizer keeps white space; words can't be encoded alone")
        #: Ways to have fewer different words, where they don't change the ids.
        self.folds_case = ids("AbC") == ids("abc")
        self.cuts_stops = ids("ab, cd.") == ids("ab , cd .")
        #: A letter as the merge model sees it; a word of letters is one piece, so the model can take it as it is.
        self.letters = _Letters(self.tokenizer.pre_tokenizer)
        self.plain_words = self.folds_case and all(ids(w) == self._merge(w) for w in ("thereafter", "\u00e9t\u00e9", "\u0436\u0443\u043a"))
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merge(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word)))]

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            low = word.lower()
            if self.plain_words and low.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
                self.known[word] = array("I", self._merge(low)).tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        special = pc.any(pc.match_substring(texts, "<|")).as_py()  # names of special tokens are told by their case
        if self.cuts_stops:
            texts = pc.replace_substring_regex(texts, r"([A-Za-z])([.,])(\s|$)", r"\1 \2\3")
        words = words_of(texts, lower=self.folds_case and not special)
        names = as_list(words.vocabulary)
        if not len(words.codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self._learn([w for w in names if w not in self.known])
        each = [self.known[w] for w in names]
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        return gather(np.frombuffer(b"".join(each), np.uint32), lengths, words.codes), sums(lengths[words.codes], words.starts)


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def _short(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def compress(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Replaces pairs until none is left that occurs ``LEAST_COUNT`` times; no pair crosses a position marked in ``last`` (the end of a document).

    Returns the symbols, which of them end a document, the first rule's symbol
    and the rules, each a pair of symbols. One pass replaces many pairs at once:
    those taken together never share a symbol as one's end and another's start,
    so their occurrences can't overlap.
    """
    symbols, first = ids.astype(np.uint64), int(ids.max()) + 1 if len(ids) else 0
    rules: list[tuple[int, int]] = []
    live = np.ones(len(symbols), bool)  # pairs that may be frequent: those that were, and those made by the last pass
    while len(symbols) > 1:
        where = np.flatnonzero(live[:-1] & ~last[:-1])
        pairs = (symbols[where] << np.uint64(32)) | symbols[where + 1]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))) if len(ordered) else np.zeros(1, int)
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        frequent = np.zeros(1 << 20, bool)  # by a short hash, which all places of a pair share
        frequent[_short(ordered[edges[often]])] = True
        live[where] = frequent[_short(pairs)]
        often = often[np.argsort(-counts[often], kind="stable")][: 4 * PASS_RULES]
        starts, ends, chosen = set(), set(), []
        for pair in ordered[edges[often]].tolist():
            a, b = pair >> 32, pair & 0xFFFFFFFF
            if a in ends or b in starts:
                continue
            starts.add(a)
            ends.add(b)
            chosen.append(pair)
            if len(chosen) == PASS_RULES:
                break
        if not chosen:
            break
        codes = np.array(sorted(chosen), np.uint64)
        can_start, can_end = np.zeros((2, first + len(rules)), bool)
        can_start[list(starts)] = can_end[list(ends)] = True
        fits = can_start[symbols[where]] & can_end[symbols[where + 1]]
        at, pairs = where[fits], pairs[fits]
        rule = np.searchsorted(codes, pairs).clip(max=len(codes) - 1)
        hit = codes[rule] == pairs
        at, rule = at[hit], rule[hit]
        run = np.concatenate(([True], np.diff(at) != 1))  # a pair of equal ids overlaps itself: take every other
        step = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        at, rule = at[step % 2 == 0], rule[step % 2 == 0]
        symbols[at] = rule.astype(np.uint64) + np.uint64(first + len(rules))
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        last[at] = last[at + 1]
        made = at - np.arange(len(at))
        symbols, last, live = symbols[keep], last[keep], live[keep]
        live[made] = live[np.maximum(made - 1, 0)] = True
        rules += [(c >> 32, c & 0xFFFFFFFF) for c in codes.tolist()]
    return symbols.astype(np.uint32), last, first, np.array(rules, np.uint32).reshape(-1, 2)


def rule_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; a rule only names earlier ones."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - first] if a >= first else 1) + (lengths[b - first] if b >= first else 1))
    return np.array(lengths, np.uint32)


class Shard:
    """A shard as read from its file."""

    def __init__(self, first_rule: int, rules: bytes, lengths: bytes, symbols: bytes):
        self.first = first_rule
        self.rules = np.frombuffer(rules, np.uint32).reshape(-1, 2).tolist()
        self.symbols = np.frombuffer(symbols, np.uint32)
        own = np.frombuffer(lengths, np.uint32)
        size = np.ones(len(self.symbols), np.int64)
        made = self.symbols >= first_rule
        size[made] = own[self.symbols[made] - first_rule]
        self.ends = np.cumsum(size)
        self._known: dict[int, bytes] = {}

    def expand(self, symbol: int) -> bytes:
        """The ids of a symbol as little-endian unsigned 32-bit integers."""
        found = self._known.get(symbol)
        if found is None:
            if symbol < self.first:
                found = symbol.to_bytes(4, "little")
            else:
                a, b = self.rules[symbol - self.first]
                found = self.expand(a) + self.expand(b)
            self._known[symbol] = found
        return found

    def all_ids(self) -> np.ndarray:
        """Ids of the whole shard; each rule is expanded once."""
        rules = [self.expand(self.first + k) for k in range(len(self.rules))]
        values = np.concatenate((np.arange(self.first, dtype=np.uint32), np.frombuffer(b"".join(rules), np.uint32)))
        lengths = np.concatenate((np.ones(self.first, np.int64), np.fromiter(map(len, rules), np.int64, len(rules)) // 4))
        return gather(values, lengths, self.symbols)

    def counts(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each document has, given its number of symbols."""
        return np.diff(np.concatenate(([0], self.ends))[np.cumsum(symbols)], prepend=0)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard; only the symbols that hold them are expanded."""
        a, b = np.searchsorted(self.ends, [start, max(start, stop - 1)], "right")
        data = b"".join(map(self.expand, self.symbols[a : b + 1].tolist()))
        skip = start - (int(self.ends[a - 1]) if a else 0)
        return np.frombuffer(data, np.uint32)[skip : skip + stop - start]


def write_token_files(docs: DataFrame, content: str, path: str, end_id: int) -> None:
    """Encodes every whole text of ``docs (doc_id, text)`` and writes the shards to ``path``.

    ``content`` is a tokenizer file's JSON; ``end_id`` follows each document.
    Null and empty texts give the end id alone. Rows with equal ``doc_id`` stay
    apart, in no fixed order. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = _tokenizer(sent.value), TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for rows in slices(batch):
                ids, counts = tokenizer.encode_all(rows["text"])
                held.append((rows["doc_id"].to_pylist(), np.insert(ids, np.cumsum(counts), end_id), counts + 1))
                if sum(len(h[1]) for h in held) >= SHARD_IDS:
                    yield _shard(part, start, held)
                    start += sum(len(h[1]) for h in held)
                    held = []
        if held:
            yield _shard(part, start, held)

    ordered = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARDS).write.parquet(path)


def _shard(part: int, start: int, held: list) -> pa.RecordBatch:
    doc_ids = [d for h in held for d in h[0]]
    ids, counts = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
    last = np.zeros(len(ids), bool)
    last[np.cumsum(counts) - 1] = True
    symbols, last, first, rules = compress(ids, last)
    ends = np.flatnonzero(last) + 1
    row = {
        "part": part, "start": start, "n_ids": len(ids), "doc_ids": doc_ids, "doc_symbols": np.diff(ends, prepend=0).tolist(),
        "doc_tokens": counts.tolist(), "first_rule": first, "rules": rules.tobytes(),
        "rule_lengths": rule_lengths(first, rules).tobytes(), "symbols": symbols.tobytes(),
    }
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # One row of two numbers for each task that wrote, so this side stays small.
    shards = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["first_rule"], row["rules"], row["rule_lengths"], row["symbols"])
                ids, counts = shard.all_ids(), shard.counts(np.array(row["doc_symbols"]))
                ends = np.concatenate(([0], np.cumsum(counts)))
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]), pa.array(counts), texts.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
