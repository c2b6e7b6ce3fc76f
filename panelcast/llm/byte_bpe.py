"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the tokenizer's split pattern, and each piece is
encoded through a table of last tokens per byte prefix (``prefix_bpe``). Texts
repeat their words, so each worker encodes a span (a word with the white space
before it) once and reuses its ids.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from panelcast.llm.prefix_bpe import Vocabulary
from panelcast.llm.storage import in_small_batches
from panelcast.llm.words import gather, slices

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# All characters with the Unicode property White_Space.
SPACE = r"\x{9}-\x{d} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
KEPT_SPANS = 300_000
#: Spans and pieces of so many characters seldom come again and are not kept.
LONG_SPAN = 64
#: Decoding needs several times the memory of the ids, so it takes few documents at a time.
DECODED_ROWS = 256


def read_ranks(content: str) -> dict[bytes, int]:
    """Token ranks from a rank file: one base64 token and its rank a line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Encodes text spans to ids; keeps the ids of spans it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.vocabulary = Vocabulary(ranks)
        self.pieces = regex.compile(pattern)
        space = regex.sub(r"\\x\{(\w+)\}", lambda m: "\\u" + m[1].zfill(4), SPACE)
        self.spans = regex.compile(f"[{space}]*[^{space}]+|[{space}]+")
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _learn(self, spans: Iterable[str]) -> None:
        """Encodes the spans that are not known yet. Their new pieces go in order, as neighbours begin alike."""
        cut = {s: self.pieces.findall(s) for s in spans if s not in self.known}
        new = sorted((p.encode(), p) for p in {p for pieces in cut.values() for p in pieces} if p not in self.words)
        for (_, piece), tokens in zip(new, self.vocabulary.encode_sorted(b for b, _ in new)):
            self.words[piece] = array("i", [self.ranks[t] for t in tokens]).tobytes()
        for span, pieces in cut.items():
            self.known[span] = b"".join([self.words[p] for p in pieces])
        for _, piece in new:
            if len(piece) >= LONG_SPAN:
                del self.words[piece]

    def _ids(self, spans: list[str]) -> list[bytes]:
        self._learn(spans)
        found = [self.known[s] for s in spans]
        for span in spans:
            if len(span) >= LONG_SPAN:
                self.known.pop(span, None)
        return found

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of each text. A piece never crosses the end of a span, so spans are encoded alone."""
        if len(self.known) > KEPT_SPANS:
            self.known.clear()
            self.words.clear()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        loose = pc.match_substring_regex(texts, f"[{SPACE}][{SPACE}]")
        if pc.any(loose).as_py():
            lists = pa.array([self.spans.findall(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
            spans = lists.flatten().dictionary_encode()
            codes, starts, names = spans.indices.to_numpy(), lists.offsets.to_numpy(), spans.dictionary.to_pylist()
        else:  # single spaces only: cut at them; all but a text's first span begin with the space
            lists = pc.split_pattern(texts, " ")
            spans = lists.flatten().dictionary_encode()
            starts = lists.offsets.to_numpy()
            firsts = spans.dictionary.take(spans.indices.take(pa.array(starts[:-1]))).to_pylist()
            names = [f" {w}" for w in spans.dictionary.to_pylist()]
            codes = spans.indices.to_numpy().copy()
            codes[starts[:-1]] = len(names) + np.arange(len(firsts))
            names += firsts
        if not names:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        each = self._ids(names)
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        ids = gather(np.frombuffer(b"".join(each), np.int32), lengths, codes)
        ends = np.concatenate(([0], np.cumsum(lengths[codes])))[starts]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of each token, by rank."""
        tokens = np.full(max(self.ranks.values()) + 1, b"", object)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        lists = pc.fill_null(ids, pa.scalar([], ids.type))
        found = self.tokens.take(lists.flatten())
        lengths = pc.list_value_length(lists).to_numpy()
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[np.concatenate(([0], np.cumsum(lengths)))]
        decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.tobytes()), found.buffers()[2]])
        return decoded.cast(pa.binary())


@lru_cache(maxsize=2)
def _tokenizer(content: str, pattern: str) -> ByteBpe:
    """One per worker process, so that spans encoded for one task serve the next."""
    return ByteBpe(read_ranks(content), pattern)


def rank_file(path: str) -> str:
    """The content of a rank file on this machine."""
    with open(path, encoding="ascii") as f:
        return f.read()


def encode(docs: DataFrame, content: str, pattern: str = PATTERN) -> DataFrame:
    """``(doc_id, ids)``: token ids of every whole text, without special tokens.

    ``content`` is a rank file's text. Null and empty texts have no ids.
    Repeated rows come back repeated; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value, pattern)
        for batch in batches:
            yield from _encoded(batch, tokenizer)

    return in_small_batches(docs).selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def _alike(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of rows that hold runs of white space, and slices of rows that don't."""
    for part in slices(batch):
        loose = pc.fill_null(pc.match_substring_regex(part["text"], f"[{SPACE}][{SPACE}]"), False)
        for chosen in (loose, pc.invert(loose)):
            if pc.any(chosen).as_py():
                yield part.filter(chosen)


def decode(encoded: DataFrame, content: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids decode to no bytes."""
    sent = encoded.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decoded(batch, _tokenizer(sent.value, PATTERN))

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def round_trip(docs: DataFrame, content: str, pattern: str = PATTERN) -> DataFrame:
    """``(doc_id, ids, decoded)``: as ``encode`` and then ``decode``, in one worker process instead of two."""
    sent = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value, pattern)
        for batch in batches:
            for encoded in _encoded(batch, tokenizer):
                yield from _decoded(encoded, tokenizer)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def _encoded(batch: pa.RecordBatch, tokenizer: ByteBpe) -> Iterator[pa.RecordBatch]:
    for part in _alike(batch):
        yield pa.RecordBatch.from_arrays([part["doc_id"], tokenizer.encode_all(part["text"])], ["doc_id", "ids"])


def _decoded(batch: pa.RecordBatch, tokenizer: ByteBpe) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, DECODED_ROWS):
        part = batch.slice(start, DECODED_ROWS)
        yield pa.RecordBatch.from_arrays([*part.columns, tokenizer.decode_all(part["ids"])], [*part.schema.names, "decoded"])
