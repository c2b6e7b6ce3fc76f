"""Token counts of whole texts, and where to cut a text for a token budget.

The count of every prefix comes from the table of last tokens (``prefix_bpe``)
over a sentence-piece BPE vocabulary: spaces are marked, the text gets a leading
mark, no token goes on past a mark, and a character outside the vocabulary costs
one token per UTF-8 byte. So words are counted once per worker, and counts add up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.prefix_bpe import PrefixTable, Vocabulary
from panelcast.llm.words import slices, sums

MARK = "\u2581"
KEPT_WORDS = 500_000
WORD = re.compile(f"{MARK}+[^{MARK}]*")
LOOSE = f"  |^ | $|{MARK}"


def utf8_length(text: str) -> int:
    return len(text.encode())


class PieceCounter:
    """Counts the tokens of words; ``scores`` holds the pieces that merges can form."""

    def __init__(self, scores: dict[str, float]):
        if any(MARK in piece.lstrip(MARK) for piece in scores):
            raise ValueError("a piece goes on past a space; words can't be counted alone")
        ranks = {piece: -score for piece, score in scores.items()}
        self.vocabulary = Vocabulary(ranks, unknown=utf8_length)
        self.known: dict[str, int] = {}

    def prefixes(self, word: str) -> list[int]:
        """Tokens of each prefix of a marked word, from the empty one on."""
        return PrefixTable(self.vocabulary, word).counts()

    def count(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            n = sum(1 if t in self.vocabulary.ranks else utf8_length(t) for t in self.vocabulary.encode(word))
            if len(word) < 64:
                self.known[word] = n
        return n

    def counts(self, texts: pa.Array, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each text, and the characters of its longest prefix of whole words within ``limit`` tokens."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if pc.any(pc.match_substring_regex(texts, LOOSE)).as_py():
            marked = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts.to_pylist()]
            lists, mark = pa.array(marked, pa.large_list(pa.large_string())), ""
        else:  # each word has one mark before it
            lists, mark = pc.split_pattern(texts, " "), MARK
        found, starts = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
        names = [mark + w if w else w for w in found.dictionary.to_pylist()]
        if not names:
            return np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        codes = found.indices.to_numpy()
        tokens = np.fromiter(map(self.count, names), np.int64, len(names))[codes]
        chars = np.fromiter(map(len, names), np.int64, len(names))[codes]
        before = np.concatenate(([0], np.cumsum(tokens)))
        inside = before[1:] - np.repeat(before[starts[:-1]], np.diff(starts)) <= limit
        return sums(tokens, starts), np.maximum(sums(np.where(inside, chars, 0), starts) - 1, 0)


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(dict(pieces))


def read_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """Mergeable pieces and scores of a sentence-piece BPE model on this machine."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i))


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, float], ...], limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit, chars_within_limit)`` of every whole text.

    ``chars_within_limit`` is where to cut at a word's end so that at most
    ``limit`` tokens stay. Null and empty texts have no tokens. Repeated rows
    come back repeated; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(sent.value)
        for batch in batches:
            loose = pc.fill_null(pc.match_substring_regex(batch["text"], LOOSE), False)
            for part in chain(slices(batch.filter(loose)), slices(batch.filter(pc.invert(loose)))):
                size = pc.cast(pc.fill_null(pc.binary_length(part["text"]), 0), pa.int64())
                n, chars = counter.counts(part["text"], limit)
                columns = [part["doc_id"], size, pa.array(n), pa.array(n > limit), pa.array(chars)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within_limit"])

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, chars_within_limit bigint"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, schema)
