"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a text, the encoding of that prefix ends in exactly one
token. A token can end prefix ``i`` only if it is compatible with the token that
ends the prefix before it, which is known already. So one pass over the text
stores a last token per prefix, and from that table:

* the encoding of any prefix is read by walking back,
* appending text continues the pass and leaves what is stored as it is,
* an edit keeps everything before it,
* texts that begin alike share the table of their beginning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

KEPT_PAIRS = 300_000


class Vocabulary:
    """Mergeable tokens by rank. Works alike on ``bytes`` and on ``str``.

    ``unknown`` gives the number of tokens that a symbol outside the vocabulary
    costs; such a symbol merges with nothing.
    """

    def __init__(self, ranks: dict, unknown: Callable | None = None):
        self.ranks = ranks
        self.unknown = unknown
        self._fits: dict = {}
        lengths: dict = {}
        for token in ranks:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        #: Lengths of the tokens that end in given three symbols, longest first.
        self._lengths = {end: (*sorted(found, reverse=True), 2, 1) for end, found in lengths.items()}

    def merge(self, text) -> list:
        """The defining procedure: merge the leftmost pair of lowest rank until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = self.ranks.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank < best):
                    best, at = rank, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, last, token) -> bool:
        """Whether ``token`` stays apart from ``last`` and whole when both are encoded together."""
        return self.merge(last + token) == ([last, token] if last else [token])

    def extend(self, text, last: list) -> list:
        """Adds to ``last`` the final token of every further prefix of ``text``; empty for an unknown symbol."""
        ranks, known, lengths = self.ranks, self._fits, self._lengths
        if len(known) > KEPT_PAIRS:
            known.clear()
        for end in range(len(last), len(text) + 1):
            for length in lengths.get(text[end - 3 : end] if end > 2 else None, (2, 1)):
                if length > end:
                    continue
                token = text[end - length : end]
                if token in ranks:
                    pair = last[end - length], token
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self.fits(*pair)
                    if fits:
                        last.append(token)
                        break
            else:
                if self.unknown is None:
                    raise ValueError(f"no token ends at {end}")
                last.append(text[:0])
        return last

    def encode(self, text) -> list:
        """The tokens of ``text``; an unknown symbol stands for itself."""
        return self.walk(text, self.extend(text, [text[:0]]), len(text))

    def encode_sorted(self, texts: Iterable) -> Iterator[list]:
        """The tokens of each text. A text keeps the part of the table that it shares with the text before, so sorted texts cost least."""
        last, before = [], None
        for text in texts:
            if before is None:
                last.append(text[:0])
            else:
                shared = 0
                for a, b in zip(before, text):
                    if a != b:
                        break
                    shared += 1
                del last[shared + 1 :]
            before = text
            yield self.walk(text, self.extend(text, last), len(text))

    @staticmethod
    def walk(text, last: list, end: int) -> list:
        out = []
        while end:
            token = last[end] or text[end - 1 : end]
            out.append(token)
            end -= len(token)
        return out[::-1]


class PrefixTable:
    """The last token of every prefix of a text that may grow or be edited."""

    def __init__(self, vocabulary: Vocabulary, text):
        self.vocabulary = vocabulary
        self.text = text
        self.last = vocabulary.extend(text, [text[:0]])

    def append(self, more) -> None:
        self.text += more
        self.vocabulary.extend(self.text, self.last)

    def replace(self, start: int, stop: int, new) -> None:
        """Re-encodes an edit; what is stored for the text before ``start`` is kept."""
        self.text = self.text[:start] + new + self.text[stop:]
        del self.last[start + 1 :]
        self.vocabulary.extend(self.text, self.last)

    def tokens(self, end: int | None = None) -> list:
        """The encoding of the prefix that ends at ``end``, the whole text by default."""
        return self.vocabulary.walk(self.text, self.last, len(self.text) if end is None else end)

    def counts(self) -> list[int]:
        """The number of tokens of every prefix, from the empty one on."""
        counts = [0]
        for end in range(1, len(self.last)):
            token = self.last[end]
            cost = 1 if token else self.vocabulary.unknown(self.text[end - 1 : end])
            counts.append(counts[end - (len(token) or 1)] + cost)
        return counts
