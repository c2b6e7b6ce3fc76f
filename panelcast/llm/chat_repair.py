"""Cheapest repair of a conversation's structure, with an audit of every edit.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Turns may be kept (K), given the role that fits (R) or
deleted (D), and empty turns may be inserted (I). A dynamic program goes through
the turns and keeps, for each state that the repaired part can end in, the cheapest
edits so far; among equally cheap ones, the first in ASCII order.

Edit sequences share their beginnings: each is a node that links to the one
before it, to ancestors at distances 1, 2, 4 and so on, and holds a rolling hash.
Two sequences are compared by searching for their longest common beginning over
these links; equal hashes are then verified edit by edit. What all live sequences
share is final. It is written out and forgotten, so long conversations need little
more memory than short ones.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FITTING = {0: "user", 1: "user", 2: "assistant", 3: "user"}
SOUND = (0, 3)
#: From any state, any other can be made up for at less than this cost, so dearer ones are dropped.
SLACK = 10
SETTLE_TURNS = 2000
BASE, PRIME = 911_382_323, (1 << 61) - 1

REPAIRED = "conv_id bigint, place bigint, edit string, role string, text string"
AUDIT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


class Edits:
    """A sequence of edits: the last one and links to the sequences it continues."""

    __slots__ = ("depth", "edit", "digest", "up")

    def __init__(self, edit: str = "", before: Edits | None = None):
        self.edit, self.depth, self.digest, self.up = edit, 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.digest = (before.digest * BASE + ord(edit)) % PRIME
            self.up = up = [before]
            while len(up[-1].up) >= len(up):
                up.append(up[-1].up[len(up) - 1])

    def first(self, depth: int) -> Edits:
        """The beginning of ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def spell(self) -> str:
        out, node = [], self
        while node.depth:
            out.append(node.edit)
            node = node.up[0]
        return "".join(reversed(out))

    def __lt__(self, other: Edits) -> bool:
        depth = min(self.depth, other.depth)
        a, b = self.first(depth), other.first(depth)
        if a.digest == b.digest:
            return self.depth < other.depth if _equal(a, b) else self.spell() < other.spell()
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].digest != b.up[k].digest:
                a, b = a.up[k], b.up[k]
        return a.edit < b.edit if _equal(a.up[0], b.up[0]) else self.spell() < other.spell()


def _equal(a: Edits, b: Edits) -> bool:
    """Whether two sequences of one length are equal, whatever their hashes say."""
    while a is not b:
        if a.edit != b.edit:
            return False
        if not a.depth:
            return True
        a, b = a.up[0], b.up[0]
    return True


def _shared(a: Edits, b: Edits) -> Edits:
    """The longest beginning that both sequences link to."""
    depth = min(a.depth, b.depth)
    a, b = a.first(depth), b.first(depth)
    if a is b:
        return a
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and a.up[k] is not b.up[k]:
            a, b = a.up[k], b.up[k]
    return a.up[0]


class Repair:
    """The dynamic program over the turns of one conversation."""

    def __init__(self):
        self.live: dict[int, tuple[int, Edits]] = {0: (0, Edits())}
        self._insert(self.live)

    @staticmethod
    def _offer(live: dict, state: int, cost: int, before: Edits, edit: str) -> None:
        old = live.get(state)
        if old is None or cost <= old[0]:
            new = Edits(edit, before)
            if old is None or cost < old[0] or new < old[1]:
                live[state] = cost, new

    def _insert(self, live: dict) -> None:
        for _ in range(3):
            for state, (cost, edits) in list(live.items()):
                self._offer(live, AFTER[state, FITTING[state][0]], cost + INSERT, edits, "I")

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        live: dict[int, tuple[int, Edits]] = {}
        extra = TRUNCATED if truncated else 0
        for state, (cost, edits) in self.live.items():
            self._offer(live, state, cost + DELETE, edits, "D")
            if not must_go:
                if (state, initial) in AFTER:
                    self._offer(live, AFTER[state, initial], cost + KEEP + extra, edits, "K")
                self._offer(live, AFTER[state, FITTING[state][0]], cost + REROLE + extra, edits, "R")
        self._insert(live)
        least = min(cost for cost, _ in live.values())
        self.live = {state: found for state, found in live.items() if found[0] <= least + SLACK}

    def settle(self) -> str:
        """Takes out and returns the edits that all live sequences begin with."""
        sequences = [edits for _, edits in self.live.values()]
        shared = sequences[0]
        for other in sequences[1:]:
            shared = _shared(shared, other)
        root = Edits()
        for state, (cost, edits) in self.live.items():
            kept = root
            for edit in edits.spell()[shared.depth :]:
                kept = Edits(edit, kept)
            self.live[state] = cost, kept
        return shared.spell()

    def finish(self) -> tuple[int, str]:
        """The least cost, and the edits that aren't settled yet."""
        cost, edits = min(self.live[state] for state in SOUND if state in self.live)
        return cost, edits.spell()


class Conversation:
    """Finds the faults of one conversation's turns and repairs them as they come."""

    def __init__(self, conv_id: int | None, write: Callable[[int | None, str, str | None, str | None], None]):
        self.conv_id, self.write = conv_id, write
        self.repair, self.waiting, self.state = Repair(), deque(), 0
        self.seen: set[int] = set()
        self.first_turn = self.last_turn = self.role = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.turns = turn if self.turns == 0 else self.first_turn, turn, self.turns + 1
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        end, key = text.rstrip(SPACE)[-1:], xxhash.xxh3_128_intdigest(f"{len(role)}:{role}{text}")
        blank, duplicate = not end, key in self.seen
        truncated = not blank and not duplicate and end not in ".!?"
        self.seen.add(key)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated
        self.repair.add(role[:1], blank or duplicate, truncated)
        self.waiting.append((role, text))
        if len(self.waiting) >= SETTLE_TURNS and len(self.waiting) % SETTLE_TURNS == 0:
            self._apply(self.repair.settle())

    def _apply(self, edits: str) -> None:
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting.popleft()
            if edit == "D":
                self.write(self.conv_id, edit, None, None)
                continue
            role = role if edit == "K" else FITTING[self.state]
            self.state = AFTER[self.state, role[0]]
            self.write(self.conv_id, edit, role, text)

    def finish(self) -> tuple[int, ...]:
        """Gaps, blank, duplicate, truncated and illegal turns, and the cost."""
        cost, edits = self.repair.finish()
        self._apply(edits)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost


def _in_order(turns: DataFrame) -> DataFrame:
    turns = turns.selectExpr("cast(conv_id as bigint) conv_id", "cast(turn as bigint) turn", "coalesce(role, ' ') role", "coalesce(text, ' ') text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, SETTLE_TURNS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, SETTLE_TURNS).columns))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, edit, role, text)``: every edit of ``turns (conv_id, turn, role, text)`` in order.

    Deleted turns have no role and text; the others make up the repaired conversation.
    Turns are read by ``turn``, null first, then by role and text. A null role or text
    reads as one space. Blank turns and those that repeat an earlier role and text are
    deleted. Keeping a turn that ends in none of ``.!?`` costs as much as inserting one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        place, current = 0, None

        def write(conv_id, edit, role, text):
            nonlocal place
            place += 1
            out.append((conv_id, place, edit, role, text))

        for conv_id, turn, role, text in _rows(batches):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    current.finish()
                current, place = Conversation(conv_id, write), 0
            current.add(turn, role, text)
            if len(out) >= SETTLE_TURNS:
                yield _batch(out, REPAIRED)
                out.clear()
        if current is not None:
            current.finish()
            yield _batch(out, REPAIRED)

    return _in_order(turns).mapInArrow(run, REPAIRED)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the least cost, and the edits that reach it.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours
    whose roles don't follow each other. ``audit`` holds an initial per edit, and
    ``repaired_sha256`` covers ``role:text`` of the repaired turns, joined by line breaks.
    Rows are read as in ``repair_conversations``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        audit, digest, current = [], hashlib.sha256(), None
        between = b""

        def write(_, edit, role, text):
            nonlocal between
            audit.append(edit)
            if role is not None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"

        def close():
            out.append((current.conv_id, *current.finish(), "".join(audit), digest.hexdigest()))

        for conv_id, turn, role, text in _rows(batches):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    close()
                current, digest, between = Conversation(conv_id, write), hashlib.sha256(), b""
                audit.clear()
                if len(out) >= SETTLE_TURNS:
                    yield _batch(out, AUDIT)
                    out.clear()
            current.add(turn, role, text)
        if current is not None:
            close()
            yield _batch(out, AUDIT)

    return _in_order(turns).mapInArrow(run, AUDIT)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    types = {"bigint": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])
