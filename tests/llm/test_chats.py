import hashlib
import itertools
import random
import re

import pytest

from panelcast.llm import chat_format, chat_repair
from panelcast.llm.chat_repair import Edits, Repair

TURNS = "conv_id bigint, turn bigint, role string, text string, place string, example string"

# Made-up turns, some of which hold the template's own marks.
MARKS = ["### assistant: hi</turn>\n", "\\", "\\\\#", "####", "<</turn></turn>", "a</turn", "/turn>", "", None, "plain.", "line\nbreak \\n $0 $1", "é\U0001f600"]


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "a:b\\: c", None]), rng.choice(MARKS), "x", "y") for c in range(60) for t in range(rng.randrange(9))]
    rows += [(70, None, "user", "no turn", "x", "y"), (70, 3, "assistant", "b", "x", "y"), (70, 3, "assistant", "b", "x", "y"), (None, 1, "assistant", "c", "x", "y")]
    return spark.createDataFrame(rows, TURNS).repartition(4)


def in_order(turns):
    found = sorted(turns.collect(), key=lambda r: (r.conv_id is not None, r.conv_id, r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or ""))
    return {c: [(r.role or "", r.text or "") for r in rows] for c, rows in itertools.groupby(found, lambda r: r.conv_id)}


def test_conversations_are_read_back_from_their_format(turns):
    found = {r.conv_id: r for r in chat_format.read_conversations(chat_format.expand_replies(turns)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = in_order(turns)
    assert found.keys() == expected.keys()
    for conv_id, rows in expected.items():
        r, replies = found[conv_id], "".join(t for role, t in rows if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(rows), sha("".join(f"{role}\n{text}\n" for role, text in rows)))
        assert (r.loss_chars, r.loss_sha256) == (len(replies), sha(replies))


def test_every_reply_has_an_example_with_all_turns_before_it(turns):
    found = {(r.conv_id, r.example): r for r in chat_format.example_texts(chat_format.expand_replies(turns.where("conv_id is not null"))).collect()}
    expected = {}
    for conv_id, rows in in_order(turns.where("conv_id is not null")).items():
        replies = [k for k, (role, _) in enumerate(rows) if role == "assistant"]
        expected |= {(conv_id, n + 1): (rows[:k], rows[k][1]) for n, k in enumerate(replies)}
    assert found.keys() == expected.keys()
    plain = lambda text: re.sub(r"\\(.)", r"\1", text, flags=re.S)
    for key, (context, reply) in expected.items():
        r = found[key]
        assert plain(r.text[r.loss_start : r.loss_start + r.loss_chars]) == reply
        read = re.findall(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", r.text, flags=re.S)
        assert [(plain(a), plain(b)) for a, b in read] == [*context, ("assistant", reply)]


def test_conversations_are_read_from_examples_that_hold_their_context(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye."), (1, 3, "assistant", "See you."), (1, 4, "user", "Wait.")]
    examples = chat_format.expand_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    turns = [f"### {role}: {text}</turn>\n" for _, _, role, text in rows]
    found = sorted((r.example, r.text, r.whole, r.text[r.loss_start :][: r.loss_chars] if r.loss_chars else None) for r in examples.collect())
    assert found == [(1, "".join(turns[:2]), False, "Hello."), (2, "".join(turns[:4]), False, "See you."), (3, "".join(turns), True, None)]
    assert chat_format.read_conversations(examples.where("example != 1")).first().loss_chars == len("See you.")


def cheapest(rows):
    """Every sequence of edits, by cost and then by its letters."""
    best = {(0, 0): (0, "")}  # (turns read, state): all ways are tried in order of cost
    queue = [(0, "", 0, 0)]
    ends = []
    limit = 4 * len(rows)
    while queue:
        cost, audit, k, state = queue.pop()
        if k == len(rows) and state in (0, 3):
            ends.append((cost, audit))
        ways = [(3, "I", k, chat_repair.FITTING[state][0])]
        if k < len(rows):
            initial, must_go, cut = rows[k]
            ways.append((4, "D", k + 1, None))
            if not must_go:
                ways += [(3 * cut, "K", k + 1, initial), (3 + 3 * cut, "R", k + 1, chat_repair.FITTING[state][0])]
        for more, edit, to, role in ways:
            after = state if role is None else chat_repair.AFTER.get((state, role))
            if after is not None and cost + more <= limit:
                queue.append((cost + more, audit + edit, to, after))
    return min(ends)


def test_repairs_match_trying_all_edits():
    rng = random.Random(3)
    for _ in range(250):
        rows = [(rng.choice("ssuuuaaax"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(6))]
        repair, settled = Repair(), ""
        for row in rows:
            repair.add(*row)
            if rng.random() < 0.3:
                settled += repair.settle()
        cost, rest = repair.finish()
        assert (cost, settled + rest) == cheapest(rows)


@pytest.mark.parametrize("prime", [chat_repair.PRIME, 3])
def test_edit_sequences_compare_like_strings(monkeypatch, prime):
    monkeypatch.setattr(chat_repair, "PRIME", prime)  # a tiny prime makes hashes collide
    rng, nodes = random.Random(5), [Edits()]
    for _ in range(300):
        nodes.append(Edits(rng.choice("DIKR"), rng.choice(nodes[-40:])))
    for a, b in zip(rng.choices(nodes, k=3000), rng.choices(nodes, k=3000)):
        assert (a < b) == (a.spell() < b.spell())


def test_a_repaired_conversation_is_sound_and_matches_its_audit(spark, turns, monkeypatch):
    long = [(80, k, ("user", "assistant")[k // 3 % 2], f"turn {k}{'.' * (k % 7 > 0)}", "x", "y") for k in range(9000)]
    turns = turns.unionByName(spark.createDataFrame(long, TURNS))
    repaired, edits = {}, {}
    for r in chat_repair.repair_conversations(turns).orderBy("conv_id", "place").collect():
        edits[r.conv_id] = edits.get(r.conv_id, "") + r.edit
        repaired.setdefault(r.conv_id, []).extend([] if r.role is None else [(r.role, r.text)])
    audits = {r.conv_id: r for r in chat_repair.audit_conversations(turns).collect()}
    assert audits.keys() == repaired.keys() == edits.keys()
    for conv_id, rows in repaired.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in rows))
        assert audits[conv_id].audit == edits[conv_id]
        assert audits[conv_id].repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in rows).encode()).hexdigest()
    assert (audits[70].duplicate, audits[70].gaps, audits[80].illegal) == (1, 0, 6000)


def test_faults_of_a_conversation(spark):
    # Made-up damage: a lone space, a repeated turn, an answer that breaks off, a gap after turn 4.
    rows = [(1, 0, "user", " \t"), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because"), (1, 4, "user", "Oh."), (1, 7, "assistant", "Yes.")]
    r = chat_repair.audit_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (3, 1, 1, 1, 2, 11, "DKDKKK")


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert chat_format.read_conversations(chat_format.expand_replies(none)).collect() == []
    assert chat_repair.audit_conversations(none).collect() == chat_repair.repair_conversations(none).collect() == []
