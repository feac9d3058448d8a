"""Repairs equal the cheapest sequence of edits found by trying them all.  All chat turns are made up."""

import random

import pytest

from logloom.llm.conversations import SuffixAutomaton, repair_plans, repair_report, repaired_messages
from tests.llm.plain_repairs import repaired

SCHEMA = "conv_id long, turn long, role string, text string, signature string, audit string"
TEXTS = ["Made up.", "Yes!", "No?", "cut off", "", " \t", None, "Odd ", "Fine. \n"]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]


@pytest.fixture(scope="module")
def odd_conversations():
    rng = random.Random(3)
    found = {}
    for conv_id in range(300):
        turns = [rng.choice([None, *range(12)]) if rng.random() < 0.2 else t for t in range(rng.randrange(1, 9))]
        found[conv_id] = [(t, rng.choice(ROLES), rng.choice(TEXTS)) for t in turns]
    found[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    found[900] = [(t, "user", f"Message {t}.") for t in range(3000)]
    return found


def frame(spark, conversations):
    rows = [(c, *m, "x", "y") for c, messages in conversations.items() for m in messages]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repairs_are_the_cheapest(spark, odd_conversations):
    got = {r[0]: tuple(r)[1:] for r in repair_report(frame(spark, odd_conversations)).collect()}
    assert got == {c: repaired(m) for c, m in odd_conversations.items()}


def test_repaired_messages_take_turns(spark, odd_conversations):
    messages = frame(spark, odd_conversations)
    lines = {}
    for r in repaired_messages(messages, repair_plans(messages)).collect():
        lines.setdefault(r.conv_id, []).append((r.place, r.role))
    for found in lines.values():
        assert [p for p, _ in sorted(found)] == list(range(1, len(found) + 1))
        roles = [r for _, r in sorted(found) if r != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_equal_ends_share_nodes():
    """Signatures read backwards: a user and an assistant twice, then the same end behind a deleted message."""
    automaton = SuffixAutomaton()
    assert automaton.best_edits("auau") == (0, "KKKK")
    automaton.costs[:3] = [None] * 3
    assert automaton.best_edits("auaxu") == (3, "KDKKK")


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
