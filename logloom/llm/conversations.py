"""Repair of conversations whose messages are blank, repeated, cut off or out of turn.

A good conversation may open with a system message and then has user and assistant
take turns, the assistant last.  Each message is kept, given another role or deleted,
and messages may be inserted, so that the whole costs least.

What to do depends only on a conversation's signature: one letter for each message,
telling its role and fault.  Signatures are sorted by their ends, so that equal ends
follow each other and share the nodes of an automaton.  A node keeps, for each state
of the grammar, the least cost from there to the end and the best next edit; it is
worked out once for all conversations that end alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import ship_code, staged

BLANKS = " \t\n\x0b\f\r"
INITIALS = "s", "u", "a"
TURN_ROLES = {2: "user", 3: "assistant"}
# Costs of edits, and of leaving a message that was cut off.
DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1
# A conversation so far is empty, or its last message is by system, user or assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The state after an inserted message or a new role, and the roles that fit as they are.
TURN = (USER, USER, ASSISTANT, USER)
FITS = {
    (EMPTY, "s"): SYSTEM,
    (EMPTY, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
# Costs at the end: a system message needs a user and an assistant after it, a user an assistant.
AT_END = (0, 2 * INSERT, INSERT, 0)
STOP = (None, ("I", USER), ("I", ASSISTANT), None)
MESSAGE = "turn", "role", "text_key"


def _messages(conversations: DataFrame) -> DataFrame:
    """Messages without null roles and texts, with a digest of the text to order and compare by."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("text_key"))


def conversation_faults(conversations: DataFrame) -> DataFrame:
    """conv_id, gaps, blank, duplicate, truncated, illegal and signature of every conversation."""
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    light = _messages(conversations).select("conv_id", *MESSAGE, F.left("role", F.lit(1)).alias("initial"), last.alias("last"))
    light = light.repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")
    light = light.withColumn("again", F.row_number().over(same) > 1)
    before = Window.partitionBy("conv_id").orderBy(*MESSAGE, "again")
    blank, cut = F.col("last") == "", ~F.col("last").isin(".", "!", "?")
    fault = F.when(blank, "blank").when(F.col("again"), "duplicate").when(cut, "truncated")
    pair = F.concat(F.lag("initial").over(before), "initial")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before))
    role = F.when(F.col("initial").isin(*INITIALS), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    marked = light.select("*", fault.alias("fault"), (~pair.isin("su", "ua", "au")).alias("odd_pair"), new_turn.alias("new_turn"))
    letters = F.sort_array(F.collect_list(F.struct(*MESSAGE, "again", letter.alias("letter"))))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.count_if("odd_pair").alias("illegal"),
        F.array_join(F.transform(letters, lambda m: m["letter"]), "").alias("signature"),
    )


@lru_cache(None)
def _node(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Least costs and best first edits, by state, of a message before a node with costs ``after``.

    Costs are relative to the least of them, so that few different nodes exist.  Of edits
    that cost the same the first letter in the alphabet wins.
    """
    options = []
    for state in range(4):
        edits = [(DELETE + after[state], "D", state)]
        if letter != "x":
            left = CUT_OFF if letter.isupper() else 0
            if (state, letter.lower()) in FITS:
                fit = FITS[state, letter.lower()]
                edits.append((left + after[fit], "K", fit))
            edits.append((left + REROLE + after[TURN[state]], "R", TURN[state]))
        options.append(edits)
    costs = [min(edits)[0] for edits in options]
    for _ in TURN:
        costs = [min(cost, INSERT + costs[TURN[state]]) for state, cost in enumerate(costs)]
    best = [min([*edits, (INSERT + costs[TURN[state]], "I", TURN[state])]) for state, edits in enumerate(options)]
    return tuple(costs), tuple((edit, state) for _, edit, state in best)


class SuffixAutomaton:
    """The nodes of one signature, from its end; the next signature reuses those of their common end."""

    def __init__(self) -> None:
        self.ending = ""
        self.costs: list[tuple[int, ...]] = [AT_END]
        self.bases = [0]
        self.edits: list[tuple] = [STOP]

    def best_edits(self, ending: str) -> tuple[int, str]:
        """Cost and edits for the signature that reads backwards as ``ending``."""
        shared = 0
        for a, b in zip(ending, self.ending):
            if a != b:
                break
            shared += 1
        del self.costs[shared + 1 :], self.bases[shared + 1 :], self.edits[shared + 1 :]
        for letter in ending[shared:]:
            costs, edits = _node(letter, self.costs[-1])
            low = min(costs)
            self.costs.append(tuple(c - low for c in costs))
            self.bases.append(self.bases[-1] + low)
            self.edits.append(edits)
        self.ending = ending
        state, at, audit = EMPTY, len(ending), []
        while self.edits[at][state]:
            edit, state = self.edits[at][state]
            audit.append(edit)
            at -= edit != "I"
        return self.bases[-1] + self.costs[-1][EMPTY], "".join(audit)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation, with the cost and ``audit`` of its cheapest repair.

    ``audit`` has a letter for each edit in order: D deletes the next message, I inserts
    one with an empty text, K keeps and R keeps the text under a new role.  Blank and
    repeated messages are always deleted.  Null roles and texts count as one space; null
    turns come first; of messages with the same turn the order is by role, then by a
    digest of the text.  Null is a conversation like others; an empty table gives none.
    A conversation's signature, a letter for each message, is all that a task holds of it.
    """
    ship_code(conversations.sparkSession)
    faults = staged(conversation_faults(conversations).withColumn("ending", F.reverse("signature")), "faults")

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, last, found = SuffixAutomaton(), None, (0, "")
        for batch in batches:
            rows = []
            for ending in batch["ending"]:
                if ending != last:
                    last, found = ending, automaton.best_edits(ending)
                rows.append(found)
            yield batch.drop(columns=["signature", "ending"]).assign(cost=[r[0] for r in rows], audit=[r[1] for r in rows])

    ordered = faults.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in faults.schema if f.name not in ("signature", "ending"))
    return ordered.mapInPandas(plan, kept + ", cost long, audit string")


def repaired_messages(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of every message after the repairs in ``plans``.

    The messages of a conversation lie together in one partition, in order; a task
    reads them one batch after another, so that long conversations need no more memory.
    """
    spark = conversations.sparkSession
    ship_code(spark)
    messages = _messages(conversations).withColumn("audit", F.lit(None).cast("string"))
    nothing = [F.lit(None).cast(messages.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "text_key")]
    both = plans.select("conv_id", *nothing, "audit").union(messages)
    laid = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *MESSAGE)
    key = conversations.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = _Editor()
        for batch in batches:
            for conv_id, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is None:
                    editor.message(role, text)
                else:
                    editor.begin(conv_id, audit)
            yield editor.written(batch.schema.field(0).type)
        if editor.audit:
            editor.insert()
            yield editor.written(batch.schema.field(0).type)

    return laid.select("conv_id", "role", "text", "audit").mapInArrow(edit, f"conv_id {key}, place long, role string, text string")


class _Editor:
    """Applies the edits of one conversation after another to their messages."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.audit, self.at = "", 0

    def begin(self, conv_id: object, audit: str) -> None:
        self.insert()
        self.conv_id, self.audit, self.at, self.state, self.place = conv_id, audit, 0, EMPTY, 0

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.write(TURN[self.state], None, "")

    def message(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        if edit == "K":
            self.write(FITS[self.state, role[0]], role, text)
        elif edit == "R":
            self.write(TURN[self.state], None, text)
        else:
            self.at += 1

    def write(self, state: int, role: str | None, text: str) -> None:
        self.at, self.state, self.place = self.at + 1, state, self.place + 1
        self.rows.append((self.conv_id, self.place, role or TURN_ROLES[state], text))

    def written(self, key_type: pa.DataType) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        types = {"conv_id": key_type, "place": pa.int64(), "role": pa.string(), "text": pa.string()}
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """conv_id and ``sha256`` of the lines role:text of each conversation in ``repaired_messages``.

    The digest runs over the messages as they lie in their partitions, one after another.
    """
    key = messages.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, running = None, None
        for batch in batches:
            done = []
            for new_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if running:
                        done.append((conv_id, running.hexdigest()))
                    conv_id, running = new_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield _digests(done, batch.schema.field(0).type)
        if running:
            yield _digests([(conv_id, running.hexdigest())], batch.schema.field(0).type)

    return messages.mapInArrow(digest, f"conv_id {key}, sha256 string")


def _digests(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    keys, digests = ([r[i] for r in rows] for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit of every conversation, and the digest of what it is after repair."""
    plans = staged(repair_plans(conversations), "repair-plans")
    digests = conversation_digests(repaired_messages(conversations, plans)).withColumnRenamed("conv_id", "repaired_id")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return joined.select("*", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")).drop("sha256")
