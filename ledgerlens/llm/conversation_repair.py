"""Repair the turn structure of conversations with the fewest and cheapest edits.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant.  What the edits of a conversation cost depends on its
turns' roles and faults only.  These form a signature, and signatures that end alike share
their last part: sorted from the end, they are read as one automaton whose nodes stand for
suffixes.  Each node holds, for every state of the grammar, the cost of the best way to the
end and its first edits, so equal endings are solved once for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Costs of the edits; a truncated turn that stays costs more.
REROLE, DELETE, INSERT, STAYS_TRUNCATED = 3, 4, 3, 3
#: Turns are gathered in blocks of so many turn numbers before a conversation is put together.
BLOCK_TURNS = 1000

# States of the grammar: nothing yet, after the system, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEPS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_FILLS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_LEGAL = {"su", "ua", "au"}


class Node(NamedTuple):
    """A suffix shared by signatures: its best edits from each state, its faults, and the role it begins with."""

    best: tuple[tuple[int, str, int], ...]  # cost to the end, first edits, state after them
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    role: str = ""


_END = Node(((0, "", START), (2 * INSERT, "II", ASSISTANT), (INSERT, "I", ASSISTANT), (0, "", ASSISTANT)))


def extend(after: Node, symbol: str) -> Node:
    """The node for a suffix with one more turn in front."""
    kind, fault = divmod(ord(symbol) - ord("A"), 4)
    role = (ROLES + "?")[kind]
    best = []
    for state in range(4):
        choices, inserted, cost = [], "", 0
        for _ in range(3):  # after two inserted turns the states repeat
            choices.append((cost + DELETE + after.best[state][0], inserted + "D", state))
            if fault in (SOUND, TRUNCATED):
                stays = cost + (STAYS_TRUNCATED if fault == TRUNCATED else 0)
                if role in _KEEPS[state]:
                    choices.append((stays + after.best[_KEEPS[state][role]][0], inserted + "K", _KEEPS[state][role]))
                choices.append((stays + REROLE + after.best[_FILLS[state]][0], inserted + "R", _FILLS[state]))
            inserted, cost, state = inserted + "I", cost + INSERT, _FILLS[state]
        best.append(min(choices))  # of equal costs the edits that come first in the alphabet
    return Node(
        tuple(best),
        after.blank + (fault == BLANK),
        after.duplicate + (fault == DUPLICATE),
        after.truncated + (fault == TRUNCATED),
        after.illegal + bool(after.role and role + after.role not in _LEGAL),
        role,
    )


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures come sorted from their ends, so those that share a suffix follow each other."""
    last, nodes = "", [_END]
    for batch in batches:
        out = []
        for signature in batch.column("signature").to_pylist():
            turned = signature[::-1]
            shared = next((k for k, (a, b) in enumerate(zip(last, turned)) if a != b), min(len(last), len(turned)))
            del nodes[shared + 1 :]
            for symbol in turned[shared:]:
                nodes.append(extend(nodes[-1], symbol))
            last, state, audit = turned, START, []
            for node in reversed(nodes):
                _, edits, state = node.best[state]
                audit.append(edits)
            top = nodes[-1]
            out.append((signature, top.blank, top.duplicate, top.truncated, top.illegal, top.best[START][0], "".join(audit)))
        names = ["signature", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], pa.schema([(n, pa.string() if n in ("signature", "audit") else pa.int64()) for n in names]))


def _turns(conversations: DataFrame) -> DataFrame:
    """The rows with nulls in role and text as one space."""
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def _order(digest: Column | str) -> list[Column | str]:
    return [F.col("turn").asc_nulls_first(), "role", digest]


def signatures(conversations: DataFrame) -> DataFrame:
    """``(conv_id, signature, gaps)``: a letter for each turn's role and first fault, in order.

    Texts stay where they are; their digests tell which were seen earlier.
    """
    kept = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(kept == "", BLANK).when(F.right(kept, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    copies = _turns(conversations).groupBy("conv_id", "turn", "role", F.md5("text").alias("digest"), fault.alias("fault")).count()
    kind = F.position(F.substring("role", 1, 1), F.lit(ROLES))
    kind = F.when((F.col("role") != "") & (kind > 0), kind - 1).otherwise(len(ROLES))
    letter = lambda fault: F.char(F.lit(ord("A")) + kind * 4 + fault)
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    lettered = copies.withColumn("seen", seen).select(
        "conv_id", "turn", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"), "role", "digest",
        F.concat(letter(F.when(F.col("seen"), again).otherwise(F.col("fault"))), F.repeat(letter(again), (F.col("count") - 1).cast("int"))).alias("letters"),
    )
    # Sorting an array puts nulls first as well.
    joined = lambda parts: F.array_join(F.transform(F.sort_array(parts), lambda p: p["letters"]), "")
    blocks = lettered.groupBy("conv_id", "block").agg(
        joined(F.collect_list(F.struct("turn", "role", "digest", "letters"))).alias("letters"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("turns"),
    )
    return blocks.groupBy("conv_id").agg(
        joined(F.collect_list(F.struct("block", "letters"))).alias("signature"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
    )


def audits(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    ``conversations`` has ``(conv_id, turn, role, text)``; other columns are ignored.  Turns
    are taken in order, null ones first; within a turn number by role and the text's
    digest.  ``audit`` has a letter per edit: Keep, Rerole, Delete or Insert.  Blank and
    repeated turns must go.  The letters of equally cheap repairs are the first in the alphabet.
    Null roles and texts count as one space, and a null ``conv_id`` is a conversation too.
    """
    found = materialise(signatures(conversations), "signatures")
    from_end = F.reverse("signature")
    distinct = found.select("signature").distinct().repartitionByRange(from_end).sortWithinPartitions(from_end)
    solved = distinct.mapInArrow(_solve, "signature string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return found.join(solved, "signature").drop("signature")


def repaired_turns(conversations: DataFrame, audit: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns after the edits, numbered from 1.

    The turns of a conversation stand together and in order, and are never held at once.
    """
    rows = _turns(conversations).withColumn("is_turn", F.lit(True))
    both = audit.select("conv_id", "audit").withColumn("is_turn", F.lit(False)).unionByName(rows, allowMissingColumns=True)
    conv_type = conversations.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, here, place, state = "", 0, None, 0, START
        for batch in batches:
            out: list[tuple] = []

            def emit(role: str | None, text: str) -> None:
                nonlocal place, state
                state = _KEEPS[state][role[0]] if role else _FILLS[state]
                place += 1
                out.append((here, place, role or ("user" if state == USER else "assistant"), text))

            def insert() -> None:
                nonlocal at
                while at < len(edits) and edits[at] == "I":
                    emit(None, "")
                    at += 1

            for conv_id, is_turn, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "audit", "role", "text"))):
                if not is_turn:
                    insert()  # what is added at the end of the conversation before
                    edits, at, here, place, state = audit, 0, conv_id, 0, START
                    continue
                insert()
                if edits[at] != "D":
                    emit(role if edits[at] == "K" else None, text)
                at += 1
            if at < len(edits) and set(edits[at:]) == {"I"}:
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()))], ["conv_id", "place", "role", "text"])

    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_order(F.md5("text")))
    return ordered.select("conv_id", "is_turn", "audit", "role", "text").mapInArrow(edit, f"conv_id {conv_type}, place long, role string, text string")


def turn_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` over the ``role:text`` lines of :func:`repaired_turns`."""
    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, state = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if state:
                        done.append((here, state.hexdigest()))
                    here, state = conv_id, hashlib.sha256()
                state.update((f"{role}:{text}" if place == 1 else f"\n{role}:{text}").encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([here], kind), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    return turns.mapInArrow(digest, f"conv_id {conv_type}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """The faults, edits and costs of each conversation, and a digest of its repaired turns."""
    audit = materialise(audits(conversations), "audits")
    digests = turn_digests(repaired_turns(conversations, audit)).withColumnRenamed("conv_id", "repaired_id")
    nothing = F.sha2(F.lit(""), 256)
    return audit.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")
    )
