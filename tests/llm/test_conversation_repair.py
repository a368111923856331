"""Repairs are the cheapest that any search finds, and leave sound conversations alone."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from ledgerlens.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def cheapest(roles: list[str], faults: list[str]) -> tuple[int, str, list]:
    """Search by cost and then audit over (turns read, roles written); the last item names each turn written."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, written, turns = heapq.heappop(queue)
        if at == len(roles) and SOUND.match(written):
            return cost, audit, turns
        key = (at, written if len(written) < 2 else written[-1] + "+")
        if key in done:
            continue
        done.add(key)
        steps = [(3, "I", at, new, None) for new in "ua"]
        if at < len(roles):
            stays = 3 if faults[at] == "truncated" else 0
            steps.append((4, "D", at + 1, "", None))
            if faults[at] not in ("blank", "duplicate"):
                steps += [(stays, "K", at + 1, roles[at][:1] or "?", at)] + [(3 + stays, "R", at + 1, new, at) for new in "ua"]
        for more, edit, to, new, source in steps:
            if re.match(r"(s|s?(ua)*u?)\Z", written + new):
                heapq.heappush(queue, (cost + more, audit + edit, to, written + new, turns + ((edit, new, source),) * bool(new)))
    raise AssertionError


def expected(rows: list[tuple]) -> tuple:
    """All columns for one conversation, by the plain rules."""
    order = sorted(((-1 if turn is None else turn, role or (" " if role is None else ""), hashlib.md5((" " if text is None else text).encode()).hexdigest(), " " if text is None else text) for turn, role, text in rows))
    roles, texts = [r[1] for r in order], [r[3] for r in order]
    seen, faults = set(), []
    for role, text in zip(roles, texts):
        last = text.rstrip(repair.WHITE_SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    turns = {turn for turn, *_ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit, written = cheapest(roles, faults)
    names = {"u": "user", "a": "assistant"}
    lines = [f"{roles[at] if edit == 'K' else names[new]}:{'' if at is None else texts[at]}" for edit, new, at in written]
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up_rows(n: int) -> list[tuple]:
    pick = random.Random(2)
    rows = []
    for conv in range(n):
        for turn in range(pick.randint(1, 9)):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]) if pick.random() < 0.5 else ("user", "assistant")[turn % 2]
            text = pick.choice(["Yes.", "No! \n", "cut off", " \t", "", None, "Why?", f"Turn {turn}.", f"Line {turn}\x1c", "é."])
            rows.append((conv, pick.choice([turn, turn, turn + 2, None]), role, text, "x"))
            if pick.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("block_turns", [2, 1000])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, block_turns):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block_turns)
    rows = made_up_rows(300) + [(None, 0, "user", "Hello.", "x"), (None, 1, "assistant", "Hello.", "x")]
    conversations = defaultdict(list)
    for conv, *row, _ in rows:
        conversations[conv].append(tuple(row))
    got = repair.repair_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(7)).collect()
    assert len(got) == len(conversations)
    for r in got:
        assert tuple(r)[1:] == expected(conversations[r.conv_id]), conversations[r.conv_id]


def test_long_and_missing_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair.repair_report(spark.createDataFrame([], schema)).collect() == []
    long = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(30_000)]
    (r,) = repair.repair_report(spark.createDataFrame(long, schema)).collect()
    assert r.audit == "K" * 30_000 and r.cost == 0
    assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in long).encode()).hexdigest()
