"""Conversation repair against a search over all edit sequences, with turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from cartwise.llm import conversation_repair
from cartwise.llm.conversation_repair import repair, repair_summaries, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, copy string, fault string"
TEXTS = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "A. ", "long " * 2000]


def cheapest(turns):
    """Cost, edits and turns of the best repair, by trying edits in order of cost and then of the alphabet."""
    todo = [(0, "", 0, ())]
    while todo:
        cost, audit, at, done = heapq.heappop(todo)
        initials = "".join(role[:1] or "-" for role, _ in done)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, done
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if len(done) < len(turns) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(todo, (cost + 3, audit + "I", at, (*done, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(todo, (cost + 4, audit + "D", at + 1, done))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(todo, (cost + more, audit + "K", at + 1, (*done, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(todo, (cost + 3 + more, audit + "R", at + 1, (*done, (other, text))))


def fault_of(row, earlier):
    text = row[1].strip(" \t\n\x0b\x0c\r")
    return "blank" if not text else "duplicate" if row in earlier else None if text[-1] in ".!?" else "truncated"


def judged(rows):
    """Role, text and fault of a conversation's rows (turn, role, text) in order."""
    space = lambda x: " " if x is None else x
    rows = sorted(((turn is not None, turn or 0, space(role), space(text)) for turn, role, text in rows))
    plain = [row[2:] for row in rows]
    return [(*row, fault_of(row, plain[:i])) for i, row in enumerate(plain)]


def test_repairs_are_the_cheapest(monkeypatch):
    monkeypatch.setattr(conversation_repair, "SETTLE", 2)
    rng = random.Random(4)
    for _ in range(400):
        turns = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), f"t{i}",
                  rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for i in range(rng.randint(0, 6))]
        done = list(repair(turns))
        cost, audit, kept = cheapest(turns)
        assert (sum(d[3] for d in done), "".join(d[0] for d in done)) == (cost, audit), turns
        assert tuple(d[1:3] for d in done if d[0] != "D") == kept


def test_summaries_and_turns_match_a_plain_reading(spark):
    rng = random.Random(9)
    rows = [(rng.choice([1, 2, 3, 4, 5, None]) if i % 3 else i // 4, rng.choice([None, 0, 1, 2, 3, 9]),
             rng.choice(["user", "assistant", "system", None, ""]), rng.choice(TEXTS), "x", "y") for i in range(90)]
    rows += rows[:5]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(777,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair_summaries(table, ids).collect()}
    turns = repaired_conversations(table).collect()
    assert set(found) == {r[0] for r in rows} | {777}
    for conv, row in found.items():
        own = [r[1:4] for r in rows if r[0] == conv]
        read = judged(own)
        done = list(repair(read))
        text = "\n".join(f"{role}:{text}" for edit, role, text, _ in done if edit != "D")
        numbers = {t for t, *_ in own if t is not None}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(read, read[1:])]
        assert tuple(row)[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(r[2] == f for r in read) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), sum(d[3] for d in done), "".join(d[0] for d in done),
            hashlib.sha256(text.encode()).hexdigest())
        mine = sorted((t for t in turns if t["conv_id"] == conv), key=lambda t: t["position"])
        assert [(t["edit"], t["role"], t["text"]) for t in mine] == [d[:3] for d in done]


def test_a_long_conversation_is_settled_as_it_passes():
    waiting = []
    turns = ((role, "x.", waiting.append(i)) for i in range(5000) for role in ("user", "assistant"))
    done = repair(turns)
    next(done)
    assert len(waiting) <= conversation_repair.SETTLE


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repaired_conversations(none).count() == repair_summaries(none, none).count() == 0
