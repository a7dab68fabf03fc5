"""Repairs the role structure of chat transcripts with the fewest edits.

A sound conversation is an optional system turn followed by pairs of user and assistant
turns. Turns are read by a generalised LR parser over that grammar: beside shifting the
turn as it is, it may delete the turn, give it another role, or insert an empty one, each
at a price. Stacks that end in the same state have the same future, so only the one with
the cheapest edits goes on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off costs if it stays.
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}

# LR states of: chat = nothing | turns | system turns; turns = pair | turns pair; pair = user assistant.
# START is an empty stack, SYSTEM follows a system turn, USER an open pair, TURNS and CHAT closed pairs without and with
# a system turn before them. PAIR, FIRST and MORE only wait for a reduction.
START, SYSTEM, USER, PAIR, FIRST, MORE, TURNS, CHAT = range(8)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (TURNS, "u"): USER, (CHAT, "u"): USER, (USER, "a"): PAIR}
REDUCE = {PAIR: ("pair", 2), FIRST: ("turns", 1), MORE: ("turns", 2)}
GOTO = {(START, "pair"): FIRST, (SYSTEM, "pair"): FIRST, (TURNS, "pair"): MORE, (CHAT, "pair"): MORE,
        (START, "turns"): TURNS, (SYSTEM, "turns"): CHAT}
ACCEPTED = {START, TURNS, CHAT}

#: A stack can take on any other's future for one inserted and one deleted turn, so dearer ones than that are given up.
MOST_BEHIND = COST[INSERT] + COST[DELETE]

#: Turns between two looks for edits that all stacks agree on.
SETTLE = 64


@lru_cache(maxsize=None)
def shifted(stack: tuple[int, ...], symbol: str) -> tuple[int, ...] | None:
    """The stack after reading a role's initial and all reductions that follow; None if it doesn't fit."""
    state = SHIFT.get((stack[-1], symbol))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        whole, length = REDUCE[stack[-1]]
        stack = stack[:-length]
        stack += (GOTO[stack[-1], whole],)
    return stack


class _Stacks:
    """The live stacks by top state: cost, edits since the last settled one, stack, and the roles that the edits give."""

    def __init__(self, some: Iterable[tuple] = ()):
        self.tops: dict[int, tuple] = {}
        for one in some:
            self.add(*one)

    def add(self, cost: int, edits: str, stack: tuple[int, ...] | None, roles: str) -> bool:
        """Keep the stack if none with its top is cheaper or, at equal cost, has edits first in the alphabet."""
        if stack is None:
            return False
        old = self.tops.get(stack[-1])
        if old is not None and old[:2] <= (cost, edits):
            return False
        self.tops[stack[-1]] = (cost, edits, stack, roles)
        return True

    def insert(self) -> None:
        """Add what inserted turns lead to."""
        todo = list(self.tops.values())
        while todo:
            cost, edits, stack, roles = todo.pop()
            for symbol in ROLES:
                one = (cost + COST[INSERT], edits + INSERT, shifted(stack, symbol), roles + symbol)
                if self.add(*one):
                    todo.append(one)

    def read(self, initial: str, fault: str | None) -> "_Stacks":
        self.insert()
        after = _Stacks()
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for cost, edits, stack, roles in self.tops.values():
            after.add(cost + COST[DELETE], edits + DELETE, stack, roles + "-")
            if fault not in (BLANK, DUPLICATE):
                after.add(cost + COST[KEEP] + extra, edits + KEEP, shifted(stack, initial), roles + initial)
                for symbol in ROLES:
                    after.add(cost + COST[REROLE] + extra, edits + REROLE, shifted(stack, symbol), roles + symbol)
        least = min(after.tops.values())[0]
        after.tops = {top: one for top, one in after.tops.items() if one[0] <= least + MOST_BEHIND}
        return after

    def settle(self) -> tuple[str, str]:
        """Take off the edits and roles that all stacks begin with."""
        n = min(len(commonprefix([one[k] for one in self.tops.values()])) for k in (1, 3))
        _, edits, _, roles = next(iter(self.tops.values()))
        self.tops = {top: (cost, e[n:], stack, r[n:]) for top, (cost, e, stack, r) in self.tops.items()}
        return edits[:n], roles[:n]


def repair(turns: Iterable[tuple[str, str, str | None]]) -> Iterator[tuple[str, str, str, int]]:
    """The cheapest repair of one conversation: (edit, role, text, cost) in order, deleted turns included.

    Takes (role, text, fault) in order. Of equally cheap repairs, that whose edits come
    first in the alphabet is taken. Turns go out as soon as all stacks agree on them, so a
    long conversation needn't fit in memory.
    """
    stacks, waiting, given = _Stacks([(0, "", (START,), "")]), [], 0

    def decided(edits: str, roles: str) -> Iterator[tuple[str, str, str, int]]:
        nonlocal waiting
        used = 0
        for edit, symbol in zip(edits, roles):
            if edit == INSERT:
                yield edit, ROLES[symbol], "", COST[edit]
                continue
            role, text, fault = waiting[used]
            used += 1
            extra = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
            yield edit, ROLES[symbol] if edit == REROLE else role, text, COST[edit] + extra
        waiting = waiting[used:]

    for role, text, fault in turns:
        stacks = stacks.read(role[:1] or "-", fault)
        waiting.append((role, text, fault))
        given += 1
        if given % SETTLE == 0:
            yield from decided(*stacks.settle())
    stacks.insert()
    _, edits, _, roles = min(one for top, one in stacks.tops.items() if top in ACCEPTED)
    yield from decided(edits, roles)


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault: blank, a duplicate of an earlier turn of the conversation, or truncated; else null.

    Also gives ``copy``, the number of equal turns up to this one. Null roles and texts read as one space.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long"), space("role").alias("role"), space("text").alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    return rows.withColumn("copy", F.row_number().over(earlier)).withColumn(
        "fault", F.when(last == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED))


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns next to each other, by turn (nulls first), then role, text and copy."""
    return with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id"))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows in batches of limited length and text."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += sum(len(x) for x in row if isinstance(x, str))
        if len(some) == size or held > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some, held = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """All turns after repair: ``conv_id``, ``position``, ``edit`` (K, R, D or I), ``role`` and ``text``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns. Deleted
    turns stay in the table with edit D; the rest, by position, is the repaired
    conversation. A null conv_id counts as one conversation. One conversation is read in
    order by one task, as a stream.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv, at, edit, role, text) for conv, rows in _conversations(batches) for at, (edit, role, text, _)
                             in enumerate(repair((r["role"], r["text"], r["fault"]) for r in rows))), schema)

    return _in_order(turns).mapInArrow(mend, "conv_id long, position long, edit string, role string, text string")


class _Tally:
    """Counts of one conversation's faults, taken while its turns pass."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.distinct = 0
        self.first = self.turn = self.initial = None

    def watch(self, rows: Iterator[dict]) -> Iterator[tuple[str, str, str | None]]:
        for row in rows:
            role, fault, turn = row["role"], row["fault"], row["turn"]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.distinct = turn, self.distinct + 1
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role[:1]
            yield role, row["text"], fault

    def gaps(self) -> int:
        return self.turn - self.first + 1 - self.distinct if self.distinct else 0


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_summaries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (distinct conv_id): its faults, and the repair's cost, edits and digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that may not follow
    each other; ``audit`` lists the edits in order, and ``repaired_sha256`` is the digest of
    the repaired turns as ``role:text`` lines. A conversation without turns has zeros, an
    empty audit and the digest of an empty text. Turns are read as by
    :func:`repaired_conversations`.
    """
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in SUMMARY.split(", ")])

    def judge(conv: int | None, rows: Iterator[dict]) -> tuple:
        tally, digest, audit, cost, joint = _Tally(), hashlib.sha256(), [], 0, ""
        for edit, role, text, price in repair(tally.watch(rows)):
            audit.append(edit)
            cost += price
            if edit != DELETE:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        return conv, tally.gaps(), *tally.faults.values(), tally.illegal, cost, "".join(audit), digest.hexdigest()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((judge(conv, rows) for conv, rows in _conversations(batches)), schema)

    found = _in_order(turns).mapInArrow(summarise, SUMMARY)
    nothing = hashlib.sha256().hexdigest()
    fill = {"audit": F.lit(""), "repaired_sha256": F.lit(nothing)}
    names = found.columns[1:]
    every = conversations.select(F.col("conv_id").cast("long").alias("conv")).distinct()
    return every.join(found, F.col("conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("conv").alias("conv_id"), *[F.coalesce(c, fill.get(c, F.lit(0).cast("long"))).alias(c) for c in names])
