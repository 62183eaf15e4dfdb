"""Cheapest repair of conversations whose turns do not alternate as they should.

A sound conversation is empty or has an optional system turn, then user and assistant
turns in pairs.  Four edits lead there, each at a price: keep a row, give it another
role, delete it, or insert an empty turn.  The cheapest edits are found as a lightest
derivation: an *item* says that the rows up to some place are repaired and which role
came last; an item and an edit of the next row together give another item.  Items
wait on an agenda and leave it in order of cost and then of their edits' letters.
Neither ever falls along a derivation, so the first derivation of an item to leave
the agenda is its best one, and the search ends when the goal leaves it.

Planning reads no texts, only what is wrong with each row.  The rows of a conversation
pass one task in order, as a stream: a long conversation is planned ``BLOCK`` rows at a
time, keeping the best derivation for each role that may come last.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wardstat.llm.shared import stored

WHITE_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Rows planned together.
BLOCK = 512
#: Roles by the letter they are planned with, and the letters that may come before each ("" is the start).
ROLES = {"s": "system", "u": "user", "a": "assistant"}
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, role string, text string"


def next_role(last: str) -> str:
    """The letter of the role that a changed or inserted turn must have."""
    return "a" if last == "u" else "u"


@lru_cache(maxsize=100_000)
def lightest(rows: str, starts: tuple, end: bool) -> tuple:
    """Best derivations over ``rows``, which have a letter each.

    The letter is the role's, a capital for a truncated row, ``x`` for other roles, and
    ``-`` for a row that must go.  ``starts`` holds the last role and the cost of each
    derivation so far, in the order of their edits' letters.  Returns ``(last role, cost,
    number of its start, letters of the edits)`` in that order again: for the goal
    alone if the conversation ends here, otherwise for every last role.
    """
    agenda = [(cost, number, "", 0, last, False) for number, (last, cost) in enumerate(starts)]
    heapq.heapify(agenda)
    settled, found = set(), []
    while agenda:
        cost, number, audit, place, last, inserted = heapq.heappop(agenda)
        if (place, last, inserted) in settled:
            continue
        settled.add((place, last, inserted))
        if place == len(rows):
            if end and last in ("", "a"):
                return ((last, cost, number, audit),)
            if not end and not inserted:
                found.append((last, cost, number, audit))
        # Turns inserted at the end of a block are left to the next one, so that no derivation is the start of another.
        if end or place < len(rows):
            heapq.heappush(agenda, (cost + INSERT, number, audit + "I", place, next_role(last), True))
        if place < len(rows):
            edits, row = [("D", DELETE, last)], rows[place]
            if row != "-":
                extra, role = (TRUNCATED if row.isupper() else 0), row.lower()
                edits.append(("R", REROLE + extra, next_role(last)))
                if last in BEFORE.get(role, ()):
                    edits.append(("K", extra, role))
            for letter, price, role in edits:
                heapq.heappush(agenda, (cost + price, number, audit + letter, place + 1, role, False))
    return tuple(sorted(found, key=lambda f: f[2:]))


class _Plan:
    """The repair of one conversation, its rows given one by one."""

    def __init__(self, conv_id):
        self.conv_id, self.rows = conv_id, []
        self.counts = {"-b": 0, "-d": 0, "t": 0}
        self.first = self.turn = None
        self.turns = self.illegal = 0
        self.initial = None
        self.starts = [("", 0, None)]

    def add(self, turn, initial: str, fault: str) -> None:
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        letter = initial if initial in ROLES else "x"
        self.rows.append("-" if fault[:1] == "-" else letter.upper() if fault else letter)
        if len(self.rows) == BLOCK:
            self._settle(False)

    def _settle(self, end: bool) -> None:
        best = lightest("".join(self.rows), tuple((last, cost) for last, cost, _ in self.starts), end)
        # Edits are kept as links to the part before, which the derivations share.
        self.starts = [(last, cost, (self.starts[number][2], audit)) for last, cost, number, audit in best]
        self.rows = []

    def result(self) -> tuple:
        self._settle(True)
        (_, cost, link), parts = self.starts[0], []
        while link:
            link, part = link
            parts.append(part)
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), self.illegal, cost, "".join(reversed(parts))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Rows as batches of up to 10,000 rows and about ``most`` characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == 10_000 or size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns))


def _order(text: Column) -> list[Column]:
    """The order of a conversation's rows: by turn, null first; rows of one turn by role and a checksum of their text."""
    return [F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.md5(text.cast("binary")).alias("digest")]


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Null roles and texts count as empty.  A row's first fault counts:
    it is blank, repeats an earlier row of the conversation, or is truncated, that is
    does not end in a full stop, question or exclamation mark.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the
    last; the numbers of ``blank``, ``duplicate`` and ``truncated`` rows; ``illegal``, the
    neighbours whose roles must not follow one another; ``cost``; and ``audit``, a letter
    for each edit in order (K keep, R change the role, D delete, I insert).  Of equally
    cheap repairs the first in the alphabet is taken.
    """
    text = F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *_order(text), end.alias("end"))
    # Rows with equal texts meet by checksum, wherever the conversation's other rows are.
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when(F.col("end") == "", "-b").when(same > 1, "-d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("")
    judged = rows.select("conv_id", "turn", "role", "digest", same.alias("copy"), fault.alias("fault")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "copy") \
        .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in (c.split()[0] for c in PLAN.split(", "))])

    def plans(batches):
        plan = None
        for conv_id, turn, initial, fault in _streamed(batches):
            if plan is None or plan.conv_id != conv_id:
                if plan:
                    yield plan.result()
                plan = _Plan(conv_id)
            plan.add(turn, initial, fault)
        if plan:
            yield plan.result()

    return judged.mapInArrow(lambda batches: _batches(plans(batches), schema), PLAN)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the conversations after the repairs of :func:`plan_repairs`.

    Returns ``conv_id``, ``position`` from 0, ``role`` and ``text``; rows of one conversation
    come together and in order.  Conversations that keep no turn have no row.
    """
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), *_order(text), text.alias("text"))
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"),
                         F.col("audit").alias("text"))
    # The edits of a conversation travel ahead of its rows.
    both = rows.unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest") \
        .select("conv_id", "kind", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def turns(batches):
        conv_id, audit, at, position, last = None, "", 0, 0, ""

        def inserted():
            nonlocal at, position, last
            while audit[at:at + 1] == "I":
                last = next_role(last)
                yield conv_id, position, ROLES[last], ""
                at, position = at + 1, position + 1

        for conv, kind, role, text in _streamed(batches):
            if kind == 0:
                yield from inserted()
                conv_id, audit, at, position, last = conv, text, 0, 0, ""
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                last = role[0] if edit == "K" else next_role(last)
                yield conv_id, position, role if edit == "K" else ROLES[last], text
                position += 1
        yield from inserted()

    return both.mapInArrow(lambda batches: _batches(turns(batches), schema), TURNS)


def checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the result of :func:`repaired_turns`."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digest(batches):
        current, total = None, None
        for conv_id, role, text in _streamed(batches):
            if total is None or conv_id != current:
                if total:
                    yield current, total.hexdigest()
                current, total = conv_id, hashlib.sha256()
            else:
                total.update(b"\n")
            total.update(f"{role}:{text}".encode())
        if total:
            yield current, total.hexdigest()

    return turns.select("conv_id", "role", "text").mapInArrow(lambda batches: _batches(digest(batches), schema), "conv_id long, sha256 string")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans of :func:`plan_repairs`, computed once, and the repaired turns."""
    plans = stored(plan_repairs(conversations))
    return plans, repaired_turns(conversations, plans)
