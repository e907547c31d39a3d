"""Repair of the structure of conversations by the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn. Each turn can be kept, given the role that is due, or deleted, and empty turns
can be inserted. What has been derived so far is an item: turns read, and the place in the
pattern. Each edit derives an item from another and makes its weight, (cost, edits as letters),
larger, so an agenda that always takes the lightest item finalises each item with its lightest
derivation. Turns are read in stretches. Edits that the lightest derivations of all items at the
end of a stretch have in common are carried out at once, so memory does not grow with a
conversation's length, apart from 16 bytes a turn to recognise repeated ones.

Faults of a turn, of which only the first counts: blank (nothing but white space), duplicate (role and text
occurred earlier in the conversation), truncated (does not end in . ! or ?). Blank and duplicate
turns must be deleted; keeping a truncated one has a price.

Null roles and texts count as empty. Turns are in the order of `turn`, null first, then of role and
text. Turns without conv_id are left out. Other columns are ignored. An empty table has no
conversations.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
STRETCH = 64
WHITE = " \t\n\v\f\r"

# Places in the pattern: at the start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
LEGAL = {"su", "ua", "au"}

REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
TURNS = "conv_id bigint, position bigint, role string, text string, edit string"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


def lightest(turns: list[Turn], items: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
    """The lightest weight of each place after these turns, given those before them."""
    agenda: list[tuple[int, str, int, int]] = []
    for place, (cost, audit) in items.items():
        heappush(agenda, (cost, audit, 0, place))
    final = {}
    while agenda:
        cost, audit, read, place = heappop(agenda)
        if (read, place) in final:
            continue
        final[read, place] = cost, audit
        due = DUE[place][1]
        heappush(agenda, (cost + INSERT, audit + "I", read, due))
        if read == len(turns):
            continue
        turn = turns[read]
        heappush(agenda, (cost + DELETE, audit + "D", read + 1, place))
        if turn.fault in ("blank", "duplicate"):
            continue
        price = TRUNCATED if turn.fault else 0
        heappush(agenda, (cost + REROLE + price, audit + "R", read + 1, due))
        after = KEPT.get((place, turn.role[:1]))
        if after is not None:
            heappush(agenda, (cost + price, audit + "K", read + 1, after))
    return {place: weight for (read, place), weight in final.items() if read == len(turns)}


def _worthwhile(items: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
    """Without items that cannot be part of the cheapest repair: after an assistant's turn all can
    follow that can at the other places, but for a system turn, whose deletion has a price."""
    best = items[ASSISTANT][0]
    spare = {START: DELETE, SYSTEM: 0}
    return {place: weight for place, weight in items.items() if place not in spare or weight[0] <= best + spare[place]}


class Repair:
    """Reads the turns of one conversation in order, and passes on edited turns as soon as they are certain."""

    def __init__(self, emit: Callable[[str, str, str], None]) -> None:
        self.emit = emit
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = self.cost = 0
        self.first = self.last = self.role = None
        self.seen: set[bytes] = set()
        self.audit: list[str] = []
        self.items, self.place = {START: (0, "")}, START
        self.waiting: deque[Turn] = deque()
        self.stretch: list[Turn] = []

    def read(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.distinct = number, self.distinct + 1
        self.illegal += self.role is not None and self.role + role[:1] not in LEGAL
        self.role = role[:1]
        words = text.rstrip(WHITE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not words else "duplicate" if key in self.seen else None if words[-1] in ".!?" else "truncated"
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        turn = Turn(role, text, fault)
        self.stretch.append(turn)
        self.waiting.append(turn)
        if len(self.stretch) == STRETCH:
            self.items = _worthwhile(lightest(self.stretch, self.items))
            self.stretch = []
            certain = commonprefix([audit for _, audit in self.items.values()])
            self._carry_out(certain)
            self.items = {place: (cost, audit[len(certain) :]) for place, (cost, audit) in self.items.items()}

    def end(self) -> None:
        items = lightest(self.stretch, self.items)
        self.cost, audit = min(items[place] for place in (START, ASSISTANT) if place in items)
        self._carry_out(audit)

    def _carry_out(self, audit: str) -> None:
        self.audit.append(audit)
        for edit in audit:
            role, text = (*DUE[self.place][:1], "") if edit == "I" else self.waiting.popleft()[:2]
            if edit == "K":
                self.place = KEPT[self.place, role[:1]]
            elif edit != "D":
                role, self.place = DUE[self.place]
            self.emit(edit, role, text)

    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct


def _conversations(batches: Iterator[pa.RecordBatch], sink: Callable[[int], Callable[[str, str, str], None]]) -> Iterator[list[tuple[int, Repair]]]:
    """After each batch, the conversations that ended in it. Rows come sorted."""
    current, repair = None, None
    for batch in batches:
        done = []
        for conv_id, real, number, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "real", "turn", "role", "text")), strict=True):
            if conv_id != current or repair is None:
                if repair:
                    repair.end()
                    done.append((current, repair))
                current, repair = conv_id, Repair(sink(conv_id))
            if real:
                repair.read(number, role, text)
        yield done
    if repair:
        repair.end()
        yield [(current, repair)]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = {}

    def sink(conv_id: int) -> Callable[[str, str, str], None]:
        hashes[conv_id] = digest = hashlib.sha256()
        separator = b""

        def emit(edit: str, role: str, text: str) -> None:
            nonlocal separator
            if edit != "D":
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"

        return emit

    names = [field.split()[0] for field in REPORT.split(", ")]
    for done in _conversations(batches, sink):
        rows = [
            (conv_id, r.gaps(), *r.counts.values(), r.illegal, r.cost, "".join(r.audit), hashes.pop(conv_id).hexdigest())
            for conv_id, r in done
        ]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []

    def sink(conv_id: int) -> Callable[[str, str, str], None]:
        position = 0

        def emit(edit: str, role: str, text: str) -> None:
            nonlocal position
            if edit != "D":
                position += 1
                rows.append((conv_id, position, role, text, edit))

        return emit

    names = [field.split()[0] for field in TURNS.split(", ")]
    for _ in _conversations(batches, sink):
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)
            rows.clear()


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns side by side; conversations without turns have one row that is not real."""
    rows = turns.select("conv_id", F.lit(True).alias("real"), F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    if conversations is not None:
        ids = conversations.select("conv_id").distinct().withColumn("real", F.lit(False))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    return rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "real", "turn", "role", "text")


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text) with its faults and its cheapest repair.

    `conversations` may name further ones by conv_id, which have no turns. gaps counts missing turn
    numbers, illegal adjacent turns whose roles cannot follow each other. audit has a letter per
    edit: K keep, R change the role, D delete, I insert; of equally cheap repairs the first in ASCII
    order is taken. repaired_sha256 is the hash of the repaired `role:text` lines.
    """
    return _in_order(turns, conversations).mapInArrow(_report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, numbered from 1, each with the edit that made it."""
    return _in_order(turns, None).mapInArrow(_edited, TURNS)
