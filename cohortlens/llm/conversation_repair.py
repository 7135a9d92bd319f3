"""Repair of conversations whose turns are out of order, missing or damaged.

A repaired conversation alternates between user and assistant, ends with the assistant,
and may open with a system turn. Wagner-Fischer alignment finds the cheapest edits that
turn a conversation's roles into such a string. All strings of one kind share their
endings, so one table, indexed by the turns and the symbols still to come, holds every
feasible length; Ukkonen bands leave out cells that can't beat the cost of a known
repair. Among equally cheap repairs the one whose audit, the initials of its edits,
comes first in ASCII order is taken.

Turns are dealt by conversation and sorted there. A task keeps one byte per turn of the
conversation at hand; its texts wait in a spooled file until the edits are known.
"""

from __future__ import annotations

import hashlib
import math
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import BLANKS, row_slices

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
FAR = 1 << 40
#: Turns of which every row of the table is kept; of longer conversations only some are, and the others computed again.
WHOLE = 4096
#: Bytes of a conversation's texts that wait in memory.
SPOOLED = 1 << 24

#: One byte per turn: the role's initial (0 system, 1 user, 2 assistant, 3 other), plus 4 if truncated or 8 if it must go.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
CUT, GONE = 4, 8
#: Roles that may follow each other.
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
FAULTS = ["blank", "duplicate", "truncated", "illegal"]
COUNTS = ["gaps", *FAULTS, "cost"]


def _first_repair(codes: bytes) -> int:
    """Cost of a simple repair: usable turns stay, others go, and missing ones are inserted."""
    cost, wanted = 0, USER
    for at, code in enumerate(codes):
        if code & GONE or code & 3 in (SYSTEM, OTHER):
            cost += DELETE
        else:
            cost += (INSERT if code & 3 != wanted else 0) + (TRUNCATED if code & CUT else 0)
            wanted = USER + ASSISTANT - (code & 3)
    return cost + (INSERT if wanted == ASSISTANT else 0)


class _Row:
    """Costs of one row of the table: of the band's cells, which begin at ``low``; others are FAR.

    ``begun`` is for targets whose symbols have begun, ``opening`` for those that may still
    open with a system turn.
    """

    def __init__(self, low: int, begun: np.ndarray, opening: np.ndarray):
        self.low, self.begun, self.opening = low, begun, opening

    def span(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Both costs of the cells from ``start`` to ``end``."""
        found = np.full((2, end - start), FAR)
        first, last = max(start, self.low), min(end, self.low + len(self.begun))
        if first < last:
            found[0, first - start : last - start] = self.begun[first - self.low : last - self.low]
            found[1, first - start : last - start] = self.opening[first - self.low : last - self.low]
        return found[0], found[1]

    def cost(self, left: np.ndarray, opening: bool = False) -> np.ndarray:
        at = left - self.low
        inside = (at >= 0) & (at < len(self.begun))
        return np.where(inside, (self.opening if opening else self.begun)[np.where(inside, at, 0)], FAR)


class _Table:
    """Cheapest costs of aligning the turns from one on with the last ``left`` symbols of a target."""

    def __init__(self, codes: bytes):
        self.codes = codes
        self.most = _first_repair(codes)
        self.step = 1 if len(codes) <= WHOLE else math.isqrt(len(codes))
        if not self.most:  # already as it should be
            return
        low, high = self._band(len(codes))
        row = _Row(low, np.arange(low, high) * INSERT, np.full(high - low, FAR))
        self.marks, self.block = {len(codes): row}, {}
        for at in range(len(codes) - 1, -1, -1):
            row = self._before(at, row)
            if at % self.step == 0:
                self.marks[at] = row

    def _band(self, at: int) -> tuple[int, int]:
        """Symbols left from turn ``at`` on, if deletions or insertions alone may not cost more than the known repair."""
        turns = len(self.codes) - at
        return max(0, turns - self.most // DELETE - 1), turns + self.most // INSERT + 2

    def _before(self, at: int, after: _Row) -> _Row:
        """The row of turn ``at`` from the row after it."""
        low, high = self._band(at)
        code, left = self.codes[at], np.arange(low, high)
        begun, opening = after.span(low, high)
        row, first = begun + DELETE, opening + DELETE
        if not code & GONE:
            extra = TRUNCATED if code & CUT else 0
            used = after.span(low - 1, high - 1)[0] + extra
            row = np.minimum(row, used + np.where(_fits(code, left), 0, REROLE))
            if code & 3 == SYSTEM:
                first = np.minimum(first, begun + extra)
        row = np.minimum.accumulate(row - left * INSERT) + left * INSERT  # symbols inserted before the turn
        return _Row(low, row, first)

    def row(self, at: int) -> _Row:
        if at in self.marks:
            return self.marks[at]
        if at not in self.block:
            start = at - at % self.step
            end = min(start + self.step, len(self.codes))
            row, self.block = self.marks[end], {}
            for k in range(end - 1, start, -1):
                self.block[k] = row = self._before(k, row)
        return self.block[at]


def _fits(code: int, left: np.ndarray) -> np.ndarray:
    """Whether a turn has the role of the first of the symbols left: the user's while their number is even."""
    return (left % 2 == (code & 3) - USER) & (left > 0)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: D delete, I insert, K keep, R change the role.

    The backtraces of all targets of least cost run side by side; those whose next edit
    is not the first in ASCII order drop out.
    """
    table = _Table(codes)
    if not table.most:
        return 0, "K" * len(codes)
    row = table.row(0)
    lengths = np.arange(0, row.low + len(row.begun), 2)
    plain, opened = row.cost(lengths), row.cost(lengths, opening=True)
    opened[0] = FAR  # at least one exchange follows a system turn
    rest = cost = int(min(plain.min(), opened.min()))
    left, opening = lengths[plain == cost], lengths[opened == cost]
    at, audit = 0, []
    nothing = left[:0]
    while at < len(codes) or left.any():
        if at < len(codes):
            code, after = codes[at], table.row(at + 1)
            extra = TRUNCATED if code & CUT else 0
            a, b = left[after.cost(left) == rest - DELETE], opening[after.cost(opening, opening=True) == rest - DELETE]
            if len(a) or len(b):
                audit.append("D")
                at, rest, left, opening = at + 1, rest - DELETE, a, b
                continue
        left = left[left > 0]
        a = left[table.row(at).cost(left - 1) == rest - INSERT] - 1
        if len(a):
            audit.append("I")
            rest, left, opening = rest - INSERT, a, nothing
            continue
        kept = left[_fits(code, left) & (after.cost(left - 1) == rest - extra)] - 1
        system = opening[after.cost(opening) == rest - extra] if code & 3 == SYSTEM else nothing
        if len(kept) or len(system):
            audit.append("K")
            at, rest, left, opening = at + 1, rest - extra, np.union1d(kept, system), nothing
            continue
        audit.append("R")
        rest -= extra + REROLE
        at, left, opening = at + 1, left[after.cost(left - 1) == rest] - 1, nothing
    return cost, "".join(audit)


_known = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _turns(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """id, turn, role, text and code of every turn, dealt by conversation and in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = conversations.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    said = F.btrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(said == "", GONE).when(F.substring(said, -1, 1).isin(".", "!", "?"), 0).otherwise(CUT)
    return rows.withColumn("code", code + fault).repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")


@dataclass
class _Repair:
    """One conversation: what is wrong with it, and the edits that mend it."""

    id: int | None
    gaps: int
    faults: Counter
    cost: int
    audit: str
    codes: bytes
    texts: BinaryIO

    def turns(self) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of the repaired conversation; inserted turns are empty."""
        codes, wanted = iter(self.codes), USER
        for edit in self.audit:
            role, text = "", ""
            if edit != "I":
                code = next(codes)
                if not code & GONE:
                    role, text = pickle.load(self.texts)
                if edit == "D":
                    continue
                if edit == "K" and code & 3 == SYSTEM:
                    yield role, text
                    continue
            yield role if edit == "K" else ("user" if wanted == USER else "assistant"), text
            wanted = USER + ASSISTANT - wanted


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Repair]:
    """The repairs of sorted turns; each must be used before the next is taken."""
    rows = (row for batch in row_slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, turns in groupby(rows, itemgetter(0)):
        codes, seen, faults, numbers, last = bytearray(), set(), Counter(), 0, None
        first = None
        with tempfile.SpooledTemporaryFile(SPOOLED) as texts:
            for _, turn, role, text, code in turns:
                if turn is not None and turn != last:
                    first = turn if first is None else first
                    numbers, last = numbers + 1, turn
                said = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
                if code & GONE:
                    faults["blank"] += 1
                elif said in seen:
                    faults["duplicate"] += 1
                    code = code & 3 | GONE
                elif code & CUT:
                    faults["truncated"] += 1
                seen.add(said)
                if codes and (codes[-1] & 3, code & 3) not in LEGAL:
                    faults["illegal"] += 1
                codes.append(code)
                if not code & GONE:
                    pickle.dump((role, text), texts)
            texts.seek(0)
            cost, audit = (_known if len(codes) <= 100 else cheapest_edits)(bytes(codes))
            yield _Repair(key, 0 if first is None else last - first + 1 - numbers, faults, cost, audit, bytes(codes), texts)


def conversation_reports(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256 of each conversation.

    Turns are in the order of their number, nulls first, then role and text. ``gaps`` counts
    missing numbers, ``illegal`` neighbours that may not follow each other. Each turn's first
    fault counts: without text; role and text repeated; not ended by one of ``.!?``. Keeping a
    turn is free, a new role costs 2, an inserted empty turn 2, deleting 3; turns with one of
    the first two faults must go, and others that end early cost 1 more. The digest is of
    ``role:text`` of the repaired turns, joined by line breaks. Null roles and texts count as
    one space; rows without an id form one conversation.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(_reported(_repairs(batches)), 1000):
            yield pa.RecordBatch.from_pylist(some, schema)

    schema = pa.schema([("id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return _turns(conversations, id_col, turn_col, role_col, text_col).mapInArrow(report, f"id long, {counts}, audit string, repaired_sha256 string")


def _reported(repairs: Iterator[_Repair]) -> Iterator[dict]:
    for repair in repairs:
        digest = hashlib.sha256()
        for at, (role, text) in enumerate(repair.turns()):
            digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
        faults = {c: repair.faults[c] for c in FAULTS}
        yield {"id": repair.id, "gaps": repair.gaps, **faults, "cost": repair.cost, "audit": repair.audit, "repaired_sha256": digest.hexdigest()}


def repaired_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """id, turn (from 0), role, text of the repaired conversations; see conversation_reports."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ({"id": r.id, "turn": at, "role": role, "text": text} for r in _repairs(batches) for at, (role, text) in enumerate(r.turns()))
        for some in batched(turns, 1000):
            yield pa.RecordBatch.from_pylist(some, schema)

    schema = pa.schema([("id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _turns(conversations, id_col, turn_col, role_col, text_col).mapInArrow(repair, "id long, turn long, role string, text string")
