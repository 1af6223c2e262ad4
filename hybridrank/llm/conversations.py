"""Repairing the structure of conversations at the least cost, by weighted interval parsing.

A legal conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn.  A turn can be
kept (K, free), given the user's or the assistant's role (R, 1) or deleted (D, 2), and an empty turn of either role can be
inserted anywhere (I, 5).  Blank and repeated turns must be deleted, and a truncated turn that stays costs 5 more.

The grammar is in Chomsky normal form.  Its symbols ``(p, q)`` stand for a stretch that leads a conversation from
role ``p`` to role ``q``, and its rules join two stretches that meet.  A cell holds, for each symbol, the least (cost, audit) that makes
its span such a stretch, where the audit lists the edits by their initials.  Cells of one turn are closed under insertion.  Wider
spans are combined bottom-up by length.  Wherever a span is cut, its cell comes out the same, because every symbol can
be split at every turn; so one cut for each span is enough, and time grows with the number of turns, not its cube.

Turns are ordered by number, those without one first, and then by role and text.  A null text is blank, and a null role
fits nowhere.  A conversation is one record and is repaired in one task.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hybridrank.llm import batches as B

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\v\f\r"

#: Which roles may follow each one; ``-`` is the start.
FOLLOWING = {"-": "su", "s": "u", "u": "a", "a": "u"}
#: A conversation may end after these.
ENDS = "-a"

Cell = dict[tuple[str, str], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The best way to each symbol over two adjoining spans."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in "-sua":
            other = right.get((r, q))
            if other is not None:
                found = cost + other[0], audit + other[1]
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """Stretches made of inserted turns only; two are enough to reach every role."""
    one: Cell = {(p, q): (INSERT, "I") for p, following in FOLLOWING.items() for q in following if q in ROLES}
    none: Cell = {(p, p): (0, "") for p in FOLLOWING}
    return joined(none | one, none | one)


NOTHING = _insertions()


@lru_cache(1 << 10)
def turn_cell(initial: str, fault: str) -> Cell:
    """One turn, by its role's initial and its fault (``b``, ``d``, ``t`` or none)."""
    cell: Cell = {(p, p): (DELETE, "D") for p in FOLLOWING}
    if fault not in ("b", "d"):
        extra = TRUNCATED if fault == "t" else 0
        for p, following in FOLLOWING.items():
            for q in following:
                if q == initial:
                    cell[p, q] = min(cell.get((p, q), (99, "")), (extra, "K"))
                elif q in ROLES:
                    cell[p, q] = min(cell.get((p, q), (99, "")), (RELABEL + extra, "R"))
    return joined(joined(NOTHING, cell), NOTHING)


@lru_cache(1 << 14)
def cheapest_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The least cost, and the first audit in ASCII order that has it, for turns given as (initial, fault)."""
    cells = [turn_cell(*t) for t in turns] or [NOTHING]
    while len(cells) > 1:
        cells = [joined(*cells[i: i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(cells[0]["-", q] for q in ENDS if ("-", q) in cells[0])


def faults(turns: list[tuple[str | None, str | None]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate of an earlier turn, or truncated."""
    seen, out = set(), []
    for role, text in turns:
        core = (text or "").rstrip(_WHITE)
        out.append("b" if not core else "d" if (role, text) in seen else "" if core[-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def repaired(turns: list[tuple[str | None, str | None]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``.  How many stay tells whether the first is the system's, and so all new roles."""
    place = -((len(audit) - audit.count("D")) % 2)
    rest, out = iter(turns), []
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit != "D":
            out.append((role if edit == "K" else ROLES["ua"[place % 2]], text))
            place += 1
    return out


_TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
_COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts adjacent turns whose roles may not follow each other; ``cost`` and ``audit`` tell the repair, and
    ``repaired`` holds its turns (role, text).
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    whole = turns.groupBy("conv_id").agg(gaps.alias("gaps"), F.sort_array(F.collect_list(row)).alias("turns"))

    def compute(conversations: pa.Array) -> list[pa.Array]:
        counts, audits, kept = [], [], []
        for rows in conversations.to_pylist():
            held = [(r["role"], r["text"]) for r in rows]
            found = faults(held)
            initials = [(role or "")[:1] for role, _ in held]
            cost, audit = cheapest_repair(tuple(zip(initials, found)))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            counts.append((found.count("b"), found.count("d"), found.count("t"), illegal, cost))
            audits.append(audit)
            kept.append([{"role": r, "text": t} for r, t in repaired(held, audit)])
        table = np.array(counts, np.int64).reshape(-1, len(_COUNTS))
        return [*(pa.array(c) for c in table.T.copy()), pa.array(audits, pa.string()), pa.array(kept, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]

    new = [*(B.column(n, T.LongType()) for n in _COUNTS), B.column("audit", T.StringType()), B.column("repaired", T.ArrayType(_TURN))]
    return B.append_columns(whole, ["turns"], new, compute).drop("turns")
