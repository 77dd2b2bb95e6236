"""Repair of conversations whose turns are missing, empty, repeated, cut off or mislabelled.

The cheapest edits are a shortest path through a small graph: its nodes are the places
between two rows, each with the role that was written last, and its steps are the edits. A
path's weight is one integer. The high digits hold its cost; the low digits, as many as the
longest list of edits, hold one letter each, followed by zeros. Of two weights the smaller
one is thus the cheaper path and, at equal cost, the one whose letters come first in the
alphabet, so the least integer decides everything.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits in alphabetical order; a letter's digit is its place, and 0 follows the last letter.
LETTERS = "-DIKR"
BITS = 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Which role may follow which; "" stands before the first row.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Roles after which a conversation may end.
COMPLETE = ("", "a")
SPACE = "\t\n\v\f\r "


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def cheapest_edits(rows: list[tuple[str, str]], costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters of the edits that turn ``rows`` into ``(s?(ua)+)?``.

    A row is the initial of its role and its fault: ``blank`` and ``duplicate`` rows must be
    deleted, ``truncated`` ones cost extra if they stay. Time grows with the square of the
    number of rows, as weights get longer.
    """
    places = BITS * 3 * (len(rows) + 1)
    letters = (1 << places) - 1

    def step(cost: int, letter: str, rest: int) -> int:
        """Weight of an edit followed by ``rest``, whose letters move one place on."""
        low = LETTERS.index(letter) << places - BITS | (rest & letters) >> BITS
        return ((rest >> places) + cost) << places | low

    def with_inserts(weight: dict[str, int]) -> dict[str, int]:
        """A cheapest path never writes the same role twice by inserts alone: two rounds suffice."""
        for last, to in 2 * list(FOLLOWS.items()):
            ways = [step(costs.insert, "I", weight[r]) for r in to if r in "ua" and r in weight]
            ways += [weight[last]] if last in weight else []
            if ways:
                weight[last] = min(ways)
        return weight

    weight = with_inserts({last: 0 for last in COMPLETE})
    for initial, fault in reversed(rows):
        before = {}
        for last, to in FOLLOWS.items():
            ways = [step(costs.delete, "D", weight[last])] if last in weight else []
            if fault not in ("blank", "duplicate"):
                extra = costs.truncated if fault == "truncated" else 0
                ways += [step(extra, "K", weight[r]) for r in to if r == initial and r in weight]
                ways += [step(extra + costs.rerole, "R", weight[r]) for r in to if r in "ua" and r in weight]
            if ways:
                before[last] = min(ways)
        weight = with_inserts(before)
    found = weight[""]
    digits = [(found & letters) >> places - BITS * (i + 1) & (1 << BITS) - 1 for i in range(places // BITS)]
    return found >> places, "".join(LETTERS[d] for d in digits if d)


def apply_edits(roles: list[str], edits: str) -> list[tuple[str, int | None]]:
    """``(role, row)`` of the repaired conversation; ``row`` is None for an insert.

    The number of rows left tells each one's role: they alternate, after a system row if odd.
    """
    written = sum(letter != "D" for letter in edits)
    at, out = 0, []
    for letter in edits:
        if letter != "D":
            new = ROLES["ua"[(len(out) - written % 2) % 2]]
            out.append((roles[at] if letter == "K" else new, None if letter == "I" else at))
        at += letter != "I"
    return out


def repair(turns: list[dict], costs: Costs) -> dict:
    """Faults, cheapest edits and repaired rows of one conversation."""
    seen: set[tuple[str, str]] = set()
    rows = []
    for turn in turns:
        said = turn["role"], turn["text"]
        text = turn["text"].rstrip(SPACE)
        fault = ("blank" if not text else "duplicate" if said in seen
                 else "" if text[-1] in ".!?" else "truncated")
        seen.add(said)
        rows.append((turn["role"][:1], fault))
    cost, audit = cheapest_edits(rows, costs)
    repaired = apply_edits([turn["role"] for turn in turns], audit)
    return {fault: sum(fault == own for _, own in rows) for fault in ("blank", "duplicate", "truncated")} | {
        "illegal": sum(one + other not in ("su", "ua", "au") for (one, _), (other, _) in pairwise(rows)),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": "" if row is None else turns[row]["text"]} for role, row in repaired]}


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per ``conv_id`` of ``turns(conv_id, turn, role, text)``, with its cheapest repair.

    Rows are read by turn, those without one first, and by role and text where turns are equal.
    A null role or text counts as one space; rows without an id form one conversation; other
    columns are ignored. Returned are ``gaps`` (turns missing between the first and the last),
    rows by their first fault (``blank``; ``duplicate``: an earlier row has that role and text;
    ``truncated``: the text doesn't end with ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost``, ``audit`` (the initials of the edits Keep, Rerole,
    Delete and Insert) and ``repaired``, an array of ``(role, text)``.

    A repaired conversation is one value, so all rows of a conversation meet in one task.
    """
    number = pa.int64()
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    result = pa.struct([*((name, number) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired", said)])

    @F.arrow_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                 "repaired array<struct<role:string,text:string>>")
    def repaired(batch: pa.Array) -> pa.Array:
        return pa.array([repair(rows.as_py(), costs) for rows in batch], result)

    text = {c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")}
    grouped = (turns.select("conv_id", "turn", F.struct("turn", *text.values()).alias("row"))
               .groupBy("conv_id").agg(
                   (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
                   F.sort_array(F.collect_list("row")).alias("rows")))
    rows = F.transform("rows", lambda r: F.struct(r.role.alias("role"), r.text.alias("text")))
    return (grouped.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
                           repaired(rows).alias("found"))
            .select("conv_id", "gaps", "found.*"))
