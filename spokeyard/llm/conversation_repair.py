"""Find faulty turns in conversations and repair each one at the least cost.

A sound conversation may open with a system turn, then alternates between
user and assistant and ends with the assistant.  Turns are aligned to that
alternating string as in Wagner and Fischer's string correction: keep a turn,
give it the other role, delete it, or insert an empty one.  Alternations of
different lengths end alike, so one table over (turns left, roles left) holds
the cost of every feasible length.  Only a band of it is filled (Ukkonen):
cells whose turns and roles left differ too much cost more than a repair that
is known already.  Of equally cheap repairs the one with the least audit, the
initials of its edits, is taken.

The table needs a conversation's turns in one task, but only two letters of
each, never the texts, which are joined to the edits afterwards.  Time grows
with the turns of a conversation times the cost of its repair.

Rows without a ``conv_id`` are left out.  Null roles and texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.llm.turn_order import number_turns

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
SOUND, BLANK, DUPLICATE, CUT = "-bdt"
FAR = 1 << 60

_SPACE = r"\x20\x09-\x0D"
_REPAIR = (
    "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<place: int, role: string>>"
)


def _known_cost(roles: str, faults: str) -> int:
    """Cost of a plain repair: delete whatever doesn't continue the alternation."""
    cost, due = 0, "u"
    for role, fault in zip(roles, faults):
        if fault == SOUND and role == due:
            due = "a" if due == "u" else "u"
        else:
            cost += DELETE
    return cost + (INSERT if due == "a" else 0)


def _costs(roles: str, faults: str) -> list[dict[int, int]]:
    """Per number of turns passed, the cost from there on for each number of roles still to come."""
    n, free = len(roles), 0
    spare = _known_cost(roles, faults) - DELETE * sum(f in (BLANK, DUPLICATE) for f in faults)
    table: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        below = table[i + 1] if i < n else {}
        usable = i < n and faults[i] not in (BLANK, DUPLICATE)
        free += usable
        harm = TRUNCATED if usable and faults[i] == CUT else 0
        row = table[i]
        for left in range(max(0, free - spare // DELETE), free + spare // INSERT + 1):
            best = 0 if i == n and left == 0 else FAR
            if i < n:
                best = DELETE + below.get(left, FAR)
                if usable and left:
                    due = "a" if left % 2 else "u"
                    best = min(best, harm + (roles[i] != due) * REROLE + below.get(left - 1, FAR))
            if left:
                best = min(best, INSERT + row.get(left - 1, FAR))
            row[left] = best
    return table


def _trace(table: list[dict[int, int]], roles: str, faults: str, i: int, left: int) -> str:
    """The least audit of a cheapest way from turn ``i`` on with ``left`` roles to come."""
    audit = []
    while i < len(roles) or left:
        cost = table[i][left]
        if i < len(roles) and cost == DELETE + table[i + 1].get(left, FAR):
            audit.append("D")
            i += 1
        elif left and cost == INSERT + table[i].get(left - 1, FAR):
            audit.append("I")
            left -= 1
        else:
            audit.append("K" if roles[i] == ("a" if left % 2 else "u") else "R")
            i, left = i + 1, left - 1
    return "".join(audit)


@lru_cache(maxsize=50_000)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given by role initials and faults."""
    table = _costs(roles, faults)
    found = [(cost, 0, left, "") for left, cost in table[0].items() if left % 2 == 0]
    for i, (role, fault) in enumerate(zip(roles, faults)):
        if role == "s" and fault in (SOUND, CUT):
            harm = TRUNCATED if fault == CUT else 0
            found += [(DELETE * i + harm + cost, i + 1, left, "D" * i + "K") for left, cost in table[i + 1].items() if left and left % 2 == 0]
    least = min(found)[0]
    return least, min(start + _trace(table, roles, faults, i, left) for cost, i, left, start in found if cost == least)


def _repaired(roles: str, audit: str) -> list[dict]:
    """Place and role of every turn after the repair; place is null for inserted turns, role for kept ones."""
    turns, i, due = [], 0, "u"
    for edit in audit:
        if edit != "D":
            turns.append({"place": None if edit == "I" else i + 1, "role": None if edit == "K" else ROLES[due]})
            if not (edit == "K" and roles[i] == "s"):
                due = "a" if due == "u" else "u"
        i += edit != "I"
    return turns


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns come conversation by conversation, in order."""
    schema = pa.schema([
        *((name, pa.int64()) for name in ("conv_id", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))),
    ])

    def judged(conv_id: int, codes: list[str]) -> dict:
        roles, faults = "".join(c[0] for c in codes), "".join(c[1] for c in codes)
        cost, audit = cheapest_repair(roles, faults)
        return {
            "conv_id": conv_id, "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(CUT),
            "illegal": sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "turns": _repaired(roles, audit),
        }

    current, codes = None, []
    for batch in batches:
        done = []
        for conv_id, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conv_id != current:
                if codes:
                    done.append(judged(current, codes))
                current, codes = conv_id, []
            codes.append(code)
        yield pa.RecordBatch.from_pylist(done, schema)
    if codes:
        yield pa.RecordBatch.from_pylist([judged(current, codes)], schema)


def judge_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place, turn, role, text and fault of every turn; the first fault that applies counts.

    Faults: blank (no visible character), duplicate (role and text stand earlier in the conversation), truncated
    (the last visible character ends no sentence).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = number_turns(turns, role.alias("role"), text.alias("text")).drop("n_turns")
    content = F.sha2(F.concat_ws("\n", F.length("role").cast("string"), "role", "text"), 256)
    placed = placed.withColumn("content", content)
    firsts = placed.groupBy("conv_id", "content").agg(F.min("place").alias("first"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), CUT).otherwise(SOUND)
    )
    return placed.join(firsts, ["conv_id", "content"]).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(judged: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and audit of its cheapest repair, and its turns afterwards.

    ``illegal`` counts neighbouring turns whose roles may not follow each other.  ``turns`` lists the place of each
    turn that stays (null for an inserted one) and its new role (null if it keeps its own).
    """
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), "fault")
    rows = judged.select("conv_id", code.alias("code"), "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.select("conv_id", "code").mapInArrow(_repair, _REPAIR)


def repaired_turns(judged: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations as rows: conv_id, turn (from 0), role and text."""
    edits = repairs.select("conv_id", F.posexplode("turns").alias("turn", "edit")).select("conv_id", "turn", "edit.place", F.col("edit.role").alias("new_role"))
    return edits.join(judged.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def missing_turns(turns: DataFrame) -> DataFrame:
    """conv_id and gaps, the numbers missing between the least and the largest turn; null turns don't count."""
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("decimal(20,0)").alias("turn")).distinct()
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return known.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))
