"""Repairs conversations to the form [system] user assistant user assistant ... at the least cost.

Turns can be kept, given another role, deleted, or inserted without text. All ways
to do so are paths through a graph of turns and roles. A path's weight is one big
integer: its high digits are the cost, its low digits spell the edits, one octal
digit each from a fixed first place, with zeros after the last. The smallest
integer is then the cheapest repair, of equally cheap ones the first in
alphabetical order, and its digits say what was done.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The digit of each edit: Delete, Insert, Keep, Rerole.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Which role initials may follow: at the start, after system, user and assistant. A repaired conversation ends at the start or after an assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOLID = re.compile(r"[^\x20\x09-\x0D]")
REPAIRED = (
    "struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
    "repaired:array<struct<role:string,text:string>>>"
)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none (an empty string)."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        solid = SOLID.findall(turn[1])
        if not solid:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append("" if solid[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The least cost of a repair and its edits as letters, the first in alphabetical order of the cheapest.

    Works from the last turn to the first, so that each number spells the edits from a turn on.
    """
    # At most two insertions stand before each turn and at the end.
    bits = 3 * (3 * len(initials) + 3)
    spelled = (1 << bits) - 1

    def before(edit: str, cost: int, rest: int) -> int:
        return (cost << bits) + (DIGITS[edit] << bits - 3) + (rest & ~spelled) + ((rest & spelled) >> 3)

    def inserted(least: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            for last in FOLLOWS:
                new = FOLLOWS[last][-1]
                if new in least:
                    least[last] = min(least.get(last, 1 << 2 * bits + 64), before("I", INSERT_COST, least[new]))
        return least

    least = inserted({"": 0, "a": 0})
    for initial, fault in zip(reversed(initials), reversed(found)):
        here = {}
        for last, allowed in FOLLOWS.items():
            ways = [before("D", DELETE_COST, least[last])]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED_COST if fault else 0
                if initial and initial in allowed:
                    ways.append(before("K", more, least[initial]))
                ways.append(before("R", REROLE_COST + more, least[allowed[-1]]))
            here[last] = min(ways)
        least = inserted(here)
    edits = f"{least[''] & spelled:0{bits // 3}o}".rstrip("0")
    return least[""] >> bits, edits.translate({ord(str(d)): letter for letter, d in DIGITS.items()})


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    rest, out = iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = ROLES[FOLLOWS[out[-1][0][:1] if out else ""][-1]]
        if edit != "D":
            out.append((role, text))
    return out


def repaired(said: Column | str) -> Column:
    """Faults, cost, edits and repaired turns of sorted arrays of ``turn``, ``role`` and ``text``."""

    @F.arrow_udf(REPAIRED)
    def repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chats in batches:
            out = []
            for chat in chats.to_pylist():
                turns = [(t["role"], t["text"]) for t in chat]
                numbers = {t["turn"] for t in chat} - {None}
                initials, found = [role[:1] for role, _ in turns], faults(turns)
                cost, edits = cheapest_edits(initials, found)
                out.append({
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                    "cost": cost,
                    "audit": edits,
                    "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, edits)],
                })
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            counts = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
            yield pa.array(out, pa.struct([*counts, ("audit", pa.string()), ("repaired", pa.list_(turn))]))

    return repair(said)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` with its faults, the cost and letters of the edits (``audit``) and the ``repaired`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter. Rows are taken by turn (null
    first), then by role and text; each repeated row is a turn of its own. Null roles and texts are empty; an empty role
    cannot be kept. ``gaps`` counts the turn numbers missing between the first and the last. The ids of
    ``conversations`` that have no turns get a row with zeros, no edits and no turns. Null ids form one conversation. A
    conversation comes back as one row, so it must fit into a task.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return chats.select("conv_id", repaired("said").alias("r")).select("conv_id", "r.*")


def repair_digests(repairs: DataFrame) -> DataFrame:
    """The repairs with a digest in place of the turns, written ``role:text`` and joined by line ends."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repairs.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
