"""Repair of damaged conversations: the cheapest edits that restore the turn order, by Wagner-Fischer alignment.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns. Its roles are an alternating string, so damaged turns are
aligned to such strings of every feasible length. A cell of an alignment is
only filled if a path through it can still cost as little as the best known
repair (Ukkonen's band); of equally cheap repairs the first in ASCII order wins.

A conversation of any length is cut into parts of bounded length. Each part is aligned
from every state in which it can begin, in its own task, and what is joined at
the end is one best repair for each pair of states.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlytics.llm.common import map_batches
from leadlytics.sources.sinks import stored

#: Numbers of turns in a part, and turns aligned at once.
PART, PIECE = 512, 48
#: Costs of the edits, and of keeping a turn that ends in the middle of a sentence.
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
BLANKS = " \t\n\x0b\f\r"

# Turns are written as letters: the initial of the role (x if no role of the grammar), upper case if cut off, d if
# the turn must go. A state is the last role so far, empty at the beginning.
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
Repair = tuple[int, str]


def align(turns: str, target: str, limit: int) -> Repair | None:
    """Cheapest edits, as letters K, R, D and I, that give ``turns`` the roles ``target``; None if beyond ``limit``."""
    rows, columns = len(turns), len(target)
    drift, never = columns - rows, limit + 1
    # Surplus deletions and insertions bound how far a path within the limit strays from the diagonal.
    low, high = -((limit - INSERT * drift) // (INSERT + DELETE)), (limit + DELETE * drift) // (INSERT + DELETE)
    cost = [[never] * (columns + 2) for _ in range(rows + 2)]
    steps: dict[tuple[int, int], str] = {}
    for i in range(rows, -1, -1):
        for j in range(min(columns, i + high), max(0, i + low) - 1, -1):
            options = [(0, "")] if i == rows and j == columns else []
            if i < rows:
                options.append((cost[i + 1][j] + DELETE, "D"))
            if j < columns and target[j] != "s":
                options.append((cost[i][j + 1] + INSERT, "I"))
            if i < rows and j < columns and turns[i] != "d":
                kept = cost[i + 1][j + 1] + CUT_OFF * turns[i].isupper()
                if turns[i].lower() == target[j]:
                    options.append((kept, "K"))
                elif target[j] != "s":
                    options.append((kept + REROLE, "R"))
            if options:
                cost[i][j], steps[i, j] = min(options)
    if cost[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while step := steps[i, j]:
        audit.append(step)
        i, j = i + (step != "I"), j + (step != "D")
    return cost[0][0], "".join(audit)


@lru_cache(maxsize=20_000)
def repairs(turns: str, state: str) -> dict[str, Repair]:
    """The cheapest repair of a piece that begins in ``state``, for every state in which it can end."""
    best: dict[str, Repair] = {}
    starts = [state] if state else ["", "s"]
    # Lengths near the given one come first, as they give tight limits for the others.
    for length in sorted(range(2 * len(turns) + 3), key=lambda n: (abs(n - len(turns)), n)):
        least = INSERT * max(0, length - len(turns)) + DELETE * max(0, len(turns) - length)
        for start in starts:
            roles = [start] if start != state else []
            if len(roles) > length:
                continue
            last = start
            while len(roles) < length:
                last = AFTER[last]
                roles.append(last)
            limit = best[last][0] if last in best else DELETE * len(turns) + INSERT * length
            if least <= limit and (found := align(turns, "".join(roles), limit)):
                best[last] = min(best.get(last, found), found)
    return best


def joined(ways: dict[str, Repair], piece: dict[str, dict[str, Repair]]) -> dict[str, Repair]:
    """Repairs up to the end of a piece, from those up to its beginning.

    Equally cheap edits of the same turns never begin with one another, so the first in order stays first.
    """
    best: dict[str, Repair] = {}
    for state, (cost, audit) in ways.items():
        for end, (more, edits) in piece.get(state, {}).items():
            found = (cost + more, audit + edits)
            best[end] = min(best.get(end, found), found)
    return best


def part_repairs(turns: str, only_start: bool) -> dict[str, dict[str, Repair]]:
    """Repairs of a whole part by the states in which it begins and ends."""
    out = {}
    for state in [""] if only_start else AFTER:
        ways = {state: (0, "")}
        for at in range(0, len(turns), PIECE):
            piece = turns[at:at + PIECE]
            ways = joined(ways, {begin: repairs(piece, begin) for begin in ways})
        out[state] = ways
    return out


def edited_turns(audit: str, parts: list[dict]) -> list[dict]:
    """The repaired turns of each part: the place of a given turn, or none, and a new role, or none."""
    out, last, steps = [], "", iter(audit)

    def added(turn: int | None, letter: str) -> dict:
        nonlocal last
        last = letter if letter else AFTER[last]
        return {"turn": turn, "role": None if letter else {"u": "user", "a": "assistant"}[last]}

    for part in parts:
        edits, at = [], 0
        while at < len(part["turns"]):
            step = next(steps)
            if step != "D":
                edits.append(added(None if step == "I" else at, part["turns"][at].lower() if step == "K" else ""))
            at += step != "I"
        out.append({"part": part["part"], "turns": edits})
    out[-1]["turns"] += [added(None, "") for _ in steps]
    return out


_WAYS = pa.list_(pa.struct([("begin", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
_EDITS = pa.list_(pa.struct([("part", pa.int64()), ("turns", pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))]))


def _align_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ways = [[{"begin": begin, "end": end, "cost": cost, "audit": audit}
             for begin, ends in part_repairs(turns, alone).items() for end, (cost, audit) in ends.items()]
            for turns, alone in zip(batch.column("turns").to_pylist(), batch.column("first").to_pylist(), strict=True)]
    yield batch.append_column("ways", pa.array(ways, _WAYS))


def _join_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    costs, audits, edits = [], [], []
    for parts in batch.column("parts").to_pylist():
        ways = {"": (0, "")}
        for part in parts:
            by_begin: dict[str, dict[str, Repair]] = {}
            for way in part["ways"]:
                by_begin.setdefault(way["begin"], {})[way["end"]] = (way["cost"], way["audit"])
            ways = joined(ways, by_begin)
        cost, audit = min(ways[end] for end in ("", "a") if end in ways)
        costs.append(cost)
        audits.append(audit)
        edits.append(edited_turns(audit, parts))
    batch = batch.drop_columns(["parts"]).append_column("cost", pa.array(costs, pa.int64()))
    yield batch.append_column("audit", pa.array(audits, pa.string())).append_column("edits", pa.array(edits, _EDITS))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their part, their place in it, and their fault: blank, duplicate, truncated or none."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("part", F.coalesce(F.expr(f"turn DIV {PART}"), F.lit(-2**62)))
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    same = F.struct("turn", "role", "text")
    said = F.rtrim("text", F.lit(BLANKS))
    rows = rows.select("*", (F.row_number().over(order) - 1).alias("place"), F.lag(same).over(order).eqNullSafe(same).alias("_again"),
                       F.sha2(F.concat(F.length("role"), "role", "text"), 256).alias("_said"), F.right(said, F.lit(1)).alias("_last"))
    # A text said in several turns is new only in the first of them.
    first = F.min(F.coalesce("turn", F.lit(-2**63))).alias("_first")
    repeated = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("_said").alias("_what")).agg(
        first, F.max(F.coalesce("turn", F.lit(-2**63))).alias("_latest")).where("_first < _latest").drop("_latest")
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_said") == F.col("_what")), "left")
    fault = (F.when(F.col("_last") == "", "blank").when(F.col("_again") | (F.coalesce("turn", F.lit(-2**63)) > F.col("_first")), "duplicate")
             .when(~F.col("_last").isin(".", "!", "?"), "truncated"))
    return rows.select("conv_id", "part", "place", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them with the cheapest edits.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken by ``turn``,
    nulls first, then by role and text. Null roles and texts are empty. The first
    result has a row for each conversation:

    * gaps: numbers missing between its lowest and highest turn
    * blank, duplicate, truncated: turns by their first fault: no text, said before, not ending a sentence
    * illegal: neighbours whose roles do not follow one another
    * cost, audit: the edits, in order: K keeps a turn, R gives it the other role, D deletes it, I inserts an empty one

    The second has the repaired turns: ``conv_id, part, step, role, text``, ordered by part and step.
    Rows without a ``conv_id`` form one conversation. Other columns are ignored;
    an empty table gives empty results.
    """
    rows = stored(numbered_turns(turns), "turns")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    listed = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), initial.alias("initial"))))
    parts = rows.groupBy("conv_id", "part").agg(
        listed.alias("_all"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    in_order = Window.partitionBy("conv_id").orderBy("part")
    before = F.lag(F.element_at("_all", -1)["initial"]).over(in_order)
    parts = parts.withColumn("_before", before).withColumn("first", F.row_number().over(in_order) == 1)
    follows = lambda x, i: F.concat(F.when(i == 0, F.col("_before")).otherwise(F.get("_all", i - 1)["initial"]), x["initial"])
    # The very first turn follows nothing, and a null is no wrong order.
    illegal = F.size(F.filter(F.transform("_all", follows), lambda x: ~x.isin("su", "ua", "au"))).cast("long")
    parts = parts.select("conv_id", "part", "first", F.array_join(F.transform("_all", lambda x: x["letter"]), "").alias("turns"),
                         illegal.alias("illegal"), "low", "high", "numbers", "blank", "duplicate", "truncated")
    counts = ("blank", "duplicate", "truncated", "illegal")
    schema = f"conv_id long, part long, first boolean, turns string, illegal long, low long, high long, numbers long, {', '.join(f'{c} long' for c in counts[:3])}"
    aligned = map_batches(parts, _align_parts, schema + ", ways array<struct<begin:string,end:string,cost:long,audit:string>>")
    whole = aligned.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), *[F.sum(c).alias(c) for c in counts],
        F.array_sort(F.collect_list(F.struct("part", "turns", "ways"))).alias("parts"))
    schema = f"conv_id long, gaps long, {', '.join(f'{c} long' for c in counts)}, cost long, audit string"
    solved = stored(map_batches(whole, _join_parts, schema + ", edits array<struct<part:long,turns:array<struct<turn:int,role:string>>>>"), "repairs")

    edits = solved.select(F.col("conv_id").alias("_conv"), F.explode("edits").alias("_e")).select(
        "_conv", F.col("_e.part").alias("_part"), F.posexplode("_e.turns").alias("step", "_edit"))
    found = F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_part") == F.col("part")) & (F.col("_edit.turn") == F.col("place"))
    repaired = edits.join(rows.withColumnRenamed("role", "_role"), found, "left").select(
        F.col("_conv").alias("conv_id"), F.col("_part").alias("part"), "step", F.coalesce("_edit.role", "_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return solved.drop("edits"), repaired
