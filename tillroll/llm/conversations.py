"""Repairs conversations whose turns are missing, blank, repeated, cut off or told by the wrong role.

A sound conversation has an optional system turn, then user and assistant in turn. Edits lead there
along a lattice of turns and last roles, and each has a cost. An auction finds the cheapest way:
nodes have prices, and a path is extended to the cheapest next node or, where that costs more than
its end's price, takes the price over and is cut back. The prices then show all arcs that cheapest
ways can use, and the way whose letters come first is traced along them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import Scratch

#: White space at the ends of lines and texts.
SPACE = " \t\n\x0b\x0c\r"
#: What each edit costs; a cut-off turn that stays costs CUT_OFF more.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: Last roles: none yet, system, user, assistant. A conversation may end after none or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns of a conversation that one auction covers.
BLOCK = 16

Arc = tuple[str, int, int]  # the edit's letter, its cost and the node it leads to


def _turn(after: int) -> tuple[str, int]:
    """The role that is missing after a last role, and the last role with it."""
    return ("assistant", ASSISTANT) if after == USER else ("user", USER)


def _kept(role: str, after: int) -> int | None:
    """The last role after a turn that stays as it is, if it can."""
    if role == "s" and after == START:
        return SYSTEM
    missing, then = _turn(after)
    return then if role == missing[0] else None


def lattice(marks: str, ends: tuple[int, ...] | None) -> list[list[Arc]]:
    """The arcs of each node, 4 * turns before it + last role, and at last the target without any.

    marks: two letters for each turn, its role's initial and its fault. ends: what follows costs
    from each last role on; None where nothing follows.
    """
    turns, arcs = len(marks) // 2, []
    for node in range(4 * turns + 4):
        at, after = divmod(node, 4)
        then = _turn(after)[1]
        if at == turns:
            if ends:
                arcs.append([("", ends[after], 4 * turns + 4)])
            else:
                stop = [("", 0, 4 * turns + 4)] if after in (START, ASSISTANT) else []
                arcs.append([*stop, ("I", INSERT, 4 * at + then)])
            continue
        role, fault = marks[2 * at : 2 * at + 2]
        own = [("D", DELETE, node + 4), ("I", INSERT, 4 * at + then)]
        if fault not in "bd":
            more, kept = CUT_OFF * (fault == "t"), _kept(role, after)
            own += [("K", more, 4 * at + 4 + kept)] if kept is not None else []
            own.append(("R", REROLE + more, 4 * at + 4 + then))
        arcs.append(own)
    return [*arcs, []]


def auction(arcs: list[list[Arc]], origins: range) -> list[int]:
    """Prices: what the way to the last node costs from each origin, and no more than that elsewhere."""
    price, target = [0] * len(arcs), len(arcs) - 1
    for origin in origins:
        path = [origin]
        while path[-1] != target:
            node = path[-1]
            least, to = min((cost + price[to], to) for _, cost, to in arcs[node])
            if least == price[node]:
                path.append(to)
            else:
                price[node] = least
                path = path[:-1] or path
    return price


@lru_cache(1 << 16)
def solved(marks: str, ends: tuple[int, ...] | None) -> list[tuple[int, str, int]]:
    """From each last role: the least cost, the edits whose letters come first, and the last role then."""
    arcs = lattice(marks, ends)
    price, target = auction(arcs, range(4)), len(arcs) - 1
    # A cheapest way only uses tight arcs, but not every tight arc leads on to the target.
    tight = [[(letter, to) for letter, cost, to in own if cost + price[to] == price[node]] for node, own in enumerate(arcs)]
    into: list[list[int]] = [[] for _ in arcs]
    for node, own in enumerate(tight):
        for _, to in own:
            into[to].append(node)
    leads, left = {target}, [target]
    while left:
        for node in into[left.pop()]:
            if node not in leads:
                leads.add(node)
                left.append(node)
    found = []
    for after in range(4):
        node, edits = after, ""
        while (step := min((letter, to) for letter, to in tight[node] if to in leads))[1] != target:
            edits += step[0]
            node = step[1]
        found.append((price[after], edits, node % 4))
    return found


def audit(marks: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits: K(eep), R(erole), D(elete) or I(nsert)."""
    parts, ends, base = [], None, 0
    for at in range((max(len(marks), 1) - 1) // (2 * BLOCK), -1, -1):
        parts.append(solved(marks[2 * BLOCK * at : 2 * BLOCK * (at + 1)], ends))
        costs = [cost for cost, _, _ in parts[-1]]
        total, least = base + costs[START], min(costs)
        base, ends = base + least, tuple(cost - least for cost in costs)
    edits, after = [], START
    for part in reversed(parts):
        _, some, after = part[after]
        edits.append(some)
    return total, "".join(edits)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the repair of each conversation, and its turns after it: the place of a turn that stays and a new role."""
    for batch in batches:
        found = []
        for marks, places in zip(batch.column("marks").to_pylist(), batch.column("places"), strict=True):
            cost, edits = audit(marks)
            roles = marks[::2]
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
            turns, at, after = [], 0, START
            for edit in edits:
                place, role, then = (None, *_turn(after)) if edit != "K" else (None, None, _kept(roles[at], after))
                if edit != "I":
                    place, at = places.values[at].as_py(), at + 1
                if edit != "D":
                    turns.append({"place": place, "role": role})
                    after = then
            found.append((illegal, cost, edits, turns))
        columns = list(zip(*found, strict=True)) or [()] * 4
        turn = pa.struct([("place", pa.int64()), ("role", pa.string())])
        types = {"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(turn)}
        batch = batch.drop_columns(["marks", "places"])
        for (name, kind), values in zip(types.items(), columns, strict=True):
            batch = batch.append_column(name, pa.array(values, kind))
        yield batch


def repaired(turns: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Finds the faults of each conversation and repairs them as cheaply as can be.

    turns: conv_id, turn, role, text; other columns are ignored. Turns are taken in order, nulls
    first; of equal numbers, by role and text. A null role is none and a null text is blank. Of a
    turn's faults the first counts: blank, a repeat of an earlier turn's role and text, or cut off
    before a stop, an exclamation or a question mark.

    Returns one row per conversation: conv_id, gaps (numbers missing between its first and last
    turn), blank, duplicate, truncated, illegal (neighbours whose roles can't follow each other),
    cost and audit. And all turns after the repair: conv_id, step, role, text. Texts are spread by
    turn, not by conversation; only a turn's marks meet those of its conversation, as in the audit.
    Both lie in `scratch`.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.withColumn("key", F.unhex(F.md5("text"))).withColumn("last", last)
    # Ranges of turns, not whole conversations, so that a very long one is spread.
    order = ["conv_id", "turn", "role", "key"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = scratch.table(rows.withColumn("place", F.monotonically_increasing_id()))

    # One shuffle of the marks serves the search for repeats and the grouping of conversations.
    marked = rows.select("conv_id", "turn", "role", "key", "last", "place").repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("place")) > 1
    fault = F.when(F.col("last") == "", "b").when(F.col("again"), "d").when(~F.col("last").isin(*".!?"), "t").otherwise("f")
    initial = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("-")
    marked = marked.withColumn("again", again).select("conv_id", "turn", "place", fault.alias("fault"), F.concat(initial, fault).alias("mark"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    told = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(F.struct("place", "mark"))).alias("held"),
    )
    told = told.withColumn("marks", F.array_join("held.mark", "")).withColumn("places", F.col("held.place")).drop("held")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = scratch.table(told.mapInArrow(_repairs, f"conv_id {kind}, {counts}, audit string, turns array<struct<place:long,role:string>>"))

    steps = found.select("conv_id", F.posexplode("turns").alias("step", "t")).select("conv_id", "step", "t.place", F.col("t.role").alias("new_role"))
    after = steps.join(rows.select("place", "role", "text"), "place", "left")
    after = after.select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return found.drop("turns"), after


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256, the hash of each conversation's `role:text` lines in the order of `step`.

    Texts pass through the hash one by one, so that a long conversation needs no more memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, own = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line"), strict=True):
                if state is None or conv != own:
                    if state is not None:
                        done.append((own, state.hexdigest()))
                    state, own = hashlib.sha256(), conv
                else:
                    state.update(b"\n")
                state.update(line.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column("conv_id").type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own], batch.column("conv_id").type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return lines.select("conv_id", "line").mapInArrow(digest, f"conv_id {kind}, sha256 string")
