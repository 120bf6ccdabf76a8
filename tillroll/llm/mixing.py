"""Mixes sources to target weights by choosing documents whose lengths add up to the targets.

Only lengths matter to a budget, so each source's documents are counted by length. A share of
every length is taken alike, and a bounded knapsack over the lengths fills what is left of the
budget to the word. Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import Words, slices
from tillroll.sources.storage import Scratch

#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: No document, and so no source, is taken more often than this.
REPEATS = 3
#: Documents of one source and length are chosen in this many tasks.
SLOTS = 16
#: Words of a budget that are left to the knapsack.
FINE_WORDS = 1 << 16


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = REPEATS) -> list[float]:
    """Shares all of sum(sizes) out by weight, at most `most` times its size to each source.

    What a source cannot take goes to the others by their weights, until no target is above.
    """
    left, open_ = float(sum(sizes)), {i for i, size in enumerate(sizes) if size}
    found = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            found[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(found[i] for i in full)
        open_ -= full
    return found


def fill(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many of each length to take, at most counts, for a sum as close below budget as can be.

    A bit set holds the sums that can be reached; copies of a length are added 1, 2, 4, ... at a time.
    """
    steps, reached = [], 1
    inside = (1 << (budget + 1)) - 1
    for i in np.flatnonzero((lengths > 0) & (lengths <= budget)):
        copies, some = min(int(counts[i]), budget // int(lengths[i])), 1
        while copies > 0 and not reached >> budget & 1:
            some = min(some, copies)
            steps.append((i, some, reached))
            reached |= reached << some * int(lengths[i]) & inside
            copies, some = copies - some, some * 2
    taken, at = np.zeros(len(lengths), np.int64), reached.bit_length() - 1
    for i, some, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += some
            at -= some * int(lengths[i])
    return taken


def chosen(target: float, lengths: np.ndarray, counts: np.ndarray, most: int = REPEATS) -> tuple[int, np.ndarray]:
    """How often all documents of a source are taken, and how many of each length once more."""
    total = int((lengths * counts).sum())
    if not total:
        return 0, np.zeros(len(lengths), np.int64)
    whole = min(most, int(target // total))
    budget = round(target - whole * total) if whole < most else 0
    share = counts * (max(0, budget - FINE_WORDS) / total)
    more = np.floor(share).astype(np.int64)
    order = np.argsort(more - share, kind="stable")
    order = order[(more < counts)[order]]
    budget -= int((more * lengths).sum())
    order = order[np.cumsum(lengths[order]) <= budget - FINE_WORDS]
    more[order] += 1
    budget -= int(lengths[order].sum())
    return whole, more + (fill(budget, lengths, counts - more) if budget > 0 else 0)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for b in batches for part in slices(b, "text")):
        counts = Words(batch.column("text"), hashed=False).counts()
        yield batch.drop_columns(["text"]).append_column("size", pa.array(counts, pa.int64()))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Chooses how often each document is taken so that each source comes near its target.

    docs: doc_id, source, text; other columns are ignored. A size is the number of words, split at
    ASCII white space; a null or empty text has none and is never taken. Sources in ascending
    order, null last, have the weights in turn; see `targets` for their shares of all words.

    Returns one row per input row: doc_id, source, size, source_size, target (both of the source)
    and taken, the words taken with repeats. The same rows and seed give the same choice; rows
    alike in doc_id may swap theirs. Columns named in `keep` are returned as well. The driver holds one number for each source.
    """
    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", "source")}
    with Scratch(docs.sparkSession) as scratch:
        kept = "".join(f"{name} {docs.schema[name].dataType.simpleString()}, " for name in keep)
        sized = docs.select("doc_id", "source", "text", *keep).mapInArrow(_sizes, f"doc_id {kinds['doc_id']}, source {kinds['source']}, {kept}size long")
        order = F.xxhash64(F.lit(seed), "doc_id")
        sized = scratch.table(sized.withColumn("slot", F.pmod(order, F.lit(SLOTS))))
        totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
        goals = targets([t["size"] for t in totals], [weights[i % len(weights)] for i in range(len(totals))], repeats)
        goals = {t["source"]: (t["size"], goal) for t, goal in zip(totals, goals, strict=True)}

        def plan(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
            """For each length and slot, how many documents are taken once more than the others."""
            size, target = goals[key[0]]
            held = held.sort_values(["size", "slot"], ignore_index=True)
            lengths, first = np.unique(held["size"].to_numpy(), return_index=True)
            whole, more = chosen(target, lengths, np.add.reduceat(held["count"].to_numpy(), first), repeats)
            before = held.groupby("size")["count"].cumsum() - held["count"]
            more = np.repeat(more, np.diff(np.append(first, len(held))))
            return held.drop(columns="count").assign(source_size=size, target=target, whole=whole, more=more - before)

        counts = sized.groupBy("source", "size", "slot").count()
        schema = f"source {kinds['source']}, size long, slot long, source_size long, target double, whole long, more long"
        plans = counts.groupBy("source").applyInPandas(plan, schema).alias("p")
        place = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(order, "doc_id"))
        rows = sized.withColumn("place", place).alias("d")
        same = F.expr("d.source <=> p.source and d.size = p.size and d.slot = p.slot")
        taken = F.expr("d.size * (whole + if(place <= more, 1, 0))")
        picked = rows.join(plans, same).select("doc_id", "d.source", "d.size", "source_size", "target", taken.alias("taken"), *keep)
        return scratch.result(picked)
