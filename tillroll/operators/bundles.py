"""Closed product sets: the few sets that stand for all frequent ones of a day.

A set of codes is closed if every larger set is in fewer baskets. Any frequent set lies in a closed
one with the same count, so nothing is lost, while a basket of 30 codes that is frequent as a whole
gives one row instead of a billion subsets.

Each closed set belongs to the prefixes of its sorted codes. A day's baskets are split by prefix,
one code further at a time, until a part has few enough different baskets for one task; most days
are a single part. Every part holds all baskets with its prefix, so it can tell by itself which of
its sets are closed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import multi_item_baskets
from tillroll.operators.mining import MIN_SUPPORT
from tillroll.sources.storage import Scratch

#: Different baskets that one task mines at most; a larger part is split by one more code.
PART_ROWS = 20_000
#: Closed sets that a task returns at a time.
OUTPUT_ROWS = 10_000

_PART = ("day", "total", "prefix")


def closed_sets(baskets: list[tuple[list[str], int]], least: int, prefix: list[str]) -> Iterator[tuple[list[str], int]]:
    """The closed sets in at least `least` baskets whose smallest codes are `prefix`, with their counts.

    baskets: distinct codes and the number of baskets with exactly these; all hold the prefix.
    A closed set is reached once only: from the one that it extends by a code and all that this code
    implies, provided that none of those comes before the code.
    """
    last = prefix[-1] if prefix else ""
    todo = [(baskets, last, frozenset(prefix))]
    while todo:
        rows, core, before = todo.pop()
        count = sum(n for _, n in rows)
        closure = frozenset(rows[0][0]).intersection(*(items for items, _ in rows[1:]))
        if count < least or any(code not in before and code <= core for code in closure):
            continue
        if closure:
            yield sorted(closure), count
        holding = defaultdict(list)
        for row in rows:
            for code in row[0]:
                if code > core and code not in closure:
                    holding[code].append(row)
        todo += [(some, code, closure | {code}) for code, some in holding.items()]


def _mine(min_support: float):
    def mine(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day, total, prefix = (k.as_py() for k in key)
        rows = [row for b in batches for row in zip(b.column("items").to_pylist(), b.column("freq").to_pylist())]
        found = closed_sets(rows, math.ceil(min_support * total), prefix)
        while some := [s for s, _ in zip(found, range(OUTPUT_ROWS))]:
            items, freq = zip(*some)
            yield pa.RecordBatch.from_arrays(
                [pa.array([day] * len(some), pa.date32()), pa.array([total] * len(some), pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(freq, pa.int64())],
                ["day", "total", "items", "freq"],
            )

    return mine


def _split(parts: DataFrame, min_support: float, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The parts one code further, and those prefixes that are closed sets themselves."""
    held = parts.select(*_PART, "freq", F.explode("items").alias("code")).groupBy(*_PART, "code").agg(F.sum("freq").alias("freq"))
    held = held.where(F.col("freq") >= F.ceil(F.lit(float(min_support)) * F.col("total")))
    codes = scratch.table(held.groupBy(*_PART).agg(F.collect_list(F.struct("code", "freq")).alias("held")))
    # A code in all baskets of a part belongs to the closure of its prefix.
    most = F.array_max("held.freq")
    implied = F.filter("held", lambda h: h["freq"] == most)
    closed = codes.where((F.size("prefix") > 0) & (F.size(implied) == F.size("prefix")))
    closed = closed.select("day", "total", F.col("prefix").alias("items"), most.alias("freq"))
    # Rarer codes can't be in a frequent set; without them more baskets are equal.
    kept = parts.join(codes, list(_PART)).select(*_PART, "freq", F.array_intersect("items", F.col("held.code")).alias("items"))
    last = F.when(F.size("prefix") > 0, F.element_at("prefix", -1))
    further = kept.select("*", F.explode("items").alias("code")).where(last.isNull() | (F.col("code") > last))
    further = further.select("day", "total", F.concat("prefix", F.array("code")).alias("prefix"), "items", "freq")
    return further.groupBy(*_PART, "items").agg(F.sum("freq").alias("freq")), closed


def daily_bundles(lines: DataFrame, min_support: float = MIN_SUPPORT, part_rows: int = PART_ROWS) -> DataFrame:
    """The closed frequent product sets of each day.

    lines: clean lines; those without a day are ignored, and a day's lines without an invoice are one
    basket. Baskets of two or more codes count. Returns day, items (sorted), freq (baskets holding
    all of them) and support (their share of the day's baskets), for sets in at least `min_support`
    of the day's baskets.
    """
    with Scratch(lines.sparkSession) as scratch:
        dated = lines.where("invoice_date is not null")
        sold = dated.groupBy(F.col("invoice_date").alias("day"), "invoice").agg(F.array_sort(F.collect_set("stock_code")).alias("items"))
        sold = scratch.table(multi_item_baskets(sold).groupBy("day", "items").agg(F.count("*").alias("freq")))
        totals = sold.groupBy("day").agg(F.sum("freq").alias("total"))
        parts = sold.join(totals, "day").select("day", "total", F.array().cast("array<string>").alias("prefix"), "items", "freq")
        found = []
        while True:
            parts = scratch.table(parts)
            sizes = parts.groupBy(*_PART).agg((F.count("*") > part_rows).alias("large"))
            sized = parts.join(sizes, list(_PART))
            small = sized.where("not large").drop("large")
            found.append(small.groupBy(*_PART).applyInArrow(_mine(min_support), "day date, total long, items array<string>, freq long"))
            large = sized.where("large").drop("large")
            if large.isEmpty():
                break
            parts, closed = _split(large, min_support, scratch)
            found.append(closed)
        bundles = found[0]
        for more in found[1:]:
            bundles = bundles.union(more)
        return scratch.result(bundles.select("day", "items", "freq", (F.col("freq") / F.col("total")).alias("support")))
