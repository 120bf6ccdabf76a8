"""Reproducible shuffle of rows into shards of equal length, in SQL functions only.

Rows get numbers 0 to n - 1, a keyed permutation scatters the numbers, and the scattered number p
tells the place: shard p mod shards, slot p div shards. Shards differ by one row at most, slots
have no gaps, and anyone who knows a row's number can compute its place without the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered within this many groups of keys, each group in one task.
NUMBER_GROUPS = 4096
ROUNDS = 4


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of `number` in a permutation of 0 to n - 1 that `seed` chooses.

    A Feistel network permutes the cells of a grid just large enough for n: each round shifts one
    coordinate by a hash of the other. A number that lands in a cell beyond n - 1 walks on along
    its cycle until it is inside. Only about sqrt(n) cells lie outside and no walk is longer than
    that, so that walks cost a constant per row on average.
    """
    width = max(1, math.isqrt(max(n, 1) - 1) + 1)
    height = max(1, -(-n // width))

    def step(cell: Column) -> Column:
        across = cell % width
        place = [across, ((cell - across) / width).cast("long")]
        for i in range(ROUNDS):
            shift = F.xxhash64(F.lit(seed), F.lit(i), place[1 - i % 2])
            side = (width, height)[i % 2]
            place[i % 2] = (place[i % 2] + F.pmod(shift, F.lit(side))) % side
        return place[1] * width + place[0]

    outside = width * height - n
    if not outside:
        return step(number)
    walk = F.reduce(F.sequence(F.lit(1), F.lit(outside)), step(number), lambda cell, _: F.when(cell < n, cell).otherwise(step(cell)))
    return F.when(step(number) < n, step(number)).otherwise(walk)


def sharded(rows: DataFrame, shards: int, key: str = "doc_id", ties: tuple[str, ...] = (), seed: int = 0) -> DataFrame:
    """Adds `shard` (int, 0 to shards - 1) and `slot` (long, from 0 without gaps in each shard).

    Places depend on the key, on `ties` where rows repeat a key, on the number of rows and on the
    seed, not on how the rows are stored. Null keys count as one key. Only the rows as given are
    moved: leave out wide columns that the result doesn't need. Columns named like the new ones
    are replaced. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    group = F.pmod(F.xxhash64(F.col(key)), F.lit(NUMBER_GROUPS))
    sizes = rows.select(group.alias("_group")).groupBy("_group").count()
    before = F.sum("count").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    # At most NUMBER_GROUPS rows, whatever the table's size.
    starts = sizes.select("_group", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_group").orderBy(key, *ties)) - 1
    numbered = rows.withColumn("_group", group).withColumn("_within", within).join(F.broadcast(starts), "_group")
    place = numbered.withColumn("_place", permuted(F.col("_before") + F.col("_within"), rows.count(), seed))
    return place.select(
        *rows.columns,
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.expr(f"_place div {shards}").alias("slot"),
    )
