"""Exact positional ranking without a single-partition window.

A window with ORDER BY and no PARTITION BY pulls every row through one task.
`with_positions` instead range-partitions the rows on the full ordering key
(which includes a unique tie-breaker, so hot metric values are spread over
many partitions), sorts each partition, and numbers rows from per-partition
counts. Only a table of (partition, group) counts is aggregated and
broadcast; its size is bounded by partitions x groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.tiles import tile_from_position
from tillroll.sources.storage import checkpoint_dir

_PART = "__range_part"
_SEQ = "__range_seq"


def _as_columns(cols) -> list[Column]:
    """Column names or sort expressions as Columns."""
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_positions(
    df: DataFrame,
    order_by,
    partition_by=(),
    position: str = "position",
    size: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Adds the zero-based position of each row in `order_by` order within its group.

    `order_by` must give a total order (end with a unique key) for the result to
    be deterministic. `partition_by` column names split the numbering into groups,
    for a modest number of groups; `size`, when named, receives the group's row
    count. The sorted rows are checkpointed to the session's shared checkpoint
    folder, so the numbering is computed once and survives lost executors.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group_names = list(partition_by)
    groups = [F.col(g) for g in group_names]
    orders = _as_columns(order_by)
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *orders]
    staged = (
        df.repartitionByRange(ranges, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _SEQ,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    counts = staged.groupBy(_PART, *group_names).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.unboundedPreceding
    in_group = Window.partitionBy(*group_names).orderBy(_PART)
    in_part = Window.partitionBy(_PART).orderBy(*[F.col(g).asc_nulls_first() for g in group_names])
    offsets = counts.select(
        _PART,
        *group_names,
        F.coalesce(F.sum("__n").over(in_group.rowsBetween(before, -1)), F.lit(0)).alias("__group_offset"),
        F.coalesce(F.sum("__n").over(in_part.rowsBetween(before, -1)), F.lit(0)).alias("__part_start"),
        F.sum("__n").over(Window.partitionBy(*group_names)).alias("__size"),
    )
    cond = [staged[_PART] == offsets[_PART]] + [staged[g].eqNullSafe(offsets[g]) for g in group_names]
    numbered = staged.join(F.broadcast(offsets), cond, "inner").select(
        staged["*"],
        (offsets["__group_offset"] + staged[_SEQ] - offsets["__part_start"]).alias(position),
        offsets["__size"],
    )
    out = numbered.drop(_PART, _SEQ)
    if size:
        return out.withColumnRenamed("__size", size)
    return out.drop("__size")


def with_ntile(
    df: DataFrame,
    order_by,
    name: str,
    tiles: int = 5,
    partition_by=(),
    ranges: int | None = None,
) -> DataFrame:
    """Adds NTILE(tiles) over `order_by` (within `partition_by` groups) as int column `name`.

    Tiles follow positions, not values: equal metrics can get different tiles,
    and earlier tiles take the remainder rows.
    """
    ranked = with_positions(df, order_by, partition_by, "__pos", "__total", ranges)
    return ranked.withColumn(name, tile_from_position(F.col("__pos"), F.col("__total"), tiles)).drop(
        "__pos", "__total"
    )


def with_row_number(df: DataFrame, order_by, name: str = "id", ranges: int | None = None) -> DataFrame:
    """Numbers rows 1..n in `order_by` order, with no gaps, as a bigint column `name`."""
    ranked = with_positions(df, order_by, (), "__pos", None, ranges)
    return ranked.select((F.col("__pos") + 1).cast("long").alias(name), *[c for c in df.columns])


def group_medians(df: DataFrame, values, group_by, tie_breaker: str) -> DataFrame:
    """Exact medians of several numeric columns per group, as doubles.

    Nulls are ignored; with an even count the median is the mean of the two
    middle values, and a group with no value gets null. The columns are
    stacked into one long table so one distributed ranking serves them all;
    the unique `tie_breaker` column spreads a hot value over many ranges.
    Output: the `group_by` columns plus one `median_<value>` column each.
    """
    group_names = list(group_by)
    stacked = df.select(
        *group_names,
        tie_breaker,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(v).alias("__metric"), F.col(v).cast("double").alias("__value"))
                    for v in values
                ]
            )
        ).alias("__m"),
    ).select(*group_names, tie_breaker, "__m.__metric", "__m.__value")
    present = stacked.where(F.col("__value").isNotNull())
    ranked = with_positions(
        present, ["__value", tie_breaker], [*group_names, "__metric"], "__pos", "__n"
    )
    middle = ranked.where(
        (F.col("__pos") == F.floor((F.col("__n") - 1) / 2)) | (F.col("__pos") == F.floor(F.col("__n") / 2))
    )
    medians = middle.groupBy(*group_names).pivot("__metric", list(values)).agg(F.avg("__value"))
    return medians.select(*group_names, *[F.col(v).alias(f"median_{v}") for v in values])
