"""Reports over the published segment and rule tables.

Top-k reports use a total order (ending in the row id) so that ties never
make the result depend on partitioning. Per-group top-k relies on Spark's
window group limit, which trims each group to k rows inside every task
before the shuffle, so even a group holding most rows ships only k per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import group_medians, with_positions

RULE_REPORT_COLUMNS = ("id", "antecedent_names", "consequent_names", "confidence", "lift", "support")
VALUABLE_SEGMENTS = ("Champions", "Loyal Customers")


def segment_counts(segments: DataFrame) -> DataFrame:
    """Rows per customer_segment value; a null segment is its own row."""
    return segments.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_spend(segments: DataFrame, only=VALUABLE_SEGMENTS) -> DataFrame:
    """Size, average and total spend of the listed segments, largest total first (rank 1)."""
    chosen = segments.where(F.col("customer_segment").isin(list(only)))
    sized = chosen.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.round(F.avg("monetary"), 6).cast("decimal(16,6)").alias("avg_monetary"),
        F.sum("monetary").cast("decimal(22,2)").alias("total_monetary"),
    )
    # At most len(only) rows remain, so one ordered window is cheap here.
    order = Window.orderBy(F.col("total_monetary").desc_nulls_last(), F.col("customer_segment"))
    return sized.withColumn("rank", F.row_number().over(order).cast("int"))


def _ranked_top(df: DataFrame, order, n: int, columns) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def top_rules(rules: DataFrame, by=("confidence", "lift"), n: int = 10) -> DataFrame:
    """The n best rules by the given metrics (descending, nulls last), then id."""
    order = [F.col(c).desc_nulls_last() for c in by] + [F.col("id").asc()]
    return _ranked_top(rules, order, n, RULE_REPORT_COLUMNS)


def confident_rules(rules: DataFrame, confidence_above: float = 0.5) -> DataFrame:
    """Every rule with confidence strictly above the threshold, ranked by lift then id."""
    kept = rules.where(F.col("confidence") > confidence_above).select(*RULE_REPORT_COLUMNS)
    order = [F.col("lift").desc_nulls_last(), F.col("id").asc()]
    ranked = with_positions(kept, order, position="__pos")
    return ranked.select((F.col("__pos") + 1).cast("int").alias("rank"), *RULE_REPORT_COLUMNS)


def top_customers(segments: DataFrame, n: int = 10, per_segment: bool = True) -> DataFrame:
    """Highest spenders per segment (or overall): monetary desc, customer_id, id."""
    order = [
        F.col("monetary").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("id").asc(),
    ]
    cols = ["customer_segment", "rank", "id", "customer_id", "monetary"]
    if not per_segment:
        return _ranked_top(segments, order, n, ["customer_segment", "id", "customer_id", "monetary"]).select(*cols)
    window = Window.partitionBy("customer_segment").orderBy(*order)
    ranked = segments.withColumn("rank", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("rank") <= n).select(*cols)


def preview(df: DataFrame, order_by=("id",), n: int = 5) -> DataFrame:
    """The first n rows in a fixed order, for a repeatable quick look."""
    return df.orderBy(*order_by).limit(n)


RFM_METRICS = ("recency", "frequency", "monetary")


def segment_rfm_summary(segments: DataFrame) -> DataFrame:
    """Per segment: rows, and the min, exact median and max of recency, frequency and monetary.

    Explains what each segment means in numbers. Nulls are left out of the
    statistics of their metric; a null segment is its own row. Medians come
    from the distributed ranking, so a segment holding most customers is
    still ranked over many tasks.
    """
    extremes = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *[agg(F.col(m)).alias(f"{name}_{m}") for m in RFM_METRICS for name, agg in (("min", F.min), ("max", F.max))],
    )
    medians = group_medians(segments, RFM_METRICS, ["customer_segment"], "id")
    joined = extremes.join(medians, extremes["customer_segment"].eqNullSafe(medians["customer_segment"]), "left")
    columns = [f"{stat}_{m}" for m in RFM_METRICS for stat in ("min", "median", "max")]
    return joined.select(extremes["customer_segment"], "customers", *columns)
