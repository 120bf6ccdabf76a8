"""Recency, frequency and monetary (RFM) scoring and customer segments.

The snapshot day is the latest invoice day over all clean lines, anonymous
ones included, and is attached through a one-row broadcast so the plan stays
lazy. Scores are quintiles by position, computed with the distributed exact
ranking of `tillroll.operators.ranking`; ties are broken by customer id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import known_customers, with_line_total
from tillroll.operators.ranking import with_ntile
from tillroll.sources.storage import checkpointed

# Segment rules over the recency score r_score and frequency score f_score,
# tried in this order; the first that holds names the segment.
DEFAULT_SEGMENTS = (
    ("Champions", "r_score >= 4 AND f_score >= 4"),
    ("Potential Loyalists", "r_score >= 4 AND f_score >= 2"),
    ("Loyal Customers", "r_score >= 3 AND f_score >= 3"),
    ("At Risk", "r_score <= 2 AND f_score >= 3"),
    ("New Customers", "r_score >= 3 AND f_score <= 2"),
)
DEFAULT_SEGMENT = "Needs Attention"
SEGMENT_LABELS = tuple(name for name, _ in DEFAULT_SEGMENTS) + (DEFAULT_SEGMENT,)

# Orderings of the three scores; customer_id breaks ties so scores are repeatable.
def recency_order() -> list[Column]:
    """Most recent first (largest recency scores 1), undated customers last."""
    return [F.col("recency").desc_nulls_last(), F.col("customer_id").asc()]


def frequency_order() -> list[Column]:
    return [F.col("frequency").asc_nulls_first(), F.col("customer_id").asc()]


def monetary_order() -> list[Column]:
    return [F.col("monetary").asc_nulls_first(), F.col("customer_id").asc()]


def snapshot_date(lines: DataFrame) -> DataFrame:
    """One row: the latest non-null invoice_date of the given lines."""
    return lines.agg(F.max("invoice_date").alias("snapshot_date"))


def _as_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def lines_as_of(lines: DataFrame, as_of) -> DataFrame:
    """Lines not dated after `as_of`; undated lines stay."""
    day = _as_date(as_of)
    return lines.where(F.col("invoice_date").isNull() | (F.col("invoice_date") <= day))


METRICS = ("recency", "frequency", "monetary")


def rfm_metrics(lines: DataFrame, as_of=None, metrics=METRICS) -> DataFrame:
    """Recency, frequency and monetary value per known customer, or only some of them.

    recency counts days from the customer's latest invoice day to the snapshot
    (null when no line is dated); frequency counts distinct non-null invoices;
    monetary sums quantity * price exactly, returns included. With `as_of`,
    lines dated after it are ignored and `as_of` is the snapshot.
    """
    totals = {
        "recency": F.max("invoice_date").alias("last_day"),
        "frequency": F.count_distinct("invoice").alias("frequency"),
        "monetary": F.sum("line_total").alias("monetary"),
    }
    totals = [totals[m] for m in metrics]
    lines = with_line_total(lines) if "monetary" in metrics else lines
    snapshot = F.lit(None).cast("date")
    if as_of is not None:
        grouped = known_customers(lines_as_of(lines, as_of)).groupBy("customer_id").agg(*totals)
        snapshot = _as_date(as_of)
    elif "recency" in metrics:
        # Anonymous lines form one more group, so the snapshot (the latest day
        # of all lines) comes from the checkpointed per-customer totals and the
        # lines are scanned once.
        everyone = checkpointed(lines.groupBy("customer_id").agg(*totals))
        latest = everyone.agg(F.max("last_day").alias("snapshot_date"))
        # The snapshot is one row, so broadcasting it is always safe.
        grouped = everyone.where(F.col("customer_id").isNotNull()).crossJoin(F.broadcast(latest))
        snapshot = F.col("snapshot_date")
    else:
        grouped = known_customers(lines).groupBy("customer_id").agg(*totals)
    if "recency" in metrics:
        grouped = grouped.withColumn("recency", F.datediff(snapshot, F.col("last_day")))
    types = {"recency": "int", "frequency": "long", "monetary": "decimal(38,4)"}
    return grouped.select("customer_id", *[F.col(m).cast(types[m]).alias(m) for m in metrics])


def rfm_scores(metrics: DataFrame, tiles: int = 5, partition_by=(), monetary: bool = True) -> DataFrame:
    """Adds r_score, f_score and, if asked for, m_score: quintiles by position (1 = worst, 5 = best)."""
    scored = with_ntile(metrics, recency_order(), "r_score", tiles, partition_by)
    scored = with_ntile(scored, frequency_order(), "f_score", tiles, partition_by)
    return with_ntile(scored, monetary_order(), "m_score", tiles, partition_by) if monetary else scored


def segment_expression(rules=DEFAULT_SEGMENTS, default: str = DEFAULT_SEGMENT) -> Column:
    """First matching rule wins; rules are (label, SQL condition over the scores)."""
    expr = None
    for label, condition in rules:
        expr = F.when(F.expr(condition), label) if expr is None else expr.when(F.expr(condition), label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def assign_segment(scored: DataFrame, rules=DEFAULT_SEGMENTS, default: str = DEFAULT_SEGMENT) -> DataFrame:
    """Adds customer_segment from the scores."""
    return scored.withColumn("customer_segment", segment_expression(rules, default))


SEGMENTATION_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "customer_segment",
)


def segment_customers(lines: DataFrame, as_of=None, rules=DEFAULT_SEGMENTS, monetary: bool = True) -> DataFrame:
    """Clean lines to one row per known customer with metrics, scores and segment.

    The default rules don't use m_score; without it, customers are ranked twice, not three times.
    """
    scored = assign_segment(rfm_scores(rfm_metrics(lines, as_of), monetary=monetary), rules)
    return scored.select(*[c for c in SEGMENTATION_COLUMNS if monetary or c != "m_score"])


def segment_labels(lines: DataFrame) -> DataFrame:
    """Only customer_id and customer_segment, for which lines need no quantity and price."""
    metrics = rfm_metrics(lines, metrics=("recency", "frequency"))
    return assign_segment(rfm_scores(metrics, monetary=False)).select("customer_id", "customer_segment")


def segments_mart(segments: DataFrame, keep_scores: bool = False) -> DataFrame:
    """The published segment table: customer, metrics and segment (scores optional)."""
    cols = ["customer_id", "recency", "frequency", "monetary"]
    if keep_scores:
        cols += ["r_score", "f_score", "m_score"]
    return segments.select(*cols, "customer_segment")
