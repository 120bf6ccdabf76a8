"""Customer segments as they stood on several past days, in one pass.

Segmenting once per day would rescan the history for each day. Instead each
line is assigned to the first as-of day it counts for, per-customer deltas
are aggregated per day, and running totals over each customer's (at most
one row per day) history rebuild recency, frequency and monetary, which hold
until the customer's next row. Quintiles are then ranked within each day by the
grouped distributed ranking, so all days are scored together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import known_customers, with_line_total
from tillroll.operators.rfm import SEGMENTATION_COLUMNS, assign_segment, rfm_scores


def month_ends(first_month: str, last_month: str) -> list[dt.date]:
    """Last day of every month from `first_month` to `last_month` (both `yyyy-MM`)."""
    year, month = (int(x) for x in first_month.split("-"))
    end_year, end_month = (int(x) for x in last_month.split("-"))
    days = []
    while (year, month) <= (end_year, end_month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        days.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return days


def _day_list(days) -> list[dt.date]:
    out = sorted({dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days})
    if not out:
        raise ValueError("at least one as-of day is needed")
    return out


def rfm_over_time(lines: DataFrame, days, monetary: bool = True) -> DataFrame:
    """RFM metrics of every known customer at each as-of day, column `as_of`.

    At a day D a customer's lines dated after D are ignored, undated lines
    always count, and the snapshot is D itself. A customer appears from the
    first day on which one of its lines counts. Spend is added up only if
    `monetary` is asked for; it makes up much of what is shuffled.
    """
    days = _day_list(days)
    day_array = F.array(*[F.lit(d) for d in days])
    # Lines dated after the last day never count.
    kept = known_customers(lines.where(F.col("invoice_date").isNull() | (F.col("invoice_date") <= F.lit(days[-1]))))
    # Index of the first as-of day a line counts for: how many days lie before its date.
    first_idx = sum((F.col("invoice_date") > F.lit(d)).cast("int") for d in days)
    tagged = kept.withColumn("idx", F.when(F.col("invoice_date").isNull(), F.lit(0)).otherwise(first_idx))
    totals = [F.max("invoice_date").alias("last_day")]
    if monetary:
        tagged = with_line_total(tagged)
        totals += [F.sum("line_total").alias("spend"), F.count("line_total").alias("terms")]
    per_invoice = tagged.groupBy("customer_id", "invoice", "idx").agg(*totals)
    # An invoice with lines of several days is new on the first of them only.
    first = F.row_number().over(Window.partitionBy("customer_id", "invoice").orderBy("idx")) == 1
    sums = ["new_invoices", *(["spend", "terms"] if monetary else [])]
    per_day = (
        per_invoice.withColumn("new_invoices", (first & F.col("invoice").isNotNull()).cast("long"))
        .groupBy("customer_id", "idx")
        .agg(F.max("last_day").alias("last_day"), *[F.sum(name).alias(name) for name in sums])
    )
    by_day = Window.partitionBy("customer_id").orderBy("idx")
    history = by_day.rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(
        "customer_id",
        F.sequence("idx", F.lead("idx", 1, len(days)).over(by_day) - 1).alias("until_next"),
        F.max("last_day").over(history).alias("last_day"),
        *[F.sum(name).over(history).alias(name) for name in sums],
    )
    running = running.withColumn("idx", F.explode("until_next")).withColumn("as_of", F.element_at(day_array, F.col("idx") + 1))
    spent = F.when(F.col("terms") > 0, F.col("spend")).cast("decimal(38,4)").alias("monetary")
    return running.select(
        "as_of",
        "customer_id",
        F.datediff("as_of", "last_day").cast("int").alias("recency"),
        F.col("new_invoices").alias("frequency"),
        *([spent] if monetary else []),
    )


def segments_over_time(lines: DataFrame, days, monetary: bool = True) -> DataFrame:
    """Segmentation of every customer at each as-of day, column `as_of` first; without spend if not `monetary`."""
    metrics = rfm_over_time(lines, days, monetary)
    scored = rfm_scores(metrics, partition_by=["as_of"], monetary=monetary)
    return assign_segment(scored).select("as_of", *[c for c in SEGMENTATION_COLUMNS if monetary or c not in ("monetary", "m_score")])


def monthly_segment_counts(lines: DataFrame, first_month: str = "2024-01", last_month: str = "2025-12") -> DataFrame:
    """Customers per segment at each month end."""
    segments = segments_over_time(lines, month_ends(first_month, last_month), monetary=False)
    return segments.groupBy(F.col("as_of").alias("month_end"), "customer_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def segment_transitions(lines: DataFrame, from_day, to_day) -> DataFrame:
    """Customers per (segment at from_day, segment at to_day); absent customers give null."""
    start, end = (dt.date.fromisoformat(d) if isinstance(d, str) else d for d in (from_day, to_day))
    segments = segments_over_time(lines, [start, end], monetary=False)
    before = segments.where(F.col("as_of") == F.lit(start)).select(
        "customer_id", F.col("customer_segment").alias("from_segment")
    )
    after = segments.where(F.col("as_of") == F.lit(end)).select(
        "customer_id", F.col("customer_segment").alias("to_segment")
    )
    moved = before.join(after, "customer_id", "full_outer")
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Per known customer: dated invoices, first and last day, and the median and mean gap in days.

    An invoice's day is the earliest day on its lines; invoices without a dated
    line are left out. Gaps are the day differences between consecutive
    invoices in day order, so two invoices on one day make a gap of 0. A
    customer with one dated invoice has null gaps. Invoices are first counted
    per (customer, day), so each customer's window spans at most one row per
    calendar day however many invoices a wholesale account places.
    """
    per_invoice = (
        known_customers(lines)
        .where(F.col("invoice_date").isNotNull() & F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(F.min("invoice_date").alias("day"))
    )
    per_day = per_invoice.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("on_day"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    customer = Window.partitionBy("customer_id")
    days = per_day.select(
        "customer_id",
        "day",
        "on_day",
        F.datediff("day", F.lag("day").over(by_day)).alias("gap"),
        F.sum("on_day").over(customer).alias("invoices"),
        F.count(F.lit(1)).over(customer).alias("days"),
    )
    # Gaps sorted per customer: (invoices - days) zeros from repeat days, then
    # the gaps between distinct days; the median picks the one or two middle ones.
    by_gap = Window.partitionBy("customer_id").orderBy(F.col("gap").asc_nulls_first(), "day")
    ranked = days.withColumn("gap_rank", F.row_number().over(by_gap) - 1)
    zeros = F.col("invoices") - F.col("days")
    gaps = F.col("invoices") - 1

    def gap_at(pos: Column) -> Column:
        return F.when(pos < zeros, F.lit(0)).otherwise(
            F.when(F.col("gap_rank") == pos - zeros + 1, F.col("gap"))
        )

    low = F.floor((gaps - 1) / 2)
    high = F.floor(gaps / 2)
    picked = ranked.groupBy("customer_id").agg(
        F.max("invoices").alias("invoices"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max(F.when(gaps > 0, gap_at(low))).alias("__low"),
        F.max(F.when(gaps > 0, gap_at(high))).alias("__high"),
    )
    return picked.select(
        "customer_id",
        F.col("invoices").cast("long").alias("dated_invoices"),
        "first_day",
        "last_day",
        ((F.col("__low") + F.col("__high")) / 2).cast("double").alias("median_gap_days"),
        F.when(
            F.col("invoices") > 1,
            F.datediff("last_day", "first_day") / (F.col("invoices") - 1),
        ).cast("double").alias("mean_gap_days"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers buy again in each later month.

    A customer belongs to the month of its first dated line. Months in which
    nobody of a cohort buys have no row.
    """
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    months = dated.groupBy("customer_id").agg(F.collect_set(F.trunc("invoice_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    after = F.months_between("month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("customers"))
    # In its first month every customer of a cohort is active.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    sized = counted.withColumn("cohort_size", size)
    return sized.withColumn("retention", F.col("customers") / F.col("cohort_size"))
