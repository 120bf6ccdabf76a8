"""What customers buy after a product, and how long they take."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.mining import MIN_CONFIDENCE, MIN_SUPPORT
from tillroll.sources.storage import Scratch


def next_purchases(lines: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Pairs of a product and one that its buyers come back for on a later day.

    lines: clean lines; those without a customer or a day are ignored. A customer counts for a pair if
    it bought next_code on any day after its first day with stock_code; both may be the same code.
    Returns stock_code, next_code, customers, support (share of all customers), confidence (share of
    the buyers of stock_code), lift, and median_days from the first purchase to the next one.

    Only codes that enough customers bought can be in a result, so the others are dropped before a
    customer's codes are paired, and each code comes with all its days: a wholesale customer brings
    one row per common product, however much it buys. The pairs are counted first, by the first and
    last day of their codes alone; days between purchases are worked out for the pairs that remain.
    """
    with Scratch(lines.sparkSession) as scratch:
        dated = lines.where("customer_id is not null and invoice_date is not null")
        bought = dated.groupBy("customer_id", "stock_code").agg(F.array_sort(F.collect_set("invoice_date")).alias("days"))
        bought = scratch.table(bought)
        customers = bought.select("customer_id").distinct().count()
        least = math.ceil(min_support * customers)
        buyers = bought.groupBy("stock_code").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least)
        buyers = scratch.table(buyers.withColumn("code", F.monotonically_increasing_id()))  # short keys for the pairs
        common = scratch.table(bought.join(buyers, "stock_code").select("customer_id", "code", "days"))
        first = common.select("customer_id", "code", F.col("days")[0].alias("first"))
        later = common.select("customer_id", F.col("code").alias("next"), F.element_at("days", -1).alias("last"), "days")
        pairs = first.join(later, "customer_id").where(F.col("last") > F.col("first"))
        counted = pairs.groupBy("code", "next").agg(F.count("*").alias("customers")).where(F.col("customers") >= least)
        next_buyers = buyers.select(F.col("code").alias("next"), F.col("stock_code").alias("next_code"), F.col("buyers").alias("next_buyers"))
        confidence = F.col("customers") / F.col("buyers")
        found = scratch.table(counted.join(buyers, "code").join(next_buyers, "next").where(confidence >= min_confidence))
        after = F.get(F.filter("days", lambda day: day > F.col("first")), F.lit(0))
        after = F.when(F.col("days")[0] > F.col("first"), F.col("days")[0]).otherwise(after)  # mostly there is one day
        waits = pairs.join(found.select("code", "next"), ["code", "next"]).select("code", "next", F.datediff(after, "first").alias("wait"))
        waits = waits.groupBy("code", "next", "wait").agg(F.count("*").alias("times"))
        medians = waits.groupBy("code", "next").agg(F.percentile("wait", F.lit(0.5), F.col("times")).alias("median_days"))
        return scratch.result(
            found.join(medians, ["code", "next"]).select(
                "stock_code",
                "next_code",
                "customers",
                (F.col("customers") / F.lit(customers)).alias("support"),
                confidence.alias("confidence"),
                (confidence * F.lit(customers) / F.col("next_buyers")).alias("lift"),
                "median_days",
            )
        )
