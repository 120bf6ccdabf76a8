"""Approximate summaries that stay cheap over the whole history.

Both use mergeable sketches (KLL quantiles, HyperLogLog distinct counts)
built with map-side partial aggregation, so only fixed-size sketches are
shuffled, whatever the number of rows or the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RFM_METRICS = ("recency", "frequency", "monetary")


def quantile_cutoffs(metrics: DataFrame, columns=RFM_METRICS, tiles: int = 5, sketch_size: int = 4096) -> DataFrame:
    """Approximate cut points k/tiles (k = 1..tiles-1) of each column's non-null values.

    One KLL sketch per column is built in a single pass; a sketch of size
    4096 keeps the rank error well under 1%.
    """
    sketches = metrics.agg(
        *[
            F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(sketch_size)).alias(c)
            for c in columns
        ],
        *[F.count(c).alias(f"{c}__n") for c in columns],
    )
    rows = []
    for c in columns:
        for k in range(1, tiles):
            value = F.when(
                F.col(f"{c}__n") > 0, F.kll_sketch_get_quantile_double(F.col(c), F.lit(k / tiles))
            )
            rows.append(F.struct(F.lit(c).alias("metric"), F.lit(k).alias("k"), value.alias("cutoff")))
    return sketches.select(F.explode(F.array(*rows)).alias("r")).select("r.metric", "r.k", "r.cutoff")


def distinct_customers_by_month(lines: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Approximate distinct known customers per invoice month (HyperLogLog sketches)."""
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    per_month = dated.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")
    )
    return per_month.select("month", F.hll_sketch_estimate("sketch").cast("long").alias("customers"))
