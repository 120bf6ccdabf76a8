"""A daily sales report that new landing files keep current, late lines included.

Each delivery adds its sales, summed per day, invoice and customer, to a table, in order of days.
Then the report's rows of the days that it touches, and only those, are worked out again from that
table, of which file statistics let Spark read little more than these days. Both writes replace whole folders, so a delivery that is repeated after a failure changes
nothing, and the folders of other days stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import CLEANING_RULES, keep, standardize, with_line_total
from tillroll.streaming.ingest import feed_name, follow_files

SALES_SCHEMA = "invoice string, customer_id long, units long, revenue decimal(38,4), updated_at timestamp, day date"
REPORT_SCHEMA = "invoices long, customers long, units long, revenue decimal(38,4), updated_at timestamp, day date"


def update_sales_report(
    spark: SparkSession,
    landing: str,
    sales: str,
    report: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Brings the report up to date with every landing file that it hasn't seen, then stops.

    landing, fmt: see `ingest_new_files`; sales, report, checkpoint: folders that this job keeps.
    """
    feed = feed_name(checkpoint)

    def add(lines: DataFrame, batch_id: int) -> None:
        own = f"{sales}/delivery={feed}-{batch_id}"
        clean = with_line_total(keep(standardize(lines), CLEANING_RULES))
        sold = clean.groupBy(F.col("invoice_date").alias("day"), "invoice", "customer_id").agg(
            F.sum("quantity").alias("units"),
            F.sum("line_total").cast("decimal(38,4)").alias("revenue"),
            F.max("arrived_at").alias("updated_at"),
        )
        sold.repartitionByRange("day", "invoice").sortWithinPartitions("day").write.mode("overwrite").parquet(own)
        days = [r["day"] for r in spark.read.schema(SALES_SCHEMA).parquet(own).select("day").distinct().collect()]
        touched = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False))
        rows = _by_day(spark.read.schema(SALES_SCHEMA).parquet(sales).where(touched))
        # One row a day, but a folder for each, so the writing is spread.
        rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "day")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(report)

    return follow_files(spark, landing, checkpoint, fmt, max_files_per_trigger, add)


def _by_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy("day").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.max("updated_at").alias("updated_at"),
    )


def read_sales_report(spark: SparkSession, report: str) -> DataFrame:
    """One row per invoice day: invoices, customers, units, revenue and the latest arrival of a line.

    Undated lines share a row whose day is null. Returns reduce units and revenue; both are null
    where no line has a quantity.
    """
    rows = spark.read.schema(REPORT_SCHEMA).parquet(report)
    return rows.select("day", "invoices", "customers", "units", "revenue", "updated_at")
