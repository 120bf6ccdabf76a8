"""The daily file layout: one folder per invoice day, CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import STANDARD_SCHEMA
from tillroll.sources.landing import CSV_OPTIONS

DAY_COLUMN = "day"
# Nulls are written as \N so that an empty string survives the round trip
# (Spark reads both an empty field and a quoted empty field as null otherwise).
NULL_TOKEN = "\\N"
# A text that looks like the null mark, or like one so changed, gets one more backslash.
LIKE_NULL = r"^\\+N$"
DAY_PARTS = 8


def _texts(rows: DataFrame, change) -> DataFrame:
    """`rows` with `change` applied to texts that are backslashes and an N."""
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({name: F.when(F.col(name).rlike(LIKE_NULL), change(F.col(name))).otherwise(F.col(name)) for name in texts})


def write_daily(lines: DataFrame, path: str) -> None:
    """Writes every line once under `day=<invoice day>/`; undated lines share one folder.

    Rows are dealt out by day and one of DAY_PARTS groups of invoices, so each
    day has few files while a day holding a large share of all lines is still
    spread over several tasks instead of one. The files are compressed, as their
    text takes many times the room otherwise.
    """
    by_day = _texts(lines, lambda text: F.concat(F.lit("\\"), text)).withColumn(DAY_COLUMN, F.col("invoice_date"))
    (
        by_day.repartition(DAY_COLUMN, F.pmod(F.xxhash64("invoice"), F.lit(DAY_PARTS)))
        .write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .option("maxRecordsPerFile", 1_000_000)
        .option("nullValue", NULL_TOKEN)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("compression", "gzip")
        .partitionBy(DAY_COLUMN)
        .csv(path)
    )


def read_daily(spark: SparkSession, path: str, days=None) -> DataFrame:
    """Reads the daily layout back with its declared types; `days` prunes folders."""
    schema = T.StructType(STANDARD_SCHEMA.fields + [T.StructField(DAY_COLUMN, T.DateType())])
    df = (
        spark.read.options(**{**CSV_OPTIONS, "multiLine": "true"})  # descriptions may hold line breaks
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("nullValue", NULL_TOKEN)
        .schema(schema)
        .csv(path)
    )
    df = _texts(df, lambda text: F.substring(text, 2, 1 << 30))
    if days is not None:
        df = df.where(F.col(DAY_COLUMN).isin(list(days)))
    return df


def daily_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines per day folder, read back from the written files."""
    return read_daily(spark, path).groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("line_count"))
