"""Reading and writing the report tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that a table kept by key is spread over.
BUCKETS = 64


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """A published report table with its stored columns and types, nothing filtered."""
    return spark.read.parquet(path)


def overwrite_mart(df: DataFrame, path: str) -> None:
    """Replaces the report table at `path` whole."""
    df.write.mode("overwrite").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to `path` to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A table written by `replace_buckets`, without its folder column."""
    return spark.read.parquet(path).drop("bucket")


def replace_buckets(rows: DataFrame, path: str, key: str, changed: str | None = None) -> None:
    """Writes a table in hash buckets by `key`, one folder each.

    rows: the whole table, which must not read from `path` any more. With `changed`, the name of a
    column that marks new and altered rows, only buckets that hold such a row are written, and
    Spark writes their new files before it swaps folders: a run that fails while it computes or
    writes leaves the old table readable. Without it, the table is new and written whole.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
    if changed:
        rows = rows.join(rows.where(changed).select("bucket").distinct(), "bucket", "left_semi").drop(changed)
    rows = rows.hint("rebalance", "bucket")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if changed else "static").partitionBy("bucket").parquet(path)
