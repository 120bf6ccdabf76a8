"""Shared storage locations taken from the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Lineage is cut and scratch tables are written there, so every executor
    can read them back after a task or executor is lost. Only a single-machine
    session (master `local...`) without the setting gets a fresh temporary
    folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder for a job's own tables."""
    return f"{checkpoint_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed now and cut from its lineage, in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Tables that one job writes to a folder of its own in the shared checkpoint folder.

    As a context manager it deletes that folder, and nothing else, at the end. A result that
    outlives the job is returned through `result`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
        self.tables = 0
        self.names: list[str] = []  # tables of the catalog that lie in the folder

    def table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Writes `df` once and reads it back: no lineage, and later reads prune their columns."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """`df` computed now and checkpointed; Spark deletes the files of dropped checkpoints
        where spark.cleaner.referenceTracking.cleanCheckpoints is set."""
        return df.checkpoint()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
