"""Incremental ingestion of daily landing files.

New files are picked up by Spark's file stream source, standardized and
cleaned, and appended to Parquet tables. The source's offsets and the
sink's commit log live in the checkpoint folder, so a stopped or failed run
resumes where it left off without losing or duplicating rows. No watermark
is set: a late file of an old invoice day is ingested like any other, and
nothing is aggregated in state.

The stream carries the paths of new files; each micro-batch reads its files as
a batch read would, so that both agree. It writes to a folder of its own,
`feed=<id of the checkpoint>/batch_id=<n>`, and replaces that folder, so a
micro-batch that is replayed after a failure rewrites its rows instead of
adding them again, and several landing folders can feed one table.
`read_history` reads such a table back with its own columns only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import CLEANING_RULES, keep, passes, standardize
from tillroll.schema import STANDARD_COLUMNS
from tillroll.sources.landing import read_files


FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of new files anywhere under `landing` as a stream, however old the files are."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
    # By default, files a week older than the newest one seen would be skipped.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select("path")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def feed_name(checkpoint: str) -> str:
    """A name for what one checkpoint folder feeds, the same in every run."""
    return f"f{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"


def follow_files(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    fmt: str,
    max_files_per_trigger: int | None,
    handle: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Gives `handle` the landing rows of not-yet-seen files and the number of their micro-batch.

    Runs until all files present at start are processed (available-now
    trigger), then stops. After a failure, a micro-batch comes again with the
    same number and files.
    """
    stream = landing_stream(spark, landing, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        files = [r["path"] for r in batch.collect()]
        if files:
            handle(read_files(batch.sparkSession, files, fmt), batch_id)

    writer = stream.writeStream.foreachBatch(each)
    return _run(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _append_new_lines(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    fmt: str,
    max_files_per_trigger: int | None,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Appends `transform` of the landing rows of every not-yet-seen file to the Parquet table at `table`."""
    feed = feed_name(checkpoint)

    def append(rows: DataFrame, batch_id: int) -> None:
        transform(rows).write.mode("overwrite").parquet(f"{table}/feed={feed}/batch_id={batch_id}")

    return follow_files(spark, landing, checkpoint, fmt, max_files_per_trigger, append)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table written by `ingest_new_files`, without the micro-batch folder column."""
    return spark.read.parquet(table).select(*STANDARD_COLUMNS)


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    history: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends the clean lines of every not-yet-seen landing file to the history table.

    Runs until all files present at start are processed (available-now
    trigger), then stops; call it again on the next schedule. The history
    keeps source_file and arrived_at, and `read_history` of it equals a batch
    clean of all files.
    """
    return _append_new_lines(
        spark,
        landing,
        history,
        checkpoint,
        fmt,
        max_files_per_trigger,
        lambda rows: keep(standardize(rows), CLEANING_RULES).select(*STANDARD_COLUMNS),
    )


def log_file_quality(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends the line counts of each new landing file.

    The log has one row per file and micro-batch, written exactly once, so the
    counts neither lose nor double-count lines across restarts; no state store
    is kept.
    """
    clean = passes()

    def status(rows: DataFrame) -> DataFrame:
        return standardize(rows).groupBy("source_file").agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("loaded_lines"),
            F.count_if(clean).alias("clean_lines"),
            F.count_if(clean & F.col("customer_id").isNull()).alias("anonymous_lines"),
        )

    return _append_new_lines(spark, landing, log, checkpoint, fmt, max_files_per_trigger, status)


def file_quality(spark: SparkSession, log: str) -> DataFrame:
    """Per landing file: arrival time and loaded, clean, rejected and anonymous lines."""
    rows = spark.read.parquet(log)
    per_file = rows.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        *[F.sum(c).alias(c) for c in ("loaded_lines", "clean_lines", "anonymous_lines")],
    )
    return per_file.select(
        "source_file",
        "arrived_at",
        "loaded_lines",
        "clean_lines",
        (F.col("loaded_lines") - F.col("clean_lines")).alias("rejected_lines"),
        "anonymous_lines",
    )
