"""Prepares a text corpus for training: filters, deduplicates, mixes and packs the documents.

Each stage takes the session, the documents that the stage before kept and the folder of tables,
and returns a DataFrame. All but the last return the columns of documents. `run` writes each
stage's result as Parquet to a folder of its own and gives the next stage what it reads there.

Every stage takes tables without rows and gives none back, takes null and repeated ids, and takes
rows that are alike one by one unless its own text says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jaccard_join, line_dedup, mixing, packing, toxicity
from tillroll.sources.storage import Scratch


def _numbered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents with a number for each row, written once: ids may be null or repeated."""
    return scratch.table(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are more likely toxic than not; a null text counts as one without words."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = toxicity.scored(docs, toxicity.trained(docs, labels))
    return scored.where("score < 0.5").drop("score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents that have nothing else.

    Rows of one id count as one document, and a null id as the last.
    """
    kept = line_dedup.without_repeated_lines(docs)
    kept = kept.where("n_dropped = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares most runs of five words.

    A null id counts as the largest; of rows with one id, one stays.
    """
    with Scratch(spark) as scratch:
        rows = _numbered(docs, scratch)
        groups = jaccard_join.jaccard_join(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
        kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
        return scratch.result(rows.join(kept, "_row", "left_semi").select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes each document as often as its source's share of the mix asks for, some not at all.

    Documents without words are never taken.
    """
    with Scratch(spark) as scratch:
        rows = _numbered(docs, scratch)
        taken = mixing.mixed(rows, keep=["_row"]).where("taken > 0").select("_row", F.expr("taken div size").cast("int").alias("_times"))
        chosen = scratch.result(rows.join(taken, "_row").drop("_row"))
    return chosen.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the tokens of the mix into sequences of 2,048; one row per piece of a document."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs all stages over `documents` and returns the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, tables))
        return scratch.result(docs)
