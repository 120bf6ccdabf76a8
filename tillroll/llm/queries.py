"""The corpus operators over a folder of tables, with their production parameters.

Each function takes the session and the folder and returns one row per document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import alignment, bpe, fingerprints, jaccard_join, line_dedup, mixing, neighbours, packing, sharding, substring_dedup, toxicity

SHARDS = 40


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Places every document in one of 40 shards, in a shuffled order that can be repeated."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, tables).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.sharded(rows, SHARDS, ties=("text_crc32", "size"))
    return placed.select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document with a network trained on the labelled ones, a fifth held out."""
    docs, held_out = _documents(spark, tables).select("doc_id", "text"), toxicity.held_out(F.col("doc_id"))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scores = toxicity.scored(docs, toxicity.trained(docs, labels)).select("doc_id", "score")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of 2,048."""
    pieces = packing.packed(_documents(spark, tables), _tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def drop_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drops the lines of every document that an earlier document already has."""
    docs = line_dedup.without_repeated_lines(_documents(spark, tables).select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups documents that share at least 85% of their runs of four words."""
    return jaccard_join.jaccard_join(_documents(spark, tables), n=4, percent=85)


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Chooses how often each document enters a mix of all sources by weight."""
    return mixing.mixed(_documents(spark, tables)).drop("source")


def drop_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Removes passages of 50 words or more that an earlier document already has."""
    docs = substring_dedup.without_repeated_passages(_documents(spark, tables).select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints every document and an edited text whose second half comes from the next one,
    and tells how alike the fingerprints are."""
    docs = _documents(spark, tables).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = {"text": F.col("text"), "print": fingerprints.fingerprint(F.col("text"))}
    docs = fingerprints.with_next(docs, known, ties=("text",))
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.left("text", n - half), F.left("next_text", half)))
    docs = docs.withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    written = lambda c: F.array_join(F.col(c).cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written("print").alias("fingerprint"),
        written("edited_print").alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.resemblance(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document with a byte-pair encoding and decodes it again; returns hashes of both."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    rows = bpe.encoded(_documents(spark, tables).select("doc_id", "text"), tokenizer).drop("text")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.decoded(rows, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def align_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Links the tokens that two tokenizers make of every document, and tells how common each link is."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    files = (_tokenizer(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.aligned(_documents(spark, tables), *files, keep=digest).withColumnRenamed("groups", "groups_sha256")
