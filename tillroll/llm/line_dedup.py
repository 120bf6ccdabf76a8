"""Drops lines that an earlier document already has, against sorted runs of known line hashes.

Documents come in batches of ascending ids. The hashes seen so far lie in runs: tables that are
sorted and bucketed by hash. A batch is merged against each run; hashes that none of them holds
are the batch's own and become a new run. When a level holds FAN_IN runs, they are merged into one
run of the next level, so that there are few runs to read and each hash is rewritten rarely.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.words import Lines, slices
from tillroll.sources.storage import Scratch

#: Batches that a table is cut into, and runs of a level that are merged into one.
BATCHES, FAN_IN = 4, 3
#: Shorter lines, in code points without white space at the ends, are never dropped.
LEAST_CHARS = 10


class LineRuns:
    """Line hashes of the documents so far, in levels of runs."""

    def __init__(self, scratch: Scratch):
        self.scratch, self.levels = scratch, [[]]
        self.buckets = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))

    def _run(self, hashes: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = hashes.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line", "check")
        dealt.option("path", f"{self.scratch.folder}/{name}").saveAsTable(name)
        self.scratch.names.append(name)
        return self.scratch.spark.table(name)

    def new(self, lines: DataFrame) -> DataFrame:
        """The (line, check, doc_id) of hashes that no earlier batch has, each with the smallest
        doc_id of this batch; afterwards they count as seen."""
        fresh = lines.groupBy("line", "check").agg(F.min("doc_id").alias("doc_id"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run.hint("merge"), ["line", "check"], "left_anti")
        fresh = self._run(fresh)
        self.levels[0].append(fresh)
        for depth, level in enumerate(self.levels):
            if len(level) == FAN_IN:
                merged = level[0]
                for run in level[1:]:
                    merged = merged.union(run)
                self.levels[depth] = []
                self.levels += [[]] * (depth + 2 - len(self.levels))
                self.levels[depth + 1] = [*self.levels[depth + 1], self._run(merged)]
        return fresh


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct lines as two hashes."""
    for batch in (part for b in batches for part in slices(b, "text")):
        lines = Lines(batch.column("text"))
        use = np.flatnonzero(lines.key_chars() >= LEAST_CHARS)
        row = np.searchsorted(lines.first, use, "right") - 1
        line, check = (lines.hashes(lines.key_start[use], lines.key_end[use], i) for i in (1, 2))
        once = np.unique(np.rec.fromarrays([row, line, check]))
        hashes = [pa.array(np.ascontiguousarray(once[f]).view(np.int64)) for f in ("f1", "f2")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(once["f0"])), *hashes], ["doc_id", "line", "check"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the lines whose hash is in the row's `_drop`."""
    for batch in (part for b in batches for part in slices(b, "text")):
        lines = Lines(batch.column("text"))
        long_enough = lines.key_chars() >= LEAST_CHARS
        hashes = lines.hashes(lines.key_start, lines.key_end).view(np.int64)
        texts, dropped = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
        for i, drop in enumerate(batch.column("_drop")):
            if drop.is_valid:
                own = slice(lines.first[i], lines.first[i + 1])
                keep = ~(long_enough[own] & np.isin(hashes[own], drop.values.to_numpy()))
                dropped[i] = (~keep).sum()
                spans = zip(lines.start[own][keep], lines.end[own][keep], strict=True)
                texts[i] = b"\n".join(lines.raw[a:b].tobytes() for a, b in spans).decode()
        done = batch.drop_columns(["_drop"])
        done = done.set_column(done.schema.get_field_index("text"), "text", pa.array(texts, batch.column("text").type))
        yield done.append_column("n_lines", pa.array(np.diff(lines.first))).append_column("n_dropped", pa.array(dropped))


def without_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Drops each line that a document with a smaller doc_id has too.

    Lines are compared without ASCII white space at their ends and with A-Z as a-z; keys of fewer
    than LEAST_CHARS code points stay. A line repeated within its first document stays there. All
    columns are kept, `text` holds the other lines as they were, and n_lines (before dropping; an
    empty or null text has one empty line) and n_dropped are added or replaced. Rows of one doc_id
    count as one document; a null doc_id counts as larger than any other. A document that loses
    all its lines keeps its row with an empty text.
    """
    docs = docs.drop("n_lines", "n_dropped", "_drop")
    kind = docs.schema["doc_id"].dataType.simpleString()
    with Scratch(docs.sparkSession) as scratch:
        lines = docs.select("doc_id", "text").mapInArrow(_line_keys, f"doc_id {kind}, line long, check long")
        cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
        number = sum((F.when(F.col("doc_id") <= cut, 0).otherwise(1) for cut in cuts), F.lit(0))
        lines = scratch.table(lines.withColumn("batch", number), "batch")
        runs, repeats = LineRuns(scratch), []
        for i in range(len(cuts) + 1):
            batch = lines.where(F.col("batch") == i).drop("batch")
            owner = runs.new(batch).withColumnRenamed("doc_id", "owner")
            same = (batch["line"] == owner["line"]) & (batch["check"] == owner["check"]) & batch["doc_id"].eqNullSafe(owner["owner"])
            repeats.append(batch.join(owner, same, "left_anti"))
        dropped = repeats[0]
        for more in repeats[1:]:
            dropped = dropped.union(more)
        dropped = dropped.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_drop"))
        dropped = scratch.result(dropped)
    marked = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_id"]), "left").select(docs["*"], dropped["_drop"])
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return marked.mapInArrow(_without, StructType([*docs.schema, *counts]))
