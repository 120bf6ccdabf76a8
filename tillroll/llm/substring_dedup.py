"""Removes passages of many words that an earlier document has too, found with full-text indexes.

Windows of `width` words are dealt out by the smallest hash among their SEED-word runs, so that
equal windows of any documents meet. Neighbouring windows mostly share that run and travel as one
span. Spans that are alike as a whole need no index: all but the first document's are repeats.
Different spans around the same run go to one shard, which builds an FM-index of them and streams
them through it, to find the windows that also occur in a span of an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.words import Words, mix, runs, slices, spans
from tillroll.sources.storage import Scratch

WIDTH = 50
#: Words in the runs that windows are dealt out by.
SEED = 8
#: Spans that are indexed together; spans around one run always are.
SHARD_SPANS = 8192

_U = np.uint64


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each n consecutive values."""
    reach = 1
    while 2 * reach <= n:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - n + reach], values[n - reach :])


def _spans(width: int):
    """Each document's spans: first word, number of windows, the run dealt by, two content hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            words = Words(batch.column("text"))
            n = len(words.hash) - width + 1
            if n <= 0:
                continue
            seeds = runs(words.hash, SEED)
            # Of equal runs the leftmost counts, wherever the window lies.
            lowest = _lowest((seeds >> _U(28) << _U(28)) | np.arange(len(seeds), dtype=_U), width - SEED + 1)
            run = (lowest & _U((1 << 28) - 1)).astype(np.int64)
            row = np.searchsorted(words.first, np.arange(n), "right") - 1
            inside = np.arange(n) + width <= words.first[row + 1]
            opens = inside & np.append(True, (run[1:] != run[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1])
            start = np.flatnonzero(opens)
            many = np.diff(np.append(np.cumsum(inside)[start] - 1, inside.sum()))
            stop = start + many + width - 1
            hashes = (spans(words.hash, start, stop), spans(mix(words.hash + _U(1)), start, stop))
            columns = [batch.column(c).take(pa.array(row[start])) for c in ("doc_id", "text_key")]
            columns += [pa.array(start - words.first[row[start]]), pa.array(many)]
            columns += [pa.array(x.view(np.int64)) for x in (seeds[run[start]], *hashes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "windows", "run", "span", "check"])

    return cut


def _contents(width: int):
    """The word hashes of the spans asked for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            words, asked = Words(batch.column("text")), batch.column("asked")
            row = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
            asked = asked.flatten()
            start = words.first[row] + asked.field("start").to_numpy()
            stop = start + asked.field("windows").to_numpy() + width - 1
            content = pa.array([words.hash[a:b].tobytes() for a, b in zip(start, stop, strict=True)], pa.binary())
            columns = [batch.column("doc_id").take(pa.array(row)), *(asked.field(c) for c in ("run", "span", "check")), content]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run", "span", "check", "content"])

    return read


def _repeats(width: int):
    """Builds an index of some spans, runs kept whole, and returns their repeated windows."""

    def shard(table: pa.Table) -> pa.RecordBatch:
        content = table["content"].to_pylist()
        lengths = np.array([len(c) // 8 for c in content], np.int64)
        _, owners = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
        index = FMIndex(np.frombuffer(b"".join(content), _U), lengths, owners, width)
        lowest = index.lowest_owners()
        own = np.repeat(np.arange(len(lengths)), lengths + 1)
        again = np.flatnonzero((lowest >= 0) & (lowest < owners[own]))
        opens = np.flatnonzero(np.diff(again, prepend=-2) > 1)
        span = own[again[opens]]
        columns = [table[c].combine_chunks().take(pa.array(span)) for c in ("span", "check")]
        columns += [pa.array(again[opens] - index.first[span]), pa.array(np.diff(np.append(opens, len(again))))]
        return pa.RecordBatch.from_arrays(columns, ["span", "check", "skip", "repeated"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in (b.slice(i, SHARD_SPANS) for b in batches for i in range(0, b.num_rows, SHARD_SPANS)):
            kept = pa.concat_tables([kept, pa.Table.from_batches([batch])]) if kept else pa.Table.from_batches([batch])
            run = kept["run"].to_numpy()
            done = int(np.searchsorted(run, run[-1]))
            if done >= SHARD_SPANS:
                yield shard(kept.slice(0, done))
                kept = kept.slice(done)
        if kept:
            yield shard(kept)

    return search


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the words in the row's `_drop`, a list of first words and the words after the last."""
    for batch in (part for b in batches for part in slices(b, "text")):
        words, texts, removed = Words(batch.column("text"), hashed=False), [], np.zeros(batch.num_rows, np.int64)
        for i, (text, drop) in enumerate(zip(batch.column("text"), batch.column("_drop"), strict=True)):
            held = (text.as_py() or "").encode().split()
            if drop.is_valid:
                change = np.zeros(len(held) + 1, np.int64)
                np.add.at(change, drop.values.field("from").to_numpy(), 1)
                np.add.at(change, drop.values.field("to").to_numpy(), -1)
                keep = np.cumsum(change[:-1]) == 0
                removed[i] = (~keep).sum()
                held = [held[k] for k in np.flatnonzero(keep)]
            texts.append(b" ".join(held).decode())
        done = batch.drop_columns(["_drop"])
        done = done.set_column(done.schema.get_field_index("text"), "text", pa.array(texts, batch.column("text").type))
        yield done.append_column("n_words", pa.array(words.counts())).append_column("n_removed", pa.array(removed))


def without_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Removes each word in a window of `width` words that also starts in an earlier document.

    Words are split at ASCII white space and compared as they are; earlier means a smaller doc_id.
    All columns are kept; `text` holds the other words joined by one space, and n_words (before)
    and n_removed are added or replaced. A null text counts as empty. Rows of one doc_id are no
    repeats of each other; rows with a null doc_id stay whole and are no one's original.
    """
    docs = docs.drop("n_words", "n_removed", "_drop")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    with Scratch(docs.sparkSession) as scratch:
        schema = f"doc_id {kind}, text_key long, start long, windows long, run long, span long, check long"
        found = keyed.where("doc_id is not null").select("doc_id", "text_key", "text").mapInArrow(_spans(width), schema)
        found = scratch.table(found)
        firsts = found.groupBy("run", "span", "check").agg(F.min("doc_id").alias("owner"), F.min_by(F.struct("text_key", "start", "windows"), "doc_id").alias("at"), F.count("*").alias("rows"))
        firsts = scratch.table(firsts)

        # Runs with several different spans need an index.
        several = firsts.groupBy("run").agg(F.count("*").alias("spans")).where("spans > 1").select("run")
        asked = firsts.join(several, "run").groupBy(F.col("owner").alias("doc_id"), "at.text_key")
        asked = asked.agg(F.collect_list(F.struct("run", "span", "check", "at.start", "at.windows")).alias("asked"))
        content = keyed.select("doc_id", "text_key", "text").join(asked, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
        content = content.mapInArrow(_contents(width), f"doc_id {kind}, run long, span long, check long, content binary")
        content = content.repartition("run").sortWithinPartitions("run")
        partly = scratch.table(content.mapInArrow(_repeats(width), "span long, check long, skip long, repeated long"))

        shared = firsts.where("rows > 1").select("span", "check", "owner")
        whole = found.join(shared, ["span", "check"]).where("doc_id > owner")
        whole = whole.select("doc_id", "text_key", F.col("start").alias("from"), F.expr(f"start + windows + {width - 1}").alias("to"))
        part = found.join(partly, ["span", "check"]).join(firsts.select("span", "check", "owner"), ["span", "check"]).where("doc_id = owner")
        part = part.select("doc_id", "text_key", F.expr("start + skip").alias("from"), F.expr(f"start + skip + repeated + {width - 1}").alias("to"))
        drop = whole.union(part).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        drop = scratch.result(drop.agg(F.collect_list(F.struct("from", "to")).alias("_drop")))
    marked = keyed.join(drop, (keyed["doc_id"] == drop["_id"]) & (keyed["text_key"] == drop["_key"]), "left").select("row.*", "_drop")
    counts = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return marked.mapInArrow(_without, StructType([*docs.schema, *counts]))
