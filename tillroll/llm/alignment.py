"""Aligns the tokens that two tokenizers make of the same texts.

Each tokenizer's tokens and the bytes they cover form an incidence matrix. The product of one with
the other's transpose has an entry for each two tokens that overlap. Read along the text, these
entries show where tokens of both end together: there the text is cut into groups. The matrices of
tokens and groups are multiplied in the same way, which links all tokens within a group.

How telling a link is follows from the number of documents that hold its pair of ids. Pairs are
counted for each block of documents first, so that only a block's distinct pairs are shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import byte_symbols
from tillroll.llm.words import slices
from tillroll.sources.storage import Scratch

#: How the byte-level tokenizer splits texts before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space of this length is more than the faster of two libraries can split.
LONG_SPACE = re.compile(r"\s{20000}")
#: Bytes of text that are aligned at a time.
SLICE = 1 << 20
#: Distinct pairs, summed over documents, that a block holds before it is closed.
BLOCK_PAIRS = 1 << 22
#: Groups with more links than this are reduced to distinct ids before they are multiplied.
LARGE_GROUP = 1 << 12


class Rows(NamedTuple):
    """A sparse matrix by rows: row i has the columns column[first[i]:first[i + 1]], in order."""

    first: np.ndarray
    column: np.ndarray


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows and columns of a times b where it isn't zero, and a's entry behind each.

    Each row of the product gathers the rows of b that the same row of a names. Entries that
    several columns of a add to come once for each.
    """
    many, start = np.diff(b.first)[a.column], b.first[a.column]
    row = np.repeat(np.arange(len(a.first) - 1), np.diff(a.first))
    if (many == 1).all():
        return row, b.column[start], np.arange(len(row))
    entry = np.repeat(np.arange(len(many)), many)
    place = np.arange(len(entry)) + np.repeat(start - (np.cumsum(many) - many), many)
    return row[entry], b.column[place], entry


def overlaps(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens (a, b) that share bytes, along the text, and how many bytes they share.

    end_a, end_b: where each token ends; both cover the same bytes without gaps.
    """
    total = int(end_a[-1]) if len(end_a) else 0
    a = Rows(np.append(0, end_a), np.arange(total))
    # The transpose of b has a row for each byte, with the one token that covers it.
    b = Rows(np.arange(total + 1), np.repeat(np.arange(len(end_b)), np.diff(end_b, prepend=0)))
    row, column, _ = product(a, b)
    # Tokens come in the order of their bytes, so equal entries stand side by side.
    starts = np.flatnonzero(np.r_[total > 0, (row[1:] != row[:-1]) | (column[1:] != column[:-1])][:total])
    return row[starts], column[starts], np.diff(np.append(starts, total))


def groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the overlapping pairs along the text.

    From one pair to the next, both tokens change only where both end at the same byte.
    """
    both = np.append(0, np.cumsum((a[1:] != a[:-1]) & (b[1:] != b[:-1])))[: len(a)]
    first = lambda x: np.flatnonzero(np.append(True, x[1:] != x[:-1])[: len(x)])
    return both[first(a)], both[first(b)]


def _merged(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens as (group, id, times); those of large groups are one entry for each id."""
    times = np.ones(len(ids), np.int64)
    if large.any():
        some = large[group]
        keys, counts = np.unique(np.stack([group[some], ids[some]]), axis=1, return_counts=True)
        group, ids = np.append(group[~some], keys[0]), np.append(ids[~some], keys[1])
        times = np.append(times[~some], counts)
        order = np.argsort(group, kind="stable")
        group, ids, times = group[order], ids[order], times[order]
    return group, ids, times


def links(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pairs of ids that share a group: group, a's id, b's id and how many links they stand for."""
    count = int(group_a[-1]) + 1 if len(group_a) else 0
    size = lambda group: np.bincount(group, minlength=count)
    large = size(group_a) * size(group_b) > LARGE_GROUP
    group_a, ids_a, times_a = _merged(group_a, ids_a, large)
    group_b, ids_b, times_b = _merged(group_b, ids_b, large)
    tokens = Rows(np.arange(len(group_a) + 1), group_a)
    members = Rows(np.append(0, np.cumsum(size(group_b))), np.arange(len(group_b)))
    a, b, _ = product(tokens, members)
    return group_a[a], ids_a[a], ids_b[b], times_a[a] * times_b[b]


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens.

    byte_level: path of a byte-level BPE for tokenizers, whose ids are in the order of its merges;
    pieces: path of a sentencepiece model that puts a space before a text.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.slow, symbols = Tokenizer.from_file(byte_level), byte_symbols()
        self.slow.encode_special_tokens = True
        vocabulary = self.slow.get_vocab(with_added_tokens=False)
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        held = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            held[i] = token
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        own = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
        self.tokens = held, own
        self.lengths = tuple(np.array([len(t) for t in tokens]) for tokens in self.tokens)
        # Each id in decimals with what can follow it: another token, the other side, a group or nothing.
        self.written = [f"{i}{mark}" for i in range(max(map(len, self.tokens))) for mark in (",", "|", ";", "")]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the text with a space before it; none if the tokens don't give it back."""
        nothing = np.zeros(0, np.int64)
        if not text:
            return nothing, nothing
        whole = f" {text}"
        long = len(text) >= 20_000 and LONG_SPACE.search(whole)
        ids = self.slow.encode(whole, add_special_tokens=False).ids if long else self.fast.encode_ordinary(whole)
        # A byte-level tokenizer keeps every byte, but pieces are made of a text put into normal form.
        own = self.model.encode(text, num_threads=1)
        return (np.array(ids), np.array(own)) if b"".join(map(self.tokens[1].__getitem__, own)) == whole.encode() else (nothing, nothing)

    def write(self, ids: tuple, group: tuple, last: np.ndarray) -> np.ndarray:
        """What to look up in `written` for each token: group by group, those of a, then those of b.

        last: the groups that end a document."""
        count = int(group[0][-1]) + 1
        sizes = [np.bincount(g, minlength=count) for g in group]
        ends = [np.cumsum(s) for s in sizes]
        found = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        marks = [np.zeros(len(i), np.int64) for i in ids]
        marks[0][ends[0] - 1], marks[1][ends[1] - 1] = 1, 2
        marks[1][ends[1][last] - 1] = 3
        found[np.arange(len(ids[0])) + (ends[1] - sizes[1])[group[0]]] = ids[0] * 4 + marks[0]
        found[np.arange(len(ids[1])) + ends[0][group[1]]] = ids[1] * 4 + marks[1]
        return found


class Block:
    """The distinct pairs of some documents, numbered as they come, and how many documents hold each."""

    def __init__(self):
        self.pairs, self.codes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.docs, self.held = np.zeros(0, np.int64), 0

    def add(self, pairs: np.ndarray) -> np.ndarray:
        """Counts pairs, each of which stands for one document, and returns their numbers."""
        new = np.setdiff1d(pairs, self.pairs)
        codes = np.append(self.codes, len(self.pairs) + np.arange(len(new)))
        self.pairs = np.append(self.pairs, new)
        order = np.argsort(self.pairs, kind="stable")
        self.pairs, self.codes = self.pairs[order], codes[order]
        found = self.codes[np.searchsorted(self.pairs, pairs)]
        self.docs = np.append(self.docs, np.zeros(len(new), np.int64)) + np.bincount(found, minlength=len(codes))
        self.held += len(pairs)
        return found

    def numbered(self) -> np.ndarray:
        found = np.zeros(len(self.pairs), np.int64)
        found[self.codes] = self.pairs
        return found


_loaded: dict[tuple[str, str], Tokenizers] = {}


def _aligned(byte_level: str, pieces: str):
    """Gives a row for each document and, after those of a block, one with the block's pairs."""

    def documents(batch: pa.RecordBatch, both: Tokenizers, block: Block) -> list:
        encoded = [both.encode(text.as_py()) for text in batch.column("text")]
        counts = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
        ids = tuple(np.concatenate([e[side] for e in encoded]).astype(np.int64) for side in (0, 1))
        n_groups, n_links = np.zeros((2, len(encoded)), np.int64)
        written, held = [""] * len(encoded), [b""] * len(encoded)
        if len(ids[0]):
            a, b, _ = overlaps(*(np.cumsum(both.lengths[side][ids[side]]) for side in (0, 1)))
            group = groups(a, b)
            some = np.flatnonzero(counts[0])
            first = np.append(group[0][np.cumsum(counts[0])[some] - counts[0][some]], group[0][-1] + 1)
            n_groups[some] = np.diff(first)
            tokens = both.write(ids, group, first[1:] - 1)
            at = np.append(0, np.cumsum(counts[0] + counts[1]))
            in_group, id_a, id_b, times = links(group[0], ids[0], group[1], ids[1])
            doc = some[np.searchsorted(first, in_group, "right") - 1]
            # Pairs of ids once for each document, with the links that they stand for.
            keys, inverse = np.unique((doc << 40) | (id_a * len(both.tokens[1]) + id_b), return_inverse=True)
            times = np.bincount(inverse, times).astype(np.int64)
            codes, starts = block.add(keys & ((1 << 40) - 1)), np.searchsorted(keys >> 40, np.arange(len(encoded) + 1))
            n_links = np.add.reduceat(np.append(times, 0), starts[:-1]) * (np.diff(starts) > 0)
            for i in some:
                written[i] = "".join(map(both.written.__getitem__, tokens[at[i] : at[i + 1]].tolist()))
                part = slice(starts[i], starts[i + 1])
                held[i] = np.stack([codes[part], times[part]]).astype("<u4").tobytes()
        return [*counts, n_groups, n_links, pa.array(written), pa.array(held, pa.binary())]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_level, pieces) not in _loaded:
            _loaded[byte_level, pieces] = Tokenizers(byte_level, pieces)
        both, block, number, kind = _loaded[byte_level, pieces], Block(), TaskContext.get().partitionId() << 32, None
        names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "held", "pairs", "docs"]
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]

        def closed() -> pa.RecordBatch:
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (block.numbered(), block.docs)]
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.nulls(1, kind), *[pa.nulls(1, t) for t in types], *lists], names)

        for batch in (part for b in batches for part in slices(b, "text", SLICE)):
            kind, rows = batch.column("doc_id").type, batch.num_rows
            found = [pa.array(x, t) if isinstance(x, np.ndarray) else x for x, t in zip(documents(batch, both, block), types, strict=True)]
            nothing = [pa.nulls(rows, pa.list_(pa.int64()))] * 2
            yield pa.RecordBatch.from_arrays([pa.array([number] * rows), batch.column("doc_id"), *found, *nothing], names)
            if block.held >= BLOCK_PAIRS:
                yield closed()
                block, number = Block(), number + 1
        if kind is not None:
            yield closed()

    return align


def _summed(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """For each document of a block: links whose pair is its a id's most common, and the sum of all counts."""
    total = np.zeros((2, len(pairs)), np.int64)
    total[:, pairs["code"].to_numpy()] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    found = np.zeros((2, len(docs)), np.int64)
    for i, held in enumerate(docs["held"]):
        codes, times = np.frombuffer(held.as_py(), "<u4").reshape(2, -1).astype(np.int64)
        found[:, i] = (total[:, codes] * times).sum(1)
    return pa.table({"row": docs["row"], "n_best": found[1], "count_sum": found[0]})


def aligned(docs: DataFrame, byte_level: str, pieces: str, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Aligns the tokens of two tokenizers, a and b, over each whole text with a space before it.

    docs: doc_id and text; other columns are ignored. byte_level, pieces: see `Tokenizers`; every
    executor must have both files. Texts are cut where tokens of both end; all tokens of a and b
    between two cuts are linked. A pair of ids counts once for each row of `docs` that holds it linked.

    Returns one row per input row: doc_id, n_a, n_b (tokens), n_groups, n_links, groups (ids like
    `a1,a2|b1;a3|b2,b3`, or what `keep` makes of them), n_best (links whose pair no other pair of
    the same a id outnumbers) and count_sum (of the counts of all links). A text that is null or
    empty, or that its tokens don't give back to the byte, has no tokens: zeros and ''.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long"
    schema = f"block long, doc_id {kind}, {counts}, groups string, held binary, pairs array<long>, docs array<long>"
    with Scratch(docs.sparkSession) as scratch:
        found = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_aligned(byte_level, pieces), schema)
        found = scratch.table(found.withColumn("groups", keep(F.col("groups"))).withColumn("row", F.monotonically_increasing_id()))
        pairs = found.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("code", "p"))
        pairs = pairs.select("block", "code", "p.pairs", "p.docs")
        total = scratch.table(pairs.groupBy("pairs").agg(F.sum("docs").alias("total")).withColumn("a", F.expr(f"pairs div {_size(pieces)}")))
        most = total.groupBy("a").agg(F.max("total").alias("most"))
        total = total.join(most, "a").select("pairs", "total", (F.col("total") == F.col("most")).alias("best"))
        pairs = pairs.join(total, "pairs").select(F.col("block").alias("of"), "code", "total", "best")
        rows = found.where("held is not null")
        sums = rows.select("block", "row", "held").groupBy("block").cogroup(pairs.groupBy("of"))
        sums = sums.applyInArrow(_summed, "row long, n_best long, count_sum long")
        return scratch.result(rows.join(sums, "row").drop("row", "block", "held", "pairs", "docs"))


def _size(pieces: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
