"""Packs tokenized documents into training windows of one length, online and without a shuffle.

Each document's last piece goes to the fill level that keeps the squared numbers of partly filled
windows smallest. So no level gathers many windows, and later documents find gaps that fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.tokens import WordTokenizer

#: Documents of a task that are packed before their pieces are handed on.
ROWS = 1000

_tokenizers: dict[str, WordTokenizer] = {}


class Windows:
    """The windows of one task. A piece is (document row, start in the document, ids).

    levels: how many open windows have each fill; open: those windows, by fill; full: finished
    ones, not yet handed on.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(length)]
        self.full: list[list[tuple]] = []

    def add(self, row: tuple, ids: bytes) -> None:
        """Cuts off pieces that fill windows of their own and places the rest."""
        whole = len(ids) // 4 // self.length * self.length
        for start in range(0, whole, self.length):
            self.full.append([(row, start, ids[4 * start : 4 * (start + self.length)])])
        size = len(ids) // 4 - whole
        if not size:
            return
        last = self.length - size
        # A window that leaves its level and enters one `size` higher changes the sum of squares
        # by twice this; a full window enters no level, and a new one leaves none.
        change = self.levels[size : self.length + 1] - self.levels[: last + 1] + 1.0
        change[last] -= 0.5
        change[self.levels[: last + 1] == 0] = np.inf
        change[0] = self.levels[size] + 0.5
        level = int(change.argmin())
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append((row, whole, ids[4 * whole :]))
        self._put(window, level + size)

    def _put(self, window: list[tuple], fill: int) -> None:
        if fill == self.length:
            self.full.append(window)
        else:
            self.open[fill].append(window)
            self.levels[fill] += 1

    def close(self) -> None:
        """Fills the open windows from the emptiest ones, cutting pieces to fit; one may stay open."""
        left = [(fill, window) for fill in range(self.length - 1, 0, -1) for window in self.open[fill]]
        while left:
            fill, window = left.pop(0)
            while fill < self.length and left:
                rest, donor = left.pop()
                row, start, ids = donor.pop()
                moved = min(self.length - fill, len(ids) // 4)
                stay = len(ids) // 4 - moved
                window.append((row, start + stay, ids[4 * stay :]))
                if stay:
                    donor.append((row, start, ids[: 4 * stay]))
                if donor:
                    left.append((rest - moved, donor))
                fill += moved
            self.full.append(window)
        self.open, self.levels = [[] for _ in range(self.length)], np.zeros(self.length + 1, np.int64)


def packed(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all documents into sequences of at most `length` tokens.

    docs: doc_id and text; other columns are ignored. tokenizer: path of a tokenizers file that
    splits at white space, readable on every executor. A document is its text's ids and `end_id`;
    a null or empty text is `end_id` alone. Only documents longer than a sequence are cut, and at
    most those in each task's last open windows. All sequences but one per task are full.

    Returns one row per piece: doc_id, start (ids of its document before it), length, doc_tokens
    (ids of the whole document), sequence_id, offset (its place in the sequence) and ids, as
    little-endian unsigned 32-bit numbers. Rows that repeat a doc_id are packed one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        encode, windows, number = _tokenizers[tokenizer].encode, Windows(length), TaskContext.get().partitionId() << 40

        def rows(doc_type: pa.DataType) -> pa.RecordBatch:
            nonlocal number
            found = []
            for window in windows.full:
                offset = 0
                for (doc, tokens), start, ids in window:
                    found.append((doc, start, len(ids) // 4, tokens, number, offset, ids))
                    offset += len(ids) // 4
                number += 1
            windows.full = []
            columns = list(zip(*found, strict=True)) or [()] * 7
            types = [doc_type, *[pa.int64()] * 5, pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        doc_type = None
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            doc_type = batch.column("doc_id").type
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py()) + end
                windows.add((doc, len(ids) // 4), ids)
            yield rows(doc_type)
        if doc_type is not None:
            windows.close()
            yield rows(doc_type)

    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
