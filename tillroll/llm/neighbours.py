"""Approximate nearest neighbours from a few random projections that a kd-tree indexes.

Normally distributed projections are stable: the squared distance of two projected points, over
that of the points themselves, follows a chi-square distribution. So a query reads the tree's
leaves from the nearest on, compares its true distances there, and stops when the leaves left are
too far off, in projection, to hold a nearer point but by a small chance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import Scratch

#: Projections; an even number, for which the distribution has a short form.
PROJECTIONS = 8
#: Chance that a nearer point lies in a leaf that is left out.
MISSED = 0.02
#: Rows in a leaf, about, and rows that the tree's splits are chosen from at most.
LEAF_ROWS, SAMPLE_ROWS = 1024, 20_000
#: Leaves that each query reads before it knows how far its neighbours are.
FIRST_LEAVES = 2
#: Queries that one task compares with a leaf, about.
BLOCK_QUERIES = 4096


def chi_square_above(x: np.ndarray, degrees: int = PROJECTIONS) -> np.ndarray:
    """The chance of a chi-square value above x, for even degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


class Tree:
    """A kd-tree over projections of vectors: the splits, and each leaf's box.

    Largest inner product becomes smallest distance by one more number for each vector, which
    brings all to the length `longest`; queries have a zero there and are scaled to that length.
    """

    def __init__(self, sample: np.ndarray, rows: int, longest: float, seed: int = 0):
        self.longest = longest
        chance = np.random.default_rng(seed)
        self.directions = chance.standard_normal((sample.shape[1] + 1, PROJECTIONS))
        depth = max(0, math.ceil(math.log2(max(1, rows / LEAF_ROWS))))
        self.splits = np.zeros((2**depth, 2))
        self.boxes = np.full((2**depth, 2, PROJECTIONS), np.inf) * np.array([-1, 1])[None, :, None]
        parts, boxes = [self.project(sample)], [self.boxes[0].copy()]
        for level in range(depth):
            parts_next, boxes_next = [], []
            for i, (part, box) in enumerate(zip(parts, boxes, strict=True)):
                side = int(np.ptp(part, 0).argmax()) if len(part) else 0
                middle = float(np.median(part[:, side])) if len(part) else 0.0
                self.splits[2**level + i] = side, middle
                for high in (False, True):
                    parts_next.append(part[(part[:, side] > middle) == high])
                    boxes_next.append(box.copy())
                    boxes_next[-1][0 if high else 1, side] = middle
            parts, boxes = parts_next, boxes_next
        self.boxes, self.depth = np.stack(boxes), depth

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(1)))
        return np.column_stack([vectors, rest]) @ self.directions

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled(vectors) @ self.directions[:-1]

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        return vectors * (self.longest / np.sqrt((vectors**2).sum(1)))[:, None]

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        points, at = self.project(vectors), np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            side, middle = self.splits[at].T
            at = 2 * at + (points[np.arange(len(at)), side.astype(int)] > middle)
        return at - 2**self.depth

    def box_distances(self, queries: np.ndarray) -> np.ndarray:
        """Squared distance in projection from each query to each leaf's box."""
        points, total = self.project_queries(queries), 0.0
        for side in range(PROJECTIONS):
            low, high = self.boxes[:, 0, side], self.boxes[:, 1, side]
            total = total + np.maximum(0, np.maximum(low - points[:, side, None], points[:, side, None] - high)) ** 2
        return total


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k rows of `vectors` with the largest inner product for each row of `queries`.

    Both: vec_id and embedding, an array of numbers; other columns are ignored. A row never finds
    its own vec_id. Vectors that are null, all zero, hold a null or a value that is not finite, or
    differ in length from most of the sample take no part, as rows with a null vec_id.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the vectors as given
    in double precision; ties go to the smaller vec_id. Fewer rows if there are fewer candidates.
    """

    def usable(rows: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & fine)

    spark = vectors.sparkSession
    points, queries = usable(vectors), usable(queries)
    length = F.aggregate(F.col("embedding"), F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    total = points.agg(F.count("*").alias("rows"), F.max(length).alias("longest"), F.mode(F.size("embedding")).alias("size")).first()
    kinds = {c: points.schema[c].dataType.simpleString() for c in points.columns}
    result = f"query_id {kinds['vec_id']}, vec_id {kinds['vec_id']}, score double"
    if not total["rows"]:
        return spark.createDataFrame([], f"query_id {kinds['vec_id']}, rank int, vec_id {kinds['vec_id']}, score double")
    points, queries = (rows.where(F.size("embedding") == total["size"]) for rows in (points, queries))
    sample = points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    tree = Tree(_matrix(sample["embedding"]), total["rows"], math.sqrt(total["longest"]))
    shared = spark.sparkContext.broadcast(tree)

    def leaves(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(shared.value.leaf(_matrix(batch.column("embedding")))))

    def ask(batches):
        """Sends each query to leaves: first the nearest, then those that may hold nearer points."""
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, given = shared.value, _matrix(batch.column("embedding"))
            far = tree.box_distances(given)
            order = np.argsort(far, 1, kind="stable")
            first = np.zeros(far.shape, bool)
            np.put_along_axis(first, order[:, :FIRST_LEAVES], True, 1)
            wanted = first
            if "worst" in batch.schema.names:
                # From the k-th best inner product to the distance it stands for.
                worst = batch.column("worst").to_numpy(zero_copy_only=False)
                worst = worst * tree.longest / np.sqrt((given**2).sum(1))
                distance = np.maximum(2 * tree.longest**2 - 2 * worst, 1e-300)
                wanted = ~first & ~(chi_square_above(far / distance[:, None]) < MISSED)
            row, leaf = np.nonzero(wanted)
            least = batch.column("worst") if "worst" in batch.schema.names else pa.array(np.full(batch.num_rows, -np.inf))
            sent = batch.select(["vec_id", "embedding"]).append_column("worst", least).take(pa.array(row))
            yield sent.append_column("leaf", pa.array(leaf))

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(queries["vec_id"].slice(0, 0), points["vec_id"].slice(0, 0), np.zeros(0))]
        if len(points) and len(queries):
            held, asked = _matrix(points["embedding"]), _matrix(queries["embedding"])
            ids, own, worst = points["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), queries["worst"].to_numpy()
            for i in range(0, len(asked), 1024):
                score = asked[i : i + 1024] @ held.T
                score[own[i : i + 1024, None] == ids] = -np.inf
                last = np.sort(np.partition(score, -min(k, len(held)), 1)[:, -min(k, len(held)) :], 1)[:, 0]
                # Only what reaches the k-th best score so far can be among the k nearest.
                last = np.maximum(last, worst[i : i + 1024])
                slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))
                row, at = np.nonzero((score >= (last - slack)[:, None]) & np.isfinite(score))
                # Summed alike for all, so that equal vectors have equal scores.
                exact = (asked[i + row] * held[at]).sum(1)
                order = np.lexsort((ids[at], -exact, row))
                row, at, exact = row[order], at[order], exact[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((queries["vec_id"].take(pa.array(i + row[best])), points["vec_id"].take(pa.array(at[best])), exact[best]))
        return pa.concat_tables(pa.table({"query_id": q, "vec_id": p, "score": pa.array(s)}) for q, p, s in found)

    with Scratch(spark) as scratch:
        # Of equal vectors only the first k + 1 ids can be among a query's k nearest.
        copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        points = points.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
        in_leaf = f"vec_id {kinds['vec_id']}, embedding {kinds['embedding']}, leaf long"
        points = scratch.table(points.mapInArrow(leaves, in_leaf))
        # Most queries may go to every leaf, so each leaf meets them block by block.
        blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
        held = points.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).groupBy("leaf", "block")

        def dealt(asked: DataFrame) -> DataFrame:
            sent = asked.mapInArrow(ask, in_leaf.replace(", leaf", ", worst double, leaf")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long")))
            return held.cogroup(sent.groupBy("leaf", "block")).applyInArrow(search, result)

        near = scratch.table(dealt(queries))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        worst = near.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
        rest = queries.join(worst, "vec_id", "left").withColumn("worst", F.coalesce("worst", F.lit(float("-inf"))))
        found = near.union(dealt(rest)).withColumn("rank", rank).where(F.col("rank") <= k)
        return scratch.result(found.select("query_id", "rank", "vec_id", "score"))
