"""Links between documents whose sets of word n-grams are alike, found with trees of count vectors.

A document's n-grams are hashed into groups, and the counts of the groups are its point. Two sets
cannot share more n-grams than the sum, over all groups, of the smaller count. That bound prunes
boxes of points in a tree, then single pairs. A pair must also pass a test of parities: each n-gram
flips one of many bits, so two sets differ in at least as many n-grams as their bits do. What
survives is compared n-gram by n-gram.

One tree over a large corpus prunes little: points of unrelated texts lie about equally far apart.
So the points are first dealt to many small trees. Two linked sets of bounded size differ in at
most d n-grams; of d + SPARE groups some hold the same n-grams in both. Each document enters the
tree of each of its groups' contents, where every document that it could be linked with meets it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.graph import components
from tillroll.llm.words import Words, mix, runs, slices
from tillroll.sources.storage import Scratch

#: Groups of a count vector, the point of a document.
GROUPS = 128
#: Bits of a document's parities; they follow the counts in its point column.
BITS = 4096
#: Groups beyond the most n-grams in which linked sets differ. The chance that two linked sets
#: share no whole group is below one in 10,000 for the shortest texts and nil for long ones.
SPARE = 7
#: The same for sets that are linked by a few n-grams; if it is only one, one link in 1,000 is missed.
SPARE_FEW = 1024
#: Entries of a tree's node, and points that one tree holds at most; a larger one is split.
FANOUT, TREE_ROWS = 16, 4096
#: (point, box) pairs that are compared at a time.
PAIRS = 20_000
#: Set sizes fall into bands that grow by this factor.
BAND = 1.5

_U = np.uint64


def _edges() -> np.ndarray:
    edges = [0]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return np.array(edges)


EDGES = _edges()


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For the texts of a slice: each row's number of distinct n-grams, and those as 48-bit hashes
    in order, row by row. A text of fewer words has one, all its words; one without words none."""
    words = Words(texts, lower=True)
    counts, total = words.counts(), len(words.hash)
    row = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(total) + n <= np.repeat(words.first[1:], counts)
    grams = runs(words.hash, n)
    rows, hashes = [row[whole]], [grams[np.flatnonzero(whole)]]
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        if len(short):
            rows.append(short)
            hashes.append(mix(runs(words.hash, length)[words.first[short]] + _U(length)))
    keyed = np.unique((np.concatenate(rows).astype(_U) << _U(48)) | (np.concatenate(hashes) >> _U(16)))
    return np.bincount((keyed >> _U(48)).astype(np.int64), minlength=len(counts)), keyed & _U((1 << 48) - 1)


def _points(n: int, percent: int):
    """Turns texts into set sizes, a 128-bit key of the set, its point and the trees it enters."""
    # Where linked sets may share only a few n-grams, more groups keep each of those apart from the others.
    few = (percent < 67) & (EDGES * percent < 1600)
    groups = (2 * EDGES * (100 - percent)) // (100 + percent) + np.where(few, SPARE_FEW, SPARE)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            size, grams = ngram_sets(batch.column("text"), n)
            count = len(size)
            row = np.repeat(np.arange(count), size)
            keys = np.zeros((2, count), _U)
            for k in (0, 1):
                np.add.at(keys[k], row, mix(grams + _U(k + 1)))
            point = np.bincount(row * GROUPS + (mix(grams + _U(3)) % _U(GROUPS)).astype(np.int64), minlength=count * GROUPS)
            band, owners, trees = np.searchsorted(EDGES, size), [], []
            parities, bit = np.zeros(count * BITS // 64, _U), mix(grams + _U(6)) % _U(BITS)
            np.bitwise_xor.at(parities, row * (BITS // 64) + (bit >> _U(6)).astype(np.int64), _U(1) << (bit & _U(63)))
            # A larger partner may lie in a band above: in any that begins below the largest size allowed.
            highest = np.where(size > 0, np.searchsorted(EDGES, 100 * size // percent), band)
            for up in range(int((highest - band).max(initial=0)) + 1):
                enters = (size > 0) & (band + up <= highest)
                upper = np.minimum(band + up, highest)
                held = np.where(enters, groups[upper], 0)
                base = np.cumsum(held) - held
                mine = enters[row]
                content = np.zeros(held.sum(), _U)
                group = (mix(grams[mine] + _U(4)) % groups[upper][row[mine]].astype(_U)).astype(np.int64)
                np.add.at(content, base[row[mine]] + group, mix(grams[mine] + _U(5)))
                owner = np.repeat(np.arange(count), held)
                place = (band[owner] + up) * (1 << 40) + np.arange(len(owner)) - base[owner]
                full = content != 0
                owners.append(owner[full])
                trees.append(mix(content[full] + mix(place[full].astype(_U))))
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=count))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size, pa.int64()),
                    _binary(keys.T.astype("<u8"), 16),
                    _binary(np.hstack([point.astype("<u4").reshape(count, GROUPS), parities.view("<u4").reshape(count, BITS // 32)]), 4 * GROUPS + BITS // 8),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(trees)[order].view(np.int64))),
                ],
                ["doc_id", "size", "set_key", "point", "trees"],
            )

    return rows


def _binary(values: np.ndarray, width: int) -> pa.Array:
    values = np.ascontiguousarray(values)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), values.nbytes // width, [None, pa.py_buffer(values)]).cast(pa.binary())


def _counts_and_parities(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, GROUPS + BITS // 32)
    return both[:, :GROUPS].astype(np.int64), both[:, GROUPS:]


def _enough(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def _parities_allow(bits_a: np.ndarray, bits_b: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    differ = np.bitwise_count(bits_a ^ bits_b).sum(1, dtype=np.int64)
    return _enough((a + b - differ) // 2, a, b, percent)


def tree_pairs(tree: np.ndarray, label: np.ndarray, size: np.ndarray, points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of equal `tree` and other `label` whose points allow the similarity.

    The rows come sorted by tree. All trees are searched at once: a frontier of (point, node)
    pairs starts at the roots, and a pair goes down a level if the node's largest counts allow
    enough shared n-grams with the node's smallest set.
    """
    order = np.lexsort((size, tree))
    size, points, label = size[order], points[order], label[order]
    levels, of = [(points, size, None)], tree[order]
    while True:
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        within = np.arange(len(of)) - np.repeat(first, np.diff(np.r_[first, len(of)]))
        if len(levels) > 1 and not within.any():
            break
        starts = np.flatnonzero(within % FANOUT == 0)
        boxes, least, _ = levels[-1]
        levels.append((np.maximum.reduceat(boxes, starts), np.minimum.reduceat(least, starts), np.r_[starts, len(of)]))
        of = of[starts]
    found = []
    roots = np.searchsorted(of, tree[order])
    for at in range(0, len(size), PAIRS // FANOUT):
        point = np.arange(at, min(at + PAIRS // FANOUT, len(size)))
        node = roots[point]
        for depth in range(len(levels) - 1, 0, -1):
            children = levels[depth][2]
            many = children[node + 1] - children[node]
            point = np.repeat(point, many)
            node = np.arange(len(point)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(children[node], many)
            if depth == 1:
                once = (node > point) & (label[node] != label[point])
                point, node = point[once], node[once]
            boxes, least, _ = levels[depth - 1]
            keep = [np.zeros(0, bool)]
            for i in range(0, len(point), PAIRS):
                p, b = point[i : i + PAIRS], node[i : i + PAIRS]
                keep.append(_enough(np.minimum(points[p], boxes[b]).sum(1), size[p], np.maximum(least[b], 0), percent))
            keep = np.concatenate(keep)
            point, node = point[keep], node[keep]
        found.append((order[point], order[node]))
    a, b = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    return a, b


def _search(percent: int):
    """Runs tree_pairs and the test of parities over rows sorted by tree, some whole trees at a time."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        node, size = rows["node"].to_numpy(), rows["size"].to_numpy()
        points, bits = _counts_and_parities(rows["point"].combine_chunks())
        a, b = tree_pairs(rows["tree"].to_numpy(), rows["label"].to_numpy(), size, points, percent)
        keep = [np.zeros(0, bool)]
        for i in range(0, len(a), PAIRS):
            x, y = a[i : i + PAIRS], b[i : i + PAIRS]
            keep.append(_parities_allow(bits[x], bits[y], size[x], size[y], percent))
        keep = np.concatenate(keep)
        a, b = a[keep], b[keep]
        low, high = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
        once = np.unique(np.stack([low, high]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(once[0], pa.int64()), pa.array(once[1], pa.int64())], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in (b.slice(i, TREE_ROWS) for b in batches for i in range(0, b.num_rows, TREE_ROWS)):
            kept = pa.concat_tables([kept, pa.Table.from_batches([batch])]) if kept else pa.Table.from_batches([batch])
            tree = kept["tree"].to_numpy()
            done = int(np.searchsorted(tree, tree[-1]))
            if done >= TREE_ROWS:
                yield pairs(kept.slice(0, done))
                kept = kept.slice(done)
        if kept:
            yield pairs(kept)

    return search


def _bounded(percent: int):
    """Keeps the pairs whose points and parities allow the similarity."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, PAIRS) for b in batches for i in range(0, b.num_rows, PAIRS)):
            (points_a, bits_a), (points_b, bits_b) = (_counts_and_parities(batch.column(f"point_{x}")) for x in "ab")
            sizes = [batch.column(f"size_{x}").to_numpy() for x in "ab"]
            allowed = _enough(np.minimum(points_a, points_b).sum(1), *sizes, percent) & _parities_allow(bits_a, bits_b, *sizes, percent)
            yield batch.select(["a", "b"]).filter(pa.array(allowed))

    return keep


def _verified(n: int, percent: int):
    """Keeps the pairs whose n-gram sets are as similar as asked."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text_a")):
            sets = []
            for x in "ab":
                size, grams = ngram_sets(batch.column(f"text_{x}"), n)
                sets.append((size, grams | (np.repeat(np.arange(len(size)), size).astype(_U) << _U(48))))
            shared = np.intersect1d(sets[0][1], sets[1][1], assume_unique=True) >> _U(48)
            shared = np.bincount(shared.astype(np.int64), minlength=batch.num_rows)
            linked = (shared > 0) & _enough(shared, sets[0][0], sets[1][0], percent)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return keep


def _links(pairs: DataFrame, points: DataFrame, docs: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """The (a, b) of `pairs` whose texts are similar. Only texts of documents in pairs are moved."""
    pairs = scratch.table(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(points.select("node", "doc_id", "set_key"), "node")
    texts = docs.join(nodes, docs["doc_id"].eqNullSafe(nodes["doc_id"])).select("node", "set_key", "text")
    # Where rows repeat a doc_id with other texts, the set tells which text is meant.
    texts = scratch.table(texts.mapInArrow(_own_text(n), "node long, text string").dropDuplicates(["node"]))
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.select("a", "b", "text_a", "text_b")
    return scratch.table(both.mapInArrow(_verified(n, percent), "a long, b long"))


def _own_text(n: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            size, grams = ngram_sets(batch.column("text"), n)
            key = np.zeros(len(size), _U)
            np.add.at(key, np.repeat(np.arange(len(size)), size), mix(grams + _U(1)))
            asked = np.frombuffer(b"".join(batch.column("set_key").to_pylist()), "<u8")[::2]
            yield batch.select(["node", "text"]).filter(pa.array(key == asked))

    return keep


def jaccard_join(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked, directly or through others, by similar n-gram sets.

    docs: doc_id and text; other columns are ignored. Words are split at ASCII white space and
    A-Z count as a-z. Two documents are linked if the n-grams they share are at least `percent`
    per cent of those that either has. A text of fewer than n words counts as one n-gram; a null
    text or one without words has none and is linked with nothing.

    Returns one row per input row: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id of its group. Equal texts are always linked; a null doc_id is never the
    smallest unless its group has no other.
    """
    with Scratch(docs.sparkSession) as scratch:
        return scratch.result(_grouped(docs, n, percent, scratch))


def _grouped(docs: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    points = docs.mapInArrow(_points(n, percent), f"doc_id {kind}, size long, set_key binary, point binary, trees array<long>")
    points = scratch.table(points.withColumn("node", F.monotonically_increasing_id()))

    # Equal sets are linked without a comparison; the first stands for all.
    sets = points.where("size > 0").groupBy("set_key").agg(F.min("node").alias("node"), F.min("doc_id").alias("lowest"))
    sets = scratch.table(sets)
    entries = points.select("node", F.explode("trees").alias("tree")).join(sets.select("node"), "node", "left_semi")
    in_tree = Window.partitionBy("tree").orderBy("node")
    entries = entries.select(
        "tree",
        "node",
        F.first("node").over(in_tree.rowsBetween(Window.unboundedPreceding, 0)).alias("head"),
        F.row_number().over(in_tree).alias("place"),
        F.lead("node").over(in_tree).isNull().alias("last"),
    )
    shared = scratch.table(entries.where("place > 1 or not last"))

    # First compare each document with the head of each of its trees: most groups join that way.
    point = lambda x: points.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("point").alias(f"point_{x}"))
    heads = shared.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    heads = heads.join(point("a"), "a").join(point("b"), "b").select("a", "b", "size_a", "size_b", "point_a", "point_b")
    links = _links(heads.mapInArrow(_bounded(percent), "a long, b long"), points, docs, n, percent, scratch)

    # Then search each tree for pairs that are not yet in one group.
    groups = components(links, scratch)
    rest = shared.join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
    mixed = rest.groupBy("tree").agg(F.max("place").alias("rows"), F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = mixed.where("rows > 2 and low <> high").select("tree", F.ceil(F.col("rows") / TREE_ROWS).alias("blocks"))
    rest = rest.join(mixed, "tree").withColumn("block", F.expr(f"(place - 1) div {TREE_ROWS}"))
    # A tree of more rows than a task should hold is searched by pairs of its blocks.
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rest = rest.select("node", "label", F.when(F.col("blocks") == 1, F.col("tree")).otherwise(F.xxhash64("tree", F.least("block", "other"), F.greatest("block", "other"))).alias("tree"))
    rest = rest.join(points.select("node", "size", "point"), "node").repartition("tree").sortWithinPartitions("tree")
    pairs = rest.select("tree", "node", "label", "size", "point").mapInArrow(_search(percent), "a long, b long").distinct()
    more = _links(pairs.join(heads.select("a", "b"), ["a", "b"], "left_anti"), points, docs, n, percent, scratch)

    groups = components(links.union(more), scratch)
    labelled = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = labelled.join(lowest, "component").select("set_key", "component_id")
    return points.join(found, "set_key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
