"""The corpus operators against plain versions of what they compute, over small made-up texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, jaccard_join, licenses, line_dedup, mixing, neighbours, packing, sharding, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, shard string, score string, n_words string, _id string, text_key string"


def made_up_texts():
    """Invented words: copies, near copies, shared lines and passages, and awkward texts."""
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("aeioulnrst") for _ in range(chance.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(60), text(200)
    texts = [text(chance.randint(1, 150)) for _ in range(30)]
    texts += [f"{text(20)} {passage} {text(20)}" for _ in range(6)] + [base] * 4
    for changes in (1, 2, 3, 5, 8, 12):
        words = base.split()
        for at in chance.sample(range(200), changes):
            words[at] = word()
        texts.append(" ".join(words))
    texts += ["A common closing line.\n" + text(9), text(9) + "\n  a COMMON closing line.\r\n", "short\nshort", "short"]
    texts += [None, "", " \n\t ", "é ü 漢字   x", "word " * 30_000, "\n\n", text(4), "one two three", "ONE two\tthree"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 4 else None, *["clashes"] * 5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, docs):
    """No rows at all, and rows with repeated and null ids."""
    rows = docs.where("doc_id < 5")
    return docs.limit(0), rows.union(rows).union(rows.withColumn("doc_id", F.lit(None).cast("long")))


def words(text):
    return (text or "").encode().split()


def test_shards(spark, docs, odd):
    placed = sharding.sharded(docs.select("doc_id", "shard"), 7).collect()
    slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    again = sharding.sharded(docs.select("doc_id").repartition(5), 7).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in placed} == {(r.doc_id, r.shard, r.slot) for r in again}
    for n in (1, 2, 3, 10, 97, 1000):
        found = spark.range(n).select(sharding.permuted(F.col("id"), n, seed=5)).collect()
        assert sorted(r[0] for r in found) == list(range(n))
    assert [sharding.sharded(rows.select("doc_id"), 3).count() for rows in odd] == [0, 15]


def test_toxicity_of_unseen_documents(spark, odd):
    chance = random.Random(1)
    word = lambda: "".join(chance.choice("bcdfgaeiou") for _ in range(chance.randint(2, 6)))
    rows = []
    for i in range(400):
        held = [word() for _ in range(chance.randint(20, 90))]
        for _ in range(3 * (i % 4 == 0)):  # made-up insults with different endings
            held.insert(chance.randrange(len(held)), "snarvl" + word())
        rows.append((i, " ".join(held), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    network = toxicity.trained(table, table.where(~toxicity.held_out(F.col("doc_id"))))
    held = toxicity.scored(table.where(toxicity.held_out(F.col("doc_id"))), network).collect()
    assert len(held) > 40 and np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95
    assert [toxicity.scored(rows, network).where("score between 0 and 1").count() for rows in odd] == [0, 15]
    assert toxicity.trained(table, table.where("toxic = 0")) == 0


def test_packing_keeps_every_token(docs, odd, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed(docs, path, length=256).orderBy("doc_id", "start").collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p.ids for p in pieces if p.doc_id == i) == ids
    fills = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fills.get(p.sequence_id, 0)
        fills[p.sequence_id] = p.offset + p.length
    assert max(fills.values()) == 256 and sum(f < 256 for f in fills.values()) <= 3
    assert packing.packed(odd[0], path).count() == 0 and packing.packed(odd[1], path).count() >= 15


def test_repeated_lines(docs, odd, texts):
    key = lambda line: line.strip(b" \t\n\x0b\f\r").lower()
    owner = {}
    for i, text in texts.items():
        for line in (text or "").encode().split(b"\n"):
            owner.setdefault(key(line), i)
    for r in line_dedup.without_repeated_lines(docs).collect():
        lines = (texts[r.doc_id] or "").encode().split(b"\n")
        kept = [line for line in lines if len(key(line).decode()) < 10 or owner[key(line)] == r.doc_id]
        assert ((r.text or "").encode(), r.n_lines, r.n_dropped) == (b"\n".join(kept), len(lines), len(lines) - len(kept))
    assert [line_dedup.without_repeated_lines(rows).count() for rows in odd] == [0, 15]


def test_similar_documents(docs, odd, texts):
    sets = {}
    for i, text in texts.items():
        held = [w.lower() for w in words(text)]
        sets[i] = {tuple(held[k : k + 5]) for k in range(max(1, len(held) - 4))} if held else set()
    group = {i: i for i in texts}
    for _ in texts:  # labels spread along links until nothing changes
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in texts):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_join(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in texts}
    assert [jaccard_join.jaccard_join(rows).count() for rows in odd] == [0, 15]


def test_similar_documents_of_very_different_sizes(spark):
    rows = []
    for pair, (small, large) in enumerate([(6, 10), (12, 20), (60, 100), (5, 10), (3, 5)]):
        rows += [(2 * pair + i, " ".join(f"p{pair}w{k}" for k in range(size))) for i, size in enumerate((small, large))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent, apart in ((60, {7}), (50, set())):
        found = {r.doc_id: r.component_id for r in jaccard_join.jaccard_join(docs, 1, percent).collect()}
        assert found == {i: i if i in apart else i - i % 2 for i in range(10)}


def test_large_trees_find_the_pairs_of_small_ones():
    chance = np.random.default_rng(0)
    points = chance.poisson(2, (300, jaccard_join.GROUPS))
    points[150:] = points[:150] + (chance.random((150, jaccard_join.GROUPS)) < 0.03)
    size, order = points.sum(1), chance.permutation(300)
    tree, label = np.zeros(300, np.int64), np.arange(300)
    a, b = jaccard_join.tree_pairs(tree, label, size[order], points[order], 85)
    found = {tuple(sorted((order[x], order[y]))) for x, y in zip(a, b, strict=True)}
    shared = np.minimum(points[:, None], points[None]).sum(2)
    near = 100 * shared >= 85 * (size[:, None] + size - shared)
    assert found == {(x, y) for x, y in zip(*np.nonzero(near), strict=True) if x < y}


def test_nearest_vectors(spark):
    chance = np.random.default_rng(0)
    held = chance.standard_normal((3000, 16)) * chance.random((3000, 1))
    held[10:40] = held[10]
    rows = [(i, v.tolist()) for i, v in enumerate(held)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [float("inf")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 10 or vec_id >= 3000"), k=10).collect()
    hits = 0
    for q in range(10, 3000, 50):
        scores = (held * held[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len(set(best) & {r.vec_id for r in own})
    assert len(found) == 600 and hits >= 0.9 * 600
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_nearest_vectors_in_hundreds_of_leaves_and_some_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    held = np.random.default_rng(1).standard_normal((4000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(held)], "vec_id long, embedding array<double>").cache()
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 40 = 0"), k=5).collect()}
    hits = 0
    for q in range(0, 4000, 40):
        scores = held @ held[q]
        scores[q] = -np.inf
        hits += sum((q, i) in found for i in np.argsort(-scores)[:5])
    assert len(found) == 500 and hits >= 0.9 * 500


def test_licenses(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/x.py", "# made-up code\nprint(1)"),
        ("a/b/y.py", "x = 1\n# Licensed under the Apache License, Version 2.0 (the made-up project)\n"),
        ("d/z.py", "the license of a made-up film"),
        ("top.py", None),
        (None, ""),
    ]
    files = spark.createDataFrame(rows, "path string, text string").withColumns({name: F.lit("clashes") for name in ("license", "folder", "given")})
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scanned(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None),
        "a/b/c/x.py": ("MIT", "a"),
        "a/b/y.py": ("Apache-2.0", None),
        "d/z.py": (None, None),
        "top.py": (None, None),
        None: (None, None),
    }
    assert licenses.scanned(files.limit(0)).count() == 0


def test_license_notices_with_words_beside_them(spark):
    told = {
        "Licensed under the Apache License, Version 2.0 by Example.": "Apache-2.0",
        "Project licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Copyright 2024 Example Ltd. All rights reserved.": "Proprietary",
        "Released under the Example License.": None,
    }
    rows = [(f"{i}.txt", text) for i, text in enumerate(told)] + [(f"more/{i}.txt", f"made up words {i}") for i in range(3000)]
    found = licenses.scanned(spark.createDataFrame(rows, "path string, text string")).where("path not like 'more%'")
    assert {r.text: r.license for r in found.collect()} == told


def test_license_headers_and_whole_texts(spark):
    gnu = "# it under the terms of the GNU General Public License as published by\n"
    header = f"# This program is free software; you can redistribute it and/or modify\n{gnu}# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n"
    whole = {name: wordings for name, wordings in licenses.NOTICES.items() if any(len(w) > 600 for w in wordings)}
    texts = {f"whole/{name}/COPYING": (max(wordings, key=len), name) for name, wordings in whole.items()}
    texts |= {
        "a.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "b.c": ("/* SPDX-License-Identifier: (GPL-2.0-only OR ISC) */", "(GPL-2.0-only OR ISC)"),
        "c.py": (gnu, "GPL-1.0-or-later"),
        "d.py": (header + "x = 1\n" * 50, "GPL-2.0"),
        "e.py": (" ".join(licenses.NOTICES["Apache-2.0"][2].split()) + " x = 1" * 50, "Apache-2.0"),
        "f.md": ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        "g.md": ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        "LICENSE": ("Released under the MIT License.", "MIT"),
        "own/LICENSE": ("Made-up terms: ask the author.", "unknown"),
        "own/code/x.py": ("x = 1", "unknown"),
        "other/x.py": ("x = 1", "MIT"),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in texts.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scanned(files).collect()} == {path: name for path, (_, name) in texts.items()}


def test_mixing(docs, odd, texts):
    assert mixing.targets([100, 2, 0, 54], [5, 2, 9, 1]) == [125.0, 6.0, 0.0, 25.0]
    lengths, counts = np.array([0, 3, 5, 11]), np.array([9, 2, 3, 1])
    sums = {3 * a + 5 * b + 11 * c for a in range(3) for b in range(4) for c in range(2)}
    for budget in range(1, 40):
        taken = mixing.fill(budget, lengths, counts)
        assert (taken <= counts).all() and taken[0] == 0 and (taken * lengths).sum() == max(s for s in sums if s <= budget)
    found = mixing.mixed(docs).collect()
    assert len(found) == len(texts) and sorted(found) == sorted(mixing.mixed(docs.repartition(7)).collect())
    for r in found:
        assert r.size == len(words(texts[r.doc_id])) and r.taken <= 3 * r.size and (r.taken % r.size if r.size else r.taken) == 0
    assert [mixing.mixed(rows).count() for rows in odd] == [0, 15]


def test_repeated_passages(docs, odd, texts):
    owner = {}
    for i, text in texts.items():
        held = words(text)
        for k in range(len(held) - 49):
            owner.setdefault(tuple(held[k : k + 50]), i)
    removed = 0
    for r in substring_dedup.without_repeated_passages(docs).collect():
        held = words(texts[r.doc_id])
        keep = [True] * len(held)
        for k in range(len(held) - 49):
            if owner[tuple(held[k : k + 50])] < r.doc_id:
                keep[k : k + 50] = [False] * 50
        kept = b" ".join(w for w, k in zip(held, keep, strict=True) if k)
        assert ((r.text or "").encode(), r.n_words, r.n_removed) == (kept, len(held), keep.count(False))
        removed += keep.count(False)
    assert removed > 1000
    assert [substring_dedup.without_repeated_passages(rows).count() for rows in odd] == [0, 15]


def test_fingerprints(spark, docs, odd, texts):
    known = docs.withColumn("print", fingerprints.fingerprint(F.col("text"))).cache()
    prints = {r.doc_id: r.print for r in known.collect()}
    assert prints[36] == prints[37] and prints[50] == [] and len(prints[0]) <= fingerprints.SIZE
    both = spark.createDataFrame([(prints[36], prints[i], i) for i in range(36, 46)], "a array<long>, b array<long>, i int")
    near = {r[0]: r[1] for r in both.select("i", fingerprints.resemblance(F.col("a"), F.col("b"))).collect()}
    runs = lambda t: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)}
    for i, found in near.items():
        a, b = runs(texts[36]), runs(texts[i])
        assert abs(found - len(a & b) / len(a | b)) < 0.15
    merged = fingerprints.merged(known.where("doc_id < 30").withColumn("all", F.lit(1)), ["all"], "print").first()["print"]
    assert merged == sorted({h for i in range(30) for h in prints[i]})[: fingerprints.SIZE]
    for rows, count in zip(odd, (0, 15), strict=True):
        assert fingerprints.with_next(rows.select("doc_id", "text"), {"text": F.col("text")}).count() == count
    following = fingerprints.with_next(docs.select("doc_id"), {"doc_id": F.col("doc_id")}).collect()
    assert all(r.next_doc_id == (r.doc_id + 1) % len(texts) for r in following)


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline

    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, columns = stage(spark, docs, tables), docs.columns
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.run(spark, tables).count() > 0


def test_pipeline_with_null_and_repeated_ids(spark, texts):
    import corpus_pipeline

    copy, near, other = texts[36], texts[40], texts[29] + " " + texts[28]
    rows = [(1, copy), (1, copy), (None, copy), (2, other), (2, near), (None, texts[0] + " " + texts[1]), (None, None)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 4 and {(r.doc_id, r.text) for r in kept} == {rows[0], rows[3], rows[5], rows[6]}

    rows = [(i if i % 3 else None, f"{'ab'[n % 2]} word {n}", "ab"[n % 2]) for n, i in enumerate([1, 1, 1, 2, 2, 3] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert max(sum(m.text == r.text for m in mix) for r in mix) <= mixing.REPEATS and any(r.doc_id is None for r in mix)
    # All texts have three words, so each source ends less than three below its target.
    for source, target in zip("ab", mixing.targets([72, 72], mixing.WEIGHTS), strict=False):
        assert 0 <= target - 3 * sum(r.source == source for r in mix) < 3
