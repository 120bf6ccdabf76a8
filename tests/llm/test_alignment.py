"""Token alignment against a plain version that compares every token with every other."""

import os
import random

import pytest

from tillroll.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.Tokenizers(*FILES)


def made_up_texts():
    chance = random.Random(4)
    parts = ["the ", "then", " other", "s", "é", "漢字", "🎉", "\n", "  ", "don't", "123", "<|endoftext|>", "</s>", "\x00", "İ", ".", "word"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(1, 30))) for _ in range(60)]
    return [*texts, None, "", " ", "a", "a", "▁", "word " * 5000, "🎉" * 300, " " * 30_000]


def plain(text, tokenizers):
    """Groups of (a ids, b ids): cut wherever a token of a and one of b end at the same byte."""
    ids = tokenizers.slow.encode(f" {text}", add_special_tokens=False).ids, tokenizers.model.encode(text)
    if not text or any(b"".join(t[i] for i in own) != f" {text}".encode() for t, own in zip(tokenizers.tokens, ids)):
        return []
    ends = []
    for tokens, own in zip(tokenizers.tokens, ids):
        at, found = 0, []
        for i in own:
            at += len(tokens[i])
            found.append(at)
        ends.append(found)
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups, before = [], 0
    for cut in cuts:
        groups.append(tuple([i for i, end in zip(own, ends_) if before < end <= cut] for own, ends_ in zip(ids, ends)))
        before = cut
    return groups


def test_alignment(spark, tokenizers, monkeypatch):
    texts = dict(enumerate(made_up_texts()))
    texts = {i: t for i, t in texts.items() if t is None or len(t) < 25_000}
    known = {i: plain(t, tokenizers) if t else [] for i, t in texts.items()}
    counts = {}
    for held in known.values():
        for pair in {(a, b) for left, right in held for a in left for b in right}:
            counts[pair] = counts.get(pair, 0) + 1
    most = {}
    for (a, _), count in counts.items():
        most[a] = max(most.get(a, 0), count)
    docs = spark.createDataFrame([(i, t, "clashes") for i, t in texts.items()], "doc_id long, text string, row string").repartition(3)
    found = {r.doc_id: r for r in alignment.aligned(docs, *FILES).collect()}
    assert found.keys() == texts.keys() and sum(r.n_groups > 0 for r in found.values()) > 30
    for i, held in known.items():
        links = [(a, b) for left, right in held for a in left for b in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in held)
        sizes = [sum(len(g[side]) for g in held) for side in (0, 1)]
        best, total = sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links)
        assert tuple(found[i])[1:] == (*sizes, len(held), len(links), written, best, total), texts[i]


def test_long_white_space_and_many_blocks(spark, tokenizers):
    assert tokenizers.encode(" " * 30_000 + "x")[0].tolist() == tokenizers.slow.encode(" " * 30_001 + "x", add_special_tokens=False).ids
    block, seen = alignment.Block(), {}
    for pairs in ([5, 9], [2, 5, 7], [9], []):
        import numpy as np

        for pair, code in zip(pairs, block.add(np.array(pairs, np.int64))):
            assert seen.setdefault(pair, code) == code
    assert [(p, n) for p, n in zip(block.numbered(), block.docs)] == [(5, 2), (9, 2), (2, 1), (7, 1)]


def test_a_large_group_is_one_entry_for_each_id():
    import numpy as np

    group, ids = np.zeros(200, np.int64), np.arange(200) % 3
    held = alignment.links(group, ids, group, ids + 5)
    assert len(held[0]) == 9 and held[3].sum() == 200 * 200


def test_alignment_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    found = sorted(tuple(r)[1:4] for r in alignment.aligned(docs, *FILES).collect())
    assert found == [(0, 0, 0), (2, 2, 2), (2, 2, 2), (2, 2, 2)]
    assert alignment.aligned(docs.limit(0), *FILES).count() == 0
