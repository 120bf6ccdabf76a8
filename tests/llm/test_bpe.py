"""Byte-pair encoding against the tokenizers library and a plain search for endings."""

import hashlib
import os
import random

import numpy as np
import pytest

from tillroll.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def own():
    return bpe.Bpe(FILE)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def names():
    return bpe.Names(FILE)


def made_up_texts(names):
    chance = random.Random(1)
    names = [name.removesuffix("</w>") for name in names.values()]
    letters = " \t\n\r\x0b\x85\xa0 　'strevmdl.,!ÀßªµÿÖ0123٣éİΣΑςǅ漢🎉‍́ﬀaAbBeE\x00\x1c"
    special = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "KEDİ,"]
    part = lambda: chance.choice((letters, letters, names, special)[chance.randrange(4)])
    texts = ["".join(part() for _ in range(chance.randint(1, 12))) for _ in range(3000)]
    return [*texts, "", " \n", "a" * 20_000, "ab" * 10_000, "word " * 50_000]


def test_automaton_names_all_tokens_that_end_a_prefix():
    chance = random.Random(3)
    tokens = {"".join(chance.choice("abc") for _ in range(chance.randint(1, 5))): 0 for _ in range(40)} | dict.fromkeys("abc")
    tokens = {token: i for i, token in enumerate(tokens)}
    automaton = bpe.SuffixAutomaton(tokens)
    for _ in range(100):
        word = "".join(chance.choice("abc") for _ in range(12))
        state, read = np.zeros((2, 1), np.int64)
        for size, letter in enumerate(word, 1):
            automaton.read(state, read, np.array([ord(letter)]))
            wanted = [(len(t), i) for t, i in tokens.items() if word[:size].endswith(t)]
            assert [t for t in automaton.tokens[state[0]] if t[0] <= read[0]] == sorted(wanted, reverse=True)


def test_ids_and_texts_are_those_of_the_library(own, names, library):
    texts = made_up_texts(names)
    for text, found in zip(texts, own.encode(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert found.tolist() == ids, text[:100]
        assert names.decode(found) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_tables(spark, names, library):
    texts = dict(enumerate([None, *made_up_texts(names)[:50]])) | {None: "no id"}
    docs = spark.createDataFrame([(i, t, "clashes") for i, t in texts.items()], "doc_id long, text string, ids string").repartition(3)
    rows = bpe.decoded(bpe.encoded(docs, FILE), FILE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.decoded(bpe.encoded(docs.limit(0), FILE), FILE).count() == 0
    assert bpe.encoded(docs.union(docs), FILE).count() == 2 * len(texts)


def test_digests_of_documents(spark, library, scratch):
    from tillroll.llm import queries

    spark.createDataFrame([(1, "Some made-up words"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = library.encode("Some made-up words", add_special_tokens=False).ids
    found = {tuple(r) for r in queries.encode_documents(spark, scratch).collect()}
    assert found == {(1, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))), (2, 0, sha(""), sha(""))}
