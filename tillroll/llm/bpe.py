"""Byte-pair encoding without merging: the last token of every prefix decides the tokens of a word.

The tokens of a word's beginning don't change when the word goes on, but for the last ones. So each
prefix has one last token, and what stands before it is the encoding of a shorter prefix. For each
prefix, a suffix automaton of the vocabulary names the tokens that end it. The last token is the
one that may follow the last token of the prefix before it. Back-pointers then give all tokens.
Words are worked out together, one more letter of each at a time, and remembered.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tillroll.llm.tokens import byte_symbols
from tillroll.llm.words import slices

#: Distinct words that a process remembers before it starts anew.
REMEMBERED = 1 << 19


class SuffixAutomaton:
    """Accepts every part of the given tokens, and tells which tokens end what it has read.

    A state stands for parts that end at the same places in the tokens. next: its transitions;
    link: the state of the longest part's longest ending that lies in another state; longest: the
    length of its longest part; tokens: (length, id) of all tokens that end that part, longest first.
    """

    def __init__(self, tokens: dict[str, int]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for token in tokens:
            last = 0
            for letter in token:
                last = self._extend(last, letter)
        self.tokens: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for token, number in sorted(tokens.items(), key=lambda t: -len(t[0])):
            state = 0
            for letter in token:
                state = self.next[state][letter]
            self.tokens[state].append((len(token), number))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            self.tokens[state] += self.tokens[self.link[state]]
        steps = sorted((state << 20 | ord(letter), to) for state, own in enumerate(self.next) for letter, to in own.items())
        self.steps, self.to = (np.array(x, np.int64) for x in zip(*steps, strict=True))
        self.links, self.lengths = np.array(self.link), np.array(self.longest)

    def _state(self, longest: int, following: dict[str, int], link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, letter: str) -> int:
        """The state of all that `last` stands for with one more letter, made where it is missing."""
        known = self.next[last].get(letter)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, letter, known)
        state, at = self._state(self.longest[last] + 1, {}, 0), last
        while at >= 0 and letter not in self.next[at]:
            self.next[at][letter] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][letter]
            self.link[state] = known if self.longest[known] == self.longest[at] + 1 else self._split(at, letter, known)
        return state

    def _split(self, at: int, letter: str, known: int) -> int:
        """Gives the shorter parts of `known`, which now end at more places, a state of their own."""
        shorter = self._state(self.longest[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = shorter
        while at >= 0 and self.next[at].get(letter) == known:
            self.next[at][letter] = shorter
            at = self.link[at]
        return shorter

    def read(self, state: np.ndarray, length: np.ndarray, letter: np.ndarray) -> None:
        """Moves each state on by a letter; length: how much of what was read it stands for."""
        left = np.arange(len(state))
        while len(left):
            key = state[left] << 20 | letter[left]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[at] == key
            state[left[known]] = self.to[at[known]]
            length[left[known]] += 1
            left = left[~known]
            if not state[left].all():
                raise ValueError("a text has a letter that no token has")
            state[left] = self.links[state[left]]
            length[left] = self.lengths[state[left]]


class Pairs:
    """Whether one token can follow another, worked out when first asked for.

    It can unless a merge across their border comes before the merges that make the two tokens.
    merges: the rank of each pair of tokens that merges; parts: the pair that each token is made of.
    """

    def __init__(self, merges: dict[tuple[int, int], int], parts: dict[int, tuple[int, int]]):
        self.merges, self.parts = merges, parts
        self.known, self.fine = np.array([np.iinfo(np.int64).max]), np.zeros(1, bool)

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one end of the token while it is made, and the rank that ends it."""
        found, until = [], math.inf
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found[::-1]
            until = self.merges[self.parts[token]]
            token = self.parts[token][side]

    def first_across(self, left: int, right: int) -> int | None:
        """The rank of the first merge across the border of the two tokens, if there is one."""
        ends, starts = self._border(left, 1), self._border(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.merges.get((a, b), math.inf)
            # Of equal merges the leftmost comes first: the left token's own, then the one across.
            if rank < a_until and rank <= b_until:
                return int(rank)
            if a_until == b_until == math.inf:
                return None
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each token of `right` can follow the one of `left`."""
        keys = left << 32 | right
        new = keys[self.known[np.searchsorted(self.known, keys)] != keys]
        if len(new):
            new = np.unique(new)
            fine = [self.first_across(key >> 32, key & 0xFFFFFFFF) is None for key in new.tolist()]
            at = np.searchsorted(self.known, new)
            self.known, self.fine = np.insert(self.known, at, new), np.insert(self.fine, at, fine)
        return self.fine[np.searchsorted(self.known, keys)]


class Bpe(dict):
    """Encodes as the tokenizers library does with the same file.

    path: a tokenizers file of a BPE with word ends that drops white space. Holds the ids of words,
    which are what ASCII white space separates, as 32-bit numbers.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        with open(path) as file:
            held = json.load(file)
        self.rules, self.end = Tokenizer.from_file(path), held["model"]["end_of_word_suffix"]
        vocabulary, special = held["model"]["vocab"], {t["content"]: t["id"] for t in held["added_tokens"]}
        merges, parts = {}, {}
        for rank, pair in enumerate(held["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ids = vocabulary[left], vocabulary[right]
            merges[ids], parts[vocabulary[left + right]] = rank, ids
        self.pairs = Pairs(merges, parts)
        # A token counts if encoding it gives it back: no merge across its parts comes before its own.
        made = {t: i for t, i in vocabulary.items() if i not in parts or self.pairs.first_across(*parts[i]) == merges[parts[i]]}
        self.automaton = SuffixAutomaton({self._letters(t): i for t, i in made.items()})
        held_by = self.automaton.tokens
        self.first = np.append(0, np.cumsum([len(own) for own in held_by]))
        self.ending = np.array([token for own in held_by for token in own], np.int64).reshape(-1, 2)
        self.symbols = {byte: letter for letter, byte in byte_symbols().items()}
        self.special, self.split = special, re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _letters(self, token: str) -> str:
        """The token with its last letter and the mark of a word's end as one letter."""
        if not token.endswith(self.end) or token == self.end:
            return token
        token = token[: -len(self.end)]
        return token[:-1] + chr(ord(token[-1]) + 0x10000)

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and where each word's begin, and the last one's end.

        words: as the tokenizer splits texts, in the letters of its vocabulary."""
        letters = [self._letters(word + self.end) for word in words]
        letter = np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.array([len(word) for word in letters], np.int64)
        start = np.cumsum(size) - size
        # The last token of every prefix, and its length.
        last, length = np.zeros((2, len(letter)), np.int64)
        row, state, read = np.arange(len(words)), *np.zeros((2, len(words)), np.int64)
        for at in range(int(size.max(initial=0))):
            on = size[row] > at
            row, state, read = row[on], state[on], read[on]
            self.automaton.read(state, read, letter[start[row] + at])
            left, choice = np.arange(len(row)), self.first[state]
            while len(left):
                if (choice[left] == self.first[state[left] + 1]).any():
                    raise ValueError("no token ends a part of a text")
                long, token = self.ending[choice[left]].T
                fits, place = long <= read[left], start[row[left]] + at
                after = np.flatnonzero(fits & (long <= at))
                fits[after] = self.pairs.follow(last[place[after] - long[after]], token[after])
                last[place[fits]], length[place[fits]] = token[fits], long[fits]
                left = left[~fits]
                choice[left] += 1
        used, end = np.zeros(len(letter), bool), start + size
        while len(end):
            used[end - 1] = True
            end, begin = end - length[end - 1], start
            start, end = begin[end > begin], end[end > begin]
        return last[used], np.append(0, np.cumsum(used))[np.append(np.cumsum(size) - size, len(letter))]

    def learn(self, words: set[bytes]) -> None:
        """Remembers the ids of words that ASCII white space separates."""
        pieces: dict[str, int] = {}  # each once, with its number
        held, joined = {}, {}
        for word in words:
            text = word.decode()
            plain, mark = (text[:-1], text[-1]) if text[-1] in ",." else (text, "")
            if plain.isalpha() and max(plain) < "\u0100":  # what the tokenizer's rules make of most words
                plain = plain.lower().encode().decode("latin-1").translate(self.symbols)
                own = (plain, mark) if mark else (plain,)
            elif self.split and len(parts := [part for part in self.split.split(text) if part]) > 1 or text in self.special:
                joined[word] = parts
                continue
            else:
                own = [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]
            held[word] = [pieces.setdefault(piece, len(pieces)) for piece in own]
        ids, begin = self.tokens(list(pieces))
        ids, begin = ids.astype("<i4").tobytes(), (4 * begin).tolist()
        made = [ids[a:b] for a, b in zip(begin, begin[1:])]
        for word, own in held.items():
            self[word] = made[own[0]] if len(own) == 1 else b"".join([made[i] for i in own])
        for word, parts in joined.items():
            self.learn({part.encode() for part in parts if part not in self.special})
            self[word] = b"".join(np.array([self.special[p]], "<i4").tobytes() if p in self.special else self[p.encode()] for p in parts)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of whole texts."""
        if len(self) > REMEMBERED:
            self.clear()
        split = [(text or "").encode().split() for text in texts]
        self.learn(set(chain.from_iterable(split)).difference(self))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4") for words in split]


class Names(dict):
    """The token of each id in a tokenizers file without a decoder."""

    def __init__(self, path: str):
        with open(path) as file:
            held = json.load(file)
        super().__init__({i: token for token, i in held["model"]["vocab"].items()})
        self.update({token["id"]: token["content"] for token in held["added_tokens"]})

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as the library gives them back."""
        return " ".join(map(self.__getitem__, ids.tolist()))


_loaded: dict[tuple[type, str], Bpe | Names] = {}


def _load(kind: type, path: str) -> Bpe | Names:
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Adds `ids`, the token ids of each whole text, to all rows, or replaces it.

    tokenizer: see `Bpe`; every executor must have the file. Special tokens in a text get their
    ids; none are added. A null or empty text has no ids.
    """
    docs = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(Bpe, tokenizer)
        for batch in (part for b in batches for part in slices(b, "text")):
            ids = bpe.encode(batch.column("text").to_pylist())
            first = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *ids])
            yield batch.append_column("ids", pa.ListArray.from_arrays(pa.array(first), pa.array(values)))

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))]))


def decoded(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Adds `decoded`, the text that `ids` stand for, to all rows, or replaces it. Null ids give ''."""
    rows = rows.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _load(Names, tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [names.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in part.column("ids")]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("decoded", StringType())]))
