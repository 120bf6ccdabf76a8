"""Token ids of whole texts, with each distinct word tokenized once per task."""

from __future__ import annotations

import os
from array import array

#: Distinct words that a process remembers before it starts anew.
REMEMBERED = 3 << 19


def byte_symbols() -> dict[str, int]:
    """The byte behind each character in which byte-level tokenizers write their tokens: printable
    bytes stand for themselves, all others for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class _Parts(dict):
    """Ids of texts within a word, worked out when first asked for.

    Lower-case ASCII words go straight to the tokenizer's model: the steps before it would leave
    them as they are, and take most of the time.
    """

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            ids = [token.id for token in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = self[part] = array("I", ids).tobytes()
        return found


class _Words(dict):
    """Ids of words. Words differ less without their case and a final comma or stop, which is a
    token of its own, so the ids are looked up by parts."""

    def __missing__(self, word: bytes) -> bytes:
        part, end = word.decode(), ""
        # Other letters can change with what follows them, and special tokens have one spelling.
        if part.isascii() and "<|" not in part:
            part = part.lower()
            if part[-1] in ",." and part[:-1].isalpha():
                part, end = part[:-1], part[-1]
        ids = self.parts[part]
        ids = self[word] = ids + self.parts[end] if end else ids
        return ids


class WordTokenizer:
    """Token ids by a tokenizer that ignores case, splits texts at white space and drops it.

    The ids of a text are then those of its words in a row, so that most words need no more than
    a look-up. Ids come as unsigned 32-bit numbers in the machine's order, little-endian on all
    machines that Spark runs on.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.words = _Words()
        self.words.parts = _Parts()
        self.words.parts.tokenizer = Tokenizer.from_file(path)
        self.words.parts.model = self.words.parts.tokenizer.model

    def encode(self, text: str | None) -> bytes:
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.words.parts.clear()
        return b"".join(map(self.words.__getitem__, (text or "").encode().split()))
