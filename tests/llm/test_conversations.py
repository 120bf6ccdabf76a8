"""Repairs of small made-up conversations against all edits that can be tried."""

import hashlib
import random
import re

from tillroll.llm import conversations
from tillroll.sources.storage import Scratch

SOUND = re.compile("(s?(ua)+)?")


def tried(marks, spare=5):
    """The cheapest edits of all that lead to a sound conversation, by trying every one."""
    best = [(10**9, "")]

    def go(at, roles, cost, edits, inserted):
        if cost > best[0][0] or not SOUND.fullmatch(roles) and not any(SOUND.fullmatch(roles + rest) for rest in ("a", "ua")):
            return
        if at == len(marks) // 2 and SOUND.fullmatch(roles):
            best[0] = min(best[0], (cost, edits))
        if inserted < spare:
            for role in "ua":
                go(at, roles + role, cost + 2, edits + "I", inserted + 1)
        if at < len(marks) // 2:
            role, fault = marks[2 * at : 2 * at + 2]
            go(at + 1, roles, cost + 3, edits + "D", inserted)
            if fault not in "bd":
                more = fault == "t"
                go(at + 1, roles + role, cost + more, edits + "K", inserted)
                for new in "ua":
                    go(at + 1, roles + new, cost + 2 + more, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best[0]


def test_cheapest_edits(monkeypatch):
    chance = random.Random(2)
    mark = lambda: chance.choice("suuaa-") + chance.choice("fffffbdt")
    for block in (16, 2):
        monkeypatch.setattr(conversations, "BLOCK", block)
        for _ in range(150):
            marks = "".join(mark() for _ in range(chance.randint(0, 5)))
            assert conversations.audit(marks) == tried(marks), marks


def test_long_conversations_are_repaired_alike_in_blocks_and_at_once(monkeypatch):
    chance = random.Random(5)
    marks = "".join(chance.choice("suuaa-") + chance.choice("fffffbdt") for _ in range(150))
    found = conversations.audit(marks)
    monkeypatch.setattr(conversations, "BLOCK", 1000)
    assert conversations.audit(marks) == found


def test_repaired_turns(spark):
    # Made-up conversations, one sound, one with each fault and one with odd rows only.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Cut off, "), (2, 4, "user", " \n"), (2, 5, "user", "Two? "),
        (3, None, None, None), (3, None, None, None), (None, 7, "user", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "clashes") for r in rows], "conv_id long, turn long, role string, text string, place string")
    with Scratch(spark) as scratch:
        found, after = conversations.repaired(turns, scratch)
        told = {r.conv_id: tuple(r)[1:] for r in found.collect()}
        lines = {}
        for r in sorted(after.collect(), key=lambda r: r.step):
            lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        hashes = {r.conv_id: r.sha256 for r in conversations.digests(after).collect()}
        nothing = conversations.repaired(turns.limit(0), scratch)
        assert [df.count() for df in nothing] == [0, 0]
    assert told == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 9, "KDKDKI"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert lines[2] == ["user:One?", "assistant:Cut off, ", "user:Two? ", "assistant:"] and lines[None] == ["user:Alone.", "assistant:"]
    assert hashes == {i: hashlib.sha256("\n".join(own).encode()).hexdigest() for i, own in lines.items()}
