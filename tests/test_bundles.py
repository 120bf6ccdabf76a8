"""Closed product sets against all subsets of small made-up baskets."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from tests.helpers import clean_rows
from tillroll.operators.bundles import daily_bundles


def _subsets(baskets):
    """Each non-empty set within a basket, with the number of baskets holding it."""
    held = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                held[items] = held.get(items, 0) + 1
    return held


@pytest.mark.parametrize("part_rows", [20_000, 5])
def test_closed_sets_stand_for_all_frequent_sets(spark, part_rows):
    chance, rows, days = random.Random(4), [], {}
    for i in range(240):
        day = chance.choice(["2024-03-01", "2024-03-02", "2024-03-04", None])
        basket = {f"P{min(chance.randrange(9), chance.randrange(9))}" for _ in range(chance.randrange(1, 7))}
        invoice = None if i % 40 == 0 else f"i{i}"
        rows += [(invoice, code, "made-up name", 1, 1, day, None) for code in [*basket, min(basket)]]
        days.setdefault(day, {}).setdefault(invoice, set()).update(basket)
    wanted = {}
    for day in set(days) - {None}:
        baskets = [b for b in days[day].values() if len(b) > 1]
        held, least = _subsets(baskets), math.ceil(0.05 * len(baskets))
        assert least > 1
        for items, n in held.items():
            if n >= least and not any(m == n and set(items) < set(more) for more, m in held.items()):
                wanted[dt.date.fromisoformat(day), items] = (n, n / len(baskets))
    found = daily_bundles(clean_rows(spark, rows), 0.05, part_rows).collect()
    assert {(r.day, tuple(r["items"])): (r.freq, r.support) for r in found} == wanted and len(found) == len(wanted)


def test_a_long_basket_gives_one_set(spark):
    rows = [("i1", f"P{k:02}", "made-up name", 1, 1, "2024-03-01", None) for k in range(60)]
    found = daily_bundles(clean_rows(spark, rows)).collect()
    assert [(len(r["items"]), r.freq, r.support) for r in found] == [(60, 1, 1.0)]
    assert daily_bundles(clean_rows(spark, rows[:1])).count() == 0
