"""Placement groups and campaign offers against plain versions over small made-up purchases."""

import random

from tests.helpers import clean_rows
from tillroll.operators import mining, offers
from tillroll.operators.baskets import baskets
from tillroll.operators.graph import components
from tillroll.sources.storage import Scratch


def test_components_of_long_chains(spark):
    chance, n = random.Random(0), 400
    names = [f"c{i:04}" for i in chance.sample(range(n), n)]
    edges = [(names[i], names[i + 1]) for i in range(n - 1) if i % 150 != 149] + [("loop", "loop"), (names[3], names[1])]
    owner = {name: name for edge in edges for name in edge}

    def root(name):
        while owner[name] != name:
            name = owner[name]
        return name

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        owner[high] = low
    with Scratch(spark) as scratch:
        found = dict(components(spark.createDataFrame(edges, "a string, b string"), scratch).collect())
    assert found == {name: root(name) for name in owner if name != "loop"}


def test_offers_and_groups_equal_plain_versions(spark):
    chance, rows = random.Random(6), []
    for i in range(400):
        kind = chance.randrange(3)  # three made-up tastes of three products each, and one that all like
        codes = [c for c in (f"P{3 * kind + k}" for k in range(3)) if chance.random() < 0.7] + ["P9"] * (chance.random() < 0.3)
        who = chance.choice([None, *range(60)])
        rows += [(f"i{i}", code, f"name of {code}", 1, 2, None if i % 9 == 0 else "2024-05-01", who) for code in codes]
    rows.append((None, "X1", "never in a rule", 1, 1, "2024-05-02", None))
    lines = clean_rows(spark, rows).cache()
    rules = mining.association_rules(baskets(lines, 2), 0.01, positive=True).cache()
    held = rules.collect()
    assert held and any(len(r.antecedent) > 2 for r in held) and all(r.lift > 1 for r in held)

    links = {(r.antecedent[0], r.consequent[0]) for r in held if len(r.antecedent) == 1}
    group = {r[1]: {r[1]} for r in rows}
    for _ in group:
        for a, b in links:
            both = group[a] | group[b]
            for code in both:
                group[code] = both
    found = {r.stock_code: (r.group_code, r.group_size) for r in offers.placement_groups(lines, rules).collect()}
    assert found == {code: (min(own), len(own)) for code, own in group.items()} and found["X1"] == ("X1", 1)

    segments = spark.createDataFrame([(i, f"s{i % 2}") for i in range(60)], "customer_id long, customer_segment string")
    wanted = set()
    for who in range(60):
        bought, best = {r[1] for r in rows if r[6] == who}, {}
        for r in held:
            if set(r.antecedent) <= bought and r.consequent[0] not in bought:
                best[r.consequent[0]] = max(best.get(r.consequent[0], (0, 0)), (r.confidence, r.lift))
        order = sorted(best, key=lambda code: (-best[code][0], -best[code][1], code))
        wanted |= {(who, f"s{who % 2}", place, code, (f"name of {code}",), *best[code]) for place, code in enumerate(order, 1)}
    made = offers.campaign_offers(lines, rules, segments).collect()
    assert wanted and {(*r[:4], tuple(r.names), *r[5:]) for r in made} == wanted and len(made) == len(wanted)
    assert offers.campaign_offers(lines, rules.limit(0), segments).count() == 0
