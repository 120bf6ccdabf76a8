import itertools
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import clean_rows, rows_of
from tillroll.operators import baskets, mining


def brute_force(basket_sets, min_support, min_confidence):
    """Every itemset counted by subset enumeration, and the rules derived from them."""
    n = len(basket_sets)
    need = math.ceil(min_support * n)
    universe = sorted(set().union(*basket_sets)) if basket_sets else []
    freq = {}
    for size in range(1, len(universe) + 1):
        found = False
        for combo in itertools.combinations(universe, size):
            c = sum(1 for b in basket_sets if set(combo) <= b)
            if c >= need and c > 0:
                freq[combo] = c
                found = True
        if not found:
            break
    rules = {}
    for whole, n_whole in freq.items():
        if len(whole) < 2:
            continue
        for y in whole:
            left = tuple(x for x in whole if x != y)
            conf = n_whole / freq[left]
            if conf >= min_confidence:
                rules[(left, (y,))] = (conf, conf * n / freq[(y,)], n_whole / n)
    return freq, rules


def _baskets_df(spark, basket_lists):
    rows = [(f"INV-{i}", sorted(b)) for i, b in enumerate(basket_lists)]
    return spark.createDataFrame(rows, "invoice string, items array<string>")


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.sets(st.sampled_from(["A-1", "B-2", "C-3", "D-4", "E-5"]), min_size=2, max_size=5), min_size=1, max_size=30),
    st.sampled_from([0.05, 0.07, 0.2, 0.5]),
    st.sampled_from([0.05, 0.5, 0.9]),
)
def test_mining_equals_brute_force(spark, basket_lists, min_support, min_confidence):
    df = _baskets_df(spark, basket_lists)
    freq, rules = brute_force([set(b) for b in basket_lists], min_support, min_confidence)
    got_sets = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(df, min_support).collect()}
    assert got_sets == freq
    got_rules = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"], r["support"])
        for r in mining.association_rules(df, min_support, min_confidence).collect()
    }
    assert got_rules.keys() == rules.keys()
    for key, metrics in rules.items():
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got_rules[key], metrics))


def test_support_threshold_rounds_up_in_double(spark):
    # 0.07 of 100 baskets needs 8 baskets, not 7.
    lists = [["A-1", "B-2"]] * 7 + [["C-3", "D-4"]] * 93
    got = {tuple(r["items"]) for r in mining.frequent_itemsets(_baskets_df(spark, lists), 0.07).collect()}
    assert ("A-1",) not in got and ("C-3", "D-4") in got


# Made-up clean lines: a null-invoice basket, a code with two names, a repeated code.
LINES = [
    ("INV-1", "A-1", "Apple", 1, 1.0, "2024-01-01", 1),
    ("INV-1", "B-2", "Bread", 1, 1.0, "2024-01-01", None),
    ("INV-1", "B-2", "Bread", 3, 1.0, "2024-01-01", 1),
    ("INV-2", "A-1", "apple", 1, 1.0, "2024-01-02", 2),
    ("INV-2", "B-2", "Bread", 1, 1.0, "2024-01-02", 2),
    ("INV-3", "A-1", "Apple", 1, 1.0, "2024-01-03", 3),
    ("INV-3", "C-3", "Cheese", 1, 1.0, "2024-01-03", 3),
    ("INV-4", "C-3", "Cheese", 1, 1.0, "2024-01-04", 4),
    (None, "A-1", "Apple", 1, 1.0, None, None),
    (None, "B-2", "Bread", 1, 1.0, None, 5),
]


def test_baskets_lookup_and_named_rules(spark):
    lines = clean_rows(spark, LINES)
    got = rows_of(baskets.baskets(lines), "invoice", "items")
    assert got == sorted(
        [("INV-1", ("A-1", "B-2")), ("INV-2", ("A-1", "B-2")), ("INV-3", ("A-1", "C-3")), ("INV-4", ("C-3",)), (None, ("A-1", "B-2"))],
        key=lambda t: tuple(str(x) for x in t),
    )
    assert baskets.multi_item_baskets(baskets.baskets(lines)).count() == 4
    assert baskets.product_lookup(lines).count() == 4
    conflicts = baskets.code_name_conflicts(lines).collect()
    assert [(r.stock_code, r.names, r.name_count, r.lines) for r in conflicts] == [("A-1", ["Apple", "apple"], 2, 4)]
    named = {
        (tuple(r.antecedent), tuple(r.consequent)): (r.antecedent_names, r.consequent_names, r.support)
        for r in mining.basket_analysis(lines, 0.5, 0.05).collect()
    }
    assert named[(("B-2",), ("A-1",))] == (["Bread"], ["Apple", "apple"], 0.75)
    assert named[(("A-1",), ("B-2",))][0] == ["Apple", "apple"]
    mart = mining.rules_mart(mining.basket_analysis(lines, 0.5, 0.05))
    assert mart.columns == ["antecedent_names", "consequent_names", "confidence", "lift", "support"]


def test_cross_sell_equals_brute_force(spark):
    lists = [["A-1", "B-2"], ["A-1", "B-2", "C-3"], ["A-1"], ["B-2", "C-3"], ["C-3"], ["A-1", "C-3"]]
    df = _baskets_df(spark, lists).unionByName(spark.createDataFrame([(None, ["A-1", "D-4"])], "invoice string, items array<string>"))
    rules = mining.association_rules(df, 0.2, 0.3)
    rule_list = [(set(r.antecedent), r.consequent[0]) for r in rules.collect()]
    got = {r.invoice: r.suggestions for r in mining.cross_sell(rules, df).collect()}
    for r in df.collect():
        items = set(r["items"])
        want = sorted({y for x, y in rule_list if x <= items and y not in items})
        assert got[r.invoice] == want
    assert len(got) == 7


def test_frequent_codes_and_filters(spark):
    lists = [["A-1", "B-2"]] * 3 + [["B-2", "C-3"]]
    df = _baskets_df(spark, lists)
    shares = {r.stock_code: r.share for r in mining.frequent_codes(df, 0.5).collect()}
    assert shares == {"A-1": 0.75, "B-2": 1.0}
    rules = mining.association_rules(df, 0.2, 0.05)
    assert all(r.lift > 1.0 for r in mining.filter_rules(rules, lift_above=1.0).collect())
    assert mining.sampled_rules(df, fraction=1.0).count() == rules.count()


def test_rules_by_segment_uses_single_customer_invoices(spark):
    lines = clean_rows(spark, LINES)
    segments = spark.createDataFrame(
        [(1, "Champions"), (2, "Champions"), (3, "At Risk"), (4, "At Risk"), (5, "At Risk")],
        "customer_id long, customer_segment string",
    )
    labelled = mining.segment_baskets(lines, segments)
    assert rows_of(labelled, "customer_segment", "invoice") == [
        ("At Risk", "INV-3"), ("At Risk", "INV-4"), ("Champions", "INV-1"), ("Champions", "INV-2")
    ]
    rules = mining.rules_by_segment(labelled, ["Champions", "At Risk", "Needs Attention"], 0.5, 0.5)
    got = rows_of(rules, "customer_segment", "antecedent", "consequent")
    assert got == [
        ("At Risk", ("A-1",), ("C-3",)),
        ("At Risk", ("C-3",), ("A-1",)),
        ("Champions", ("A-1",), ("B-2",)),
        ("Champions", ("B-2",), ("A-1",)),
    ]


def test_growth_reads_only_baskets_that_can_hold_three_linked_codes(spark, monkeypatch):
    read = []

    class Recorded(mining.FPGrowth):
        def fit(self, dataset):
            read.extend(sorted(r["items"]) for r in dataset.collect())
            return super().fit(dataset)

    monkeypatch.setattr(mining, "FPGrowth", Recorded)
    lists = [["A-1", "B-2", "C-3", f"Z-{i}"] for i in range(3)] + [["A-1", "D-4"]] * 5
    freq, _ = brute_force([set(b) for b in lists], 0.3, 0.05)
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(_baskets_df(spark, lists), 0.3).collect()}
    assert got == freq and got[("A-1", "B-2", "C-3")] == 3
    assert read == [["A-1", "B-2", "C-3"]] * 3


def test_growth_is_left_out_where_no_three_codes_are_linked(spark, monkeypatch):
    # Codes 1-2, 2-3 and 3-4 are frequent pairs, so two baskets of each letter hold three, but no three codes are linked two by two.
    lists = [[f"{x}{i}" for i in part] for x in "AB" for part in ((1, 2, 3, 4), (1, 2, 3, 4), (1, 2), (2, 3), (3, 4))]
    freq, _ = brute_force([set(b) for b in lists], 0.3, 0.05)
    monkeypatch.setattr(mining, "FPGrowth", None)
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(_baskets_df(spark, lists), 0.3).collect()}
    assert got == freq and max(map(len, got)) == 2
