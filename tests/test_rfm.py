import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import clean_rows, rows_of
from tillroll.operators import baskets, history, rfm

# Made-up clean lines: anonymous lines set the snapshot, a customer with only
# undated lines, a return, a repeated line and one invoice with two customers.
LINES = [
    ("INV-1", "A-1", "a", 2, 10.0, "2024-03-01", 1),
    ("INV-1", "A-1", "a", 2, 10.0, "2024-03-01", 1),
    ("INV-2", "B-2", "b", -1, 5.0, "2024-03-05", 1),
    ("INV-3", "A-1", "a", 1, 7.5, "2024-03-09", 2),
    ("INV-3", "B-2", "b", 1, 1.0, "2024-03-09", None),
    ("INV-4", "A-1", "a", None, 3.0, None, 3),
    (None, "A-1", "a", 1, 1.0, "2024-03-08", 3),
    ("INV-9", "C-3", "c", 1, 2.0, "2024-03-10", None),
]


def test_metrics(spark):
    lines = clean_rows(spark, LINES)
    assert rfm.snapshot_date(lines).collect()[0][0] == dt.date(2024, 3, 10)
    got = rows_of(rfm.rfm_metrics(lines), "customer_id", "recency", "frequency", "monetary")
    assert got == [(1, 5, 2, 35.0), (2, 1, 1, 7.5), (3, 2, 1, 1.0)]
    as_of = rows_of(rfm.rfm_metrics(lines, as_of="2024-03-05"), "customer_id", "recency", "frequency", "monetary")
    assert as_of == [(1, 0, 2, 35.0), (3, None, 1, None)]


def test_segment_grid_covers_all_cells(spark):
    # 25 customers, one per (r, f) cell: recency falls with r, frequency rises with f.
    rows = [(r * 5 + f, 100 - r * 10, f + 1, float(f)) for r in range(5) for f in range(5)]
    metrics = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")
    metrics = metrics.withColumn("monetary", F.col("monetary").cast("decimal(38,4)"))
    seg = {r.customer_id: (r.r_score, r.f_score, r.customer_segment) for r in rfm.assign_segment(rfm.rfm_scores(metrics)).collect()}
    grid = {
        5: ["New Customers", "Potential Loyalists", "Potential Loyalists", "Champions", "Champions"],
        4: ["New Customers", "Potential Loyalists", "Potential Loyalists", "Champions", "Champions"],
        3: ["New Customers", "New Customers", "Loyal Customers", "Loyal Customers", "Loyal Customers"],
        2: ["Needs Attention", "Needs Attention", "At Risk", "At Risk", "At Risk"],
        1: ["Needs Attention", "Needs Attention", "At Risk", "At Risk", "At Risk"],
    }
    for r_score, f_score, label in seg.values():
        assert grid[r_score][f_score - 1] == label
    assert {(r, f) for r, f, _ in seg.values()} == {(r, f) for r in range(1, 6) for f in range(1, 6)}


def test_ties_and_nulls_order(spark):
    rows = [(i, None if i == 6 else 3, 1, None if i == 2 else float(i)) for i in range(1, 8)]
    metrics = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")
    scored = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in rfm.rfm_scores(metrics).collect()}
    # Recency descending with nulls last: equal recencies ordered by id, the undated customer last.
    assert [scored[i][0] for i in (1, 2, 3, 4, 5, 7, 6)] == [1, 1, 2, 2, 3, 4, 5]
    assert [scored[i][1] for i in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]
    # Monetary ascending with nulls first.
    assert scored[2][2] == 1


def test_segments_over_time_equals_one_day_at_a_time(spark):
    lines = clean_rows(spark, LINES)
    days = ["2024-03-04", "2024-03-08", "2024-03-31"]
    together = rows_of(history.segments_over_time(lines, days))
    separate = []
    for d in days:
        one = rfm.segment_customers(lines, as_of=d).select(F.lit(dt.date.fromisoformat(d)).alias("as_of"), "*")
        separate += rows_of(one)
    assert together == sorted(separate, key=lambda t: tuple(str(x) for x in t))
    moved = rows_of(history.segment_transitions(lines, "2024-03-04", "2024-03-31"), "from_segment", "to_segment", "customers")
    assert sum(m[2] for m in moved) == 3
    counts = history.monthly_segment_counts(lines, "2024-02", "2024-03").collect()
    assert sum(r.customers for r in counts if r.month_end == dt.date(2024, 3, 31)) == 3
    assert sum(r.customers for r in counts if r.month_end == dt.date(2024, 2, 29)) == 1


def test_invoices_of_several_days_count_once_over_time(spark):
    chance, rows = random.Random(8), []
    for _ in range(300):  # made-up invoices come back on other days and with other customers
        day = dt.date(2024, 1, 1) + dt.timedelta(chance.randrange(150))
        invoice, who = chance.choice([None, *(f"i{i}" for i in range(60))]), chance.choice([None, *range(25)])
        rows.append((invoice, "P1", "made-up name", chance.choice([None, -1, 2]), 3, None if chance.random() < 0.05 else day.isoformat(), who))
    lines = clean_rows(spark, rows + rows[:40])
    days = ["2024-01-31", "2024-02-29", "2024-04-15"]
    separate = [(d, *r) for d in days for r in rows_of(rfm.segment_customers(lines, as_of=d))]
    together = [(str(r[0]), *r[1:]) for r in rows_of(history.segments_over_time(lines, days))]
    assert together == sorted(separate, key=lambda t: tuple(str(x) for x in t))
    without = history.segments_over_time(lines, days, monetary=False)
    assert rows_of(without) == rows_of(history.segments_over_time(lines, days).drop("monetary", "m_score"))
    assert history.monthly_segment_counts(lines.limit(0)).count() == 0


def test_segment_sizes_over_time_shuffle_no_spend(spark):
    metrics = history.rfm_over_time(clean_rows(spark, LINES), ["2024-03-04", "2024-03-31"], monetary=False)
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert metrics.columns == ["as_of", "customer_id", "recency", "frequency"]
    assert plan.count("Exchange") <= 4 and "sum(line_total" not in plan and "Join" not in plan


# A made-up garden shop: a repeated line, a second name for a code, a return, an invoice with an
# anonymous line, an anonymous invoice that sets the snapshot, and four lines that cleaning drops.
GARDEN = [
    ("G-1", "POT-7", "Clay pot", 3, "4.50", "2025-02-03", "41"),
    ("G-1", "SOIL-2", "Soil", 2, "6", "2025-02-03", "41"),
    ("G-2", "POT-7", "Clay pot", 1, "4.50", "2025-02-10", "52"),
    ("G-2", "HOSE-1", "Hose", 1, "19.9", "2025-02-10", None),
    ("G-3", "SOIL-2", "Soil, fine", 5, "6", "2025-02-14", "41"),
    ("G-3", "SOIL-2", "Soil, fine", 5, "6", "2025-02-14", "41"),
    ("G-4", "HOSE-1", "Hose", -1, "19.9", "2025-02-20", "63"),
    ("G-5", "POT-7", "Clay pot", 1, "4.50", "2025-02-28", None),
    ("G-6", "POT-7", "Clay pot", 1, "0", "2025-03-02", "74"),
    ("G-6", "WRAPPING", "Wrapping", 1, "2", "2025-03-02", "74"),
    ("G-6", None, "Seed", 1, "2", "2025-03-02", "74"),
    ("G-6", "SEED-3", None, 1, "2", "2025-03-02", "74"),
]


def test_lines_to_segments(spark):
    from tests.helpers import landing_rows
    from tillroll.operators import baskets, cleaning

    lines = cleaning.clean(cleaning.standardize(landing_rows(spark, GARDEN)))
    assert lines.count() == 8
    assert baskets.product_lookup(lines).count() == 4
    assert baskets.baskets(lines, min_items=2).count() == 2
    assert rfm.snapshot_date(lines).collect()[0][0] == dt.date(2025, 2, 28)
    assert rows_of(rfm.segment_customers(lines)) == [
        (41, 14, 2, 85.5, 2, 3, 3, "At Risk"),
        (52, 18, 1, 4.5, 1, 1, 2, "Needs Attention"),
        (63, 8, 1, -19.9, 3, 2, 1, "New Customers"),
    ]
    without = rfm.segment_customers(lines, monetary=False)
    assert rows_of(without) == rows_of(rfm.segment_customers(lines).drop("m_score"))


def test_visits_give_the_same_baskets_and_segments_as_lines(spark):
    rows = [(f"i{i % 40}", f"P{i % 7}", "made-up name", 1, 2, None if i % 11 == 0 else f"2024-05-{i % 28 + 1:02}", None if i % 5 == 0 else i % 13) for i in range(300)]
    lines = clean_rows(spark, [*rows, (None, "P1", "made-up name", 1, 2, "2024-06-09", None)])
    visits = baskets.visits(lines)
    assert rows_of(baskets.baskets(baskets.purchases(visits))) == rows_of(baskets.baskets(lines))
    assert rows_of(rfm.segment_labels(visits)) == rows_of(rfm.segment_customers(lines), "customer_id", "customer_segment")
