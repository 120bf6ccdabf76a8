import datetime as dt
import decimal

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tillroll.operators import approx, marts, reports

D = decimal.Decimal
CREATED = dt.datetime(2026, 1, 2, 3, 15)


def segment_mart(spark):
    # Made-up published rows: a null key, a repeated key, rule-breaking values, ties.
    rows = [
        (1, 10, 5, 2, D("100.00"), "Champions"),
        (2, 11, 3, 1, D("100.00"), "Champions"),
        (3, None, 1, 1, D("5.00"), "At Risk"),
        (4, 11, -1, 0, D("-3.00"), "At Risk"),
        (5, 12, None, 4, None, None),
        (6, 13, 2, 2, D("7.50"), "Loyal Customers"),
    ]
    df = spark.createDataFrame(rows, "id long, customer_id long, recency int, frequency int, monetary decimal(12,2), customer_segment string")
    return df.withColumn("created_at", F.lit(CREATED))


def rule_mart(spark):
    rows = [
        (1, ["a"], ["b"], D("0.9"), D("2.0"), D("0.1")),
        (2, ["b"], ["a"], D("0.9"), D("2.0"), D("0.2")),
        (3, ["c"], ["a"], None, D("3.0"), D("0.1")),
        (4, ["d"], ["a"], D("1.2"), D("-1.0"), D("0.1")),
        (5, ["e"], ["a"], D("0.4"), None, D("0.1")),
    ]
    return spark.createDataFrame(
        rows,
        "id long, antecedent_names array<string>, consequent_names array<string>, confidence decimal(10,6), lift decimal(10,6), support decimal(10,6)",
    )


def test_segment_reports(spark):
    seg = segment_mart(spark)
    assert rows_of(reports.segment_counts(seg)) == [
        ("At Risk", 2), ("Champions", 2), ("Loyal Customers", 1), (None, 1)
    ]
    spend = rows_of(reports.segment_spend(seg), "customer_segment", "customers", "avg_monetary", "total_monetary", "rank")
    assert spend == [("Champions", 2, 100.0, 200.0, 1), ("Loyal Customers", 1, 7.5, 7.5, 2)]
    top = rows_of(reports.top_customers(seg, n=1), "customer_segment", "rank", "id")
    assert top == [("At Risk", 1, 3), ("Champions", 1, 1), ("Loyal Customers", 1, 6), (None, 1, 5)]
    assert [r.id for r in reports.preview(seg, n=2).collect()] == [1, 2]


def test_rule_reports(spark):
    rules = rule_mart(spark)
    assert [(r["rank"], r.id) for r in reports.top_rules(rules, n=4).collect()] == [(1, 4), (2, 1), (3, 2), (4, 5)]
    assert [(r["rank"], r.id) for r in reports.top_rules(rules, by=("lift", "support"), n=10).collect()] == [
        (1, 3), (2, 2), (3, 1), (4, 4), (5, 5)
    ]
    assert sorted((r["rank"], r.id) for r in reports.confident_rules(rules).collect()) == [(1, 1), (2, 2), (3, 4)]


def test_typed_marts_round_half_up_and_null_on_overflow(spark):
    seg = spark.createDataFrame(
        [(1, 3, 2, D("10.005"), "Champions"), (3_000_000_000, 1, 1, D("12345678901.5"), "At Risk")],
        "customer_id long, recency int, frequency long, monetary decimal(38,4), customer_segment string",
    )
    got = rows_of(marts.typed_segments(seg, CREATED))
    assert got == [(1, 3, 2, 10.01, "Champions", CREATED), (None, 1, 1, None, "At Risk", CREATED)]
    rules = spark.createDataFrame([(["b", "a"], ["c"], 0.1234565, 12345.0, 0.5)], "antecedent_names array<string>, consequent_names array<string>, confidence double, lift double, support double")
    row = marts.typed_rules(rules, CREATED).collect()[0]
    assert row.antecedent_names == ["a", "b"] and row.confidence == D("0.123457") and row.lift is None


def test_upsert(spark):
    published = segment_mart(spark)
    fresh = spark.createDataFrame(
        [(11, 0, 9, D("1.0000"), "Champions"), (99, 1, 1, D("2.0000"), "New Customers")],
        "customer_id long, recency int, frequency long, monetary decimal(38,4), customer_segment string",
    )
    got = {r.customer_id: (r.recency, r.customer_segment, r.updated) for r in marts.upsert_segments(published, fresh).collect()}
    assert got == {
        10: (5, "Champions", False),
        11: (0, "Champions", True),
        12: (None, None, False),
        13: (2, "Loyal Customers", False),
        99: (1, "New Customers", True),
    }


def test_approximations(spark):
    metrics = spark.range(1, 1001).selectExpr("id as customer_id", "cast(id % 97 as int) as recency", "id as frequency", "cast(null as decimal(38,4)) as monetary")
    cut = {(r.metric, r.k): r.cutoff for r in approx.quantile_cutoffs(metrics).collect()}
    values = sorted(range(1, 1001))
    for k in range(1, 5):
        pos = max(1, -(-k * 1000 // 5))
        allowed = {float(values[p - 1]) for p in range(max(1, pos - 10), min(1000, pos + 10) + 1)}
        assert cut[("frequency", k)] in allowed
        assert cut[("monetary", k)] is None
    lines = spark.range(0, 20000).selectExpr("id % 3000 as customer_id", "date_add(date'2024-01-01', cast(id % 60 as int)) as invoice_date")
    est = {r.month: r.customers for r in approx.distinct_customers_by_month(lines).collect()}
    exact = {
        r.month: r.n
        for r in lines.selectExpr("trunc(invoice_date, 'month') as month", "customer_id")
        .groupBy("month")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
