"""Jobs whose result is approximate or composed, checked against exact DuckDB results."""

import math
import os

import duckdb
import pytest

from tests.helpers import assert_same_rows
from tillroll.operators.rfm import SEGMENT_LABELS
from tillroll.plans import jobs
from tillroll.plans import reference_sql as sql


@pytest.fixture(scope="module")
def small(data_root):
    tables = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in ("invoice_lines", "segment_mart", "rule_mart"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return tables, con


def test_approx_frequent_codes_bounds(spark, small):
    tables, con = small
    exact = dict(
        con.execute(
            f"SELECT item, count(*) FROM (SELECT unnest(items) AS item FROM ({sql.MULTI_ITEM_BASKETS_SQL}) b) GROUP BY 1"
        ).fetchall()
    )
    n = con.execute(f"SELECT count(*) FROM ({sql.MULTI_ITEM_BASKETS_SQL}) b").fetchone()[0]
    got = {r.stock_code: r.share for r in jobs.approx_frequent_codes(spark, tables).collect()}
    for code, count in exact.items():
        if count >= 0.005 * n:
            assert code in got
        if count < (0.005 - 0.001) * n:
            assert code not in got
    for code, share in got.items():
        assert abs(share - exact[code] / n) <= 0.001


def test_approx_customer_count_within_five_percent(spark, small):
    tables, con = small
    exact = dict(
        con.execute(
            f"SELECT CAST(date_trunc('month', invoice_date) AS DATE), count(DISTINCT customer_id) FROM ({sql.CLEAN_LINES_SQL}) c "
            "WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.month: r.customers for r in jobs.approx_customer_count(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_rfm_cutoffs_positions(spark, small):
    tables, con = small
    got = {(r.metric, r.k): r.cutoff for r in jobs.approx_rfm_cutoffs(spark, tables).collect()}
    for metric in ("recency", "frequency", "monetary"):
        values = sorted(
            float(v) for (v,) in con.execute(f"SELECT {metric} FROM ({sql.RFM_METRICS_SQL}) m WHERE {metric} IS NOT NULL").fetchall()
        )
        n = len(values)
        for k in range(1, 5):
            target = max(1, math.ceil(k * n / 5))
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert got[(metric, k)] in set(values[lo - 1 : hi]), (metric, k)


def test_rules_by_segment_equals_mining_each_segment(spark, data_root):
    # At the smallest scale a segment has so few baskets that every subset of
    # a basket is frequent; one scale up, itemsets stay within the four codes
    # the reference statement enumerates.
    tables = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{tables}/invoice_lines.parquet')")
    con.execute(f"CREATE TABLE seg AS {sql.CUSTOMER_SEGMENTATION_SQL}")
    con.execute(
        f"""CREATE TABLE labelled AS
        SELECT c.invoice, list_sort(list(DISTINCT c.stock_code)) AS items, min(c.customer_id) AS customer_id
        FROM ({sql.CLEAN_LINES_SQL}) c WHERE c.invoice IS NOT NULL GROUP BY c.invoice
        HAVING count(DISTINCT c.customer_id) = 1 AND count(DISTINCT c.stock_code) >= 2"""
    )
    parts = []
    for label in SEGMENT_LABELS:
        baskets = f"SELECT l.invoice, l.items FROM labelled l JOIN seg s USING (customer_id) WHERE s.customer_segment = '{label}'"
        if con.execute(f"SELECT count(*) FROM ({baskets}) b").fetchone()[0] == 0:
            continue
        parts += [(label, *r) for r in con.execute(sql.rules_sql(baskets)).fetchall()]
    got = [tuple(r) for r in jobs.rules_by_segment(spark, tables).collect()]
    assert got and max(len(r[1]) + 1 for r in got) <= 4
    assert_same_rows(got, parts)


def test_sampled_rules_and_type_inference_run_over_whole_tables(spark, small):
    tables, _ = small
    sampled = jobs.sampled_association_rules(spark, tables)
    assert sampled.columns == ["antecedent", "consequent", "confidence", "lift", "support"]
    assert all(0 < r.support <= 1 and 0 < r.confidence <= 1 for r in sampled.collect())
    types = {r.column_name: r.inferred_type for r in jobs.infer_line_types(spark, tables).collect()}
    assert types["quantity"] == "int" and types["arrived_at"] == "timestamp" and types["description"] == "string"
