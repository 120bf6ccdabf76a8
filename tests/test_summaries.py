"""Segment summaries and purchase gaps against brute-force Python versions."""

import datetime as dt
import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import clean_rows
from tests.test_reports import segment_mart
from tillroll.operators import history, reports
from tillroll.operators.ranking import group_medians


def _median(values):
    values = [v for v in values if v is not None]
    return float(statistics.median(values)) if values else None


def test_segment_summary_by_brute_force(spark):
    df = segment_mart(spark)
    rows = df.collect()
    got = {r["customer_segment"]: r.asDict() for r in reports.segment_rfm_summary(df).collect()}
    assert set(got) == {r["customer_segment"] for r in rows}
    for segment, out in got.items():
        mine = [r for r in rows if r["customer_segment"] == segment]
        assert out["customers"] == len(mine)
        for metric in reports.RFM_METRICS:
            values = [r[metric] for r in mine if r[metric] is not None]
            assert out[f"min_{metric}"] == (min(values) if values else None)
            assert out[f"max_{metric}"] == (max(values) if values else None)
            assert out[f"median_{metric}"] == _median([None if v is None else float(v) for v in values])


def test_group_medians_spread_a_hot_group(spark):
    # Made-up values: one group holds most rows, with a heavily repeated value.
    rng = random.Random(7)
    rows = [(i, "hot" if i % 10 else "cold", 1 if i % 3 else rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r["g"]: r["median_v"] for r in group_medians(df, ["v"], ["g"], "id").collect()}
    for g in ("hot", "cold"):
        assert got[g] == _median([v for _, gg, v in rows if gg == g])


def _brute_gaps(lines):
    days = {}
    for inv, _code, _desc, _qty, _price, day, cust in lines:
        if cust is None or day is None or inv is None:
            continue
        d = dt.date.fromisoformat(day)
        days[(cust, inv)] = min(d, days.get((cust, inv), d))
    out = {}
    for cust in {c for c, _ in days}:
        ordered = sorted(d for (c, _), d in days.items() if c == cust)
        gaps = [(b - a).days for a, b in zip(ordered, ordered[1:])]
        mean = (ordered[-1] - ordered[0]).days / len(gaps) if gaps else None
        out[cust] = (len(ordered), ordered[0], ordered[-1], _median(gaps), mean)
    return out


def test_purchase_gaps_on_odd_rows(spark):
    # Made-up lines: same-day invoices, an invoice over two days, undated and anonymous lines.
    lines = [
        ("A1", "P-1", "x", 1, 1.0, "2024-01-01", 1),
        ("A2", "P-1", "x", 1, 1.0, "2024-01-01", 1),
        ("A3", "P-1", "x", 1, 1.0, "2024-01-05", 1),
        ("A3", "P-2", "y", 1, 1.0, "2024-01-04", 1),
        ("A4", "P-1", "x", 1, 1.0, "2024-01-20", 1),
        ("A5", "P-1", "x", 1, 1.0, None, 1),
        ("B1", "P-1", "x", 1, 1.0, "2024-02-01", 2),
        ("C1", "P-1", "x", 1, 1.0, None, 3),
        ("D1", "P-1", "x", 1, 1.0, "2024-03-01", None),
        ("E1", "P-1", "x", 1, 1.0, "2024-03-01", 4),
        ("E1", "P-1", "x", 1, 1.0, "2024-03-01", 4),
        ("E2", "P-1", "x", 1, 1.0, "2024-03-09", 4),
    ]
    got = {r["customer_id"]: tuple(r)[1:] for r in history.purchase_gaps(clean_rows(spark, lines)).collect()}
    assert got == _brute_gaps(lines)
    assert got[1][3] == 3.0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 3), st.integers(0, 40)),
        min_size=1,
        max_size=60,
    )
)
def test_purchase_gaps_match_brute_force(spark, draws):
    base = dt.date(2024, 1, 1)
    lines = [
        (f"I{inv}", "P-1", "x", 1, 1.0, (base + dt.timedelta(days=day)).isoformat(), cust)
        for inv, cust, day in draws
    ]
    got = {r["customer_id"]: tuple(r)[1:] for r in history.purchase_gaps(clean_rows(spark, lines)).collect()}
    assert got == _brute_gaps(lines)
