"""Forecasts against what happened afterwards, and on small made-up sales."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import clean_rows
from tillroll.operators import forecasts
from tillroll.operators.baskets import product_key
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def year(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("as_of", ["2025-06-30", jobs.STOCK_AS_OF])
def test_stock_forecast_beats_the_last_four_weeks(spark, year, as_of):
    days = F.datediff("invoice_date", F.lit(as_of))
    lines = jobs.cleaned(spark, year).where("invoice_date is not null").groupBy(product_key().alias("code"))
    sold = lines.agg(
        F.sum(F.when(days.between(-27, 0), F.col("quantity"))).alias("recent"), F.sum(F.when(days.between(1, 28), F.col("quantity"))).alias("next"), F.min(days).alias("first")
    )
    sold = {r.code: (r.recent or 0, r.next or 0) for r in sold.where("first <= 0").collect()}
    found = {r.stock_code: r for r in jobs.stock_forecast(spark, year, as_of).collect()}
    assert {code: r.recent_units for code, r in found.items()} == {code: recent for code, (recent, _) in sold.items()}
    missed = sum((found[code].forecast_units - after) ** 2 for code, (_, after) in sold.items())
    assert missed <= 0.9 * sum((recent - after) ** 2 for recent, after in sold.values())


def test_repurchase_forecast_tells_customers_apart(spark, year):
    as_of = jobs.REPURCHASE_AS_OF
    days = F.datediff("invoice_date", F.lit(as_of))
    again = {r[0] for r in jobs.cleaned(spark, year).where(days.between(1, 30)).select("customer_id").distinct().collect()}
    found = jobs.repurchase_forecast(spark, year).collect()
    wanted = jobs.customer_segmentation_as_of(spark, year, as_of).select("customer_id", "customer_segment").collect()
    assert {(r[0], r[1]) for r in found} == {tuple(r) for r in wanted} and len(found) == len(wanted) > 1000
    assert all(0 <= r.probability <= 1 for r in found)
    share = sum(r.customer_id in again for r in found) / len(found)
    assert sum((r.probability - (r.customer_id in again)) ** 2 for r in found) / len(found) <= 0.85 * share * (1 - share)


def test_forecasts_of_short_histories(spark):
    rows = [("i1", " p1 ", "made-up name", 4, 1, "2024-05-01", 1), ("i2", "P1", "made-up name", None, 1, "2024-05-30", 1), ("i3", "P2", "made-up name", 9, 1, "2024-07-01", 2), ("i4", "P3", "made-up name", 1, 1, None, 3)]
    lines = clean_rows(spark, rows)
    assert [tuple(r) for r in forecasts.stock_forecast(lines, "2024-05-30").collect()] == [("P1", 0, 2.0)]
    segments = spark.createDataFrame([(1, "a"), (3, "b")], "customer_id long, customer_segment string")
    for day in (dt.date(2024, 5, 30), dt.date(2023, 1, 1)):
        found = {r.customer_id: r.probability for r in forecasts.repurchase_forecast(lines, segments, day.isoformat()).collect()}
        assert set(found) == {1, 3} and all(0 <= p <= 1 for p in found.values())
    assert forecasts.stock_forecast(lines.limit(0), "2024-05-30").count() == 0


def test_habits_are_worked_out_customer_by_customer(spark):
    days = [dt.date(2024, 5, d) for d in (1, 20, 31)]
    customers = spark.createDataFrame([(1, days), (2, days[2:])], "customer_id long, days array<date>")
    habits = forecasts._habits(customers, [days[1], dt.date(2024, 7, 1)])
    assert "Exchange" not in habits._jdf.queryExecution().executedPlan().toString()
    found = {(r.end.month, r.customer_id): (r.again, *[round(math.expm1(r[name])) for name in forecasts._HABITS]) for r in habits.collect()}
    assert found == {(5, 1): (1, 0, 2, 2, 2, 19), (7, 1): (0, 31, 0, 3, 3, 61), (7, 2): (0, 31, 0, 1, 1, 31)}
