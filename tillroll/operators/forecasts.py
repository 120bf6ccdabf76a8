"""Forecasts from past sales: units per product, and customers who will buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import product_key
from tillroll.sources.storage import Scratch

#: Days of a stock forecast, and how many such periods give a product's level of sales.
STOCK_DAYS, LEVEL_PERIODS = 28, 6
#: The season may change a forecast by this factor at most.
SEASON_LIMIT = 2.0
#: Days in which a customer may buy again, and how many earlier periods of that length are learned from.
REPEAT_DAYS, REPEAT_PERIODS = 30, 6


def stock_forecast(lines: DataFrame, as_of: str) -> DataFrame:
    """Units that each product will sell in the four weeks after `as_of`.

    lines: clean lines; those without a day or dated later are ignored. A product's level is its mean
    over the last six periods of four weeks, as a single period is mostly chance. It is scaled by how
    the whole shop's sales changed at this time a year ago, once there are 19 such periods of history.

    Returns stock_code (see `product_catalogue`), recent_units of the last four weeks and forecast_units.
    """
    with Scratch(lines.sparkSession) as scratch:
        ago = F.floor(F.datediff(F.lit(as_of).cast("date"), "invoice_date") / STOCK_DAYS).cast("int")
        past = lines.where(F.col("invoice_date") <= F.lit(as_of).cast("date")).groupBy(product_key().alias("stock_code"), ago.alias("ago"))
        past = scratch.table(past.agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
        within = lambda first, last: F.sum(F.when(F.col("ago").between(first, last), F.col("units")).otherwise(0))
        year = 364 // STOCK_DAYS
        shop = past.agg(
            (F.max("ago") + 1).alias("periods"),
            within(year - 1, year - 1).alias("then"),
            (within(year, year + LEVEL_PERIODS - 1) / LEVEL_PERIODS).alias("before"),
        )
        known = (F.col("periods") >= year + LEVEL_PERIODS) & (F.col("before") > 0)
        change = F.greatest(F.lit(1 / SEASON_LIMIT), F.least(F.lit(SEASON_LIMIT), F.try_divide("then", "before")))
        shop = shop.select(F.least("periods", F.lit(LEVEL_PERIODS)).alias("periods"), F.when(known, change).otherwise(1.0).alias("season"))
        products = past.groupBy("stock_code").agg(within(0, 0).alias("recent_units"), within(0, LEVEL_PERIODS - 1).alias("level"))
        forecast = F.col("level") / F.col("periods") * F.col("season")
        return scratch.result(products.crossJoin(F.broadcast(shop)).select("stock_code", "recent_units", forecast.alias("forecast_units")))


_HABITS = ("since", "last_month", "last_quarter", "last_year", "known_for")


def _habits(customers: DataFrame, ends: list[dt.date]) -> DataFrame:
    """For each end and customer with an earlier purchase: its habits until then, and if it bought `again`.

    customers: customer_id and the `days` on which it bought. Each row is worked out on its own.
    """
    at = customers.select("customer_id", "days", F.explode(F.array(*[F.lit(e) for e in ends])).alias("end"))
    at = at.select("end", "customer_id", F.transform("days", lambda day: F.datediff("end", day)).alias("ago"))
    again = F.exists("ago", lambda ago: ago.between(-REPEAT_DAYS, -1)).cast("double")
    at = at.select("end", "customer_id", again.alias("again"), F.filter("ago", lambda ago: ago >= 0).alias("ago")).where(F.size("ago") > 0)
    within = lambda days: F.size(F.filter("ago", lambda ago: ago < days))
    habits = (F.array_min("ago"), within(30), within(90), within(360), F.array_max("ago"))
    return at.select("end", "customer_id", "again", *[F.log1p(habit).alias(name) for name, habit in zip(_HABITS, habits, strict=True)])


def repurchase_forecast(lines: DataFrame, segments: DataFrame, as_of: str) -> DataFrame:
    """The chance that each customer of `segments` buys again within 30 days after `as_of`.

    lines: clean lines; those dated later are ignored. segments: customer_id and customer_segment.
    A logistic regression learns from the six 30-day periods before `as_of` how the days of earlier
    purchases tell who comes back. Customers without a dated purchase get the share of all customers
    who came back; if no period has any customers yet, everybody gets one half.

    Returns customer_id, customer_segment and probability.
    """
    end = dt.date.fromisoformat(as_of)
    with Scratch(lines.sparkSession) as scratch:
        known = lines.where(F.col("customer_id").isNotNull() & (F.col("invoice_date") <= F.lit(end)))
        days = scratch.table(known.groupBy("customer_id").agg(F.collect_set("invoice_date").alias("days")))
        vectors = VectorAssembler(inputCols=list(_HABITS), outputCol="features")
        earlier = [end - dt.timedelta(REPEAT_DAYS * n) for n in range(1, REPEAT_PERIODS + 1)]
        past = scratch.table(_habits(days, earlier))
        share, kinds = past.agg(F.avg("again"), F.count_distinct("again")).first()
        share = 0.5 if share is None else share
        now = vectors.transform(_habits(days, [end]))
        if kinds == 2:
            model = LogisticRegression(labelCol="again", regParam=1e-4).fit(vectors.transform(past))
            now = model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("chance"))
        else:
            now = now.select("customer_id", F.lit(share).alias("chance"))
        found = segments.join(now, "customer_id", "left")
        return scratch.result(found.select("customer_id", "customer_segment", F.coalesce("chance", F.lit(share)).alias("probability")))
