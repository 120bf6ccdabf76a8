import datetime as dt
import decimal

from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_customer_id, parse_invoice_date, parse_price


def _one(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_price_text(spark):
    values = ["3000", "3000.0", " 1500", "1500 ", "-1400", "1,500", "NaN", "abc", "", None, "1.", ".5", "0", "12.34567"]
    got = _one(spark, values, parse_price)
    d = decimal.Decimal
    assert got == [
        d("3000.0000"), d("3000.0000"), d("1500.0000"), d("1500.0000"), d("-1400.0000"),
        None, None, None, None, None, None, None, d("0.0000"), d("12.3457"),
    ]


def test_invoice_dates(spark):
    values = ["2024-01-05", "2024-01-05 10:11:12", "2024-02-30", "0000-00-00", "n/a", "", None, "2024-1-5", "2024-01-05T10:11:12", "2024-02-29"]
    got = _one(spark, values, parse_invoice_date)
    assert got == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None, None, dt.date(2024, 2, 29),
    ]


def test_other_date_formats(spark):
    values = ["05/01/2024", "2024-01-05", "31.12.24", "5/1/2024", "30/02/2024"]
    got = _one(spark, values, lambda text: parse_invoice_date(text, ("dd/MM/yyyy", "dd.MM.yy")))
    assert got == [dt.date(2024, 1, 5), None, dt.date(2024, 12, 31), None, None]


def test_customer_ids(spark):
    values = ["123456.0", "123456", " 42 ", "42.00", "", " ", None, "12.5", "abc", "-5", "7."]
    got = _one(spark, values, parse_customer_id)
    assert got == [123456, 123456, 42, 42, None, None, None, None, None, None, None]
