"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from tillroll.schema import LANDING_SCHEMA, STANDARD_SCHEMA

ARRIVED = dt.datetime(2024, 1, 2, 2, 0)


def landing_rows(spark, rows):
    """Landing lines from (invoice, code, description, quantity, price, date, customer) tuples."""
    full = [r + ("lines_2024-01-01.csv", ARRIVED) if len(r) == 7 else r for r in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def clean_rows(spark, rows):
    """Typed clean lines from (invoice, code, description, quantity, price, date, customer)."""
    typed = []
    for inv, code, desc, qty, price, day, cust in rows:
        typed.append(
            (
                inv,
                code,
                desc,
                qty,
                None if price is None else decimal.Decimal(str(price)),
                None if day is None else dt.date.fromisoformat(day),
                cust,
            )
        )
    fields = STANDARD_SCHEMA.fields[:7]
    from pyspark.sql import types as T

    return spark.createDataFrame(typed, T.StructType(fields))


def norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df, *columns):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _same(a, b):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return False


def assert_same_rows(spark_rows, sql_rows):
    """Row multisets equal, floats compared with a tight relative tolerance."""
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    got = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=key)
    want = sorted((tuple(_plain(v) for v in r) for r in sql_rows), key=key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)
