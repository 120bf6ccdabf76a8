"""Parsers that turn landing text into typed values.

Each function maps a string Column to a typed Column and yields null for
text it cannot read, so one bad value never fails a whole job. All of them
are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit price: optional minus, ASCII digits, optional dot and more digits,
# with white space allowed around it.
PRICE_PATTERN = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"
# Invoice days, with or without a time of day; the fields of a format are digits, as many as its letters.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
# Loyalty id as written from a nullable float column: 123456 or 123456.0,
# with white space allowed around it.
CUSTOMER_PATTERN = r"^\s*([0-9]+)(\.0+)?\s*$"
# A product code carries at least one ASCII digit; fee codes carry none.
PRODUCT_CODE_PATTERN = "[0-9]"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_price(text: Column, precision: int = 18, scale: int = 4) -> Column:
    """Unit price text to an exact decimal; NaN, letters, commas or empty give null.

    One regular expression checks the shape; the cast itself ignores the
    surrounding white space, so no trimmed copy of the text is made.
    """
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_invoice_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Text in one of the `formats` to a date, the first that fits; invalid calendar days give null.

    Days as ISO text are cast, which takes far less time than a format.
    """
    shape = lambda fmt: re.sub(r"([A-Za-z])\1*", lambda run: f"[0-9]{{{len(run[0])}}}", re.escape(fmt))
    parse = lambda fmt: text.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(text, fmt)
    return F.coalesce(*[F.when(text.rlike(rf"^{shape(fmt)}\z"), parse(fmt)) for fmt in formats])


def parse_customer_id(text: Column) -> Column:
    """`123456.0` or `123456` (white space allowed around it) to a bigint; other text gives null."""
    return F.when(text.rlike(CUSTOMER_PATTERN), F.regexp_extract(text, "[0-9]+", 0).try_cast("bigint"))


def has_ascii_digit(code: Column, pattern: str = PRODUCT_CODE_PATTERN) -> Column:
    """True when the code contains the pattern anywhere; null for a null code."""
    return code.rlike(pattern)
