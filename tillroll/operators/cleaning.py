"""Typing and cleaning of invoice lines.

`standardize` types the landing text once at the edge. The four cleaning
rules are kept as named predicates so that the same definitions drive the
clean table, the quarantine of rejected lines and the quality profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    DATE_FORMATS,
    PRODUCT_CODE_PATTERN,
    has_ascii_digit,
    parse_customer_id,
    parse_invoice_date,
    parse_price,
)
from tillroll.schema import LINE_COLUMNS, STANDARD_COLUMNS


def standardize(raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Landing text to typed columns: decimal price, date, bigint customer id.

    `date_formats` are the ways in which the shop writes days, see `parse_invoice_date`.
    Unreadable values become null. Every other column passes unchanged, and
    rows are neither dropped nor added.
    """
    return raw.select(
        "invoice",
        "stock_code",
        "description",
        F.col("quantity").cast("int").alias("quantity"),
        parse_price(F.col("price")).alias("price"),
        parse_invoice_date(F.col("invoice_date"), date_formats).alias("invoice_date"),
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        "source_file",
        "arrived_at",
    )


def price_ok() -> Column:
    """Rule 'price': the unit price is above zero; null fails."""
    return F.coalesce(F.col("price") > 0, F.lit(False))


def code_ok() -> Column:
    """Rule 'code': a stock code is present (empty or blank codes pass)."""
    return F.col("stock_code").isNotNull()


def product_ok(pattern: str = PRODUCT_CODE_PATTERN) -> Column:
    """Rule 'product': the code holds an ASCII digit, which rules out fee codes."""
    return F.coalesce(has_ascii_digit(F.col("stock_code"), pattern), F.lit(False))


def description_ok() -> Column:
    """Rule 'description': a description is present; no trimming."""
    return F.col("description").isNotNull()


def quantity_ok() -> Column:
    """Optional rule 'quantity': above zero, so returns and zero lines fail."""
    return F.coalesce(F.col("quantity") > 0, F.lit(False))


# The cleaning rules in the order a rejected line reports its first failure.
CLEANING_RULES = ("price", "code", "product", "description")
_RULES = {
    "price": price_ok,
    "code": code_ok,
    "product": product_ok,
    "description": description_ok,
    "quantity": quantity_ok,
}


def passes(rules=CLEANING_RULES, code_pattern: str = PRODUCT_CODE_PATTERN) -> Column:
    """Conjunction of the named rules."""
    cond = F.lit(True)
    for name in rules:
        cond = cond & (product_ok(code_pattern) if name == "product" else _RULES[name]())
    return cond


def keep(lines: DataFrame, rules, code_pattern: str = PRODUCT_CODE_PATTERN) -> DataFrame:
    """Lines passing the named rules, all columns unchanged."""
    return lines.where(passes(rules, code_pattern))


def clean(lines: DataFrame, rules=CLEANING_RULES, code_pattern: str = PRODUCT_CODE_PATTERN) -> DataFrame:
    """Product lines fit for analysis, with the seven business columns.

    Only the given rules filter: repeated lines, returns and null invoices,
    dates or customers survive.
    """
    return keep(lines, rules, code_pattern).select(*LINE_COLUMNS)


def rejected(lines: DataFrame, code_pattern: str = PRODUCT_CODE_PATTERN) -> DataFrame:
    """Lines that cleaning drops, each with the first rule it fails as `reason`."""
    reason = F.when(~price_ok(), "price")
    for name in CLEANING_RULES[1:]:
        check = product_ok(code_pattern) if name == "product" else _RULES[name]()
        reason = reason.when(~check, name)
    return lines.select(*STANDARD_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def with_line_total(lines: DataFrame) -> DataFrame:
    """Adds `line_total` = quantity * price as exact decimal money (null when quantity is)."""
    return lines.withColumn("line_total", F.col("quantity") * F.col("price"))


def known_customers(lines: DataFrame) -> DataFrame:
    """Lines that name a customer; anonymous lines are credited to nobody."""
    return lines.where(F.col("customer_id").isNotNull())


def quarantine(lines: DataFrame, path: str, code_pattern: str = PRODUCT_CODE_PATTERN) -> None:
    """Writes the rejected lines with their reason to a Parquet table at `path`, one folder per reason."""
    rejected(lines, code_pattern).write.mode("overwrite").partitionBy("reason").parquet(path)


# What `\s` matches in regular expressions.
WHITE_SPACE = " \t\n\x0b\f\r"

# Candidate types for text columns, narrowest first, each with the shape its
# text must have before a cast is tried (a failed cast costs far more than a
# regular expression that rules the value out).
INFERENCE_TYPES = (
    ("int", r"^[+-]?[0-9]{1,10}$"),
    ("bigint", r"^[+-]?[0-9]{1,19}$"),
    ("double", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"),
    ("date", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("timestamp", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"),
)


def infer_types(raw: DataFrame, candidates=INFERENCE_TYPES) -> DataFrame:
    """Per column: the narrowest candidate type that every non-null value casts to.

    The columns are stacked into rows of (column, text), so that one expression
    classifies the texts of all of them: each by the narrowest candidate it fits,
    trying a cast only when the text has the right shape. The narrowest and the
    widest class seen then give a column's type. Numeric classes widen
    int -> bigint -> double and date widens to timestamp; any other mix, or any
    value fitting no candidate, is string. Empty strings count as missing. Columns
    already typed report their stored type. Output: column_name, inferred_type, non_null.
    """
    names = [t for t, _ in candidates]
    columns, texts = [], []
    for place, f in enumerate(raw.schema.fields):
        stored, text = f.dataType.simpleString(), F.col(f"`{f.name}`")
        if stored != "string":
            text = F.when(text.isNotNull(), stored)  # only counted
        columns.append((place, f.name, stored if stored != "string" else None))
        texts.append(F.struct(F.lit(place).alias("place"), text.alias("text")))
    stacked = raw.select(F.explode(F.array(*texts)).alias("value")).select("value.place", F.btrim("value.text", F.lit(WHITE_SPACE)).alias("text"))
    fitting = F.lit(len(names))
    for i, (t, shape) in reversed(list(enumerate(candidates))):
        fitting = F.when(F.col("text").rlike(shape) & F.col("text").try_cast(t).isNotNull(), i).otherwise(fitting)
    classified = stacked.where(F.length("text") > 0).select("place", fitting.alias("class"))
    seen = classified.groupBy("place").agg(F.min("class").alias("narrowest"), F.max("class").alias("widest"), F.count("*").alias("non_null"))
    alike = (F.col("widest") <= 2) | ((F.col("narrowest") >= 3) & (F.col("widest") <= 4))
    inferred = F.when(alike, F.get(F.array(*[F.lit(n) for n in names]), F.col("widest"))).otherwise("string")
    columns = raw.sparkSession.createDataFrame(columns, "place int, column_name string, stored string").coalesce(1)
    found = columns.join(F.broadcast(seen), "place", "left").sortWithinPartitions("place")  # one row per column
    return found.select("column_name", F.coalesce("stored", inferred).alias("inferred_type"), F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"))
