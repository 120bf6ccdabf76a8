"""Baskets of product codes and the code-to-name lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def product_lookup(lines: DataFrame) -> DataFrame:
    """Distinct (stock_code, description) pairs, compared exactly."""
    return lines.select("stock_code", "description").distinct()


def visits(lines: DataFrame) -> DataFrame:
    """Who bought which codes on each invoice, and when: invoice, customer_id, invoice_date (the latest) and codes.

    Much smaller than the lines, and enough for baskets, purchase histories, recency and frequency.
    """
    return lines.groupBy("invoice", "customer_id").agg(F.max("invoice_date").alias("invoice_date"), F.collect_set("stock_code").alias("codes"))


def purchases(visit_rows: DataFrame) -> DataFrame:
    """One row per code of a visit, in place of the lines."""
    return visit_rows.select("invoice", "customer_id", F.explode("codes").alias("stock_code"))


def baskets(lines: DataFrame, min_items: int = 1) -> DataFrame:
    """The set of distinct codes per invoice, sorted by code point.

    All lines with a null invoice form one basket. `collect_set` is combined
    map-side, so a basket's partial sets, never its raw lines, are shuffled.
    """
    grouped = lines.groupBy("invoice").agg(F.sort_array(F.collect_set("stock_code")).alias("items"))
    return multi_item_baskets(grouped, min_items) if min_items > 1 else grouped


def multi_item_baskets(basket_rows: DataFrame, min_items: int = 2) -> DataFrame:
    """Baskets holding at least `min_items` distinct codes."""
    return basket_rows.where(F.size("items") >= min_items)


def code_name_conflicts(lines: DataFrame) -> DataFrame:
    """Codes seen with two or more distinct descriptions, with their names and line count."""
    per_code = lines.groupBy("stock_code").agg(
        F.array_sort(F.collect_set("description")).alias("names"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_code.select(
        "stock_code",
        "names",
        F.size("names").cast("int").alias("name_count"),
        F.col("lines").cast("long").alias("lines"),
    ).where(F.col("name_count") >= 2)


def basket_size_profile(basket_rows: DataFrame) -> DataFrame:
    """Baskets per number of distinct codes, with their share of all baskets.

    Shows how many baskets rule mining ignores (single-code ones) and how
    large baskets get, which guides `min_items` and `min_support`.
    """
    sizes = basket_rows.groupBy(F.size("items").cast("int").alias("items")).agg(F.count(F.lit(1)).alias("baskets"))
    # One row per size is left here, so the total over all of them is small work for one task.
    return sizes.select("items", "baskets", (F.col("baskets") / F.sum("baskets").over(Window.partitionBy())).alias("share"))


def product_key() -> Column:
    """The code of a line's product: codes that differ only in case or in white space at their ends are one."""
    return F.upper(F.btrim("stock_code", F.lit(" \t\r\n")))


def product_catalogue(lines: DataFrame) -> DataFrame:
    """One row per product with the name that most of its lines carry.

    Codes that differ only in case or in white space at their ends are one
    product. Of equally common names the smallest counts; the others are
    listed in other_names.
    """
    named = lines.groupBy(product_key().alias("stock_code"), "description").agg(F.count(F.lit(1)).alias("lines"))
    products = named.groupBy("stock_code").agg(
        F.min_by("description", F.struct(-F.col("lines"), "description")).alias("name"),
        F.collect_set("description").alias("names"),
        F.sum("lines").alias("line_count"),
    )
    others = F.array_sort(F.array_remove("names", F.col("name")))
    return products.select("stock_code", "name", others.alias("other_names"), "line_count")
