from tests.helpers import landing_rows, rows_of
from tillroll.operators import cleaning

# Made-up landing lines covering each cleaning rule, repeats and odd text.
RAW = [
    ("INV-1", "NDL-0001", "Udon", 2, "1100", "2024-01-01", "101.0"),
    ("INV-1", "NDL-0001", "Udon", 2, "1100", "2024-01-01", "101.0"),  # sent twice
    ("INV-1", "DELIVERY", "Delivery", 1, "500", "2024-01-01", None),  # fee code
    ("INV-2", "ndl-0002 ", " rice noodle", -1, "900.0", "2024-01-02 10:00:00", "102"),
    ("INV-2", None, "No code", 1, "100", "2024-01-02", "102"),
    ("INV-3", "SNK-0001", None, 1, "100", "n/a", ""),
    ("INV-3", "SNK-0002", "Chips", 1, "0", "2024-01-03", " "),
    ("INV-3", "SNK-0003", "Crisps", 1, "NaN", "2024-01-03", "103"),
    (None, "SNK-0004", "", 0, "1,500", "", "103.0"),
    (None, "SNK-0005", "", None, "250", None, None),
]


def test_clean_and_rejected_partition_the_input(spark):
    std = cleaning.standardize(landing_rows(spark, RAW))
    clean = cleaning.clean(std)
    bad = cleaning.rejected(std)
    assert clean.count() + bad.count() == std.count() == len(RAW)
    assert rows_of(bad, "stock_code", "reason") == sorted(
        [
            ("DELIVERY", "product"),
            (None, "code"),
            ("SNK-0001", "description"),
            ("SNK-0002", "price"),
            ("SNK-0003", "price"),
            ("SNK-0004", "price"),
        ],
        key=lambda t: tuple(str(x) for x in t),
    )
    kept = rows_of(clean, "invoice", "stock_code", "description", "quantity", "customer_id")
    assert kept == sorted(
        [
            ("INV-1", "NDL-0001", "Udon", 2, 101),
            ("INV-1", "NDL-0001", "Udon", 2, 101),
            ("INV-2", "ndl-0002 ", " rice noodle", -1, 102),
            (None, "SNK-0005", "", None, None),
        ],
        key=lambda t: tuple(str(x) for x in t),
    )


def test_single_rules_and_quantity(spark):
    std = cleaning.standardize(landing_rows(spark, RAW))
    assert cleaning.keep(std, ["price"]).count() == 7
    assert cleaning.keep(std, ["code"]).count() == 9
    assert cleaning.keep(std, ["product"]).count() == 8
    assert cleaning.keep(std, ["description"]).count() == 9
    clean = cleaning.clean(std)
    assert cleaning.keep(clean, ["quantity"]).count() == 2
    totals = rows_of(cleaning.with_line_total(clean), "stock_code", "line_total")
    assert ("NDL-0001", 2200.0) in totals and ("ndl-0002 ", -900.0) in totals and ("SNK-0005", None) in totals
    assert cleaning.known_customers(clean).count() == 3


def test_infer_types(spark):
    df = spark.createDataFrame([("1", "1.5", "2024-01-01", "x"), ("2", None, "2024-01-02", "3"), (None, "", None, None)], "a string, b string, c string, d string")
    got = {r["column_name"]: r["inferred_type"] for r in cleaning.infer_types(df).collect()}
    assert got == {"a": "int", "b": "double", "c": "date", "d": "string"}


def test_types_of_all_columns_are_found_by_one_expression(spark):
    df = spark.createDataFrame([], "a string, b string, c string, d int")
    found = cleaning.infer_types(df)
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == len(cleaning.INFERENCE_TYPES)
    assert [tuple(r) for r in found.collect()] == [("a", "string", 0), ("b", "string", 0), ("c", "string", 0), ("d", "int", 0)]
