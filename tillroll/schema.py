"""Declared schemas of the landing lines and of both report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Landing columns as the daily files carry them: text, not yet typed.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

PRICE_TYPE = T.DecimalType(18, 4)

# Landing lines after typing (standardize).
STANDARD_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
STANDARD_COLUMNS = [f.name for f in STANDARD_SCHEMA.fields]

# Clean lines keep the business columns and leave the file bookkeeping behind.
LINE_COLUMNS = STANDARD_COLUMNS[:7]

# The computed rule table as published (one row per rule, names only).
RULES_MART_SCHEMA = T.StructType(
    [
        T.StructField("antecedent_names", T.ArrayType(T.StringType())),
        T.StructField("consequent_names", T.ArrayType(T.StringType())),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
        T.StructField("support", T.DoubleType()),
    ]
)

# The computed segment table as published (one row per customer, no scores).
SEGMENTS_MART_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(38, 4)),
        T.StructField("customer_segment", T.StringType()),
    ]
)

# Report column types of the database tables: money in cents, metrics to 6 places.
TYPED_SEGMENT_COLUMNS = {
    "customer_id": "int",
    "recency": "int",
    "frequency": "int",
    "monetary": "decimal(12,2)",
    "customer_segment": "string",
}
TYPED_RULE_COLUMNS = {
    "antecedent_names": "array<string>",
    "consequent_names": "array<string>",
    "confidence": "decimal(10,6)",
    "lift": "decimal(10,6)",
    "support": "decimal(10,6)",
}
SEGMENT_LABEL_MAX_LENGTH = 50

RULES_TABLE = "market_basket_analysis"
SEGMENTS_TABLE = "customer_segmentation"
