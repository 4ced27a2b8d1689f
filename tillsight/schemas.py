"""Declared schemas of the input tables and of the clean sale-line table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(38, 2)

RECEIPT_LINES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("transaction_ts", T.TimestampNTZType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_detail", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("transaction_qty", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("note", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

# Columns that feature derivation adds to a till line.
FEATURES = [
    T.StructField("revenue", AMOUNT),
    T.StructField("hour", T.IntegerType()),
    T.StructField("time_slot", T.StringType()),
]

SALE_LINES = T.StructType(RECEIPT_LINES.fields + FEATURES)

PRODUCT_MASTER = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_detail", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("list_price", MONEY),
        T.StructField("abc_class", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

STORE_MASTER = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

# Product lines ordered through delivery services; these sales do not go through the tills.
DELIVERY_LINES = T.StructType(
    [
        T.StructField("delivery_line_id", T.LongType()),
        T.StructField("ordered_ts", T.TimestampNTZType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("transaction_qty", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]
)

# Periods in which head office set a list price; those of one product may overlap.
PRICE_LIST = T.StructType(
    [
        T.StructField("price_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("list_price", MONEY),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
