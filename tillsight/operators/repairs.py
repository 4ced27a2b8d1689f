"""Recovering till lines that lack a sale time or a price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.constants import LINE_KEYS
from tillsight.functions import clean_store_name, line_revenue, time_slot
from tillsight.operators.ingest import RAW_COLUMNS, SALE_COLUMNS, first_by_key, is_valid
from tillsight.operators.ordering import ROWS_PER_BUCKET, Order, last_known
from tillsight.sources.checkpoints import materialize


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The first copy of every line of which no copy has both a sale time and a price."""
    order = [(~is_valid()).asc(), F.col("received_ts").asc_nulls_last()]
    return first_by_key(raw.select(*RAW_COLUMNS), order).where(~is_valid())


def last_prices(wanted: DataFrame, lines: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The rows of ``wanted`` for which the product was sold before, each with its last known ``price``.

    That is the price of the latest of the sale ``lines`` of the product, in any store, at or before
    the row's sale time; of several at one moment, the one with the largest line key counts. An
    as-of join: both sides are put into one order per product, and each row takes the last price
    before it. Only products with a wanted price are put in order.
    """
    keys = ["product_id", "transaction_ts", *LINE_KEYS]
    sold = lines.where(F.col("product_id").isNotNull()).join(wanted.select("product_id").distinct(), "product_id", "left_semi")
    events = sold.select(*keys, F.col("unit_price").alias("sold_at"), F.lit(0).alias("asks")).unionByName(
        wanted.select(*keys, F.lit(None).cast("decimal(10,2)").alias("sold_at"), F.lit(1).alias("asks")))
    order = Order.of("transaction_ts", "asks", *LINE_KEYS)
    priced = last_known(events, "sold_at", order, "price", partition_by=["product_id"], rows_per_bucket=rows_per_bucket)
    return priced.where("asks = 1 and price is not null").select(*LINE_KEYS, "price")


def repair_rejected_lines(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Every rejected line of ``raw`` with what could be found, and whether that makes it whole.

    A missing sale time becomes the earliest one on the line's receipt; a missing price the product's
    last known one at that time. ``lines`` are the clean sale lines.
    """
    rejected = materialize(rejected_lines(raw))
    untimed = rejected.where("transaction_ts is null").select("transaction_id").distinct()
    times = (raw.where(F.col("transaction_ts").isNotNull()).join(untimed, "transaction_id", "left_semi")
             .groupBy("transaction_id").agg(F.min("transaction_ts").alias("_time")))
    timed = materialize(rejected.join(times, "transaction_id", "left")
                        .withColumn("transaction_ts", F.coalesce("transaction_ts", "_time")).drop("_time"))
    unpriced = timed.where("unit_price is null and product_id is not null and transaction_ts is not null")
    found = timed.join(last_prices(unpriced, lines), list(LINE_KEYS), "left")
    return (
        found.withColumn("unit_price", F.coalesce("unit_price", "price"))
        .withColumn("store_location", clean_store_name("store_location"))
        .withColumn("revenue", line_revenue())
        .withColumn("hour", F.hour("transaction_ts").cast("int"))
        .withColumn("time_slot", F.when(F.col("hour").isNotNull(), time_slot("hour")))
        .select(*SALE_COLUMNS, is_valid().alias("repaired"))
    )
