"""The product and store masters: typed loading, cleaning and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.constants import ABC_CLASSES, SEGMENTS
from tillsight.functions import clean_store_name


def product_master_checks(master: DataFrame) -> DataFrame:
    """Rows failing a check, one row per (product_id, failed check).

    Checks: product_id present and unique; abc_class null or A/B/C; segment null
    or one of the four segments (exact, case-sensitive). Null labels are valid.
    """
    # Repeated ids come from an aggregate joined back, not a window, so an id
    # repeated on many rows is still counted by many tasks.
    repeats = master.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    counted = master.join(repeats, "product_id", "left")
    checks = F.array(
        F.when(F.col("product_id").isNull(), F.lit("null_product_id")),
        F.when(F.col("product_id").isNotNull() & (F.col("_n") > 1), F.lit("duplicate_product_id")),
        F.when(F.col("abc_class").isNotNull() & ~F.col("abc_class").isin(list(ABC_CLASSES)),
               F.lit("abc_class_outside_set")),
        F.when(F.col("segment").isNotNull() & ~F.col("segment").isin(list(SEGMENTS)),
               F.lit("segment_outside_set")),
    )
    return counted.select("*", F.explode(F.array_compact(checks)).alias("failed_check")).drop("_n")


def clean_store_master(stores: DataFrame) -> DataFrame:
    """Store master with store names cleaned like the till lines."""
    return stores.select("store_id", clean_store_name("store_location").alias("store_location"), "city", "opened_on")
