"""Typed readers for the input tables.

Every reader applies a declared schema and selects columns by name, so a file
whose columns come in another order, or carry extra columns, reads the same.
Parquet is the default format; CSV files with a header row read the same way.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight import schemas
from tillsight.functions import clean_store_name


def _values_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted CSV value may hold a line break: the line on which it begins has an odd number of quotes."""
    return not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema and return exactly its columns, cast by name.

    Raises ValueError if the table lacks a declared column.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        # Bind by header name, never by position; only empty fields read as null. A file is read by
        # several tasks unless a value spans lines.
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("multiLine", _values_span_lines(spark, path))
            .csv(path)
        )
    else:
        raw = spark.read.format(fmt).load(path)
    missing = [name for name in schema.names if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_receipt_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw till lines as received, typed by the declared schema."""
    return read_table(spark, path, schemas.RECEIPT_LINES, fmt)


def read_product_master_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.PRODUCT_MASTER, fmt)


def read_store_master_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.STORE_MASTER, fmt)


def read_product_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The product master, typed; product rows join it by product_id."""
    return read_product_master_raw(spark, path, fmt)


def read_store_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The store master, typed, with store names cleaned like the till lines."""
    raw = read_store_master_raw(spark, path, fmt)
    return raw.withColumn("store_location", clean_store_name("store_location"))


@dataclass(frozen=True)
class TableSet:
    """The input tables of one data folder, as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.{self.fmt}")

    def receipt_lines(self) -> DataFrame:
        return read_receipt_lines(self.spark, self.path("receipt_lines"), self.fmt)

    def product_master(self) -> DataFrame:
        return read_product_master_raw(self.spark, self.path("product_master"), self.fmt)

    def store_master(self) -> DataFrame:
        return read_store_master_raw(self.spark, self.path("store_master"), self.fmt)

    def delivery_lines(self) -> DataFrame:
        return read_table(self.spark, self.path("delivery_lines"), schemas.DELIVERY_LINES, self.fmt)

    def price_list(self) -> DataFrame:
        return read_table(self.spark, self.path("price_list"), schemas.PRICE_LIST, self.fmt)
