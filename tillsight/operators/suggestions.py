"""Suggesting products that a store does not sell yet."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.forecast import known_lines
from tillsight.operators.ordering import Order, ordered_stats
from tillsight.sources.checkpoints import materialize


def products_for_store_to_try(lines: DataFrame, start: dt.date, n: int = 10, rank: int = 8, seed: int = 3) -> DataFrame:
    """Per store, the ``n`` products it never sold that it is most likely to sell, best first.

    Only lines sold and received before ``start`` count. The store-by-product table of units is
    factorised (alternating least squares on implicit feedback). Products that a store sells are
    among its best-scored ones, so each store asks for as many more as it sells; stores with similarly
    many products, within a factor of two, are asked together.
    """
    bought = known_lines(lines, start).where("product_id is not null and transaction_qty > 0")
    sold = materialize(bought.groupBy("store_id", "product_id").agg(F.log1p(F.sum("transaction_qty")).alias("units")))
    # The factorisation takes 32-bit ids, so stores and products are numbered.
    stores = ordered_stats(sold.groupBy("store_id").agg(F.count(F.lit(1)).alias("products")), Order.of("store_id"), position="store")
    products = ordered_stats(sold.select("product_id").distinct(), Order.of("product_id"), position="product")
    stores, products = materialize(stores.withColumn("store", F.col("store").cast("int"))), materialize(products.withColumn("product", F.col("product").cast("int")))
    if stores.isEmpty():
        return stores.select("store_id", F.lit(1).alias("suggestion_rank"), F.lit(1).cast("bigint").alias("product_id"))
    numbered = sold.join(stores, "store_id").join(products, "product_id")
    model = ALS(rank=rank, implicitPrefs=True, alpha=1.0, regParam=0.1, userCol="store", itemCol="product", ratingCol="units", seed=seed).fit(
        numbered.select("store", "product", "units"))
    sizes = stores.select(F.ceil(F.log2("products")).cast("int").alias("size")).distinct().collect()
    asked = [model.recommendForUserSubset(stores.where(F.ceil(F.log2("products")) == size), 2 ** size + n) for size, in sizes]
    scored = reduce(DataFrame.unionByName, asked).select("store", F.explode("recommendations").alias("r")).select("store", "r.product", "r.rating")
    new = scored.join(stores, "store").join(products, "product").join(sold, ["store_id", "product_id"], "left_anti")
    best = Window.partitionBy("store_id").orderBy(F.desc("rating"), "product_id")
    return new.withColumn("suggestion_rank", F.row_number().over(best)).where(F.col("suggestion_rank") <= n).select("store_id", "suggestion_rank", "product_id")
