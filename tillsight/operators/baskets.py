"""Products bought on the same receipt: pairs, larger sets, and what a product brings along."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import money_sum
from tillsight.sources.checkpoints import materialize


def receipts_with_products(lines: DataFrame) -> DataFrame:
    """Per receipt the distinct ``products`` it holds, ascending.

    Refunds, zero quantities and lines without a product do not count.
    """
    bought = lines.where(F.col("product_id").isNotNull() & (F.col("transaction_qty") > 0))
    return bought.groupBy("transaction_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def frequent_product_sets(lines: DataFrame, one_in: int = 20_000, least_size: int = 3) -> DataFrame:
    """Sets of at least ``least_size`` products that 2 receipts or more, and one in ``one_in``, hold together.

    Spark's parallel FP-growth deals each receipt to the groups of its frequent products and mines
    the groups by themselves. Only receipts with enough products can hold such a set, so the others
    are counted and left out.
    """
    receipts = materialize(receipts_with_products(lines))
    every = receipts.count()
    large = receipts.where(F.size("products") >= least_size)
    # Half a receipt less, as the share is turned back into a number of receipts and rounded up.
    least = max(2, -(-every // one_in)) - 0.5
    share = min(1.0, least / max(1, large.count()))
    sets = FPGrowth(itemsCol="products", minSupport=share).fit(large).freqItemsets
    return sets.where((F.size("items") >= least_size) & (F.col("freq") > least)).select(
        F.array_sort("items").alias("products"), F.size("items").alias("set_size"), F.col("freq").alias("receipts"),
        (F.col("freq") / F.lit(max(1, every))).alias("share"))


def product_delisting_impact(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per product id: its revenue and receipts, those on which it stands alone, and what else its receipts earned."""
    bought = lines.where("transaction_qty > 0")
    own = materialize(bought.groupBy("transaction_id", "product_id").agg(F.count(F.lit(1)).alias("lines"), money_sum().alias("revenue")))
    whole = own.groupBy("transaction_id").agg(F.sum("lines").alias("all_lines"), money_sum().alias("all_revenue"))
    met = own.where("product_id is not null").join(whole, "transaction_id")
    per = met.groupBy("product_id").agg(
        money_sum().alias("revenue"), F.count(F.lit(1)).alias("receipts"), F.count_if(F.col("lines") == F.col("all_lines")).alias("alone_receipts"),
        money_sum(F.col("all_revenue") - F.col("revenue")).alias("companion_revenue"))
    return per.join(master.select("product_id", "abc_class"), "product_id", "left").select(
        "product_id", "abc_class", "revenue", "receipts", "alone_receipts", "companion_revenue")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Per pair of products that a receipt holds together: receipts with both, with each, and the lift.

    Refunds, zero quantities and lines without a product do not count; a receipt holds a product
    once however many lines it has. The lift is how many times more often than by chance the two
    meet. Pairs are formed within a receipt and summed before they are shuffled, so a product on
    most receipts burdens no single task.
    """
    receipts = receipts_with_products(lines)
    # Each product is also paired with itself, which counts its receipts in the same pass; where it
    # is the first on its receipt, that counts the receipt.
    rest = F.slice("products", F.col("place") + 1, F.size("products"))
    pairs = receipts.select("products", F.posexplode("products").alias("place", "product_a")).select(
        "product_a", (F.col("place") == 0).cast("bigint").alias("first"), F.explode(rest).alias("product_b"))
    counts = materialize(pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum(F.when(F.col("product_a") == F.col("product_b"), F.col("first"))).alias("firsts")))
    own = counts.where("product_a = product_b")
    every = own.agg(F.sum("firsts")).scalar()
    return (
        counts.where("product_a < product_b").select("product_a", "product_b", F.col("receipts").alias("receipts_both"))
        .join(own.select("product_a", F.col("receipts").alias("receipts_a")), "product_a")
        .join(own.select("product_b", F.col("receipts").alias("receipts_b")), "product_b")
        .select("product_a", "product_b", "receipts_both", "receipts_a", "receipts_b",
                (F.col("receipts_both").cast("double") * every / (F.col("receipts_a").cast("double") * F.col("receipts_b"))).alias("lift"))
    )
