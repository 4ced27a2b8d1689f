"""Portfolio analyses over product rows: medians, segments, ABC classes and Pareto."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.constants import ABC_A_SHARE, ABC_B_SHARE, PARETO_SHARE, SEGMENTS, TOP_FRACTION
from tillsight.functions import money_zero, safe_ratio
from tillsight.operators.breakdowns import product_medians_of
from tillsight.operators.ordering import exact_median, ordered_stats
from tillsight.operators.products import KEYS, REVENUE_ORDER, attach_labels
from tillsight.sources.checkpoints import materialize


def product_medians(products: DataFrame) -> DataFrame:
    """Exact medians of product units and revenue; even counts average the middle two; 0 with no rows."""
    return product_medians_of(products)


def decimal_literal(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def segment_label(high_units: Column, high_revenue: Column) -> Column:
    hero, premium, long_tail, under = SEGMENTS
    return (
        F.when(high_units & high_revenue, F.lit(hero))
        .when(high_revenue, F.lit(premium))
        .when(high_units, F.lit(long_tail))
        .otherwise(F.lit(under))
    )


def segment_products(products: DataFrame) -> DataFrame:
    """Live segment of each product row against the exact medians; on a median counts as high."""
    products = materialize(products)
    mu = exact_median(products, "units", KEYS, name="_mu", as_double=False)
    mr = exact_median(products, "revenue", KEYS, name="_mr", as_double=False)
    # Each median frame has at most one row; it joins as a scalar subquery.
    out = products.select("*", mu.scalar().alias("_mu"), mr.scalar().alias("_mr"))
    return out.select(*KEYS, "units", "revenue",
                      segment_label(F.col("units") >= F.col("_mu"), F.col("revenue") >= F.col("_mr")).alias("segment"))


def abc_class_column(cum: Column, total: Column, a: float = ABC_A_SHARE, b: float = ABC_B_SHARE) -> Column:
    """A, B or C from the inclusive running revenue, compared exactly in decimals."""
    return (
        F.when((total == 0) | (cum <= total * decimal_literal(a)), F.lit("A"))
        .when(cum <= total * decimal_literal(b), F.lit("B"))
        .otherwise(F.lit("C"))
    )


def classify_abc(products: DataFrame, a: float = ABC_A_SHARE, b: float = ABC_B_SHARE) -> DataFrame:
    """Live ABC class from the running revenue share along revenue order; exact hits go to the lower class."""
    ranked = ordered_stats(products, REVENUE_ORDER, running_sum=("_cum", "revenue"), total="_total")
    return ranked.select(
        *KEYS, "revenue",
        safe_ratio("_cum", "_total").alias("cum_share"),
        abc_class_column(F.col("_cum"), F.col("_total"), a, b).alias("abc_class"),
    )


def pareto_curve(products: DataFrame) -> DataFrame:
    """Product rows in revenue order with the cumulative percent of revenue (0-100)."""
    ranked = ordered_stats(products, REVENUE_ORDER, position="position",
                           running_sum=("_cum", "revenue"), total="_total")
    return ranked.select(
        "position", "product_id", "product_detail", "revenue",
        (F.lit(100.0) * safe_ratio("_cum", "_total")).alias("cum_pct"),
    )


def _reach(ranked: DataFrame, share: float, group: list[str]) -> DataFrame:
    """needed = 1 + rows whose running revenue <= share x total, capped at the row count."""
    hit = F.col("_cum") <= F.col("_total") * decimal_literal(share)
    agg = (ranked.groupBy(*group) if group else ranked.groupBy()).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(hit).alias("_hits"),
        F.first("_total").alias("_t"),
    )
    needed = F.when(F.col("products") == 0, F.lit(0)).when(F.col("_t") == 0, F.col("products")).otherwise(
        F.least(F.col("products"), F.col("_hits") + 1))
    return agg.withColumn("needed", needed.cast("bigint"))


def products_to_reach_share(products: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """How many top products it takes to reach ``share`` of revenue, out of how many."""
    ranked = ordered_stats(products, REVENUE_ORDER, running_sum=("_cum", "revenue"), total="_total")
    return _reach(ranked, share, []).select("needed", "products")


def top_k_column(products: Column, fraction: float) -> Column:
    """max(1, products x fraction rounded half-even), computed in decimals."""
    k = F.bround(products.cast("decimal(20,0)") * decimal_literal(fraction), 0)
    return F.greatest(F.lit(1), k.cast("bigint")).cast("bigint")


def top_fraction_share(products: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """k and the revenue share of the first k product rows in revenue order."""
    ranked = ordered_stats(products, REVENUE_ORDER, position="position", total="_total",
                           running_sum=("_cum", "revenue"), count="_rows")
    k = top_k_column(F.col("_rows"), fraction)
    agg = ranked.agg(
        F.coalesce(F.sum(F.when(F.col("position") <= k, F.col("revenue"))), money_zero()).alias("_top"),
        F.coalesce(F.first("_total"), money_zero()).alias("_t"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(top_k_column(F.col("_n"), fraction).alias("k"), safe_ratio("_top", "_t").alias("share"))


def popularity_vs_revenue(products: DataFrame, master: DataFrame) -> DataFrame:
    """Each product row's units, revenue and stored segment beside the two live medians."""
    products = materialize(products)
    medians = product_medians_of(products)
    labelled = attach_labels(products, master)
    return labelled.select(
        *KEYS, "units", "revenue", "segment",
        medians.select("median_units").scalar().alias("median_units"),
        medians.select("median_revenue").scalar().alias("median_revenue"))


def segment_counts(products: DataFrame, master: DataFrame) -> DataFrame:
    """Product rows per stored segment: always four rows in the fixed order, zero-filled."""
    labelled = attach_labels(products, master)
    counts = labelled.agg(*[F.count_if(F.col("segment") == s).alias(f"s{i}") for i, s in enumerate(SEGMENTS)])
    return counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("segment"), F.lit(i + 1).alias("seg_order"), F.col(f"s{i}").alias("products"))
            for i, s in enumerate(SEGMENTS)
        ])).alias("r")
    ).select("r.segment", F.col("r.seg_order").cast("int").alias("seg_order"),
             F.col("r.products").cast("bigint").alias("products"))


def abc_class_counts(products: DataFrame, master: DataFrame) -> DataFrame:
    """Product rows whose stored class is A, and C."""
    labelled = attach_labels(products, master)
    return labelled.agg(
        F.count_if(F.col("abc_class") == "A").alias("a_products"),
        F.count_if(F.col("abc_class") == "C").alias("c_products"),
    )


def portfolio_summary(products: DataFrame, master: DataFrame,
                      share: float = PARETO_SHARE, fraction: float = TOP_FRACTION) -> DataFrame:
    """One row: products, products to reach the share, top-k and its share, stored class and
    segment counts, and the exact product medians."""
    products = materialize(products)
    ranked = ordered_stats(products, REVENUE_ORDER, position="position", total="_total",
                           running_sum=("_cum", "revenue"), count="_rows")
    labelled = attach_labels(ranked, master)
    k = top_k_column(F.col("_rows"), fraction)
    hero, premium, long_tail, under = SEGMENTS
    agg = labelled.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("_cum") <= F.col("_total") * decimal_literal(share)).alias("_hits"),
        F.coalesce(F.first("_total"), money_zero()).alias("_t"),
        F.coalesce(F.sum(F.when(F.col("position") <= k, F.col("revenue"))), money_zero()).alias("_top"),
        F.count_if(F.col("abc_class") == "A").alias("a_count"),
        F.count_if(F.col("abc_class") == "C").alias("c_count"),
        F.count_if(F.col("segment") == hero).alias("hero"),
        F.count_if(F.col("segment") == premium).alias("premium"),
        F.count_if(F.col("segment") == long_tail).alias("long_tail"),
        F.count_if(F.col("segment") == under).alias("underperforming"),
    )
    needed = F.when(F.col("products") == 0, F.lit(0)).when(F.col("_t") == 0, F.col("products")).otherwise(
        F.least(F.col("products"), F.col("_hits") + 1))
    medians = product_medians_of(products)
    return agg.select(
        "*",
        medians.select("median_units").scalar().alias("median_units"),
        medians.select("median_revenue").scalar().alias("median_revenue"),
    ).select(
        "products",
        needed.cast("bigint").alias("products_to_80"),
        top_k_column(F.col("products"), fraction).alias("top_k"),
        safe_ratio("_top", "_t").alias("top_k_share"),
        "a_count", "c_count", "hero", "premium", "long_tail", "underperforming",
        "median_units", "median_revenue",
    )
