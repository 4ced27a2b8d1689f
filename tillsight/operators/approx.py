"""Approximate answers for very large inputs: sketches, histograms and samples.

Each estimator states its error bound, and each keeps memory per task bounded
whatever the number of products, stores or lines.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.constants import PARETO_SHARE
from tillsight.functions import money_sum
from tillsight.operators.ingest import sale_lines
from tillsight.sources.checkpoints import materialize


def approx_product_medians(products: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Medians of product units and revenue from a quantile sketch (rank error 1/accuracy)."""
    out = products.agg(
        F.percentile_approx(F.col("units").cast("double"), 0.5, accuracy).alias("median_units"),
        F.percentile_approx(F.col("revenue").cast("double"), 0.5, accuracy).alias("median_revenue"),
    )
    return out.select(F.coalesce("median_units", F.lit(0.0)).alias("median_units"),
                      F.coalesce("median_revenue", F.lit(0.0)).alias("median_revenue"))


def approx_distinct_products_by_store(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact line count and an HLL estimate of distinct product ids per store.

    A 2^14-register sketch has a relative standard error near 0.8%; at small
    cardinalities the sketch keeps the hashed ids themselves, so counts below a
    few hundred are exact. Sketches merge across tasks, so a store with a third
    of all lines is still counted by many tasks.
    """
    return lines.where(F.col("store_location").isNotNull()).groupBy("store_location").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("product_id"), lg_config_k)).cast("double")
        .alias("distinct_products"),
    )


def daily_store_summary(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per store and sale date: its lines, and a sketch of the product ids on them that can be merged with others."""
    return lines.groupBy("store_id", F.to_date("transaction_ts").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("product_id", lg_config_k).alias("products"))


def distinct_products_in_period(daily: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Lines and distinct products per store in each period (first and last date included), from daily summaries.

    A product sold on several days counts once. The relative standard error is below 1%, however
    many days are merged. Periods may overlap; each looks up its own days.
    """
    spans = daily.sparkSession.createDataFrame(sorted(set(periods)), "first_date date, last_date date").where("first_date <= last_date")
    days = spans.withColumn("sale_date", F.explode(F.sequence("first_date", "last_date")))
    return daily.join(days, "sale_date").groupBy("first_date", "last_date", "store_id").agg(
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double").alias("distinct_products"))


def approx_heavy_hitter_products(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Products that each hold at least ``support`` of all units.

    One sum per product, added up before the shuffle and spilled where it outgrows memory, is
    quicker than a sketch and has no error.
    """
    units = materialize(lines.where(F.col("product_id").isNotNull() & (F.col("transaction_qty") > 0))
                        .groupBy("product_id").agg(F.sum("transaction_qty").cast("double").alias("est_units")))
    return units.where(F.col("est_units") >= F.lit(support) * units.agg(F.sum("est_units")).scalar())


def approx_line_revenue_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact line count and sketch estimates of the 10th, 50th and 90th percentile of line revenue per category."""
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.1, 0.5, 0.9], accuracy)
    out = lines.where(F.col("product_category").isNotNull()).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return out.select("product_category", "lines", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def _log_bucket(value: str, rel: float):
    """Signed logarithmic bucket: values in one bucket differ by at most ``rel`` relative."""
    v = F.col(value).cast("double")
    g = math.log1p(rel)
    idx = F.floor(F.log(F.abs(v)) / F.lit(g)).cast("bigint")
    return F.when(v > 0, idx).when(v < 0, -idx).otherwise(F.lit(None).cast("bigint"))


def approx_products_to_reach_share(products: DataFrame, share: float = PARETO_SHARE,
                                   rel: float = 0.001) -> DataFrame:
    """Estimate of how many top products reach ``share`` of revenue, from a log histogram.

    Product revenues go into logarithmic buckets (values within 0.1% of each
    other share a bucket); the bucket table is bounded by the value range, not
    the data. Walking buckets from the top, the crossing bucket is interpolated
    with its mean value.
    """
    products = materialize(products)
    hist = products.select(
        F.signum(F.col("revenue")).cast("int").alias("_sign"),
        _log_bucket("revenue", rel).alias("_b"),
        F.col("revenue"),
    ).groupBy("_sign", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_s"), F.max("revenue").alias("_max"))
    # Buckets in descending value order; the histogram is small, so one window is fine.
    w = Window.orderBy(F.col("_max").desc())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    walked = hist.select(
        "*",
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_cum_before"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
    )
    totals = materialize(products.agg(F.count(F.lit(1)).alias("products"), money_sum().alias("total_revenue")))
    target = totals.select("total_revenue").scalar() * F.lit(share)
    j = walked
    # Rows of this bucket that fit under the target, assuming its rows are alike.
    mean = F.col("_s") / F.col("_n")
    remaining = target - F.col("_cum_before")
    fit = F.when(mean <= 0, F.col("_n")).otherwise(
        F.least(F.col("_n"), F.greatest(F.lit(0), F.floor(remaining / mean))))
    counted = j.withColumn("_fit", F.when(F.col("_cum_before") <= target, fit).otherwise(F.lit(0)))
    hits = counted.agg(F.sum("_fit")).scalar()
    out = totals.select("*", hits.alias("_hits"))
    needed = F.when(F.col("products") == 0, F.lit(0)).when(F.col("total_revenue") == 0, F.col("products")) \
        .otherwise(F.least(F.col("products"), F.coalesce(F.col("_hits"), F.lit(0)) + 1))
    return out.select("products", "total_revenue", needed.cast("bigint").alias("needed_est"))


def _unit_hash(*cols: str):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sampled_sales_kpis(raw: DataFrame, fraction: float = 0.05, z: float = 1.96) -> DataFrame:
    """Headline revenue, lines and units estimated from a Bernoulli sample of sale lines.

    A line is in the sample when a hash of its key falls below ``fraction``; all
    copies of a line share the key, so the sample is drawn before removing copies
    and only the sampled rows are shuffled. Totals are Horvitz-Thompson
    estimates with normal confidence intervals at ``z`` standard errors.
    """
    p = float(fraction)
    if not 0 < p <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sampled = sale_lines(raw.where(_unit_hash("transaction_id", "line_no") < F.lit(p)))
    s = sampled.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col("revenue").cast("double")), F.lit(0.0)).alias("rev"),
        F.coalesce(F.sum(F.pow(F.col("revenue").cast("double"), 2)), F.lit(0.0)).alias("rev2"),
        F.coalesce(F.sum(F.col("transaction_qty").cast("double")), F.lit(0.0)).alias("qty"),
        F.coalesce(F.sum(F.pow(F.col("transaction_qty").cast("double"), 2)), F.lit(0.0)).alias("qty2"),
    )
    scale = 1.0 / p
    var_factor = (1.0 - p) / (p * p)

    def metric(name: str, total, sq):
        est = total * F.lit(scale)
        se = F.sqrt(sq * F.lit(var_factor))
        return F.struct(F.lit(name).alias("metric"), est.alias("estimate"), (est - F.lit(z) * se).alias("lower"),
                        (est + F.lit(z) * se).alias("upper"))

    rows = s.select(
        F.explode(F.array(
            metric("total_revenue", F.col("rev"), F.col("rev2")),
            metric("lines", F.col("n").cast("double"), F.col("n").cast("double")),
            metric("units", F.col("qty"), F.col("qty2")),
        )).alias("m"), F.col("n"))
    return rows.select("m.metric", "m.estimate", "m.lower", "m.upper",
                       F.col("n").alias("sample_lines"), F.lit(p).alias("fraction"))
