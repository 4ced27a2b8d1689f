"""Approximate analyses stay within their stated error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tillsight.operators import approx as A
from tillsight.operators import portfolio as P
from tillsight.operators import products as PR
from tillsight.operators.ingest import sale_lines
from tillsight.sources import TableSet


@pytest.fixture(scope="module")
def lines(spark, medium):
    return sale_lines(TableSet(spark, medium).receipt_lines()).cache()


def test_approx_medians_within_one_percent(lines):
    products = PR.product_rollup(lines)
    exact = P.product_medians(products).first()
    est = A.approx_product_medians(products).first()
    for k in ("median_units", "median_revenue"):
        assert abs(est[k] - exact[k]) <= 0.01 * abs(exact[k]) + 1e-9 or est[k] == pytest.approx(exact[k], rel=0.01)


def test_distinct_products_per_store_within_five_percent(lines):
    exact = {r[0]: (r[1], r[2]) for r in lines.where(F.col("store_location").isNotNull())
             .groupBy("store_location").agg(F.count(F.lit(1)), F.count_distinct("product_id")).collect()}
    for r in A.approx_distinct_products_by_store(lines).collect():
        n, d = exact[r["store_location"]]
        assert r["lines"] == n
        if d < 100:
            assert r["distinct_products"] == d
        else:
            assert abs(r["distinct_products"] - d) <= 0.05 * d


def test_heavy_hitters_bounds(lines):
    units = lines.where(F.col("product_id").isNotNull() & (F.col("transaction_qty") > 0))
    exact = {r[0]: r[1] for r in units.groupBy("product_id").agg(F.sum("transaction_qty")).collect()}
    total = sum(exact.values())
    got = {r["product_id"]: r["est_units"] for r in A.approx_heavy_hitter_products(lines).collect()}
    for pid, u in exact.items():
        if u >= 0.01 * total:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.005 * total
        assert abs(est - exact[pid]) <= 0.005 * total


def test_heavy_hitters_of_a_higher_share(lines):
    units = lines.where(F.col("product_id").isNotNull() & (F.col("transaction_qty") > 0))
    exact = {r[0]: r[1] for r in units.groupBy("product_id").agg(F.sum("transaction_qty")).collect()}
    total = sum(exact.values())
    got = {r["product_id"]: r["est_units"] for r in A.approx_heavy_hitter_products(lines, support=0.11).collect()}
    for pid, u in exact.items():
        if u >= 0.11 * total:
            assert pid in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.1 * total


def test_line_revenue_quantiles_within_rank_bounds(lines):
    rows = lines.where(F.col("product_category").isNotNull()).select(
        "product_category", F.col("revenue").cast("double").alias("r")).collect()
    by_cat = {}
    for c, r in rows:
        by_cat.setdefault(c, []).append(r)
    for r in A.approx_line_revenue_quantiles(lines).collect():
        vals = sorted(by_cat[r["product_category"]])
        n = len(vals)
        assert r["lines"] == n

        def q(p):
            p = min(max(p, 0.0), 1.0)
            return vals[max(0, math.ceil(p * n) - 1)]

        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert q(p - 0.01) <= r[col] <= q(p + 0.01)


def test_products_to_reach_share_within_one_percent(lines):
    products = PR.product_rollup(lines)
    exact = P.products_to_reach_share(products).first()
    est = A.approx_products_to_reach_share(products).first()
    assert est["products"] == exact["products"]
    assert abs(est["needed_est"] - exact["needed"]) <= math.ceil(0.01 * exact["products"])


def test_sampled_kpis_cover_the_truth(spark, medium, lines):
    exact = lines.agg(F.sum("revenue").cast("double"), F.count(F.lit(1)).cast("double"),
                      F.sum("transaction_qty").cast("double")).first()
    truth = {"total_revenue": exact[0], "lines": exact[1], "units": exact[2]}
    got = A.sampled_sales_kpis(TableSet(spark, medium).receipt_lines(), fraction=0.2).collect()
    assert {r["metric"] for r in got} == set(truth)
    for r in got:
        # A 99.99% interval (about four standard errors either side) holds the true total.
        width = (r["upper"] - r["lower"]) / 2
        assert abs(r["estimate"] - truth[r["metric"]]) <= width * 4 / 1.96
