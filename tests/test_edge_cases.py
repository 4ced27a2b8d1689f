"""A hand-made selection of sale lines covering ties, null keys, zero units, exact
threshold hits and dirty store names, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight import schemas
from tillsight.functions import clean_store_name
from tillsight.operators import breakdowns as B
from tillsight.operators import portfolio as P
from tillsight.operators import products as PR
from tillsight.operators.selection import Selection, filter_sales

# Made-up sale lines: (transaction_id, store as typed, product_id, detail, category, type, qty, revenue, hour, slot)
LINES = [
    (1, " Quayside ", 1, "Latte", "Coffee", "Espresso", 5, "30.00", 8, "Morning"),
    (2, "Miller'S Wharf", 1, "Latte", "Coffee", "Espresso", 5, "20.00", 9, "Morning"),
    (3, "MILLER'S WHARF", 2, "Chai Lg", "Tea", "Chai", 2, "20.00", 13, "Afternoon"),
    (4, "Quayside", 3, "Scone", "Bakery", "Scone", 10, "10.00", 9, "Morning"),
    (None, "Quayside", 4, "Mug", "Branded", "Housewares", 1, "10.00", 18, "Evening"),
    (6, "Old Tannery", 5, "Chai Sm", "Tea", "Chai", 4, "6.00", 18, "Evening"),
    (7, "Old Tannery", 6, "Voucher", "Branded", "Housewares", 0, "4.00", 21, "Late"),
    (8, "Quayside", None, None, "Coffee", "Espresso", 1, "25.00", 7, "Morning"),
]

# Expected product rows: id -> (revenue, units, lines, avg_price, revenue_rank, cum_share, volume_rank,
# rank_delta, live ABC class, live segment)
EXPECTED = {
    1: ("50.00", 10, 2, 5.0, 1, 0.5, 1, 0, "A", "Hero"),
    2: ("20.00", 2, 1, 10.0, 2, 0.7, 3, 1, "A", "Premium"),
    3: ("10.00", 10, 1, 1.0, 3, 0.8, 1, -2, "B", "Hero"),
    4: ("10.00", 1, 1, 10.0, 3, 0.9, 4, 1, "B", "Premium"),
    5: ("6.00", 4, 1, 1.5, 4, 0.96, 2, -2, "C", "Long Tail"),
    6: ("4.00", 0, 1, None, 5, 1.0, 5, 0, "C", "Underperforming"),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for tid, store, pid, detail, cat, typ, qty, rev, hour, slot in LINES:
        ts = dt.datetime(2025, 3, 3, hour, 0, 0)
        rows.append((tid, 1, ts, 1, store, pid, detail, cat, typ, qty, Decimal(rev) / max(qty, 1) if qty else
                     Decimal(rev), None, ts + dt.timedelta(minutes=2), Decimal(rev), hour, slot))
    df = spark.createDataFrame(rows, schemas.SALE_LINES)
    return df.withColumn("store_location", clean_store_name("store_location"))


@pytest.fixture(scope="module")
def master(spark):
    # Stored labels equal to the live ones, except product 6, which the master lacks.
    rows = [(pid, f"P{pid}", "c", "t", Decimal("1.00"), e[8], e[9], dt.date(2020, 1, 1))
            for pid, e in EXPECTED.items() if pid != 6]
    return spark.createDataFrame(rows, schemas.PRODUCT_MASTER)


def test_product_performance(lines, master):
    perf = {r["product_id"]: r for r in PR.product_performance(lines, master).collect()}
    assert set(perf) == set(EXPECTED)
    for pid, (rev, units, n, price, rrank, cum, vrank, delta, abc, seg) in EXPECTED.items():
        r = perf[pid]
        assert (r["revenue"], r["units"], r["transactions"]) == (Decimal(rev), units, n)
        assert r["avg_price"] == price
        assert (r["revenue_rank"], r["volume_rank"], r["rank_delta"]) == (rrank, vrank, delta)
        assert r["cum_revenue_pct"] == pytest.approx(cum)
        assert (r["abc_class"], r["segment"]) == ((abc, seg) if pid != 6 else (None, None))
    assert perf[3]["position"] == 3 and perf[4]["position"] == 4


def test_live_labels(lines):
    products = PR.product_rollup(lines)
    abc = {r["product_id"]: r["abc_class"] for r in P.classify_abc(products).collect()}
    seg = {r["product_id"]: r["segment"] for r in P.segment_products(products).collect()}
    assert abc == {pid: e[8] for pid, e in EXPECTED.items()}
    assert seg == {pid: e[9] for pid, e in EXPECTED.items()}


def test_kpis_count_open_price_lines(lines):
    k = B.sales_kpis(lines).first()
    assert (k["total_revenue"], k["products"], k["lines"], k["units"]) == (Decimal("125.00"), 6, 8, 28)
    assert k["avg_order_value"] == 15.625


def test_stores_are_cleaned(lines):
    got = {r["store_location"]: (r["revenue"], r["ordinal"]) for r in B.revenue_by_store(lines).collect()}
    assert got == {"Quayside": (Decimal("75.00"), 1), "Miller's Wharf": (Decimal("40.00"), 2),
                   "Old Tannery": (Decimal("10.00"), 3)}


def test_unknown_slot_keeps_revenue_with_null_order(lines):
    got = {r["time_slot"]: (r["slot_order"], r["revenue"]) for r in B.revenue_by_time_slot(lines).collect()}
    assert got == {"Morning": (1, Decimal("85.00")), "Afternoon": (2, Decimal("20.00")),
                   "Evening": (3, Decimal("16.00")), "Late": (None, Decimal("4.00"))}


def test_peak_hour_tie_goes_to_earliest(lines):
    r = B.peak_hour(lines).first()
    assert (r["hour"], r["label"], r["revenue"]) == (8, "08:00", Decimal("30.00"))


def test_medians(lines):
    r = P.product_medians(PR.product_rollup(lines)).first()
    assert (r["median_units"], r["median_revenue"]) == (3.0, 10.0)


def test_top_lists_cut_ties(lines):
    products = PR.product_rollup(lines)
    assert [r["product_id"] for r in PR.top_by_revenue(products, 3).orderBy("position").collect()] == [1, 2, 3]
    assert [r["product_id"] for r in PR.top_by_volume(products, 1).collect()] == [1]
    bottom = PR.bottom_revenue_total(products, 2).first()
    assert (bottom["products"], bottom["revenue"]) == (2, Decimal("10.00"))


def test_pareto_exact_hit_still_adds_one(lines):
    products = PR.product_rollup(lines)
    r = P.products_to_reach_share(products).first()
    assert (r["needed"], r["products"]) == (4, 6)
    t = P.top_fraction_share(products).first()
    assert (t["k"], t["share"]) == (1, 0.5)


def test_search_keeps_ranks(lines, master):
    found = PR.search_products(PR.product_performance(lines, master), "^CHAI").collect()
    assert sorted((r["product_id"], r["revenue_rank"]) for r in found) == [(2, 2), (5, 4)]


def test_unlabelled_products_count_nowhere(lines, master):
    products = PR.product_rollup(lines)
    by_class = B.revenue_by_abc_class(products, master).agg(F.sum("revenue")).first()[0]
    assert by_class == Decimal("96.00")
    counts = {r["segment"]: r["products"] for r in P.segment_counts(products, master).collect()}
    assert counts == {"Hero": 2, "Premium": 2, "Long Tail": 1, "Underperforming": 0}


def test_empty_selection_gives_empty_tables_and_zero_kpis(lines, master):
    none = filter_sales(lines, Selection(stores=[]))
    assert PR.product_performance(none, master).count() == 0
    k = B.sales_kpis(none).first()
    assert (k["total_revenue"], k["products"], k["lines"], k["units"], k["avg_order_value"]) == (0, 0, 0, 0, 0.0)
    s = B.executive_summary(none).first()
    assert s["top_category"] is None and s["peak_hour"] is None and s["median_units"] == 0.0
    assert P.portfolio_summary(PR.product_rollup(none), master).first()["products_to_80"] == 0


def test_selection_is_exact_and_case_sensitive(lines):
    assert filter_sales(lines, Selection(stores=["quayside"])).count() == 0
    assert filter_sales(lines, Selection(stores=["Quayside"], categories=["Coffee"])).count() == 2
