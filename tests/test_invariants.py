"""Laws the analyses obey whatever the data: shares add up, breakdowns reconcile with the
KPIs, and neither partitioning nor bucketing changes a result."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of
from tillsight.operators import breakdowns as B
from tillsight.operators import products as PR
from tillsight.operators.ingest import sale_lines
from tillsight.operators.ordering import Order, ordered_stats
from tillsight.sources import TableSet


def _lines(spark, folder):
    return sale_lines(TableSet(spark, folder).receipt_lines())


def test_shares_add_to_one_and_running_share_ends_at_one(spark, small):
    products = PR.product_rollup(_lines(spark, small))
    assert abs(PR.revenue_share(products).agg(F.sum("revenue_pct")).first()[0] - 1.0) < 1e-9
    cum = PR.cumulative_revenue_share(products)
    last = cum.orderBy(F.col("cum_revenue").desc()).first()
    total = products.agg(F.sum("revenue")).first()[0]
    assert cum.agg(F.max("cum_revenue")).first()[0] == total
    assert abs(last["cum_revenue_pct"] - 1.0) < 1e-12


def test_breakdowns_reconcile_with_kpis(spark, small):
    lines = _lines(spark, small)
    total = B.sales_kpis(lines).first()["total_revenue"]
    assert B.revenue_by_hour(lines).agg(F.sum("revenue")).first()[0] == total
    assert B.revenue_by_time_slot(lines).agg(F.sum("revenue")).first()[0] == total
    by_store = B.revenue_by_store(lines).agg(F.sum("revenue")).first()[0]
    unnamed = lines.where(F.col("store_location").isNull()).agg(F.sum("revenue")).first()[0] or 0
    assert by_store + unnamed == total


def test_partitioning_changes_nothing(spark, small):
    t = TableSet(spark, small)
    lines = _lines(spark, small)
    a = PR.product_performance(lines.repartition(3), t.product_master()).collect()
    b = PR.product_performance(lines.repartition(17, "product_id"), t.product_master()).collect()
    assert rows_of(a) == rows_of(b)


values = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-5, 40)),  # (group, revenue in whole units)
    min_size=0, max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(values=values, per_bucket=st.sampled_from([2, 5, 1000]))
def test_ordering_matches_brute_force(spark, values, per_bucket):
    rows = [(f"g{g}", i, Decimal(r)) for i, (g, r) in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, id long, revenue decimal(38,2)")
    got = ordered_stats(df, Order.of(("revenue", True), "id"), partition_by=["g"], position="pos",
                        dense_rank="rank", running_sum=("cum", "revenue"), rows_per_bucket=per_bucket)
    got = {r["id"]: (r["pos"], r["rank"], r["cum"]) for r in got.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        distinct = sorted({r[2] for r in members}, reverse=True)
        running = Decimal(0)
        for pos, (_, i, rev) in enumerate(members, start=1):
            running += rev
            want[i] = (pos, distinct.index(rev) + 1, running)
    assert got == want
