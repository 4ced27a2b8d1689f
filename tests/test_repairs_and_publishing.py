"""Hand-worked lines for repairs, price checks and sessions, and stops while tables are published."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tillsight import schemas
from tillsight.operators import baskets, prices, repairs, reporting, sessions
from tillsight.operators import ingest as I
from tillsight.operators import summaries as SU
from tillsight.operators.ordering import Order, last_known
from tillsight.plans import jobs
from tillsight.sources import TableSet, read_table
from tillsight.sources.versions import read_published

DAY = dt.datetime(2025, 3, 1)


def line(receipt, number, hours, product, price, received=None, qty=1, store=1):
    """A made-up till line, sold and received so many hours after the first of March."""
    sold = None if hours is None else DAY + dt.timedelta(hours=hours)
    arrived = DAY + dt.timedelta(hours=hours or 0 if received is None else received)
    return receipt, number, sold, store, "Dock", product, "Tea", "Tea", "Leaf", qty, price and Decimal(price), None, arrived


@pytest.mark.parametrize("rows_per_bucket", [500_000, 2])
def test_repairs_take_the_last_known_price(spark, rows_per_bucket):
    raw = spark.createDataFrame([
        line(1, 1, 1, 7, "2.00"), line(2, 1, 5, 7, "3.00"), line(2, 2, 5, 7, "3.50"), line(9, 1, 9, 7, "4.00"), line(3, 1, 2, 8, "9.00"),
        line(4, 1, 4, 7, None),  # before the price change
        line(5, 1, 5, 7, None),  # at the moment of two sales: the larger line counts
        line(6, 1, 0.5, 7, None),  # before the first sale
        line(7, 1, None, 7, None), line(7, 2, 8, 8, "9.00"),  # sale time from the receipt, then the price of that time
        line(8, 1, None, 7, "1.00"),  # no other line on the receipt
        line(10, 1, 3, None, None),  # no product
        line(11, 1, 3, 7, None, received=3), line(11, 1, 3, 7, "2.00", received=30),  # a later copy is whole
    ], schemas.RECEIPT_LINES)
    lines = I.sale_lines(raw)
    got = {(r.transaction_id, r.line_no): (r.unit_price and str(r.unit_price), r.repaired, r.time_slot) for r in repairs.repair_rejected_lines(raw, lines).collect()}
    assert got == {(4, 1): ("2.00", True, "Night"), (5, 1): ("3.50", True, "Morning"), (6, 1): (None, False, "Night"), (7, 1): ("3.50", True, "Morning"),
                   (8, 1): ("1.00", False, None), (10, 1): (None, False, "Night")}
    wanted = repairs.rejected_lines(raw).where("transaction_ts is not null and product_id is not null")
    found = repairs.last_prices(wanted, lines, rows_per_bucket).collect()
    assert {(r.transaction_id, str(r.price)) for r in found} == {(4, "2.00"), (5, "3.50")}


def test_last_known_value_crosses_ranges(spark):
    rows = [(g, i, i if i % 50 == 7 else None) for g in ("a", "b", None) for i in range(300)]
    frame = spark.createDataFrame(rows, "g string, i int, x int")
    for size in (1000, 20):
        got = {(r.g, r.i): r.known for r in last_known(frame, "x", Order.of("i"), "known", partition_by=["g"], rows_per_bucket=size).collect()}
        assert got == {(g, i): None if i < 7 else (i - 7) // 50 * 50 + 7 for g, i, _ in rows}


def test_repairs_are_published_once_with_reasons(spark, small, tmp_path):
    out = str(tmp_path / "repairs")
    first, second = (rows_of(jobs.repair_rejected_lines(spark, small, out).collect()) for _ in range(2))
    repaired, left = read_published(spark, f"{out}/repaired"), read_published(spark, f"{out}/quarantine")
    assert first == second and repaired.count() + left.count() == len(first) > 0
    assert left.where("reason is null").isEmpty() and repaired.where("not repaired").isEmpty()


def test_a_stop_between_two_tables_leaves_the_old_set(spark, small, tmp_path, monkeypatch):
    root, raw = str(tmp_path / "reports"), TableSet(spark, small).receipt_lines()
    assert reporting.read_reporting_tables(spark, root) is None
    half = raw.where("transaction_id % 2 = 0")
    reporting.publish_reporting_tables(half, root, 2)
    before = {t: rows_of(x.collect()) for t, x in reporting.read_reporting_tables(spark, root).items()}
    assert before["sale_lines"] == rows_of(I.sale_lines(half).collect())

    def stop(lines):
        raise KeyboardInterrupt

    monkeypatch.setattr(reporting, "build_store_summary", stop)
    with pytest.raises(KeyboardInterrupt):
        reporting.publish_reporting_tables(raw, root, 2)
    monkeypatch.setattr(reporting, "build_store_summary", lambda lines: SU.build_store_summary(lines.limit(5)))
    with pytest.raises(reporting.TotalsDiffer):
        reporting.publish_reporting_tables(raw, root, 2)
    assert {t: rows_of(x.collect()) for t, x in reporting.read_reporting_tables(spark, root).items()} == before
    monkeypatch.undo()
    report = rows_of(reporting.publish_reporting_tables(raw, root, 2).collect())
    assert rows_of(reporting.read_reporting_tables(spark, root)["coverage"].collect()) == report != before["coverage"]


def test_the_period_that_began_last_sets_the_price(spark):
    day = dt.date(2025, 3, 1)
    periods = [(1, 7, "2.00", -30, None), (2, 7, "1.50", 2, 4), (3, 7, "1.40", 2, 3), (4, 7, "5.00", 9, 8), (5, 8, "3.00", 0, 1)]
    price_list = spark.createDataFrame([(i, p, Decimal(x), day + dt.timedelta(a), b and day + dt.timedelta(b)) for i, p, x, a, b in periods], schemas.PRICE_LIST)
    lines = I.sale_lines(spark.createDataFrame([line(n, 1, 24 * n, p, "2.00") for p, ns in ((7, range(7)), (8, (10, 11, 12)), (9, (20,))) for n in ns], schemas.RECEIPT_LINES))
    lines = lines.unionByName(lines.where("transaction_id = 10").withColumn("transaction_ts", F.lit(DAY).cast("timestamp_ntz")))
    audit = prices.price_audit(lines, spark.createDataFrame([], schemas.DELIVERY_LINES), price_list)
    got = {(r.product_id, r.sale_date.day): (r.list_price and str(r.list_price), r.difference and str(r.difference)) for r in audit.collect()}
    nothing = (None, None)
    assert got == {(7, 3): ("1.40", "0.60"), (7, 4): ("1.40", "0.60"), (7, 5): ("1.50", "0.50"), (8, 1): ("3.00", "-1.00"), (8, 11): nothing, (8, 12): nothing,
                   (8, 13): nothing, (9, 21): nothing}
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_sessions_cross_midnight(spark):
    sold = [(1, 20), (1, 23), (1, 23), (1, 25.5), (1, 28.5), (1, 28.5 + 2.9999), (2, 20)]  # store and hour; 3 hours part 20 from 23, and 25.5 from 28.5
    lines = I.sale_lines(spark.createDataFrame([line(n, 1, h, 7, "2.00", store=s) for n, (s, h) in enumerate(sold)], schemas.RECEIPT_LINES))
    got = {(r.store_id, (r.session_start - DAY).total_seconds() / 3600, r.lines, r.silent_seconds) for r in sessions.store_trading_sessions(lines).collect()}
    assert got == {(1, 20, 1, None), (1, 23, 3, 10800), (1, 28.5, 2, 10800), (2, 20, 1, None)}


def test_sets_of_an_empty_and_a_small_shop(spark):
    lines = I.sale_lines(spark.createDataFrame([line(r, p, 1, p, "1.00") for r in range(3) for p in range(1, 5 - r % 2)], schemas.RECEIPT_LINES))
    got = {(tuple(r.products), r.receipts, r.share) for r in baskets.frequent_product_sets(lines).collect()}
    assert got == {((1, 2, 3), 3, 1.0), ((1, 2, 3, 4), 2, 2 / 3), ((1, 2, 4), 2, 2 / 3), ((1, 3, 4), 2, 2 / 3), ((2, 3, 4), 2, 2 / 3)}
    assert baskets.frequent_product_sets(lines.limit(0)).isEmpty()


def test_copies_from_a_till_whose_clock_is_ahead_count_once(spark, tmp_path):
    first, again = line(1, 1, 30, 7, "2.00", received=1), line(1, 1, 30, 7, "2.00", received=60)
    raw = spark.createDataFrame([first, again, line(2, 1, 2, 7, "2.00")], schemas.RECEIPT_LINES)
    store = SU.ProductTotalsStore(spark, str(tmp_path / "totals"))
    assert [r.transaction_count for r in SU.merge_received_days(store, raw, SU.received_days(raw), 1).collect()] == [2]


def test_jobs_read_the_published_lines(spark, small, tmp_path):
    folder = str(tmp_path / "data")
    for name in ("receipt_lines", "product_master"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = rows_of(jobs.sales_kpis(spark, folder, categories=["Bakehouse"]).collect())
    jobs.ingest_receipt_lines(spark, folder, out=folder)
    after = jobs.sales_kpis(spark, folder, categories=["Bakehouse"])
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "EqualTo(product_category,Bakehouse)" in plan and rows_of(after.collect()) == before


def test_csv_files_without_line_breaks_are_split(spark, tmp_path):
    schema = schemas.T.StructType([schemas.T.StructField("a", schemas.T.StringType()), schemas.T.StructField("b", schemas.T.LongType())])
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    plain.write_text("a,b\n" + "".join(f'"x, ""{i}""",{i}\n' for i in range(20_000)))
    broken.write_text('a,b\n"one\ntwo",1\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_table(spark, str(plain), schema, "csv")
        assert rows.rdd.getNumPartitions() > 3 and rows.count() == rows.where("a = concat('x, \"', b, '\"')").count() == 20_000
        assert [tuple(r) for r in read_table(spark, str(broken), schema, "csv").collect()] == [("one\ntwo", 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
