"""Hand-worked lines for jobs whose rules are easy to get subtly wrong."""

import datetime as dt
from decimal import Decimal

import pytest

from tillsight.operators import baskets, breakdowns, quality
from tillsight.operators.ordering import Order, ordered_stats
from tillsight.plans import jobs
from tillsight.sources import read_receipt_lines
from tillsight.sources.versions import read_published
from tillsight.streaming.feed import _within

LINE = ("transaction_id long, store_id long, store_location string, product_id long, unit_price decimal(10,2), revenue decimal(38,2), "
        "transaction_ts timestamp_ntz, received_ts timestamp_ntz")


def line(n, day, price="2.00", delay=0.0, store=1, name="Dock", product=7):
    sold = dt.datetime(2025, 1, 1, 9) + dt.timedelta(days=day)
    return n, store, name, product, Decimal(price), Decimal(price), sold, sold + dt.timedelta(seconds=delay)


def test_null_groups_stay_on_both_ordering_paths(spark):
    rows = spark.createDataFrame([(None if i % 2 else "a", i) for i in range(40)], "g string, x int")
    for size in (1000, 4):
        got = ordered_stats(rows, Order.of(("x", False)), partition_by=["g"], position="p", rows_per_bucket=size).collect()
        assert sorted((r.x, r.p) for r in got) == [(i, i // 2 + 1) for i in range(40)]


def test_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1,)], "transaction_id long").write.parquet(str(tmp_path / "feed"))
    with pytest.raises(ValueError, match="unit_price"):
        read_receipt_lines(spark, str(tmp_path / "feed"))


def test_delays_count_fractions_of_a_second(spark):
    lines = spark.createDataFrame([line(1, 0, delay=3600.0), line(2, 0, delay=3600.5), line(3, 0, delay=40 * 86400.0), line(4, 0, delay=40 * 86400.5)], LINE)
    row = quality.late_line_report(lines.where("transaction_id < 3")).first()
    assert (row.lines, row.late_lines, row.late_revenue, row.max_delay_seconds) == (2, 1, Decimal("2.00"), 3600)
    assert [r.transaction_id for r in _within(40 * 86400, lines).orderBy("transaction_id").collect()] == [1, 2, 3]


def test_price_periods(spark):
    lines = spark.createDataFrame([line(1, 0), line(2, 0), line(3, 5), line(4, 6, "3.00"), line(5, 7), line(6, 7, "3.00"), line(7, 9)], LINE)
    got = {(str(r.unit_price), r.first_date.day, r.last_date.day, r.lines) for r in quality.product_price_changes(lines).collect()}
    assert got == {("2.00", 1, 6, 3), ("3.00", 7, 8, 2), ("2.00", 8, 10, 2)}


def test_weeks_start_on_monday(spark):
    lines = spark.createDataFrame([line(1, 0), line(2, 4), line(3, 5), line(4, 0, name=None)], LINE)  # Wednesday, Sunday, Monday
    got = {(r.week_start, r.lines) for r in breakdowns.revenue_by_week(lines).collect()}
    assert got == {(dt.date(2024, 12, 30), 2), (dt.date(2025, 1, 6), 1)}


def test_store_comparison(spark):
    lines = spark.createDataFrame([line(1, 0), line(2, 0, name="Dook"), line(3, 0, store=2, name=None), line(4, 0, store=9)], LINE)
    stores = spark.createDataFrame([(1, "Dock"), (2, "Pier"), (3, "Quay")], "store_id long, store_location string")
    got = {r.store_id: (r.summary_names, r.transaction_count, r.unnamed_lines, r.status) for r in quality.store_summary_vs_master(lines, stores).collect()}
    assert got == {1: (2, 2, 0, "name_differs"), 2: (0, 0, 1, "ok"), 3: (0, 0, 0, "no_lines"), 9: (1, 1, 0, "unknown_store")}


def test_jobs_publish_one_complete_version_per_run(spark, small, tmp_path):
    for job, part in ((jobs.ingest_receipt_lines, "sale_lines"), (jobs.build_store_summary, "")):
        out = str(tmp_path / job.__name__)
        first, second = job(spark, small, out).count(), job(spark, small, out).count()
        assert first == second == read_published(spark, f"{out}/{part}".rstrip("/")).count() > 0
    assert read_published(spark, str(tmp_path / "ingest_receipt_lines/quarantine")).where("reason is null").isEmpty()
    report = str(tmp_path / "report")
    assert jobs.load_product_master(spark, small, report).count() > 0 and read_published(spark, report).isEmpty()


def test_exported_table_reads_back_as_it_was(spark, small):
    exported, table = (sorted(map(tuple, f(spark, small).collect()), key=str) for f in (jobs.export_product_table, jobs.drilldown_table))
    assert exported == table


def test_products_on_one_receipt(spark):
    rows = [(1, 7, 1), (1, 8, 2), (1, 8, 1), (2, 7, 1), (2, 8, 1), (2, 9, 1), (3, 7, 1), (4, 9, 1), (4, 7, -1), (5, None, 1), (5, 8, 0)]
    lines = spark.createDataFrame(rows, "transaction_id long, product_id long, transaction_qty long")
    got = {tuple(r) for r in baskets.products_bought_together(lines).collect()}
    assert got == {(7, 8, 2, 3, 2, 2 * 4 / 6), (7, 9, 1, 3, 2, 4 / 6), (8, 9, 1, 2, 2, 1.0)}
