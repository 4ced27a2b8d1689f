"""Streams over a small feed of made-up till lines, against totals worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillsight import schemas
from tillsight.constants import LATENESS_ALLOWANCE_SECONDS, LINE_KEYS, PRODUCT_KEYS
from tillsight.operators.ingest import SALE_COLUMNS
from tillsight.streaming import feed as S
from tillsight.streaming.tables import MonthlyKeys, SummedTable

DAY = dt.datetime(2025, 3, 30)


def sale(n, hours, price, qty=1, product=1, store=1, late=0.0):
    """A made-up line of receipt ``n``, sold ``hours`` after ``DAY`` and received ``late`` seconds after the sale."""
    sold = DAY + dt.timedelta(hours=hours)
    row = dict(transaction_id=n, line_no=1, transaction_ts=sold, received_ts=sold + dt.timedelta(seconds=late), store_id=store,
               store_location="Dock", product_id=product, transaction_qty=qty, unit_price=Decimal(price),
               product_category="Tea", product_type="Green", product_detail=f"Tea {product}")
    return tuple(row.get(f.name) for f in schemas.RECEIPT_LINES.fields)


BATCHES = [
    [sale(1, 9.0, "2.00", qty=2), sale(2, 9.5, "3.00", product=2), sale(3, 13, "1.50")],
    # Line 1 again; one exactly an hour late; one half a second later than that.
    [sale(1, 9.0, "2.00", qty=2, late=90_000), sale(4, 9.9, "5.00", late=3600), sale(5, 33, "4.00", product=2, late=3600.5)],
    # Forty days late to the second, and half a second more.
    [sale(6, 9.1, "7.00", late=LATENESS_ALLOWANCE_SECONDS), sale(7, 9.1, "9.00", late=LATENESS_ALLOWANCE_SECONDS + 0.5)],
]


def add_file(spark, feed, number):
    spark.createDataFrame(BATCHES[number], schemas.RECEIPT_LINES).coalesce(1).write.mode("append").parquet(feed)
    for f in os.listdir(feed):
        path = os.path.join(feed, f)
        if f.endswith(".parquet") and os.path.getmtime(path) > 1_700_000_000:
            os.utime(path, (1_600_000_000 + number, 1_600_000_000 + number))


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed") / "lines")
    for number in range(len(BATCHES)):
        add_file(spark, path, number)
    return path


def run(spark, job_class, feed, path, **options):
    job = job_class(spark, str(path), **options)
    job.run(feed, max_files_per_trigger=1)
    return job.result().collect()


def test_late_lines(spark, feed, tmp_path):
    got = run(spark, S.LateLinesStream, feed, tmp_path)
    assert sorted((r.transaction_id, r.delay_seconds) for r in got) == [(5, 3600), (6, 3_456_000), (7, 3_456_000)]


def test_hourly_revenue(spark, feed, tmp_path):
    got = run(spark, S.StoreHourlyRevenueStream, feed, tmp_path, allowance_seconds=LATENESS_ALLOWANCE_SECONDS)
    assert sorted((r.window_start, r.revenue, r.lines) for r in got) == [
        (DAY.replace(hour=9), Decimal("19.00"), 4), (DAY.replace(hour=13), Decimal("1.50"), 1),
        (DAY.replace(day=31, hour=9), Decimal("4.00"), 1)]


def test_daily_slot_revenue(spark, feed, tmp_path):
    got = run(spark, S.DailyStoreSlotRevenueStream, feed, tmp_path, allowance_seconds=LATENESS_ALLOWANCE_SECONDS)
    by_day = {}
    for r in got:
        by_day[r.sale_date.day] = by_day.get(r.sale_date.day, 0) + r.revenue
    assert by_day == {30: Decimal("20.50"), 31: Decimal("4.00")} and sum(r.lines for r in got) == 6


def test_top_products(spark, feed, tmp_path):
    got = run(spark, S.TopProductsStream, feed, tmp_path)
    assert [(r.position, r.product_id, r.revenue, r.units) for r in sorted(got)] == [
        (1, 1, Decimal("26.50"), 6), (2, 2, Decimal("7.00"), 2)]


@pytest.mark.parametrize("job_class, columns", [
    (S.StoreHourlyRevenueStream, {"store_id", "revenue"}),
    (S.DailyStoreSlotRevenueStream, {"store_id", "time_slot", "revenue"}),
    (S.LateLinesStream, {"store_id", "revenue"}),
    (S.SalesKpiStream, {"product_id", "transaction_qty", "revenue"}),
    (S.ProductRollupStream, {*PRODUCT_KEYS, "transaction_qty", "revenue"}),
    (S.TopProductsStream, {*PRODUCT_KEYS, "transaction_qty", "revenue"}),
    (S.IngestStream, set(SALE_COLUMNS))])
def test_batches_carry_only_what_the_sinks_read(spark, tmp_path, job_class, columns):
    processor = S.FeedProcessor(spark, str(tmp_path / "state"), job_class(spark, str(tmp_path)).sinks())
    assert set(processor.columns) == columns | {*LINE_KEYS, "transaction_ts", "received_ts"}


def test_totals_survive_a_stop_between_commits(spark, feed, tmp_path, monkeypatch):
    commit = S.SeenLines.commit

    def stop(self, batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped")
        commit(self, batch_id)

    monkeypatch.setattr(S.SeenLines, "commit", stop)
    with pytest.raises(Exception, match="stopped"):
        run(spark, S.SalesKpiStream, feed, tmp_path)
    monkeypatch.setattr(S.SeenLines, "commit", commit)
    (got,) = run(spark, S.SalesKpiStream, feed, tmp_path)
    assert (got.total_revenue, got.products, got.lines, got.units) == (Decimal("33.50"), 2, 7, 8)


def test_seen_keys_are_gathered_and_forgotten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MonthlyKeys, "FOLDERS", 2)
    table = MonthlyKeys(spark, str(tmp_path), ["k"])
    for batch in range(4):
        table.write(spark.createDataFrame([(batch, "2025-01")], "k int, month string"), ["2025-01"], batch)
        table.commit(batch)
    again = MonthlyKeys(spark, str(tmp_path), ["k"])
    assert sorted(r.k for r in again.read(["2025-01"], before=4).collect()) == [0, 1, 2, 3]
    assert len(again.batches.latest_content()["2025-01"]) == 2
    again.write(spark.createDataFrame([(9, "2025-04")], "k int, month string"), ["2025-04"], 4, first_month="2025-02")
    again.commit(4)
    assert again.read(["2025-01"], before=5) is None


def test_sums_are_gathered_and_unfinished_batches_ignored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SummedTable, "FOLDERS", 3)
    table = SummedTable(spark, str(tmp_path), ["k"], ["n"])
    assert table.read() is None
    for batch in range(8):
        table.add(spark.createDataFrame([(0, 1), (batch, 10)], "k int, n long"), batch)
        table.commit(batch)
    table.add(spark.createDataFrame([(0, 100)], "k int, n long"), 8)  # never committed
    again = SummedTable(spark, str(tmp_path), ["k"], ["n"])
    assert {r.k: r.n for r in again.read().collect()} == {0: 18, **{k: 10 for k in range(1, 8)}}
    assert table.read(with_pending=True).where("k = 0").first().n == 118
    assert len(again.batches.latest_content()["folders"]) <= 3
