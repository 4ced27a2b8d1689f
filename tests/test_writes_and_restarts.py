"""Jobs that write tables: reruns and restarts neither lose nor repeat a line."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillsight.operators import ingest as I
from tillsight.operators import products as PR
from tillsight.operators import summaries as SU
from tillsight.sources import TableSet, export_csv, read_table
from tillsight.streaming import feed as S
from tests.compare import rows_of


@pytest.fixture(scope="module")
def raw(spark, small):
    return TableSet(spark, small).receipt_lines().cache()


def test_clean_table_rerun_publishes_one_complete_version(spark, raw, tmp_path):
    root = str(tmp_path / "clean")
    lines = I.sale_lines(raw)
    first = I.write_sale_lines(lines, root, files_per_month=4)
    second = I.write_sale_lines(lines, root, files_per_month=4)
    assert first != second and os.path.isdir(first)
    back = I.read_sale_lines(spark, root)
    assert back.count() == lines.count()
    assert back.select("transaction_id", "line_no").distinct().count() == back.count()
    assert {r[0] for r in back.select("sale_month").distinct().collect()} == {
        r[0] for r in lines.select(F.date_format("transaction_ts", "yyyy-MM")).distinct().collect()}


def test_unfinished_version_is_never_read(spark, raw, tmp_path):
    root = str(tmp_path / "summary")
    SU.write_summary(SU.build_store_summary(I.sale_lines(raw)), root)
    # A folder without a commit marker stands for a write that stopped half way.
    spark.range(3).write.parquet(os.path.join(root, "99999999T000000000000.deadbeef0000"))
    assert SU.read_summary(spark, root).columns[0] == "store_id"


def test_daily_merge_with_restart_equals_rebuild(spark, raw, tmp_path):
    days = SU.received_days(raw)
    root = str(tmp_path / "totals")
    first = SU.ProductTotalsStore(spark, root)
    SU.merge_received_days(first, raw, days[:12], days_per_merge=1)
    # A second store object on the same folder stands for a restart after a stop.
    again = SU.ProductTotalsStore(spark, root)
    assert again.merge(days[:10], raw) is False
    SU.merge_received_days(again, raw, days, days_per_merge=60)
    got = again.current().select(*PR.KEYS, "total_revenue", "total_qty", "transaction_count")
    want = PR.product_rollup(I.sale_lines(raw)).select(*PR.KEYS, "revenue", "units", "transactions")
    assert rows_of(got.collect()) == rows_of(want.collect())


def _write_chunk(df, path, stamp):
    """Append one feed file and date it, so the stream takes files in arrival order."""
    before = set(os.listdir(path)) if os.path.isdir(path) else set()
    df.coalesce(1).write.mode("append").parquet(path)
    for f in set(os.listdir(path)) - before:
        if f.endswith(".parquet"):
            os.utime(os.path.join(path, f), (stamp, stamp))


def test_stream_ingest_resumes_and_drops_late_copies(spark, raw, tmp_path):
    feed = str(tmp_path / "feed")
    work = str(tmp_path / "work")
    cut1, cut2 = dt.datetime(2025, 5, 1), dt.datetime(2025, 9, 1)
    part1 = raw.where(F.col("received_ts") < cut1)
    part2 = raw.where((F.col("received_ts") >= cut1) & (F.col("received_ts") < cut2))
    # Made-up re-sent copies: lines of the first period arriving again in the last one.
    resent = part1.where(F.col("transaction_ts").isNotNull() & F.col("unit_price").isNotNull()).limit(7) \
        .withColumn("received_ts", F.col("received_ts") + F.expr("INTERVAL 200 DAYS"))
    part3 = raw.where(F.col("received_ts") >= cut2).unionByName(resent)
    _write_chunk(part1, feed, 1_600_000_000)
    _write_chunk(part2, feed, 1_600_000_100)
    S.IngestStream(spark, work).run(feed, max_files_per_trigger=1)
    _write_chunk(part3, feed, 1_600_000_200)
    job = S.IngestStream(spark, work)
    job.run(feed, max_files_per_trigger=1)
    got = job.result()
    want = I.sale_lines(raw)
    assert rows_of(got.collect()) == rows_of(want.collect())
    quarantined = job.quarantined().count()
    assert quarantined == raw.where(~I.is_valid()).count()


def test_stream_product_rollup_equals_batch(spark, raw, tmp_path):
    feed = str(tmp_path / "feed")
    _write_chunk(raw.where(F.col("received_ts") < dt.datetime(2025, 7, 1)), feed, 1_600_000_000)
    _write_chunk(raw.where(F.col("received_ts") >= dt.datetime(2025, 7, 1)), feed, 1_600_000_100)
    job = S.ProductRollupStream(spark, str(tmp_path / "work"))
    job.run(feed, max_files_per_trigger=1)
    want = PR.product_rollup(I.sale_lines(raw))
    assert rows_of(job.result().collect()) == rows_of(want.collect())


def test_csv_round_trip(spark, tmp_path):
    # Made-up names with quotes, commas, edge spaces, a null and a non-ASCII sign.
    rows = [(1, 'Say "hi", friend', "  padded  ", None), (2, "Δ Rank", "plain", "x")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    path = str(tmp_path / "out")
    export_csv(df, path, single_file=True)
    back = read_table(spark, path, df.schema, fmt="csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_streams_over_an_empty_feed_give_empty_results(spark, raw, tmp_path):
    feed = str(tmp_path / "feed")
    _write_chunk(raw.limit(0), feed, 1_600_000_000)
    for cls in (S.IngestStream, S.LateLinesStream, S.StoreHourlyRevenueStream, S.DailyStoreSlotRevenueStream,
                S.ProductRollupStream, S.TopProductsStream):
        job = cls(spark, str(tmp_path / cls.__name__))
        job.run(feed)
        assert job.result().count() == 0
    kpis = S.SalesKpiStream(spark, str(tmp_path / "kpis"))
    kpis.run(feed)
    row = kpis.result().first()
    assert (row["total_revenue"], row["products"], row["lines"], row["units"], row["avg_order_value"]) == (
        0, 0, 0, 0, 0.0)


def test_drilldown_exports_and_reads_back(spark, raw, small, tmp_path):
    t = TableSet(spark, small)
    perf = PR.product_performance(I.sale_lines(raw), t.product_master())
    table = PR.drilldown_table(PR.search_products(perf, "^house"))
    path = str(tmp_path / "export")
    export_csv(table, path, single_file=True)
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert back.columns == [label for _, label in PR.DRILLDOWN_COLUMNS]
    assert back.count() == table.count() > 0
    names = sorted(r["Product"] for r in back.collect())
    assert names == sorted(r["Product"] for r in table.collect())
