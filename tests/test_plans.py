"""Physical plans: filters reach the scan, no Python evaluation, ordering runs in parallel when large."""

from pyspark.sql import functions as F

from tillsight.operators import ingest as I
from tillsight.operators import products as PR
from tillsight.operators.ordering import Order, ordered_stats
from tillsight.operators.repairs import rejected_lines
from tillsight.operators.selection import Selection, filter_sales
from tillsight.sources import TableSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_on_clean_table_is_pushed_to_the_scan(spark, small, tmp_path):
    out = str(tmp_path / "clean")
    I.write_sale_lines(I.sale_lines(TableSet(spark, small).receipt_lines()), out, files_per_month=2)
    clean = I.read_sale_lines(spark, out)
    sel = filter_sales(clean, Selection(categories=["Bakehouse"])).where(F.col("sale_month") == "2025-03")
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "product_category" in plan
    assert "PartitionFilters" in plan


def test_no_python_in_product_performance(spark, small):
    t = TableSet(spark, small)
    perf = PR.product_performance(I.sale_lines(t.receipt_lines()), t.product_master())
    plan = _plan(perf)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_copy_uses_group_limit_before_the_shuffle(spark, small):
    plan = _plan(I.dedupe_receipt_lines(TableSet(spark, small).receipt_lines()))
    assert "WindowGroupLimit" in plan


def _below_the_only_shuffle(df) -> str:
    above, below = _plan(df).split("Exchange ")
    assert "Window" in above
    return below


def test_first_copies_are_sorted_after_the_shuffle_only(spark, small):
    raw = TableSet(spark, small).receipt_lines()
    assert "Sort" not in _below_the_only_shuffle(I.dedupe_receipt_lines(raw))
    assert "Sort" not in _below_the_only_shuffle(filter_sales(I.sale_lines(raw), Selection()))


def test_rejected_lines_are_sorted_after_the_shuffle_only(spark, small):
    assert "Sort" not in _below_the_only_shuffle(rejected_lines(TableSet(spark, small).receipt_lines()))


def test_sale_lines_are_written_from_the_shuffle_that_found_them(spark, small):
    lines = I.spread_by_month(I.sale_lines(TableSet(spark, small).receipt_lines()))
    lines.collect()
    assert _plan(lines).split("== Initial Plan ==")[0].count("Exchange ") == 1


def test_large_ordering_windows_rows_by_bucket(spark):
    df = spark.range(0, 20_000).select(F.col("id"), (F.col("id") % 97).alias("v"))
    out = ordered_stats(df, Order.of(("v", True), "id"), position="p", rows_per_bucket=2_000)
    out.collect()
    plan = _plan(out)
    # Rows are windowed per bucket; only the bounded per-bucket summaries meet in one task.
    assert "hashpartitioning(_bk" in plan
    assert out.select("p").distinct().count() == 20_000
