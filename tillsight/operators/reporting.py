"""Publishing the tables of the dashboard as one set, so that readers never see two states at once."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.constants import PRODUCT_KEYS
from tillsight.functions import money_sum
from tillsight.operators.ingest import sale_lines, spread_by_month
from tillsight.operators.summaries import build_product_summary, build_store_summary
from tillsight.sources.sinks import write_table
from tillsight.sources.versions import Versions, time_sequence

TABLES = ("sale_lines", "product_summary", "store_summary")
#: Columns that a sale line needs to enter each summary.
GROUPING_KEYS = {"product_summary": PRODUCT_KEYS, "store_summary": ("store_location",)}

COVERAGE = ("table_name string, table_rows bigint, transaction_count bigint, total_qty bigint, total_revenue decimal(38,2), "
            "missing_lines bigint, missing_revenue decimal(38,2)")


class TotalsDiffer(Exception):
    """A summary does not add up to the sale lines it was built from."""


def coverage(lines: DataFrame, summaries: dict[str, DataFrame]) -> list[tuple]:
    """Per table: its name and rows, the lines, units and revenue it covers, and the lines and revenue it leaves out.

    What a summary covers comes from its own rows; what it leaves out from ``lines``, whose
    grouping key is null there.
    """
    every, nothing = F.lit(True), F.lit(False)
    unnamed = {"sale_lines": nothing} | {t: reduce(Column.__or__, [F.col(k).isNull() for k in GROUPING_KEYS[t]]) for t in summaries}

    def lines_where(which: Column) -> list[Column]:
        return [F.count_if(which), money_sum(F.when(which, F.col("revenue")))]

    found = lines.agg(_units("transaction_qty"), *lines_where(every), *[c for which in unnamed.values() for c in lines_where(which)]).first()
    out = [("sale_lines", found[1], found[1], found[0], found[2], *found[3:5])]
    for n, (table, summary) in enumerate(summaries.items(), 1):
        covered = summary.agg(F.count("*"), _units("transaction_count"), _units("total_qty"), money_sum("total_revenue")).first()
        out.append((table, *covered, *found[3 + 2 * n: 5 + 2 * n]))
    return out


def _units(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def publish_reporting_tables(raw: DataFrame, root: str, files_per_month: int | None = None) -> DataFrame:
    """Build the clean sale lines and both summaries as one new version under ``root``; returns their coverage.

    All three tables are written into the version's folder and checked against each other; only
    then one marker commits them together. A stop or a failed check before it leaves readers with
    the previous set. Raises ``TotalsDiffer`` if a summary and the lines it leaves out do not add
    up to all lines.
    """
    spark = raw.sparkSession
    versions = Versions(spark, root)
    name = versions.name(time_sequence())
    folder = os.path.join(root, name)
    write_table(spread_by_month(sale_lines(raw), files_per_month), os.path.join(folder, "sale_lines"), ("sale_month",))
    lines = spark.read.parquet(os.path.join(folder, "sale_lines"))
    for table, build in (("product_summary", build_product_summary), ("store_summary", build_store_summary)):
        write_table(build(lines), os.path.join(folder, table))
    report = coverage(lines, {t: spark.read.parquet(os.path.join(folder, t)) for t in TABLES[1:]})
    sums = {(lines + missing, revenue + left_out) for _, _, lines, _, revenue, missing, left_out in report}
    if len(sums) != 1:
        raise TotalsDiffer(f"tables cover different lines or revenue: {sorted(sums)}")
    write_table(spark.createDataFrame(report, COVERAGE).coalesce(1), os.path.join(folder, "coverage"))
    versions.commit(name)
    return spark.read.parquet(os.path.join(folder, "coverage"))


def read_reporting_tables(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """All tables of the latest complete set under ``root``."""
    name = Versions(spark, root).latest()
    if name is None:
        return None
    found = {t: spark.read.parquet(os.path.join(root, name, t)) for t in (*TABLES, "coverage")}
    found["sale_lines"] = found["sale_lines"].drop("sale_month")
    return found
