"""Data-quality and change analyses: catalogue coverage, name conflicts, lateness, label drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import money_sum, money_zero

from tillsight.constants import LATE_THRESHOLD_SECONDS
from tillsight.operators.ordering import Order, ordered_stats
from tillsight.operators.products import KEYS
from tillsight.operators.summaries import build_product_summary


def wall_clock_seconds(start: str, end: str):
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), rounded down.

    The difference of two wall-clock timestamps is a day-time interval, taken
    apart field by field, so the session time zone (and its daylight-saving
    gaps) never enters.
    """
    d = F.col(end) - F.col(start)
    secs = (F.extract(F.lit("DAY"), d) * 86400 + F.extract(F.lit("HOUR"), d) * 3600
            + F.extract(F.lit("MINUTE"), d) * 60 + F.extract(F.lit("SECOND"), d))
    return F.floor(secs).cast("bigint")


def delay_seconds():
    """Whole seconds from sale to receipt, rounded down."""
    return wall_clock_seconds("transaction_ts", "received_ts")


def later_than(seconds: int):
    """Whether a line was received more than ``seconds`` after its sale, fractions of a second included."""
    return F.col("received_ts") > F.col("transaction_ts") + F.make_dt_interval(secs=F.lit(seconds))


def ntz_literal(value: dt.date | dt.datetime | str):
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def half_year_rank_change(lines: DataFrame, split: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Dense revenue rank of each product id in the halves before and from ``split``, and its move."""
    keyed = lines.where(F.col("product_id").isNotNull()).withColumn(
        "_half", F.when(F.col("transaction_ts") < ntz_literal(split), F.lit(1))
        .otherwise(F.lit(2)))
    per = keyed.groupBy("_half", "product_id").agg(
        money_sum("revenue").alias("revenue"))
    ranked = ordered_stats(per, Order.of(("revenue", True), "product_id"), partition_by=["_half"],
                           dense_rank="rank")
    wide = ranked.groupBy("product_id").agg(
        F.max(F.when(F.col("_half") == 1, F.col("revenue"))).alias("h1_revenue"),
        F.max(F.when(F.col("_half") == 2, F.col("revenue"))).alias("h2_revenue"),
        F.max(F.when(F.col("_half") == 1, F.col("rank"))).alias("h1_rank"),
        F.max(F.when(F.col("_half") == 2, F.col("rank"))).alias("h2_rank"),
    )
    return wide.select(
        "product_id",
        F.coalesce("h1_revenue", money_zero()).alias("h1_revenue"),
        F.coalesce("h2_revenue", money_zero()).alias("h2_revenue"),
        F.col("h1_rank").cast("bigint").alias("h1_rank"),
        F.col("h2_rank").cast("bigint").alias("h2_rank"),
        (F.col("h1_rank") - F.col("h2_rank")).cast("bigint").alias("rank_change"),
    )


def product_name_conflicts(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Product ids sold under two or more (detail, category, type) combinations.

    Two aggregations: per (id, combination), then per id. The first-seen detail
    is a ``min_by`` over (sale time, receipt, line), so no sort of the lines.
    """
    ids = lines.where(F.col("product_id").isNotNull())
    first_key = F.struct(
        F.col("transaction_ts").alias("ts"), F.col("transaction_id").alias("t"), F.col("line_no").alias("l"))
    combos = ids.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(first_key).alias("_first"),
    )
    complete = F.col("product_detail").isNotNull() & F.col("product_category").isNotNull() \
        & F.col("product_type").isNotNull()
    per_id = combos.groupBy("product_id").agg(
        F.count_if(complete).alias("variants"),
        F.sum("_n").alias("lines"),
        F.min_by("product_detail", F.col("_first")).alias("first_seen_detail"),
    ).where(F.col("variants") >= 2)
    return (
        per_id
        .join(master.select("product_id", F.col("product_detail").alias("master_detail")), "product_id", "left")
        .select("product_id", "variants", "lines", "first_seen_detail", "master_detail")
    )


def late_line_report(lines: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Per store and sale date: lines, late lines (delay above the threshold), their revenue, and the largest delay."""
    d = lines.withColumn("_delay", delay_seconds())
    late = later_than(threshold_seconds)
    return d.groupBy("store_id", F.to_date("transaction_ts").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        money_sum(F.when(late, F.col("revenue"))).alias("late_revenue"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def master_coverage(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Every product id on a sale line or in the master: sales, labels and a reconciliation status."""
    sold = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sold_lines"),
        money_sum("revenue").alias("revenue"),
    )
    m = master.select("product_id", F.lit(True).alias("_in"),
                      (F.col("abc_class").isNotNull() & F.col("segment").isNotNull()).alias("_lab"))
    j = sold.join(m, "product_id", "full_outer")
    in_master = F.coalesce(F.col("_in"), F.lit(False))
    sold_lines = F.coalesce(F.col("sold_lines"), F.lit(0)).cast("bigint")
    labelled = in_master & F.coalesce(F.col("_lab"), F.lit(False))
    status = (
        F.when(~in_master, F.lit("missing"))
        .when(sold_lines == 0, F.lit("unsold"))
        .when(~labelled, F.lit("unlabelled"))
        .otherwise(F.lit("ok"))
    )
    return j.select("product_id", in_master.alias("in_master"), sold_lines.alias("sold_lines"),
                    F.coalesce(F.col("revenue"), money_zero()).alias("revenue"), labelled.alias("labelled"),
                    status.alias("status"))


def live_vs_stored_labels(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Stored versus live ABC class and segment per product row, flagging rows whose labels moved."""
    live = build_product_summary(lines).select(*KEYS, F.col("abc_class").alias("live_abc"), F.col("segment").alias("live_segment"))
    stored = master.select("product_id", F.col("abc_class").alias("stored_abc"),
                           F.col("segment").alias("stored_segment"))
    j = live.join(stored, "product_id", "left")
    changed = (
        F.col("stored_abc").isNull() | F.col("stored_segment").isNull()
        | (F.col("stored_abc") != F.col("live_abc")) | (F.col("stored_segment") != F.col("live_segment"))
    )
    return j.select(*KEYS, "stored_abc", "live_abc", "stored_segment", "live_segment", changed.alias("changed"))


def store_summary_vs_master(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store id on a sale line or in the master: its names and totals in both, and how they compare.

    ``stores`` has cleaned names. The status is the first that applies: 'unknown_store' (not in the
    master), 'no_lines', 'name_differs' (a name on the lines is not exactly the master's), 'ok'.
    """
    name = F.col("store_location")
    rows = lines.groupBy("store_id", name).agg(F.count("*").alias("n"), money_sum("revenue").alias("revenue"))
    per = rows.groupBy("store_id").agg(
        F.count(name).alias("summary_names"), F.min(name).alias("_first"), F.max(name).alias("_last"),
        F.sum(F.when(name.isNotNull(), F.col("n"))).alias("_lines"), F.sum(F.when(name.isNotNull(), F.col("revenue"))).alias("_revenue"),
        F.sum(F.when(name.isNull(), F.col("n"))).alias("_unnamed"))
    known = stores.select("store_id", name.alias("master_location"), F.lit(True).alias("_known"))
    both = per.join(known, "store_id", "full_outer")
    count = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("summary_names", "_lines", "_unnamed")}
    same = F.col("_first").eqNullSafe(F.col("master_location")) & F.col("_last").eqNullSafe(F.col("master_location"))
    status = (F.when(F.col("_known").isNull(), "unknown_store").when(count["_lines"] + count["_unnamed"] == 0, "no_lines")
              .when((count["summary_names"] > 0) & ~same, "name_differs").otherwise("ok"))
    return both.select("store_id", "master_location", count["summary_names"].alias("summary_names"), count["_lines"].alias("transaction_count"),
                       F.coalesce("_revenue", money_zero()).cast("decimal(38,2)").alias("total_revenue"), count["_unnamed"].alias("unnamed_lines"), status.alias("status"))


def product_price_changes(lines: DataFrame) -> DataFrame:
    """Each price charged for a product with the sale dates from which and to which it applied.

    A period lasts while every sale date of the product has a line at that price; days on which the
    product did not sell do not end it. Lines are counted per product, price and date before the
    windows, which therefore see at most a few rows per product and day.
    """
    sold = lines.where("product_id is not null").groupBy("product_id", "unit_price", F.to_date("transaction_ts").alias("day")).agg(F.count("*").alias("n"))
    day = F.dense_rank().over(Window.partitionBy("product_id").orderBy("day"))
    turn = F.row_number().over(Window.partitionBy("product_id", "unit_price").orderBy("day"))
    return (sold.withColumn("_day", day).withColumn("_period", F.col("_day") - turn).groupBy("product_id", "unit_price", "_period")
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("n").alias("lines")).drop("_period"))


def refund_report(lines: DataFrame) -> DataFrame:
    """Per store and product id: sales and refunds side by side, and refunds per sale (null without sales)."""
    sold, refunded = F.col("transaction_qty") > 0, F.col("transaction_qty") < 0
    return lines.where("product_id is not null and transaction_qty <> 0").groupBy("store_id", "product_id").agg(
        F.count_if(sold).alias("sold_lines"), money_sum(F.when(sold, F.col("revenue"))).alias("sold_revenue"),
        F.count_if(refunded).alias("refund_lines"), money_sum(F.when(refunded, F.col("revenue"))).alias("refund_revenue"),
    ).withColumn("refund_rate", F.when(F.col("sold_lines") > 0, F.col("refund_lines") / F.col("sold_lines")))
