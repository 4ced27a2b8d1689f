"""Headline figures and revenue breakdowns of selected sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.constants import PRODUCT_KEYS
from tillsight.functions import hour_label, money_sum, money_zero, safe_ratio, slot_order
from tillsight.operators.ordering import Order, exact_median, ordered_stats
from tillsight.operators.products import KEYS, REVENUE_ORDER, VOLUME_ORDER, attach_labels
from tillsight.sources.checkpoints import materialize


def sales_kpis(lines: DataFrame) -> DataFrame:
    """One row: total revenue (all lines, open-price ones included), distinct products,
    lines, units and average value per line (0 with no lines)."""
    out = lines.agg(
        money_sum().alias("total_revenue"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
    )
    return out.withColumn("avg_order_value", safe_ratio("total_revenue", "lines"))


def revenue_by(lines: DataFrame, dim: str) -> DataFrame:
    """Revenue per non-null value of ``dim``."""
    return lines.where(F.col(dim).isNotNull()).groupBy(dim).agg(money_sum().alias("revenue"))


def _with_ordinal(df: DataFrame, label: str) -> DataFrame:
    return ordered_stats(df, Order.of(("revenue", True), label), position="ordinal")


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Revenue per category with its position, largest first (ties by name)."""
    return _with_ordinal(revenue_by(lines, "product_category"), "product_category").select(
        "product_category", "revenue", "ordinal")


def revenue_by_store(lines: DataFrame) -> DataFrame:
    """Revenue per cleaned store name with its share of the rows' total and its position."""
    by = materialize(revenue_by(lines, "store_location"))
    total = by.agg(money_sum()).scalar()
    ranked = _with_ordinal(by, "store_location")
    return ranked.select("store_location", "revenue", safe_ratio(F.col("revenue"), total).alias("share"), "ordinal")


def revenue_by_week(lines: DataFrame) -> DataFrame:
    """Revenue and lines per store name and sale week; a week is named by its Monday."""
    week = F.to_date(F.date_trunc("week", "transaction_ts")).alias("week_start")
    return lines.where(F.col("store_location").isNotNull()).groupBy("store_location", week).agg(
        money_sum("revenue").alias("revenue"), F.count("*").alias("lines"))


def revenue_by_hour(lines: DataFrame) -> DataFrame:
    """Revenue per hour of day that has lines, with its '08:00' label."""
    return revenue_by(lines, "hour").select("hour", hour_label("hour").alias("label"), "revenue")


def revenue_by_time_slot(lines: DataFrame) -> DataFrame:
    """Revenue per time slot present, with the slot's display position."""
    return revenue_by(lines, "time_slot").select(
        "time_slot", slot_order("time_slot").alias("slot_order"), "revenue")


def _revenue_by_label(products: DataFrame, master: DataFrame, label: str) -> DataFrame:
    labelled = attach_labels(products, master).where(F.col(label).isNotNull())
    return labelled.groupBy(label).agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("products"))


def revenue_by_abc_class(products: DataFrame, master: DataFrame) -> DataFrame:
    """Revenue and product rows per stored ABC class; unlabelled products are left out."""
    return _revenue_by_label(products, master, "abc_class")


def revenue_by_segment(products: DataFrame, master: DataFrame) -> DataFrame:
    """Revenue and product rows per stored segment; unlabelled products are left out."""
    return _revenue_by_label(products, master, "segment")


def leader(breakdown: DataFrame, name: str, label: str, measure: str) -> DataFrame:
    """The row with the largest ``measure`` (ties to the smallest label) with its percent share.

    One aggregate: no sort of the breakdown. No row when the breakdown is empty.
    """
    m = F.col(measure)
    out = breakdown.agg(
        F.min_by(F.col(label), F.struct((-m).alias("m"), F.col(label).alias("l"))).alias("leader"),
        F.max(m).alias("_value"),
        F.sum(m).alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return out.where(F.col("_rows") > 0).select(
        F.lit(name).alias("breakdown"),
        F.col("leader").cast("string").alias("leader"),
        F.col("_value").cast("double").alias("value"),
        (F.lit(100.0) * safe_ratio("_value", "_total")).alias("pct"),
    )


def _first_product(products: DataFrame, order: Order, measure: str, name: str) -> DataFrame:
    """The first product row in ``order`` named by its detail, with the share of ``measure``."""
    first = products.orderBy(*order.sort_columns()).limit(1).select(
        F.col("product_detail").alias("leader"), F.col(measure).alias("_value"))
    total = products.agg(F.sum(measure)).scalar()
    return first.select(
        F.lit(name).alias("breakdown"),
        "leader",
        F.col("_value").cast("double").alias("value"),
        (F.lit(100.0) * safe_ratio(F.col("_value"), total)).alias("pct"),
    )


def breakdown_leaders(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Leader, value and percent share of each breakdown of a selection that has rows."""
    totals = LineTotals(lines, [["product_category"], ["store_location"], ["time_slot"], list(PRODUCT_KEYS)])
    products = totals.products()

    def by(dim: str) -> DataFrame:
        return totals.part([dim]).where(F.col(dim).isNotNull())

    parts = [
        leader(by("product_category"), "category", "product_category", "revenue"),
        leader(by("store_location"), "store", "store_location", "revenue"),
        leader(by("time_slot"), "time_slot", "time_slot", "revenue"),
        leader(revenue_by_abc_class(products, master), "abc_class", "abc_class", "revenue"),
        leader(revenue_by_segment(products, master), "segment", "segment", "revenue"),
        _first_product(products, REVENUE_ORDER, "revenue", "product_revenue"),
        _first_product(products, VOLUME_ORDER, "units", "product_units"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def peak_hour(lines: DataFrame) -> DataFrame:
    """The hour with the most revenue, the earliest on ties; no row when nothing is selected."""
    by_hour = revenue_by(lines, "hour")
    best = by_hour.agg(
        F.min_by(F.struct("hour", "revenue"), F.struct((-F.col("revenue")).alias("m"), F.col("hour"))).alias("b"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return best.where(F.col("_rows") > 0).select(
        F.col("b.hour").alias("hour"), hour_label("b.hour").alias("label"), F.col("b.revenue").alias("revenue"))


def product_medians_of(products: DataFrame) -> DataFrame:
    """One row: exact medians of product units and revenue (0 when there are no rows)."""
    products = materialize(products)
    mu = exact_median(products, "units", KEYS, name="median_units")
    mr = exact_median(products, "revenue", KEYS, name="median_revenue")
    one = products.agg(F.count(F.lit(1)).alias("_rows"))
    return _median_row(one, mu, mr)


def _median_row(one: DataFrame, mu: DataFrame, mr: DataFrame) -> DataFrame:
    # Each median frame has one row, or none for an empty input (a null scalar).
    return one.select(
        F.coalesce(mu.scalar(), F.lit(0.0)).alias("median_units"),
        F.coalesce(mr.scalar(), F.lit(0.0)).alias("median_revenue"),
    )


class LineTotals:
    """Revenue, lines and units of selected sale lines for several groupings, from one scan.

    One grouping-sets aggregate covers every requested grouping; the small
    result is materialised once and each grouping is read back from it.
    """

    def __init__(self, lines: DataFrame, groupings: list[list[str]]):
        dims: list[str] = []
        for g in groupings:
            for c in g:
                if c not in dims:
                    dims.append(c)
        self.dims = dims
        agg = lines.groupingSets(groupings, *dims).agg(
            money_sum().alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
            F.grouping_id(*dims).alias("_gid"),
        )
        self.table = materialize(agg)

    def part(self, present: list[str]) -> DataFrame:
        bits = 0
        for i, d in enumerate(self.dims):
            if d not in present:
                bits |= 1 << (len(self.dims) - 1 - i)
        return self.table.where(F.col("_gid") == bits).select(*present, "revenue", "lines", "units")

    def products(self) -> DataFrame:
        """Product rows: the four-key grouping with every key present."""
        return self.part(list(PRODUCT_KEYS)).where(
            F.col("product_id").isNotNull() & F.col("product_detail").isNotNull()
            & F.col("product_category").isNotNull() & F.col("product_type").isNotNull()
        ).select(*PRODUCT_KEYS, "revenue", "units", F.col("lines").alias("transactions"))


def _top_label(frame: DataFrame, label: str, prefix: str) -> DataFrame:
    """Leader of a breakdown (most revenue, smallest label on ties) with its percent share."""
    f = frame.where(F.col(label).isNotNull())
    best = f.agg(
        F.min_by(F.struct(F.col(label).alias("l"), F.col("revenue").alias("r")),
                 F.struct((-F.col("revenue")).alias("m"), F.col(label).alias("l"))).alias("b"),
        money_sum().alias("_t"),
    )
    return best.select(
        F.col("b.l").alias(prefix),
        F.coalesce(F.col("b.r"), money_zero()).alias(f"{prefix}_revenue"),
        (F.lit(100.0) * safe_ratio(F.col("b.r"), F.col("_t"))).alias(f"{prefix}_pct"),
    )


def executive_summary(lines: DataFrame) -> DataFrame:
    """One-row headline summary of a selection.

    Category, store, hour and product breakdowns come from one grouping-sets
    aggregate, so the selected lines are scanned and shuffled once.
    """
    totals = LineTotals(lines, [["product_category"], ["store_location"], ["hour"], ["product_id"],
                                list(PRODUCT_KEYS)])
    cats = totals.part(["product_category"])
    overall = cats.agg(money_sum().alias("total_revenue"),
                       F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))
    products = totals.part(["product_id"]).where(F.col("product_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("products"))
    hours = totals.part(["hour"]).where(F.col("hour").isNotNull()).agg(
        F.min_by(F.col("hour"), F.struct((-F.col("revenue")).alias("m"), F.col("hour"))).alias("peak_hour"))
    medians = product_medians_of(totals.products())
    top_cat = _top_label(cats, "product_category", "top_category")
    top_store = _top_label(totals.part(["store_location"]), "store_location", "top_store")
    # Every part is a one-row aggregate; each column joins the row as a scalar subquery.
    parts = [products, top_cat, top_store, hours, medians]
    return overall.select(
        "total_revenue", "lines", *[p.select(c).scalar().alias(c) for p in parts for c in p.columns]
    ).select(
        "total_revenue", "lines", "products",
        "top_category", "top_category_revenue", "top_category_pct",
        "top_store", "top_store_revenue", "top_store_pct",
        F.col("peak_hour").cast("int").alias("peak_hour"),
        "median_units", "median_revenue",
    )
