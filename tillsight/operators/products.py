"""Product rows of a selection: rollup, labels, shares, ranks and top/bottom lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.constants import PRODUCT_KEYS, TOP_N_DEFAULT
from tillsight.functions import safe_ratio
from tillsight.operators.ordering import Order, ordered_stats
from tillsight.sources.checkpoints import materialize

KEYS = list(PRODUCT_KEYS)

# Revenue order: revenue descending, then the four product keys ascending.
REVENUE_ORDER = Order.of(("revenue", True), *KEYS)
# Volume order: units descending, then revenue descending, then the product keys.
VOLUME_ORDER = Order.of(("units", True), ("revenue", True), *KEYS)


def product_rollup(lines: DataFrame) -> DataFrame:
    """One row per (product_id, detail, category, type) with revenue, units and line count.

    Lines with any null product key are left out. Partial aggregation before the
    shuffle keeps a product that holds a large share of all lines from landing
    whole in one task.
    """
    keyed = lines.where(F.col("product_id").isNotNull() & F.col("product_detail").isNotNull()
                        & F.col("product_category").isNotNull() & F.col("product_type").isNotNull())
    return keyed.groupBy(*KEYS).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )


def avg_price(products: DataFrame) -> DataFrame:
    """Adds avg_price = revenue / units (weighted by quantity), null when units is 0."""
    return products.withColumn(
        "avg_price",
        F.when(F.col("units") != 0, F.col("revenue").cast("double") / F.col("units").cast("double")))


def rank_delta(ranked: DataFrame) -> DataFrame:
    """Adds rank_delta = volume_rank - revenue_rank: positive when a product ranks better on revenue."""
    return ranked.withColumn("rank_delta", (F.col("volume_rank") - F.col("revenue_rank")).cast("bigint"))


def master_labels(master: DataFrame) -> DataFrame:
    """The stored review labels by product id."""
    return master.select("product_id", "abc_class", "segment")


def attach_labels(products: DataFrame, master: DataFrame) -> DataFrame:
    """Left join of the stored ABC class and segment on product_id; unmatched rows keep nulls.

    The join runs after aggregation, on product rows rather than sale lines.
    """
    return products.join(master_labels(master), "product_id", "left")


def with_revenue_order(products: DataFrame, with_volume: bool = False) -> DataFrame:
    """Adds revenue_rank (dense), position, cum_revenue (inclusive) and total_revenue,
    and volume_rank (dense rank of units) when ``with_volume``."""
    return ordered_stats(
        products,
        REVENUE_ORDER,
        position="position",
        dense_rank="revenue_rank",
        running_sum=("cum_revenue", "revenue"),
        total="total_revenue",
        count="product_rows",
        also_dense=[("volume_rank", "units", True)] if with_volume else (),
    )


def with_volume_rank(products: DataFrame) -> DataFrame:
    """Adds volume_rank: dense rank of units, most units first."""
    return ordered_stats(products, Order.of(("units", True), *KEYS), dense_rank="volume_rank")


def revenue_share(products: DataFrame) -> DataFrame:
    """Each product row's fraction of the rows' total revenue (0 when the total is 0)."""
    products = materialize(products)
    total = products.agg(F.coalesce(F.sum("revenue"), F.lit(0))).scalar()
    return products.select(*KEYS, "revenue", safe_ratio(F.col("revenue"), total).alias("revenue_pct"))


def revenue_rank(products: DataFrame) -> DataFrame:
    ranked = ordered_stats(products, REVENUE_ORDER, position="position", dense_rank="revenue_rank")
    return ranked.select(*KEYS, "revenue", "revenue_rank", "position")


def cumulative_revenue_share(products: DataFrame) -> DataFrame:
    ranked = ordered_stats(products, REVENUE_ORDER, running_sum=("cum_revenue", "revenue"), total="_total")
    return ranked.select(
        *KEYS, "revenue", F.col("cum_revenue").cast("decimal(38,2)").alias("cum_revenue"),
        safe_ratio("cum_revenue", "_total").alias("cum_revenue_pct"),
    )


def volume_rank(products: DataFrame) -> DataFrame:
    return with_volume_rank(products).select(*KEYS, "units", "volume_rank")


def product_performance(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per-product performance of selected sale lines.

    Rollup, average price, stored labels, revenue share, dense revenue rank,
    position, running share, dense volume rank and the gap between the ranks.
    """
    rolled = product_rollup(lines)
    ranked = rank_delta(with_revenue_order(avg_price(rolled), with_volume=True))
    labelled = attach_labels(ranked, master)
    return labelled.select(
        *KEYS,
        "revenue",
        "units",
        "transactions",
        "avg_price",
        "abc_class",
        "segment",
        safe_ratio("revenue", "total_revenue").alias("revenue_pct"),
        "revenue_rank",
        safe_ratio("cum_revenue", "total_revenue").alias("cum_revenue_pct"),
        "volume_rank",
        "rank_delta",
        "position",
    )


def search_products(perf: DataFrame, pattern: str) -> DataFrame:
    """Rows whose product name matches ``pattern`` (Java regex, case-insensitive, Unicode).

    The search runs after ranking, so ranks and shares keep their values.
    An empty pattern keeps every row; a null name never matches.
    """
    if not pattern:
        return perf
    return perf.where(F.col("product_detail").rlike("(?iu)" + pattern))


DRILLDOWN_COLUMNS = (
    ("product_detail", "Product"),
    ("product_category", "Category"),
    ("product_type", "Type"),
    ("revenue", "Revenue"),
    ("units", "Units"),
    ("avg_price", "Avg Price"),
    ("revenue_pct", "Rev %"),
    ("revenue_rank", "Rev Rank"),
    ("volume_rank", "Sales Rank"),
    ("rank_delta", "Δ Rank"),
    ("abc_class", "ABC"),
    ("segment", "Segment"),
)


def drilldown_table(perf: DataFrame) -> DataFrame:
    """The display table: 12 renamed columns, share as a percent to 2 places, in rank order."""
    cols = []
    for src, label in DRILLDOWN_COLUMNS:
        c = F.col(src)
        if src == "revenue_pct":
            c = F.bround(c * 100, 2)
        cols.append(c.alias(label))
    return perf.orderBy("position").select(*cols)


def _check_n(n: int) -> int:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    return n


def _first_n(products: DataFrame, order: Order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their position.

    ``orderBy().limit()`` plans as a per-partition top-n merged in one place
    (TakeOrderedAndProject), so only ``n`` rows per task cross the network. The
    position window then runs over at most ``n`` rows.
    """
    first = products.orderBy(*order.sort_columns()).limit(_check_n(n))
    return first.withColumn("position", F.row_number().over(Window.orderBy(*order.sort_columns())).cast("bigint"))


def _dense_within(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Dense rank of the leading order column within a top-n result.

    Every row that sorts before a top-n row is itself in the top n, so the rank
    computed among them equals the rank among all rows.
    """
    return df.withColumn(name, F.dense_rank().over(Window.orderBy(order.sort_columns()[0])).cast("bigint"))


def top_by_revenue(products: DataFrame, n: int = TOP_N_DEFAULT) -> DataFrame:
    """The first ``n`` product rows in revenue order; ties at the cut never add rows."""
    top = _dense_within(_first_n(products, REVENUE_ORDER, n), REVENUE_ORDER, "revenue_rank")
    return top.select("position", *KEYS, "revenue", "units", "revenue_rank")


def top_by_volume(products: DataFrame, n: int = TOP_N_DEFAULT) -> DataFrame:
    """The first ``n`` rows by units, equal units going to the higher revenue."""
    top = _dense_within(_first_n(products, VOLUME_ORDER, n), VOLUME_ORDER, "volume_rank")
    return top.select("position", *KEYS, "units", "revenue", "volume_rank")


def bottom_by_revenue(products: DataFrame, n: int = TOP_N_DEFAULT) -> DataFrame:
    """The ``n`` lowest-revenue rows among products that sold in the selection."""
    bottom = _first_n(products, Order.of("revenue", *KEYS), n)
    return bottom.select("position", *KEYS, "revenue", "units")


def bottom_revenue_total(products: DataFrame, n: int = TOP_N_DEFAULT) -> DataFrame:
    bottom = bottom_by_revenue(products, n)
    return bottom.agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def top_products_in_selection(products: DataFrame, n: int = TOP_N_DEFAULT) -> DataFrame:
    """The ``n`` best-earning product rows with their share of all rows' revenue and dense rank."""
    products = materialize(products)
    total = products.agg(F.coalesce(F.sum("revenue"), F.lit(0))).scalar()
    top = _dense_within(_first_n(products, REVENUE_ORDER, n), REVENUE_ORDER, "revenue_rank")
    return top.select(
        "position", *KEYS, "revenue", safe_ratio(F.col("revenue"), total).alias("revenue_pct"), "revenue_rank")
