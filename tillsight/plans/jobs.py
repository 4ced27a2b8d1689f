"""One function per analysis, taking a Spark session and the folder of the input tables.

Every job reads its tables from ``<folder>/<table>.parquet``, applies the optional selection and
returns a DataFrame. Clean sale lines come from ``<folder>/sale_lines`` once ``ingest_receipt_lines``
has published them there (``out=folder``), so repeated copies are removed only once; otherwise they
are derived from ``receipt_lines`` anew. Run the ingest again when the feed has grown. Jobs that
write tables run while they are called, as do the passes of a distributed ordering. Selections
follow one rule everywhere: ``None`` means no condition, an empty list means no rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.constants import PARETO_SHARE, TOP_FRACTION, TOP_N_DEFAULT
from tillsight.operators import approx as A
from tillsight.operators import baskets as BA
from tillsight.operators import breakdowns as B
from tillsight.operators import forecast as FC
from tillsight.operators import ingest as I
from tillsight.operators import learning as L
from tillsight.operators import masters as M
from tillsight.operators import portfolio as P
from tillsight.operators import prices as PC
from tillsight.operators import products as PR
from tillsight.operators import quality as Q
from tillsight.operators import repairs as RE
from tillsight.operators import reporting as RP
from tillsight.operators import selection as S
from tillsight.operators import sessions as SE
from tillsight.operators import stores as ST
from tillsight.operators import suggestions as SG
from tillsight.operators import summaries as SU
from tillsight.sources import TableSet, export_csv
from tillsight.sources.checkpoints import materialize, run_dir
from tillsight.sources.versions import publish, read_published

Names = Sequence[str] | None
Periods = Sequence[tuple[dt.date, dt.date]]

#: The calendar quarters of 2025 and the whole year.
QUARTERS_AND_YEAR: Periods = ((dt.date(2025, 1, 1), dt.date(2025, 3, 31)), (dt.date(2025, 4, 1), dt.date(2025, 6, 30)),
                              (dt.date(2025, 7, 1), dt.date(2025, 9, 30)), (dt.date(2025, 10, 1), dt.date(2025, 12, 31)),
                              (dt.date(2025, 1, 1), dt.date(2025, 12, 31)))


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sale lines: as published in the folder, or else worked out from the raw feed."""
    published = I.read_sale_lines(spark, os.path.join(folder, "sale_lines"))
    return I.sale_lines(_tables(spark, folder).receipt_lines()) if published is None else published.drop("sale_month")


def _selected(spark: SparkSession, folder: str, stores: Names, categories: Names, types: Names) -> DataFrame:
    return S.filter_sales(_lines(spark, folder), S.Selection(stores, categories, types))


def _products(spark, folder, stores, categories, types) -> DataFrame:
    return PR.product_rollup(_selected(spark, folder, stores, categories, types))


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).product_master()


# -- ingest and data quality -------------------------------------------------

def dedupe_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw till rows reduced to one per (transaction_id, line_no), the first to arrive."""
    return I.dedupe_receipt_lines(_tables(spark, folder).receipt_lines())


def derive_sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with a sale time and a price, with revenue, hour and time slot; copies kept."""
    return I.derive_sales_features(_tables(spark, folder).receipt_lines())


def ingest_receipt_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the clean sale lines by sale month, and the rows that cannot become one with the reason.

    Returns the lines as published under ``out``, a new folder in the shared folder unless given.
    """
    out = out or run_dir(spark, "ingest")
    return ingest_to_table(spark, folder, os.path.join(out, "sale_lines"), os.path.join(out, "quarantine"))


def repair_rejected_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recover lines without a sale time or a price from their receipt and the product's last known price.

    Publishes the repaired lines and, with the reason, those that stay in quarantine as new versions under
    ``out`` (``repaired`` and ``quarantine``), so a rerun replaces both; returns all of them.
    """
    out = out or run_dir(spark, "repairs")
    found = materialize(RE.repair_rejected_lines(_tables(spark, folder).receipt_lines(), _lines(spark, folder)))
    publish(found.where("repaired"), os.path.join(out, "repaired"))
    publish(found.where("not repaired").withColumn("reason", I.quarantine_reason()), os.path.join(out, "quarantine"))
    repaired, left = (read_published(spark, os.path.join(out, part)) for part in ("repaired", "quarantine"))
    return repaired.unionByName(left.drop("reason"))


def rejected_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per data-quality reason (duplicate copy, missing time, missing price, accepted)."""
    return I.rejected_line_counts(_tables(spark, folder).receipt_lines())


def store_name_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw store spelling with its cleaned form and the number of rows carrying it."""
    return I.store_name_cleaning(_tables(spark, folder).receipt_lines())


def load_product_master(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """The product master typed by its declared schema, every row.

    Rows that fail an id or label check are published with the failed check under ``report``, a new
    folder in the shared folder unless given.
    """
    master = _master(spark, folder)
    publish(M.product_master_checks(master), report or run_dir(spark, "product-master-checks"))
    return master


def product_master_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Product master rows failing the id or label checks, one row per failed check."""
    return M.product_master_checks(_master(spark, folder))


def load_store_master(spark: SparkSession, folder: str) -> DataFrame:
    """The store master typed, with store names cleaned like the till lines."""
    return M.clean_store_master(_tables(spark, folder).store_master())


# -- selections ----------------------------------------------------------------

def filter_sales(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Sale lines inside the store / category / type selection."""
    return _selected(spark, folder, stores, categories, types)


def selection_has_rows(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """One row telling whether the selection holds any sale line."""
    selection = S.Selection(stores, categories, types)
    if selection == S.ALL:
        return S.selection_has_rows(_tables(spark, folder).receipt_lines().where(I.is_valid()))
    return S.selection_has_rows(_lines(spark, folder), selection)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct store names and categories to choose from."""
    return S.filter_options(_lines(spark, folder))


def available_types(spark, folder, categories: Names = None):
    """Sorted product types found within the chosen categories."""
    return S.available_types(_lines(spark, folder), categories)


def selection_vs_total(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue, lines and units of the selection beside the totals, with the revenue share."""
    return S.selection_vs_total(_lines(spark, folder), S.Selection(stores, categories, types))


# -- product rows ----------------------------------------------------------------

def product_rollup(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """One row per product key of the selection with revenue, units and lines."""
    return _products(spark, folder, stores, categories, types)


def attach_static_labels(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """The selection's product rollup with the stored ABC class and segment."""
    return PR.attach_labels(_products(spark, folder, stores, categories, types), _master(spark, folder))


def product_performance(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Per-product revenue, units, price, shares, dense ranks, running share, rank gap and labels."""
    return PR.product_performance(_selected(spark, folder, stores, categories, types), _master(spark, folder))


def search_products(spark, folder, pattern: str = "^house", stores: Names = None, categories: Names = None,
                    types: Names = None):
    """Performance rows whose name matches a case-insensitive regular expression, ranks kept."""
    return PR.search_products(product_performance(spark, folder, stores, categories, types), pattern)


def drilldown_table(spark, folder, pattern: str = "", stores: Names = None, categories: Names = None,
                    types: Names = None):
    """The searchable product table as displayed: 12 renamed columns in rank order."""
    return PR.drilldown_table(search_products(spark, folder, pattern, stores, categories, types))


def export_product_table(spark: SparkSession, folder: str, out: str | None = None, pattern: str = "", stores: Names = None,
                         categories: Names = None, types: Names = None) -> DataFrame:
    """Export the searchable product table as CSV to the new folder ``out`` and return what the files hold."""
    table = drilldown_table(spark, folder, pattern, stores, categories, types)
    out = out or run_dir(spark, "product-table-csv")
    export_csv(table, out)
    return spark.read.schema(table.schema).option("header", True).option("escape", '"').option("multiLine", True).csv(out)


def revenue_share(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Each product row's fraction of the selection's product revenue."""
    return PR.revenue_share(_products(spark, folder, stores, categories, types))


def revenue_rank(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Dense revenue rank and position of each product row."""
    return PR.revenue_rank(_products(spark, folder, stores, categories, types))


def cumulative_revenue_share(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Running revenue and running share along revenue order."""
    return PR.cumulative_revenue_share(_products(spark, folder, stores, categories, types))


def volume_rank(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Dense rank of each product row by units."""
    return PR.volume_rank(_products(spark, folder, stores, categories, types))


def top_by_revenue(spark, folder, n: int = TOP_N_DEFAULT, stores: Names = None, categories: Names = None,
                   types: Names = None):
    """The n product rows with the most revenue."""
    return PR.top_by_revenue(_products(spark, folder, stores, categories, types), n)


def top_by_volume(spark, folder, n: int = TOP_N_DEFAULT, stores: Names = None, categories: Names = None,
                  types: Names = None):
    """The n product rows with the most units (ties to higher revenue)."""
    return PR.top_by_volume(_products(spark, folder, stores, categories, types), n)


def bottom_by_revenue(spark, folder, n: int = TOP_N_DEFAULT, stores: Names = None, categories: Names = None,
                      types: Names = None):
    """The n lowest-earning product rows that sold."""
    return PR.bottom_by_revenue(_products(spark, folder, stores, categories, types), n)


def bottom_revenue_total(spark, folder, n: int = TOP_N_DEFAULT, stores: Names = None, categories: Names = None,
                         types: Names = None):
    """Number and combined revenue of the n lowest-earning product rows."""
    return PR.bottom_revenue_total(_products(spark, folder, stores, categories, types), n)


def top_products_in_selection(spark, folder, n: int = TOP_N_DEFAULT, stores: Names = None,
                              categories: Names = None, types: Names = None):
    """The n best-earning product rows with their share and dense rank."""
    return PR.top_products_in_selection(_products(spark, folder, stores, categories, types), n)


# -- breakdowns ------------------------------------------------------------------

def sales_kpis(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Headline figures: revenue, distinct products, lines, units, average value per line."""
    return B.sales_kpis(_selected(spark, folder, stores, categories, types))


def revenue_by_category(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue per category, largest first."""
    return B.revenue_by_category(_selected(spark, folder, stores, categories, types))


def revenue_by_store(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue per store with its share, largest first."""
    return B.revenue_by_store(_selected(spark, folder, stores, categories, types))


def revenue_by_hour(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue per hour of day with an '08:00' label."""
    return B.revenue_by_hour(_selected(spark, folder, stores, categories, types))


def revenue_by_time_slot(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue per time slot in display order."""
    return B.revenue_by_time_slot(_selected(spark, folder, stores, categories, types))


def revenue_by_abc_class(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue and product rows per stored ABC class."""
    return B.revenue_by_abc_class(_products(spark, folder, stores, categories, types), _master(spark, folder))


def revenue_by_segment(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue and product rows per stored segment."""
    return B.revenue_by_segment(_products(spark, folder, stores, categories, types), _master(spark, folder))


def breakdown_leaders(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """The leading value of each breakdown with its measure and percent share."""
    return B.breakdown_leaders(_selected(spark, folder, stores, categories, types), _master(spark, folder))


def peak_hour(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """The hour with the most revenue (earliest on ties)."""
    return B.peak_hour(_selected(spark, folder, stores, categories, types))


def executive_summary(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """One-row headline summary with top category and store, peak hour and product medians."""
    return B.executive_summary(_selected(spark, folder, stores, categories, types))


# -- portfolio -------------------------------------------------------------------

def product_medians(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Exact medians of product units and revenue."""
    return P.product_medians(_products(spark, folder, stores, categories, types))


def segment_products(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Live segment of each product row against the medians."""
    return P.segment_products(_products(spark, folder, stores, categories, types))


def classify_abc(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Live ABC class of each product row from the running revenue share."""
    return P.classify_abc(_products(spark, folder, stores, categories, types))


def pareto_curve(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Product rows in revenue order with the cumulative percent of revenue."""
    return P.pareto_curve(_products(spark, folder, stores, categories, types))


def products_to_reach_share(spark, folder, share: float = PARETO_SHARE, stores: Names = None,
                            categories: Names = None, types: Names = None):
    """How many top product rows reach the revenue share, out of how many."""
    return P.products_to_reach_share(_products(spark, folder, stores, categories, types), share)


def top_fraction_share(spark, folder, fraction: float = TOP_FRACTION, stores: Names = None,
                       categories: Names = None, types: Names = None):
    """k and the revenue share of the top fraction of product rows."""
    return P.top_fraction_share(_products(spark, folder, stores, categories, types), fraction)


def popularity_vs_revenue(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Each product row's units, revenue and stored segment beside the live medians."""
    return P.popularity_vs_revenue(_products(spark, folder, stores, categories, types), _master(spark, folder))


def segment_counts(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Product rows per stored segment, four rows in display order."""
    return P.segment_counts(_products(spark, folder, stores, categories, types), _master(spark, folder))


def abc_class_counts(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Product rows of stored class A and of class C."""
    return P.abc_class_counts(_products(spark, folder, stores, categories, types), _master(spark, folder))


def portfolio_summary(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """One-row portfolio view: 80% count, top-20% share, label counts, medians."""
    return P.portfolio_summary(_products(spark, folder, stores, categories, types), _master(spark, folder))


# -- per store and category ----------------------------------------------------------

def store_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Product ranks, shares and running shares within each store."""
    return ST.store_product_ranking(_lines(spark, folder))


def store_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes computed within each store, with counts and revenue."""
    return ST.store_abc_classes(_lines(spark, folder))


def category_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Products needed for 80% of each category's revenue, and its top-20% share."""
    return ST.category_pareto(_lines(spark, folder))


def store_hour_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Store-by-hour revenue and lines with each store's peak hour."""
    return ST.store_hour_revenue(_lines(spark, folder))


def category_time_slot_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and slot with the slot's share of the category."""
    return ST.category_time_slot_revenue(_lines(spark, folder))


# -- change and coverage ------------------------------------------------------------

def half_year_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """How each product id's dense revenue rank moved between the halves of the year."""
    return Q.half_year_rank_change(_lines(spark, folder))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids sold under more than one name, category or type."""
    return Q.product_name_conflicts(_lines(spark, folder), _master(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and sale date: lines, late lines, their revenue and the largest delay."""
    return Q.late_line_report(_lines(spark, folder))


def master_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation of product ids on the lines with the product master."""
    return Q.master_coverage(_lines(spark, folder), _master(spark, folder))


def live_vs_stored_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versus live ABC class and segment per product row, flagging moves."""
    return Q.live_vs_stored_labels(_lines(spark, folder), _master(spark, folder))


# -- summaries -----------------------------------------------------------------------

def build_product_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the 14-column product master rebuilt from all sale lines as the new version under ``out``."""
    out = out or run_dir(spark, "product-summary")
    SU.write_summary(SU.build_product_summary(_lines(spark, folder)), out)
    return SU.read_summary(spark, out)


def build_store_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish per-store totals, average value per line and revenue share as the new version under ``out``."""
    out = out or run_dir(spark, "store-summary")
    SU.write_summary(SU.build_store_summary(_lines(spark, folder)), out)
    return SU.read_summary(spark, out)


def dashboard_cube(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the table that answers any dashboard selection without the sale lines, as the new version under ``out``."""
    out = out or run_dir(spark, "dashboard-cube")
    SU.write_summary(SU.build_dashboard_cube(_lines(spark, folder)), out)
    return SU.read_summary(spark, out)


def publish_reporting_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish sale lines, product summary and store summary as one set under ``out``; what each table covers."""
    return RP.publish_reporting_tables(_tables(spark, folder).receipt_lines(), out or run_dir(spark, "reporting-tables"))


def store_summary_vs_master(spark: SparkSession, folder: str) -> DataFrame:
    """Stores on the sale lines beside those in the master, with what differs."""
    return Q.store_summary_vs_master(_lines(spark, folder), load_store_master(spark, folder))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each price charged for a product and the dates from which and to which it applied."""
    return Q.product_price_changes(_lines(spark, folder))


def price_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the till and delivery lines sold off the list price of their day as the new version under ``out``."""
    out = out or run_dir(spark, "price-audit")
    tables = _tables(spark, folder)
    publish(PC.price_audit(_lines(spark, folder), tables.delivery_lines(), tables.price_list()), out)
    return read_published(spark, out)


def store_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest price of each product and week over all stores, and the stores off the list price."""
    tables = _tables(spark, folder)
    return PC.store_price_spread(_lines(spark, folder), tables.delivery_lines(), tables.price_list())


def price_change_effect(spark: SparkSession, folder: str, days: int = PC.WINDOW_DAYS) -> DataFrame:
    """Units and revenue of each product before and after its list price changed."""
    return PC.price_change_effect(_lines(spark, folder), _tables(spark, folder).price_list(), days)


def refund_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, refunds and refund rate per store and product."""
    return Q.refund_report(_lines(spark, folder))


def store_trading_sessions(spark: SparkSession, folder: str, silence_seconds: int = SE.SILENCE_SECONDS) -> DataFrame:
    """Each store's sales in sessions parted by silences of three hours or more."""
    return SE.store_trading_sessions(_lines(spark, folder), silence_seconds)


def frequent_product_sets(spark: SparkSession, folder: str, one_in: int = 20_000) -> DataFrame:
    """Sets of three or more products that many receipts hold together."""
    return BA.frequent_product_sets(_lines(spark, folder), one_in)


def product_delisting_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earns by itself, and what else is sold on its receipts."""
    return BA.product_delisting_impact(_lines(spark, folder), _master(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products on the same receipt, and how much more often than chance they meet."""
    return BA.products_bought_together(_lines(spark, folder))


def revenue_by_week(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Revenue and lines of the selection per store and sale week."""
    return B.revenue_by_week(_selected(spark, folder, stores, categories, types))


# -- approximate and learned -----------------------------------------------------------

def approx_product_medians(spark, folder, stores: Names = None, categories: Names = None, types: Names = None):
    """Quantile-sketch medians of product units and revenue."""
    return A.approx_product_medians(_products(spark, folder, stores, categories, types))


def approx_distinct_products_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lines and an HLL estimate of distinct products per store."""
    return A.approx_distinct_products_by_store(_lines(spark, folder))


def distinct_products_in_period(spark: SparkSession, folder: str, periods: Periods = QUARTERS_AND_YEAR, out: str | None = None) -> DataFrame:
    """Lines and estimated distinct products per store and period.

    Publishes a summary per store and day under ``out`` and answers from it, without the sale lines.
    """
    out = out or run_dir(spark, "daily-store-summary")
    publish(A.daily_store_summary(_lines(spark, folder)), out)
    return A.distinct_products_in_period(read_published(spark, out), periods)


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all units, with estimated units."""
    return A.approx_heavy_hitter_products(_lines(spark, folder))


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the 10th, 50th and 90th percentile of line revenue per category."""
    return A.approx_line_revenue_quantiles(_lines(spark, folder))


def approx_products_to_reach_share(spark, folder, share: float = PARETO_SHARE, stores: Names = None,
                                   categories: Names = None, types: Names = None):
    """Estimated number of top products reaching 80% of revenue."""
    return A.approx_products_to_reach_share(_products(spark, folder, stores, categories, types), share)


def sampled_sales_kpis(spark: SparkSession, folder: str, fraction: float = 0.05) -> DataFrame:
    """Revenue, lines and units estimated from a hash sample, with confidence intervals."""
    return A.sampled_sales_kpis(_tables(spark, folder).receipt_lines(), fraction)


def product_kmeans_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """k-means cluster of each product row on log units, log revenue and price."""
    return L.product_kmeans_clusters(_lines(spark, folder), k)


def forecast_store_demand(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 12, 4), days: int = 28) -> DataFrame:
    """Units that each store will sell per category and day, from the lines known before ``start``."""
    return FC.forecast_store_demand(_lines(spark, folder), start, days)


def products_for_store_to_try(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 10, 1), n: int = 10) -> DataFrame:
    """Products that each store does not sell yet and most likely would, from the lines known before ``start``."""
    return SG.products_for_store_to_try(_lines(spark, folder), start, n)


def segment_label_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted segment for each sold product id without a stored segment."""
    return L.segment_label_classifier(_lines(spark, folder), _master(spark, folder))


def segment_classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the segment classifier with the stored labels, beside the majority baseline."""
    return L.segment_classifier_quality(_lines(spark, folder), _master(spark, folder))


# -- jobs that write tables ------------------------------------------------------------

def ingest_to_table(spark: SparkSession, folder: str, out: str, quarantine_out: str | None = None) -> DataFrame:
    """Write the clean sale lines (partitioned by sale month) and, optionally, the quarantine; read them back."""
    raw = _tables(spark, folder).receipt_lines()
    path = I.write_sale_lines(I.sale_lines(raw), out, I.quarantined_rows(raw), quarantine_out)
    return spark.read.parquet(path).drop("sale_month")


def merge_product_summary(spark: SparkSession, folder: str, days_per_merge: int = 31,
                          target: str | None = None) -> DataFrame:
    """Keep product totals current by merging the feed's received days in date order.

    ``target`` holds the totals, the seen line keys and the commit markers; a
    new folder under the shared folder is used when none is given. Days already
    merged into ``target`` are skipped, so a rerun resumes where it stopped. Every
    day is recorded as merged by itself; ``days_per_merge`` days share one pass over the feed.
    """
    raw = _tables(spark, folder).receipt_lines()
    store = SU.ProductTotalsStore(spark, target or run_dir(spark, "product_totals"))
    SU.merge_received_days(store, raw, SU.received_days(raw), days_per_merge)
    current = store.current()
    if current is None:
        return PR.product_rollup(I.sale_lines(raw)).select(
            *PR.KEYS, PR.F.col("revenue").alias("total_revenue"), PR.F.col("units").alias("total_qty"),
            PR.F.col("transactions").alias("transaction_count")).limit(0)
    return current
