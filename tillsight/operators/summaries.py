"""The product and store summary tables, rebuilt from all sale lines or merged day by day."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.constants import LINE_KEYS, PRODUCT_KEYS
from tillsight.functions import line_revenue, money_sum, safe_ratio
from tillsight.operators.ingest import is_valid, keep_first_copy
from tillsight.operators.ordering import exact_median, ordered_stats
from tillsight.operators.portfolio import abc_class_column, segment_label
from tillsight.operators.products import KEYS, REVENUE_ORDER
from tillsight.sources.checkpoints import materialize
from tillsight.sources.sinks import write_table
from tillsight.sources.versions import Versions, list_names, new_attempt, publish, read_published


def build_product_summary(lines: DataFrame) -> DataFrame:
    """The 14-column product master over all sale lines.

    Totals and the plain mean of line prices per product row; revenue per unit;
    percent of revenue (half-even, 4 places); dense revenue and volume ranks;
    ABC class from the running share along revenue order; segment against the
    exact medians of quantity and revenue.
    """
    keyed = lines.where(F.col("product_id").isNotNull() & F.col("product_detail").isNotNull()
                        & F.col("product_category").isNotNull() & F.col("product_type").isNotNull())
    rows = keyed.groupBy(*KEYS).agg(
        money_sum("revenue").alias("revenue"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
    )
    rows = materialize(rows)
    ranked = ordered_stats(rows, REVENUE_ORDER, dense_rank="revenue_rank",
                           running_sum=("_cum", "revenue"), total="_total",
                           also_dense=[("volume_rank", "units", True)])
    mu = exact_median(rows, "units", KEYS, name="_mu", as_double=False)
    mr = exact_median(rows, "revenue", KEYS, name="_mr", as_double=False)
    out = ranked.select("*", mu.scalar().alias("_mu"), mr.scalar().alias("_mr"))
    return out.select(
        *KEYS,
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_qty"),
        "transaction_count",
        "avg_unit_price",
        F.when(F.col("units") != 0, F.col("revenue").cast("double") / F.col("units").cast("double"))
        .alias("revenue_per_unit"),
        F.bround(F.lit(100.0) * safe_ratio("revenue", "_total"), 4).alias("revenue_pct"),
        abc_class_column(F.col("_cum"), F.col("_total")).alias("abc_class"),
        "revenue_rank",
        "volume_rank",
        segment_label(F.col("units") >= F.col("_mu"), F.col("revenue") >= F.col("_mr")).alias("segment"),
    )


def build_store_summary(lines: DataFrame) -> DataFrame:
    """Per (store_id, cleaned store name): totals, average value per line and percent share."""
    per = lines.where(F.col("store_location").isNotNull()).groupBy("store_id", "store_location").agg(
        money_sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("total_qty"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    per = materialize(per)
    total = per.agg(F.sum("total_revenue")).scalar()
    return per.select(
        "store_id", "store_location", "total_revenue", "total_qty", "transaction_count",
        safe_ratio("total_revenue", "transaction_count").alias("avg_order_value"),
        F.bround(F.lit(100.0) * safe_ratio(F.col("total_revenue"), total), 2).alias("revenue_share_pct"),
    )


def build_dashboard_cube(lines: DataFrame) -> DataFrame:
    """Revenue, units and lines per store name, product and hour, nulls kept as values of their own.

    Headline figures, product totals and the breakdowns of any selection of stores, categories
    and types add up from these rows alone.
    """
    return lines.groupBy("store_location", *PRODUCT_KEYS, "hour", "time_slot").agg(
        money_sum("revenue").alias("revenue"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def write_summary(df: DataFrame, root: str) -> str:
    """Publish ``df`` as the new version of the summary table under ``root``.

    The previous version stays on disk but is superseded: ``read_summary``
    returns the latest committed version.
    """
    return publish(df, root)


def read_summary(spark: SparkSession, root: str) -> DataFrame | None:
    return read_published(spark, root)


# ---------------------------------------------------------------------------
# Incremental product totals: merge each newly received day into the table.
# ---------------------------------------------------------------------------

MEASURES = {"total_revenue": "decimal(38,2)", "total_qty": "bigint", "transaction_count": "bigint"}
FEED_COLUMNS = [*LINE_KEYS, *PRODUCT_KEYS, "transaction_ts", "received_ts", "unit_price", "transaction_qty"]


def _added_up(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*KEYS, *by).agg(*[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()])


class ProductTotalsStore:
    """A product totals table kept current by merging days of received till lines.

    Layout under ``root`` (an attempt has a random name):
      ``seen/<attempt>/received_day=<day>/``      keys and sale months of the lines that a day added
      ``changes/<attempt>/received_day=<day>/``   what the day adds to each product
      ``_commits/<day>.<attempt>``                the day is merged, with this attempt's files
      ``totals/<attempt>/``                       the table after an upsert
      ``upserts/_commits/<number>.<attempt>``     the days that this version of the table holds

    Each received day is a batch of its own with its own marker, so a stop after any day resumes
    with the next one. Files without a marker are never read, and nothing is ever replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.days = Versions(spark, root)
        self.upserts = Versions(spark, os.path.join(root, "upserts"))

    def merged_days(self) -> dict[str, str]:
        """Merged day -> the attempt that holds its files."""
        return dict(name.split(".", 1) for name in self.days.committed())

    def is_merged(self, day: str) -> bool:
        return day in self.merged_days()

    def _day_rows(self, kind: str, days: dict[str, str]) -> DataFrame | None:
        base = os.path.join(self.root, kind)
        held = {a: set(list_names(self.spark, os.path.join(base, a))) for a in set(days.values())}
        paths = [os.path.join(base, a, f"received_day={d}") for d, a in sorted(days.items()) if f"received_day={d}" in held[a]]
        return self.spark.read.parquet(*paths) if paths else None

    def _table(self) -> tuple[DataFrame | None, set[str]]:
        """The latest version of the table and the days it holds."""
        name = self.upserts.latest()
        if name is None:
            return None, set()
        return (self.spark.read.parquet(os.path.join(self.root, "totals", name.split(".", 1)[1])),
                set(json.loads(self.upserts.content(name))))

    def current(self) -> DataFrame | None:
        """The table with every merged day, also those that a stop kept from the last upsert."""
        table, held = self._table()
        changes = self._day_rows("changes", {d: a for d, a in self.merged_days().items() if d not in held})
        if table is None or changes is None:
            return table if changes is None else _added_up(changes)
        return _added_up(table.unionByName(changes))

    def merge(self, days: list[str], raw: DataFrame) -> bool:
        """Merge the rows of ``raw`` received on ``days`` (``yyyy-MM-dd``); False when nothing was pending.

        The days are prepared in one pass over their rows, which counts a line on the day of its
        first copy, then recorded one by one and upserted into the table.
        """
        merged = self.merged_days()
        pending = sorted(set(days) - merged.keys())
        if pending:
            attempt = new_attempt()
            self._prepare(pending, merged, raw, attempt)
            for day in pending:
                self.days.commit(f"{day}.{attempt}")
        self._upsert()
        return bool(pending)

    def _prepare(self, pending: list[str], merged: dict[str, str], raw: DataFrame, attempt: str) -> None:
        received = F.to_date("received_ts")
        days = [dt.date.fromisoformat(d) for d in pending]
        low, high = (F.lit(str(d)).cast("timestamp_ntz") for d in (days[0], days[-1] + dt.timedelta(days=1)))
        arrived = (F.col("received_ts") >= low) & (F.col("received_ts") < high)  # reaches the scan
        batch = raw.select(*FEED_COLUMNS).where(arrived & received.isin(days) & is_valid())
        fresh = materialize(keep_first_copy(batch).withColumn("received_day", received.cast("string"))
                            .withColumn("sale_month", F.date_format("transaction_ts", "yyyy-MM")))
        seen = self._day_rows("seen", merged)
        if seen is not None:
            # Copies of a line share its sale time, so only keys of the same months can match. Most days hold
            # one or two months, and the scan skips the files of the others.
            months = [r[0] for r in fresh.select("sale_month").distinct().collect()]
            earlier = seen.where(F.col("sale_month").isin(months)).select(*LINE_KEYS)
            fresh = materialize(fresh.join(earlier, list(LINE_KEYS), "left_anti"))
        write_table(fresh.select(*LINE_KEYS, "received_day", "sale_month"), os.path.join(self.root, "seen", attempt), ("received_day",))
        changes = fresh.dropna(subset=list(KEYS)).withColumn("revenue", line_revenue()).groupBy(*KEYS, "received_day").agg(
            money_sum("revenue").alias("total_revenue"),
            F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("total_qty"),
            F.count(F.lit(1)).alias("transaction_count"))
        write_table(changes, os.path.join(self.root, "changes", attempt), ("received_day",))

    def _upsert(self) -> None:
        """Write the table anew if days were merged that it does not hold."""
        held, merged = self._table()[1], self.merged_days()
        table = self.current()
        if table is not None and merged.keys() - held:
            name = self.upserts.name(f"{len(self.upserts.committed()):012d}")
            write_table(table, os.path.join(self.root, "totals", name.split(".", 1)[1]))
            self.upserts.commit(name, json.dumps(sorted(merged)).encode())


def received_days(raw: DataFrame) -> list[str]:
    """Distinct received dates of a feed (one small row per day)."""
    rows = raw.select(F.date_format("received_ts", "yyyy-MM-dd").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def merge_received_days(store: ProductTotalsStore, raw: DataFrame, days: Iterable[str],
                        days_per_merge: int = 31) -> DataFrame | None:
    """Merge the given received days of ``raw`` in date order, preparing ``days_per_merge`` in one pass."""
    ordered = sorted(days)
    for i in range(0, len(ordered), days_per_merge):
        store.merge(ordered[i:i + days_per_merge], raw)
    return store.current()
