"""Micro-batch processing of the till feed: validation, cross-batch de-duplication, sinks.

Every micro-batch goes through the same steps:

1. Rows without a sale time or a price go to the quarantine sink, if any.
2. Valid rows are reduced to the first arrival of each (transaction_id, line_no)
   within the batch, then lines already seen in an earlier committed batch are
   removed with an anti join against the seen keys. These are kept by sale month,
   and a batch reads only the months its own lines carry, so the lookup stays
   bounded by the lateness of the feed, not by its history.
3. The batch's keys are recorded, and the fresh sale lines (cleaned and with derived
   features, in the columns that any sink reads) go to each sink.
4. Every table commits the batch.

A micro-batch that fails and is run again (same id, same rows) writes a new
attempt; only committed attempts are read, so restarts neither lose nor repeat a
line, and nothing is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight import schemas
from tillsight.constants import LATE_THRESHOLD_SECONDS, LINE_KEYS, PRODUCT_KEYS
from tillsight.functions import clean_store_name, line_revenue, money_sum, safe_ratio, time_slot
from tillsight.operators.ingest import RAW_COLUMNS, SALE_COLUMNS, is_valid, keep_first_copy, quarantine_reason
from tillsight.operators.products import top_by_revenue
from tillsight.operators.quality import delay_seconds, later_than
from tillsight.streaming.tables import BatchKeyedTable, MonthlyKeys, SummedTable


def _features(first: DataFrame) -> DataFrame:
    return (
        first.withColumn("store_location", clean_store_name("store_location"))
        .withColumn("revenue", line_revenue())
        .withColumn("hour", F.hour("transaction_ts").cast("int"))
        .withColumn("time_slot", time_slot("hour"))
        .select(*SALE_COLUMNS)
    )


def _month():
    return F.date_format("transaction_ts", "yyyy-MM")


class SeenLines:
    """Keys of the sale lines merged by committed batches, by sale month.

    With an allowance, months whose lines would all arrive too late to count are forgotten.
    """

    def __init__(self, spark: SparkSession, root: str, allowance_seconds: int | None = None):
        self.table = MonthlyKeys(spark, root, LINE_KEYS)
        self.allowance = allowance_seconds

    def fresh(self, valid: DataFrame, batch_id: int) -> DataFrame:
        months = [r[0] for r in valid.select(_month()).distinct().collect()]
        seen = self.table.read(months, batch_id)
        first = keep_first_copy(valid)
        return first if seen is None else first.join(seen, list(LINE_KEYS), "left_anti")

    def record(self, fresh: DataFrame, batch_id: int) -> None:
        found = fresh.groupBy(_month().alias("month")).agg(F.min("received_ts").alias("received")).collect()
        received = [r["received"] for r in found if r["received"] is not None]
        # Later batches arrive later, so none of their lines within the allowance was sold before this month.
        first_month = "" if self.allowance is None or not received else (
            min(received) - dt.timedelta(seconds=self.allowance)).strftime("%Y-%m")
        self.table.write(fresh.select(*LINE_KEYS, _month().alias("month")), [r["month"] for r in found], batch_id, first_month)

    def commit(self, batch_id: int) -> None:
        self.table.commit(batch_id)


class Sink:
    """Receives the fresh sale lines (and the raw batch) of each micro-batch.

    ``columns`` are those of the sale lines that it reads; others may be missing.
    """

    columns: Sequence[str] = SALE_COLUMNS

    def write(self, lines: DataFrame, raw: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def commit(self, batch_id: int) -> None:
        raise NotImplementedError


class CleanLinesSink(Sink):
    """Appends fresh sale lines to the clean table, partitioned by sale month."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchKeyedTable(spark, root, partition_by=["sale_month"])

    def write(self, lines, raw, batch_id):
        self.table.write(lines.withColumn("sale_month", _month()), batch_id)

    def commit(self, batch_id):
        self.table.commit(batch_id)

    def read(self) -> DataFrame | None:
        t = self.table.read()
        return None if t is None else t.select(*SALE_COLUMNS)


class QuarantineSink(Sink):
    """Appends every raw row lacking a sale time or price, with its reason, once per raw row."""

    columns = ()

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchKeyedTable(spark, root)

    def write(self, lines, raw, batch_id):
        self.table.write(raw.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull()), batch_id)

    def commit(self, batch_id):
        self.table.commit(batch_id)

    def read(self) -> DataFrame | None:
        return self.table.read()


class LateLinesSink(Sink):
    """Appends sale lines received more than ``threshold_seconds`` after the sale."""

    columns = (*LINE_KEYS, "store_id", "transaction_ts", "received_ts", "revenue")

    def __init__(self, spark: SparkSession, root: str, threshold_seconds: int = LATE_THRESHOLD_SECONDS):
        self.table = BatchKeyedTable(spark, root)
        self.threshold = threshold_seconds

    def write(self, lines, raw, batch_id):
        late = lines.withColumn("delay_seconds", delay_seconds()).where(later_than(self.threshold))
        self.table.write(late.select("transaction_id", "line_no", "store_id", "transaction_ts", "received_ts",
                                     "delay_seconds", "revenue"), batch_id)

    def commit(self, batch_id):
        self.table.commit(batch_id)

    def read(self) -> DataFrame | None:
        return self.table.read()


class SummedSink(Sink):
    """Keeps summed measures per key current in a ``SummedTable``.

    ``delta`` maps a batch's fresh lines, of which it reads ``columns``, to one row of measures per key.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], measures: Sequence[str], delta,
                 columns: Sequence[str] = SALE_COLUMNS):
        self.table = SummedTable(spark, root, keys, measures)
        self.delta = delta
        self.columns = columns

    def write(self, lines, raw, batch_id):
        self.table.add(self.delta(lines), batch_id)

    def commit(self, batch_id):
        self.table.commit(batch_id)

    def read(self) -> DataFrame | None:
        return self.table.read()


def _within(allowance_seconds: int | None, df: DataFrame) -> DataFrame:
    if allowance_seconds is None:
        return df
    return df.where(~later_than(allowance_seconds))


class FeedProcessor:
    """The ``foreachBatch`` function: validate, de-duplicate across batches, feed the sinks, commit."""

    def __init__(self, spark: SparkSession, state_root: str, sinks: Sequence[Sink],
                 allowance_seconds: int | None = None):
        self.spark = spark
        self.seen = SeenLines(spark, os.path.join(state_root, "seen_lines"), allowance_seconds)
        self.sinks = list(sinks)
        self.allowance = allowance_seconds
        wanted = {*LINE_KEYS, "transaction_ts", "received_ts"}.union(*[s.columns for s in self.sinks])
        self.columns = [c for c in SALE_COLUMNS if c in wanted]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(*RAW_COLUMNS)
        valid = _within(self.allowance, raw.where(is_valid()))
        fresh = _features(self.seen.fresh(valid, batch_id)).select(*self.columns).persist()
        try:
            # Recording comes first: it works the lines out in many tasks, which the few writers after it then read.
            self.seen.record(fresh, batch_id)
            for sink in self.sinks:
                sink.write(fresh, raw, batch_id)
            for sink in self.sinks:
                sink.commit(batch_id)
            self.seen.commit(batch_id)
        finally:
            fresh.unpersist()


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int = 16) -> DataFrame:
    """The till feed folder as a stream of typed raw rows; files are taken oldest first."""
    return (
        spark.readStream.schema(schemas.RECEIPT_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(feed_path)
    )


def start_stream(stream: DataFrame, checkpoint_path: str, processor: FeedProcessor, available_now: bool = True,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Run ``processor`` on every micro-batch of ``stream`` (any source with the raw till columns)."""
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_feed(spark: SparkSession, feed_path: str, checkpoint_path: str, processor: FeedProcessor,
               max_files_per_trigger: int = 16, available_now: bool = True,
               processing_time: str = "1 minute") -> StreamingQuery:
    """Start the file stream over ``feed_path``."""
    return start_stream(feed_stream(spark, feed_path, max_files_per_trigger), checkpoint_path, processor,
                        available_now, processing_time)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to process everything present when it started."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- the jobs ------------------------------------------------------------------------------

def _or_empty(spark: SparkSession, df: DataFrame | None, ddl: str) -> DataFrame:
    """``df``, or an empty table of the given schema when nothing has been committed yet."""
    return df if df is not None else spark.createDataFrame([], ddl)


AMOUNT = "decimal(38,2)"


class StreamJob:
    """A streaming job: its sinks, where it keeps state, and how its result reads back."""

    def __init__(self, spark: SparkSession, work_root: str, allowance_seconds: int | None = None):
        self.spark = spark
        self.work_root = work_root
        self.allowance = allowance_seconds

    def path(self, *parts: str) -> str:
        return os.path.join(self.work_root, *parts)

    def sinks(self) -> list[Sink]:
        raise NotImplementedError

    def result(self) -> DataFrame:
        raise NotImplementedError

    def run(self, feed_path: str, max_files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
        """Run over a feed folder; with ``available_now`` wait until every file present has been processed."""
        return self.run_on(feed_stream(self.spark, feed_path, max_files_per_trigger), available_now)

    def run_on(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Run over any streaming DataFrame with the raw till columns (a message bus, a table, files)."""
        processor = FeedProcessor(self.spark, self.path("state"), self.sinks(), self.allowance)
        q = start_stream(stream, self.path("checkpoint"), processor, available_now)
        if available_now:
            run_until_caught_up(q)
        return q


class IngestStream(StreamJob):
    """Clean sale-line table plus quarantine, from the arriving feed."""

    def sinks(self):
        self.clean = CleanLinesSink(self.spark, self.path("clean"))
        self.quarantine = QuarantineSink(self.spark, self.path("quarantine"))
        return [self.clean, self.quarantine]

    def result(self):
        return _or_empty(self.spark, CleanLinesSink(self.spark, self.path("clean")).read(), schemas.SALE_LINES)

    def quarantined(self):
        return QuarantineSink(self.spark, self.path("quarantine")).read()


class LateLinesStream(StreamJob):
    def sinks(self):
        return [LateLinesSink(self.spark, self.path("late"))]

    def result(self):
        return _or_empty(self.spark, LateLinesSink(self.spark, self.path("late")).read(),
                         f"transaction_id bigint, line_no int, store_id bigint, transaction_ts timestamp_ntz, "
                         f"received_ts timestamp_ntz, delay_seconds bigint, revenue {AMOUNT}")


def hour_start(col: str):
    """The wall-clock hour a TIMESTAMP_NTZ falls in, built from its fields (no time zone involved)."""
    t = F.col(col)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def _hourly_delta(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "store_id",
        hour_start("transaction_ts").alias("window_start"),
    ).agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines"))


class StoreHourlyRevenueStream(StreamJob):
    """Revenue and lines per store and one-hour window of sale time; late lines update their window."""

    def sinks(self):
        return [SummedSink(self.spark, self.path("hourly"), ["store_id", "window_start"], ["revenue", "lines"],
                           _hourly_delta, ("store_id", "transaction_ts", "revenue"))]

    def result(self):
        t = SummedTable(self.spark, self.path("hourly"), ["store_id", "window_start"], ["revenue", "lines"]).read()
        empty = f"store_id bigint, window_start timestamp_ntz, revenue {AMOUNT}, lines bigint"
        return _or_empty(self.spark, t, empty).select("store_id", "window_start", "revenue", "lines")


def _slot_delta(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "store_id", F.to_date("transaction_ts").alias("sale_date"), "time_slot",
    ).agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines"))


class DailyStoreSlotRevenueStream(StreamJob):
    def sinks(self):
        return [SummedSink(self.spark, self.path("daily_slot"), ["store_id", "sale_date", "time_slot"],
                           ["revenue", "lines"], _slot_delta, ("store_id", "transaction_ts", "time_slot", "revenue"))]

    def result(self):
        t = SummedTable(self.spark, self.path("daily_slot"), ["store_id", "sale_date", "time_slot"],
                          ["revenue", "lines"]).read()
        empty = f"store_id bigint, sale_date date, time_slot string, revenue {AMOUNT}, lines bigint"
        return _or_empty(self.spark, t, empty).select("store_id", "sale_date", "time_slot", "revenue", "lines")


_PRODUCT_COLUMNS = (*PRODUCT_KEYS, "revenue", "transaction_qty")


def _product_delta(lines: DataFrame) -> DataFrame:
    keyed = lines.where(F.col("product_id").isNotNull() & F.col("product_detail").isNotNull()
                        & F.col("product_category").isNotNull() & F.col("product_type").isNotNull())
    return keyed.groupBy(*PRODUCT_KEYS).agg(
        money_sum().alias("revenue"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )


class ProductRollupStream(StreamJob):
    """Product totals, kept current by what each batch adds."""

    measures = ["revenue", "units", "transactions"]

    def _table(self):
        return SummedTable(self.spark, self.path("products"), list(PRODUCT_KEYS), self.measures)

    def sinks(self):
        return [SummedSink(self.spark, self.path("products"), list(PRODUCT_KEYS), self.measures, _product_delta,
                           _PRODUCT_COLUMNS)]

    def result(self):
        empty = (f"product_id bigint, product_detail string, product_category string, product_type string, "
                 f"revenue {AMOUNT}, units bigint, transactions bigint")
        return _or_empty(self.spark, self._table().read(), empty).select(*PRODUCT_KEYS, *self.measures)


class TopProductsSink(Sink):
    """After each batch, writes the top-n table from the current product totals."""

    columns = ()

    def __init__(self, spark: SparkSession, root: str, totals: SummedTable, n: int):
        self.spark = spark
        self.totals = totals
        self.n = n
        self.table = BatchKeyedTable(spark, root)

    def write(self, lines, raw, batch_id):
        # The totals sink of the same batch has written its version but not yet committed it.
        current = self.totals.read(with_pending=True)
        if current is None:
            return
        top = top_by_revenue(current.select(*PRODUCT_KEYS, "revenue", "units"), self.n)
        self.table.write(top.select("position", *PRODUCT_KEYS, "revenue", "units"), batch_id)

    def commit(self, batch_id):
        self.table.commit(batch_id)

    def read_latest(self) -> DataFrame | None:
        done = self.table.committed_batches()
        return None if not done else self.table.read(only=done[-1])


class TopProductsStream(StreamJob):
    """The ten best-earning product rows, rewritten after every batch."""

    def __init__(self, spark, work_root, n: int = 10):
        super().__init__(spark, work_root)
        self.n = n

    def sinks(self):
        totals = SummedSink(self.spark, self.path("products"), list(PRODUCT_KEYS), ProductRollupStream.measures,
                            _product_delta, _PRODUCT_COLUMNS)
        top = TopProductsSink(self.spark, self.path("top"), totals.table, self.n)
        return [totals, top]

    def result(self):
        totals = SummedTable(self.spark, self.path("products"), list(PRODUCT_KEYS), ProductRollupStream.measures)
        empty = (f"position bigint, product_id bigint, product_detail string, product_category string, "
                 f"product_type string, revenue {AMOUNT}, units bigint")
        return _or_empty(self.spark, TopProductsSink(self.spark, self.path("top"), totals, self.n).read_latest(),
                         empty)


def _kpi_delta(lines: DataFrame) -> DataFrame:
    return lines.agg(
        money_sum().alias("total_revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("units"),
    ).withColumn("k", F.lit("all"))


def _product_ids_delta(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"))


class SalesKpiStream(StreamJob):
    """Running totals in a one-row table, plus the set of product ids seen, for the exact distinct count."""

    def sinks(self):
        return [
            SummedSink(self.spark, self.path("kpi"), ["k"], ["total_revenue", "lines", "units"], _kpi_delta,
                       ("revenue", "transaction_qty")),
            SummedSink(self.spark, self.path("product_ids"), ["product_id"], ["lines"], _product_ids_delta, ("product_id",)),
        ]

    def result(self):
        kpi = SummedTable(self.spark, self.path("kpi"), ["k"], ["total_revenue", "lines", "units"]).read()
        ids = SummedTable(self.spark, self.path("product_ids"), ["product_id"], ["lines"]).read()
        kpi = _or_empty(self.spark, kpi, f"k string, total_revenue {AMOUNT}, lines bigint, units bigint")
        if kpi.isEmpty():
            kpi = self.spark.createDataFrame([("all", 0, 0, 0)], "k string, total_revenue int, "
                                             "lines bigint, units bigint")
        ids = _or_empty(self.spark, ids, "product_id bigint, lines bigint")
        products = ids.agg(F.count(F.lit(1))).scalar()
        return kpi.select("*", products.alias("products")).select(
            F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"), "products",
            F.col("lines").cast("bigint").alias("lines"), F.col("units").cast("bigint").alias("units"),
            safe_ratio("total_revenue", "lines").alias("avg_order_value"))
