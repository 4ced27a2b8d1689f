"""Trading sessions of stores, parted by long silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import money_sum
from tillsight.operators.quality import ntz_literal, wall_clock_seconds

SILENCE_SECONDS = 3 * 3600


def store_trading_sessions(lines: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Per store and session: first and last sale, lines, revenue and the silence before it.

    Time is cut into slots as long as the silence. Two lines in one slot are always closer than
    that, so a slot never holds a session's end and the next one's start: lines are summed up per
    store and slot before any shuffle, and only slots, a few per store and day, are put in order.
    """
    sold = lines.withColumn("epoch", ntz_literal("1970-01-01 00:00:00"))
    slots = sold.groupBy("store_id", F.floor(wall_clock_seconds("epoch", "transaction_ts") / silence_seconds).alias("slot")).agg(
        F.min("transaction_ts").alias("first"), F.max("transaction_ts").alias("last"), F.count(F.lit(1)).alias("lines"), money_sum().alias("revenue"))
    along = Window.partitionBy("store_id").orderBy("slot")
    marked = slots.withColumn("before", F.lag("last").over(along))
    starts = F.col("before").isNull() | (F.col("first") >= F.col("before") + F.make_dt_interval(secs=F.lit(silence_seconds)))
    marked = marked.withColumn("silent", F.when(starts, wall_clock_seconds("before", "first"))).withColumn("starts", starts)
    numbered = marked.withColumn("session", F.count_if("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("store_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("lines").alias("lines"), money_sum().alias("revenue"),
        F.max("silent").alias("silent_seconds")).drop("session")
