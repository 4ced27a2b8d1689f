"""Forecasting the units that stores sell per category and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.quality import ntz_literal

#: Weeks of history that count, and after how many a week counts half.
HISTORY_WEEKS, HALF_LIFE_WEEKS = 13, 4
#: Units a weekday at which a store's own week counts as much as the category's week over all stores.
WEEK_PRIOR_UNITS = 100.0

DECAY = 0.5 ** (1 / HALF_LIFE_WEEKS)


def known_lines(lines: DataFrame, start: dt.date) -> DataFrame:
    """The sale lines sold and received before ``start``."""
    return lines.where((F.col("transaction_ts") < ntz_literal(start)) & (F.col("received_ts") < ntz_literal(start)))


def forecast_store_demand(lines: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """Units expected per store, category and day for ``days`` days from ``start``, from lines known by then.

    The level is the mean of the last ``HISTORY_WEEKS`` weeks, recent ones counting more; days before the
    category's first sale in the store are left out, so new stores start at their own level. Each
    weekday gets its share of the store's week, drawn towards the week of the category over all
    stores where the store sells little. Lines are summed up once, per store and category.
    """
    age = F.datediff(F.lit(start), F.to_date("transaction_ts"))
    weighted = F.when(age <= 7 * HISTORY_WEEKS, F.col("transaction_qty") * F.pow(F.lit(DECAY), F.floor((age - 1) / 7))).otherwise(0.0)
    weekday = F.weekday("transaction_ts")
    series = known_lines(lines, start).where("product_category is not null").groupBy("store_id", "product_category").agg(
        F.max(age).alias("oldest"), F.array(*[F.sum(F.when(weekday == d, weighted).otherwise(0.0)) for d in range(7)]).alias("week"))
    chain = series.groupBy("product_category").agg(F.array(*[F.greatest(F.sum(F.col("week")[d]), F.lit(0.0)) for d in range(7)]).alias("chain"))

    def total(week: Column) -> Column:
        return F.aggregate(week, F.lit(0.0), lambda a, x: a + x)

    dates = F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))).alias("sale_date")
    held = F.least("oldest", F.lit(7 * HISTORY_WEEKS))
    edge = F.pow(F.lit(DECAY), F.floor(held / 7))  # what a day of the oldest, incomplete week counts
    weight = 7 * (1 - edge) / (1 - DECAY) + held % 7 * edge
    own = F.greatest(F.col("week")[F.weekday("sale_date")], F.lit(0.0))
    usual = F.when(total(F.col("chain")) > 0, 7 * F.col("chain")[F.weekday("sale_date")] / total(F.col("chain"))).otherwise(1.0)
    mean = total(F.transform("week", lambda x: F.greatest(x, F.lit(0.0)))) / 7
    share = (own + WEEK_PRIOR_UNITS * usual) / (mean + WEEK_PRIOR_UNITS)
    return series.join(chain, "product_category").select("*", dates).select(
        "store_id", "product_category", "sale_date", F.greatest(total(F.col("week")) / weight * share, F.lit(0.0)).alias("forecast_units"))
