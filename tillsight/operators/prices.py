"""List prices in force on a day, and lines sold at another price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import money_sum
from tillsight.sources.checkpoints import materialize

WINDOW_DAYS = 28


def price_steps(price_list: DataFrame) -> DataFrame:
    """Per product, ``steps``: the days from which another list price is in force, in order, null where none is.

    Of several periods that hold a day, the one that began last counts, then the one with the
    largest id. Periods of a product with the same first and last day are reduced to one beforehand, so a
    product's list is as long as its calendar, not as its rows.
    """
    after = F.date_add("valid_to", 1)
    periods = price_list.where("product_id is not null and valid_from is not null and (valid_to is null or valid_to >= valid_from)").groupBy(
        "product_id", "valid_from", after.alias("ends")).agg(F.max(F.struct("price_id", "list_price")).alias("last"))
    gathered = periods.groupBy("product_id").agg(
        F.collect_list(F.struct("valid_from", "last.price_id", "ends", "last.list_price")).alias("periods"))
    days = F.array_sort(F.array_distinct(F.concat(F.transform("periods", lambda p: p["valid_from"]),
                                                  F.filter(F.transform("periods", lambda p: p["ends"]), lambda d: d.isNotNull()))))

    def in_force(day: Column) -> Column:
        return F.array_max(F.filter("periods", lambda p: (p["valid_from"] <= day) & (p["ends"].isNull() | (p["ends"] > day))))

    return gathered.select("product_id", F.transform(days, lambda d: F.struct(d.alias("day"), in_force(d)["list_price"].alias("price"))).alias("steps"))


def price_on(day: Column, steps: str = "steps") -> Column:
    """The list price in force on ``day``; null if there is none."""
    return F.try_element_at(F.filter(steps, lambda s: s["day"] <= day), F.lit(-1))["price"]


def priced_lines(lines: DataFrame, deliveries: DataFrame, price_list: DataFrame) -> DataFrame:
    """Every till and delivery line that sold a known product, with the list price in force on its day.

    The price list joins as one row per product, so no line is multiplied by the periods of its product.
    """
    columns = ["store_id", "product_id", "sale_date", "transaction_qty", "unit_price"]
    till = lines.withColumn("sale_date", F.to_date("transaction_ts")).select(
        F.lit("till").alias("channel"), F.col("transaction_id").alias("sale_id"), "line_no", *columns)
    delivery = deliveries.withColumn("sale_date", F.to_date("ordered_ts")).select(
        F.lit("delivery").alias("channel"), F.col("delivery_line_id").alias("sale_id"), F.lit(None).cast("int").alias("line_no"), *columns)
    sold = till.unionByName(delivery).where("product_id is not null and transaction_qty > 0")
    return sold.join(price_steps(price_list), "product_id", "left").withColumn("list_price", price_on(F.col("sale_date"))).drop("steps")


def price_audit(lines: DataFrame, deliveries: DataFrame, price_list: DataFrame) -> DataFrame:
    """Lines sold at another price than the list price of their day, or without one, and what that made or cost."""
    off = priced_lines(lines, deliveries, price_list).where("list_price is null or unit_price <> list_price")
    difference = F.col("transaction_qty").cast("decimal(20,0)") * (F.col("unit_price") - F.col("list_price"))
    return off.select("channel", "sale_id", "line_no", "store_id", "product_id", "sale_date", "transaction_qty", "unit_price", "list_price",
                      difference.cast("decimal(38,2)").alias("difference"))


def store_price_spread(lines: DataFrame, deliveries: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per product and week from Monday: the lowest and highest price charged, where, and the stores that left the list."""
    sold = priced_lines(lines, deliveries, price_list).withColumn("week_start", F.to_date(F.date_trunc("week", "sale_date")))
    stores = sold.groupBy("product_id", "week_start", "store_id").agg(
        F.min("unit_price").alias("low"), F.max("unit_price").alias("high"),
        F.coalesce(F.max(F.col("unit_price") != F.col("list_price")), F.lit(False)).alias("off"))
    return stores.groupBy("product_id", "week_start").agg(
        F.min(F.struct("low", "store_id")).alias("lowest"), F.min(F.struct((-F.col("high")).alias("high"), "store_id")).alias("highest"),
        F.count(F.lit(1)).alias("stores"), F.array_sort(F.collect_list(F.when(F.col("off"), F.col("store_id")))).alias("off_list_stores"),
    ).select("product_id", "week_start", F.col("lowest.low").alias("lowest_price"), (-F.col("highest.high")).cast("decimal(10,2)").alias("highest_price"),
             F.col("lowest.store_id").alias("lowest_store"), F.col("highest.store_id").alias("highest_store"), "stores", "off_list_stores")


def price_change_effect(lines: DataFrame, price_list: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and from a change of its list price.

    Only changes with both windows inside the time that the lines span. Lines are summed up per
    product and day first; each change then looks up its days.
    """
    daily = materialize(lines.groupBy("product_id", F.to_date("transaction_ts").alias("day")).agg(
        F.sum("transaction_qty").alias("units"), money_sum().alias("revenue")))
    span = daily.agg(F.min("day"), F.max("day")).first()
    steps = price_steps(price_list).select("product_id", F.posexplode("steps").alias("n", "step"), "steps")
    changes = steps.where("n > 0").select("product_id", F.col("step.day").alias("change_date"), F.element_at("steps", F.col("n"))["price"].alias("old_price"),
                                          F.col("step.price").alias("new_price"))
    inside = (F.date_sub("change_date", days) >= F.lit(span[0])) & (F.date_add("change_date", days - 1) <= F.lit(span[1]))
    changes = materialize(changes.where("old_price <> new_price").where(inside))

    def windows(rows: DataFrame) -> DataFrame:
        offsets = F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset")
        return rows.select("*", offsets).withColumn("day", F.date_add("change_date", F.col("offset")))

    def total(column: str, first: bool) -> Column:
        return F.sum(F.when((F.col("offset") < 0) == F.lit(first), F.col(column)))

    own = windows(changes.select("product_id", "change_date")).join(daily, ["product_id", "day"]).groupBy("product_id", "change_date").agg(
        total("units", True).alias("ub"), total("units", False).alias("ua"), total("revenue", True).alias("rb"), total("revenue", False).alias("ra"))
    every = windows(changes.select("change_date").distinct()).join(daily.groupBy("day").agg(F.sum("units").alias("units")), "day").groupBy("change_date").agg(
        total("units", True).alias("aub"), total("units", False).alias("aua"))

    def filled(column: str, name: str, kind: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(name)

    return changes.join(own, ["product_id", "change_date"], "left").join(every, "change_date", "left").select(
        "product_id", "change_date", "old_price", "new_price", filled("ub", "units_before", "bigint"), filled("ua", "units_after", "bigint"),
        filled("rb", "revenue_before", "decimal(38,2)"), filled("ra", "revenue_after", "decimal(38,2)"),
        filled("aub", "all_units_before", "bigint"), filled("aua", "all_units_after", "bigint"))
