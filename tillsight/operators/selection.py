"""Selections of stores, categories and product types, and the filter lists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import safe_ratio
from tillsight.operators.ordering import Order, ordered_stats


def _member(col: str, values: Sequence[str] | None) -> Column | None:
    if values is None:
        return None
    if len(values) == 0:
        return F.lit(False)
    # Exact, case-sensitive membership; a null value is never a member.
    return F.col(col).isNotNull() & F.col(col).isin(list(values))


@dataclass(frozen=True)
class Selection:
    """A dashboard selection: ``None`` means no condition, an empty list means no rows."""

    stores: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    types: Sequence[str] | None = None

    def predicate(self) -> Column | None:
        parts = [
            p
            for p in (
                _member("store_location", self.stores),
                _member("product_category", self.categories),
                _member("product_type", self.types),
            )
            if p is not None
        ]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out

    @property
    def is_all(self) -> bool:
        return self.stores is None and self.categories is None and self.types is None


ALL = Selection()


def filter_sales(lines: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Sale lines inside the selection, all columns unchanged.

    No predicate at all is emitted for an absent list, so an unfiltered query
    plans exactly like a query on the whole table.
    """
    pred = selection.predicate()
    return lines if pred is None else lines.where(pred)


def selection_has_rows(lines: DataFrame, selection: Selection = ALL) -> DataFrame:
    """One row: whether the selection holds any sale line.

    ``limit(1)`` stops at the first selected line. Without a selection, ``lines`` may be the valid
    raw rows: one of them is enough for a sale line, and the feed needs no shuffle.
    """
    probe = filter_sales(lines, selection).select(F.lit(1).alias("x")).limit(1)
    return probe.agg((F.count(F.lit(1)) > 0).alias("has_rows"))


def has_rows(lines: DataFrame, selection: Selection = ALL) -> bool:
    """Whether the selection holds any sale line (stops at the first one found)."""
    return not filter_sales(lines, selection).isEmpty()


def dimension_values(lines: DataFrame, dim: str) -> DataFrame:
    """Sorted distinct non-null values of ``dim`` over all lines, with their position."""
    return _ordinal_values(lines, dim, dim)


def _ordinal_values(df: DataFrame, col: str, name: str) -> DataFrame:
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias(name)).distinct()
    # Store names grow with the number of stores, so the sorted position comes
    # from the bucketed ordering rather than a single-task window.
    return ordered_stats(values, Order.of(name), position="ordinal")


def filter_options(lines: DataFrame) -> DataFrame:
    """Distinct store names and categories users can select, each with its sorted position.

    Both lists come from one scan: each line contributes a (dimension, value) pair
    per list, and one distinct aggregate keeps each pair once.
    """
    pairs = lines.select(F.explode(F.array(
        F.struct(F.lit("store").alias("dimension"), F.col("store_location").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("product_category").alias("value")),
    )).alias("p")).select("p.dimension", "p.value").where(F.col("value").isNotNull()).distinct()
    return ordered_stats(pairs, Order.of("value"), partition_by=["dimension"], position="ordinal")


def available_types(lines: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Product types found within the chosen categories (the store selection has no effect)."""
    scoped = filter_sales(lines, Selection(categories=categories))
    return _ordinal_values(scoped, "product_type", "product_type")


def selection_vs_total(lines: DataFrame, selection: Selection = ALL) -> DataFrame:
    """Selected and total revenue, lines and units in one scan, with the revenue share."""
    pred = selection.predicate()
    sel = F.lit(True) if pred is None else F.coalesce(pred, F.lit(False))
    zero = F.lit(0).cast("decimal(38,2)")
    out = lines.agg(
        F.coalesce(F.sum(F.when(sel, F.col("revenue"))), zero).cast("decimal(38,2)").alias("selected_revenue"),
        F.coalesce(F.sum("revenue"), zero).cast("decimal(38,2)").alias("total_revenue"),
        F.count_if(sel).alias("selected_lines"),
        F.count(F.lit(1)).alias("total_lines"),
        F.coalesce(F.sum(F.when(sel, F.col("transaction_qty"))), F.lit(0)).cast("bigint").alias("selected_units"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0)).cast("bigint").alias("total_units"),
    )
    return out.withColumn("revenue_share", safe_ratio("selected_revenue", "total_revenue"))
