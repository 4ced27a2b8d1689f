"""Global ranks, positions and running sums without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
That is fine for a few thousand products and fatal for hundreds of millions.
``ordered_stats`` computes the same values in parallel:

1. Buckets. ``repartitionByRange`` on the group and the whole order key cuts the
   rows into contiguous ranges of about ``rows_per_bucket`` rows. A large group, or
   a hot value of the first column (say a third of all rows at revenue 0), is split
   by the columns after it.
2. Offsets. Per bucket: row count, measure sum, distinct count and the first and
   last value of the ranked column. A small window over buckets turns them into
   offsets; a dense rank that spans a bucket boundary is counted once.
3. Local values. A window partitioned by (group, bucket) gives the local row
   number, dense rank and running sum; adding the offsets makes them global.

The input and the buckets are materialised (see ``tillsight.sources.checkpoints``),
since several steps read them. Two numbers, the rows in all and in the largest
group, are read back first: when every group fits one bucket, a plain window per
group replaces the steps above. No rows are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.checkpoints import materialize

ROWS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class Order:
    """A total order: ``(column, descending)`` pairs; the columns must be non-null."""

    keys: tuple[tuple[str, bool], ...]

    @staticmethod
    def of(*keys: tuple[str, bool] | str) -> "Order":
        return Order(tuple((k, False) if isinstance(k, str) else k for k in keys))

    def sort_columns(self) -> list[Column]:
        return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in self.keys]


def _group_sizes(df: DataFrame, group: list[str]) -> tuple[int, int]:
    """Row count of the largest group and of all groups."""
    counts = df.groupBy(*group).count() if group else df.groupBy().count()
    top, rows = counts.agg(F.max("count"), F.sum("count")).first()
    return int(top or 0), int(rows or 0)


def _single_bucket(df: DataFrame, order: Order, group: list[str], position, dense_rank, running_sum,
                   total, count, also_dense=()) -> DataFrame:
    """Order statistics with one window per group, for groups known to be small."""
    w = Window.partitionBy(*group).orderBy(*order.sort_columns())
    whole = Window.partitionBy(*group)
    out = df
    for name, col, desc in also_dense:
        wd = Window.partitionBy(*group).orderBy(F.col(col).desc() if desc else F.col(col).asc())
        out = out.withColumn(name, F.dense_rank().over(wd).cast("bigint"))
    if position:
        out = out.withColumn(position, F.row_number().over(w).cast("bigint"))
    if dense_rank:
        # Dense rank counts distinct values of the leading column only.
        wd = Window.partitionBy(*group).orderBy(order.sort_columns()[0])
        out = out.withColumn(dense_rank, F.dense_rank().over(wd).cast("bigint"))
    if running_sum:
        name, m = running_sum
        out = out.withColumn(name, F.sum(m).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        if total:
            out = out.withColumn(total, F.sum(m).over(whole))
    if count:
        out = out.withColumn(count, F.count(F.lit(1)).over(whole))
    return out


def ordered_stats(
    df: DataFrame,
    order: Order,
    *,
    partition_by: Sequence[str] = (),
    position: str | None = None,
    dense_rank: str | None = None,
    running_sum: tuple[str, str] | None = None,
    total: str | None = None,
    count: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    also_dense: Sequence[tuple[str, str, bool]] = (),
) -> DataFrame:
    """Add order statistics to ``df`` within each ``partition_by`` group.

    position: 1-based row number along ``order`` (a total order, so unique).
    dense_rank: dense rank of the first order column (ties share a rank).
    running_sum: ``(name, measure)``: inclusive running sum of ``measure`` along the order.
    total / count: the group's sum of the measure and its number of rows.
    also_dense: ``(name, column, descending)`` dense ranks of further columns, computed in
    the same pass when the groups are small (and by their own ordering otherwise).
    """
    group = list(partition_by)
    df = materialize(df)
    largest, rows = _group_sizes(df, group)
    if largest <= rows_per_bucket:
        # Every group fits one bucket: a plain window per group is the whole job.
        return _single_bucket(df, order, group, position, dense_rank, running_sum, total, count, also_dense)
    out = _bucketed(df, order, group, position, dense_rank, running_sum, total, count, ceil(rows / rows_per_bucket))
    for name, col, desc in also_dense:
        rest = [c for c, _ in order.keys if c != col]
        out = ordered_stats(out, Order.of((col, desc), *rest), partition_by=group, dense_rank=name,
                            rows_per_bucket=rows_per_bucket)
    return out


def _bucketed(df, order, group, position, dense_rank, running_sum, total, count, buckets) -> DataFrame:
    """The parallel path of ``ordered_stats``: buckets, offsets, local windows."""
    lead_col, lead_desc = order.keys[0]
    measure = running_sum[1] if running_sum else None
    ranges = df.repartitionByRange(buckets, *[F.col(c).asc() for c in group], *order.sort_columns())
    # Stored, so that every later step sees the same bucket for a row.
    bucketed = materialize(ranges.withColumn("_bk", F.spark_partition_id()))

    # Per-bucket summaries and their offsets.
    agg = [F.count(F.lit(1)).alias("_cnt")]
    if measure:
        agg.append(F.sum(measure).alias("_sum"))
    if dense_rank:
        first = F.max(lead_col) if lead_desc else F.min(lead_col)
        last = F.min(lead_col) if lead_desc else F.max(lead_col)
        agg += [F.count_distinct(lead_col).alias("_nd"), first.alias("_first"), last.alias("_last")]
    summary = bucketed.groupBy(*group, "_bk").agg(*agg)
    wb = Window.partitionBy(*group).orderBy("_bk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    cols = [*group, "_bk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_pos_off")]
    if measure:
        cols.append(F.sum("_sum").over(before).alias("_sum_off"))
        if total:
            cols.append(F.sum("_sum").over(whole).alias(total))
    if count:
        cols.append(F.sum("_cnt").over(whole).alias(count))
    if dense_rank:
        overlap = F.when(F.lag("_last").over(wb) == F.col("_first"), F.lit(1)).otherwise(F.lit(0))
        summary = summary.withColumn("_ov", overlap)
        cols.append(
            (
                F.coalesce(F.sum("_nd").over(before), F.lit(0))
                - F.sum("_ov").over(wb.rowsBetween(Window.unboundedPreceding, 0))
            ).alias("_dense_off")
        )
    offsets = summary.select(*cols)
    keys = [*group, "_bk"]
    names = {c: f"_g_{c}" for c in keys}
    own = offsets.withColumnsRenamed(names)
    joined = bucketed.join(own, [bucketed[c].eqNullSafe(own[k]) for c, k in names.items()]).drop(*names.values())

    # Local order statistics within (group, bucket), plus offsets.
    wl = Window.partitionBy(*keys).orderBy(*order.sort_columns())
    out = joined
    if position:
        out = out.withColumn(position, (F.col("_pos_off") + F.row_number().over(wl)).cast("bigint"))
    if dense_rank:
        wd = Window.partitionBy(*keys).orderBy(order.sort_columns()[0])
        out = out.withColumn(dense_rank, (F.col("_dense_off") + F.dense_rank().over(wd)).cast("bigint"))
    if running_sum:
        name, m = running_sum
        local = F.sum(m).over(wl.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(name, F.coalesce(F.col("_sum_off") + local, local))
    drop = [c for c in ("_bk", "_pos_off", "_sum_off", "_dense_off") if c in out.columns]
    return out.drop(*drop)


def last_known(df: DataFrame, column: str, order: Order, name: str, *, partition_by: Sequence[str],
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: the last non-null ``column`` of the group up to and including the row, along an ascending ``order``.

    Large groups are cut into ranges like in ``ordered_stats``; what a range ends with is carried
    into the ranges after it.
    """
    group = list(partition_by)
    df = materialize(df)
    largest, rows = _group_sizes(df, group)
    if largest <= rows_per_bucket:
        w = Window.partitionBy(*group).orderBy(*order.sort_columns()).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(name, F.last(column, ignorenulls=True).over(w))
    ranges = df.repartitionByRange(ceil(rows / rows_per_bucket), *[F.col(c).asc() for c in group], *order.sort_columns())
    bucketed = materialize(ranges.withColumn("_bk", F.spark_partition_id()))
    keys = [*group, "_bk"]
    known = F.when(F.col(column).isNotNull(), F.struct(*[c for c, _ in order.keys]))
    ends = bucketed.groupBy(*keys).agg(F.max_by(column, known).alias("_end"))
    before = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*[F.col(c).alias(f"_g_{c}") for c in keys], F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    joined = bucketed.join(carried, [bucketed[c].eqNullSafe(carried[f"_g_{c}"]) for c in keys])
    w = Window.partitionBy(*keys).orderBy(*order.sort_columns()).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(name, F.coalesce(F.last(column, ignorenulls=True).over(w), "_carried")).select(*df.columns, name)


def exact_median(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    name: str = "median",
    as_double: bool = True,
    **bucket_args,
) -> DataFrame:
    """Exact median of ``value`` per group: one row per non-empty group.

    Even counts average the two middle values in the value's own exact type
    (DECIMAL stays exact), then cast to DOUBLE unless ``as_double`` is false. Positions come from ``ordered_stats``, so no task ever
    holds a whole group's values.
    """
    group = list(partition_by)
    order = Order.of((value, False), *[(c, False) for c in tiebreak])
    ranked = ordered_stats(df, order, partition_by=group, position="_pos", count="_cnt", **bucket_args)
    lo = F.floor((F.col("_cnt") + 1) / 2)
    hi = F.floor(F.col("_cnt") / 2) + 1
    mid = ranked.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    med = F.avg(value)
    out = (mid.groupBy(*group) if group else mid.groupBy()).agg(
        (med.cast("double") if as_double else med).alias(name), F.count(F.lit(1)).alias("_mid"))
    return out.where(F.col("_mid") > 0).drop("_mid")
