"""The bucketed ordering gives exactly the values of plain windows, whatever the buckets."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.operators.ordering import Order, exact_median, ordered_stats


def _rows(n, hot_share=0.34, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        grp = "big" if i % 3 else rnd.choice(["a", "b", "c"])
        # A third of the rows share one revenue value (a hot tie), the rest spread with ties.
        rev = Decimal("5.00") if rnd.random() < hot_share else Decimal(rnd.randint(0, 400)) / 4
        out.append((grp, i, f"p{i % 7}", rev, rnd.randint(-2, 30)))
    return out


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(3000), "g string, id long, name string, revenue decimal(38,2), units long")


def _expected(df, group):
    w = Window.partitionBy(*group).orderBy(F.col("revenue").desc(), "id", "name")
    wd = Window.partitionBy(*group).orderBy(F.col("revenue").desc())
    return df.select(
        *group, "id", "name",
        F.row_number().over(w).cast("bigint").alias("position"),
        F.dense_rank().over(wd).cast("bigint").alias("rank"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("revenue").over(Window.partitionBy(*group)).alias("total"),
        F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("n"),
    )


@pytest.mark.parametrize("group", [[], ["g"]])
@pytest.mark.parametrize("rows_per_bucket", [50, 400, 10_000])
def test_bucketed_equals_plain_windows(spark, table, group, rows_per_bucket):
    got = ordered_stats(
        table, Order.of(("revenue", True), "id", "name"), partition_by=group, position="position",
        dense_rank="rank", running_sum=("cum", "revenue"), total="total", count="n",
        rows_per_bucket=rows_per_bucket,
    ).select(*group, "id", "name", "position", "rank", "cum", "total", "n")
    assert sorted(got.collect()) == sorted(_expected(table, group).collect())


def test_hot_value_is_split_across_buckets(spark, table):
    order = Order.of(("revenue", True), "id", "name")
    got = ordered_stats(table, order, position="position", rows_per_bucket=50)
    # Positions are a permutation of 1..n even though a third of the rows tie on revenue.
    positions = sorted(r[0] for r in got.select("position").collect())
    assert positions == list(range(1, table.count() + 1))


def test_ascending_order_and_dense_rank_over_units(spark, table):
    got = ordered_stats(table, Order.of(("units", True), "id"), dense_rank="vr", rows_per_bucket=100)
    want = table.select("id", F.dense_rank().over(Window.orderBy(F.col("units").desc())).cast("bigint").alias("vr"))
    assert sorted(got.select("id", "vr").collect()) == sorted(want.collect())


@pytest.mark.parametrize("n", [0, 1, 2, 5, 6, 101])
@pytest.mark.parametrize("rows_per_bucket", [3, 1000])
def test_exact_median(spark, n, rows_per_bucket):
    values = [(i, (i * 7919) % 13) for i in range(n)]
    df = spark.createDataFrame(values, "id long, v long")
    got = exact_median(df, "v", ["id"], rows_per_bucket=rows_per_bucket).collect()
    if n == 0:
        assert got == []
        return
    s = sorted(v for _, v in values)
    want = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert got[0][0] == want


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, revenue decimal(38,2)")
    got = ordered_stats(df, Order.of(("revenue", True), "id"), position="p", running_sum=("c", "revenue"))
    assert got.count() == 0


@pytest.mark.parametrize("rows_per_bucket", [50, 10_000])
def test_extra_dense_rank_in_the_same_pass(spark, table, rows_per_bucket):
    got = ordered_stats(table, Order.of(("revenue", True), "id", "name"), partition_by=["g"], position="p",
                        also_dense=[("vr", "units", True)], rows_per_bucket=rows_per_bucket)
    want = table.select("id", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("units").desc()))
                        .cast("bigint").alias("vr"))
    assert sorted(got.select("id", "vr").collect()) == sorted(want.collect())
