"""Learned and estimated results are held against plain alternatives on lines that they did not see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.operators import approx, forecast, suggestions
from tillsight.plans import jobs


@pytest.fixture(scope="module")
def lines(spark, medium):
    return jobs.derive_sales_features(spark, medium).dropDuplicates(["transaction_id", "line_no"]).cache()


@pytest.mark.parametrize("start", [dt.date(2025, 6, 5), dt.date(2025, 9, 4), dt.date(2025, 12, 4)])
def test_forecast_beats_repeating_the_last_week(lines, start):
    got = {(r.store_id, r.product_category, r.sale_date): r.forecast_units for r in forecast.forecast_store_demand(lines, start).collect()}
    known = forecast.known_lines(lines, start).where("product_category is not null")
    assert len(got) == 28 * known.select("store_id", "product_category").distinct().count()
    assert min(got.values()) >= 0

    def units(rows):
        return {(r[0], r[1], r[2]): r[3] for r in rows.groupBy("store_id", "product_category", F.to_date("transaction_ts")).agg(F.sum("transaction_qty")).collect()}

    sold, before = units(lines), units(known)
    errors = [0.0, 0.0]
    for (store, category, day), guess in got.items():
        actual = sold.get((store, category, day), 0)
        same_weekday = start - dt.timedelta(days=7 - (day - start).days % 7)
        errors[0] += (guess - actual) ** 2
        errors[1] += (before.get((store, category, same_weekday), 0) - actual) ** 2
    assert errors[0] < 0.8 * errors[1]


def test_forecast_of_a_steady_week(spark):
    # Made-up store that sells 10 units on Mondays and 700 on other days; a second one opened a week before.
    start = dt.date(2025, 9, 1)
    rows = []
    for age in range(1, 120):
        day = dt.datetime.combine(start - dt.timedelta(days=age), dt.time(9))
        rows.append((1, "Tea", day, day, 10 if day.weekday() == 0 else 700))
        if age <= 7:
            rows.append((2, "Tea", day, day, 70))
    frame = spark.createDataFrame(rows, "store_id long, product_category string, transaction_ts timestamp_ntz, received_ts timestamp_ntz, transaction_qty long")
    got = {(r.store_id, r.sale_date.weekday()): r.forecast_units for r in forecast.forecast_store_demand(frame, start, 7).collect()}
    assert got[1, 0] < 25 and all(650 < got[1, d] < 750 for d in range(1, 7))
    assert sum(got[2, d] for d in range(7)) == pytest.approx(490, rel=0.05) and got[2, 0] < got[2, 1]
    assert forecast.forecast_store_demand(frame.limit(0), start).isEmpty()


def test_suggestions_are_new_products_and_hold_up_against_best_sellers(lines):
    start = dt.date(2025, 3, 1)
    bought = lines.where("product_id is not null and transaction_qty > 0").cache()
    known = {(r[0], r[1]): r[2] for r in forecast.known_lines(bought, start).groupBy("store_id", "product_id").agg(F.sum("transaction_qty")).collect()}
    later = {tuple(r) for r in bought.where(F.to_date("transaction_ts") >= F.lit(start)).select("store_id", "product_id").distinct().collect()}
    totals = {}
    for (_, product), units in known.items():
        totals[product] = totals.get(product, 0) + units
    rows = suggestions.products_for_store_to_try(lines, start).collect()
    hits = 0
    for store in {s for s, _ in known}:
        new = sorted((p for p in totals if (store, p) not in known), key=lambda p: (-totals[p], p))
        own = sorted((r.suggestion_rank, r.product_id) for r in rows if r.store_id == store)
        assert [n for n, _ in own] == list(range(1, min(10, len(new)) + 1)) and {p for _, p in own} <= set(new) and len({p for _, p in own}) == len(own)
        hits += sum((store, p) in later for p in new[:10])
    assert sum((r.store_id, r.product_id) in later for r in rows) >= 0.8 * hits > 0
    assert suggestions.products_for_store_to_try(lines.limit(0), start).isEmpty()


def test_any_period_is_answered_from_daily_summaries(spark, lines):
    periods = [(dt.date(2025, 1, 1), dt.date(2025, 12, 31)), (dt.date(2025, 3, 5), dt.date(2025, 3, 5)), (dt.date(2025, 2, 20), dt.date(2025, 8, 2))]
    daily = approx.daily_store_summary(lines.withColumn("product_id", F.when(F.col("store_id") > 1, F.col("product_id"))))
    got = {(r.first_date, r.store_id): r for r in approx.distinct_products_in_period(daily, periods).collect()}
    for first, last in periods:
        rows = lines.where(F.to_date("transaction_ts").between(F.lit(first), F.lit(last))).groupBy("store_id").agg(F.count("*"), F.count_distinct("product_id")).collect()
        for store, n, products in rows:
            found = got.pop((first, store))
            assert found.lines == n and found.distinct_products == pytest.approx(products if store > 1 else 0, rel=0.05)
    assert not got
