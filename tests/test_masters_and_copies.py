"""Master checks, and a line repeated many times (a hot group of copies)."""

import datetime as dt
from decimal import Decimal

from tillsight import schemas
from tillsight.operators import ingest as I
from tillsight.operators.masters import product_master_checks


def test_master_checks_report_each_failure(spark):
    # Made-up master rows: a repeated id, a null id and labels outside their closed sets.
    day = dt.date(2020, 1, 1)
    rows = [(1, "a", "c", "t", Decimal("1"), "A", "Hero", day), (1, "b", "c", "t", Decimal("1"), "Z", "Hero", day),
            (None, "c", "c", "t", Decimal("1"), None, None, day), (2, "d", "c", "t", Decimal("1"), "B", "Star", day),
            (3, "e", "c", "t", Decimal("1"), None, None, day)]
    out = product_master_checks(spark.createDataFrame(rows, schemas.PRODUCT_MASTER))
    got = sorted((r["product_id"] if r["product_id"] is not None else -1, r["failed_check"]) for r in out.collect())
    assert got == [(-1, "null_product_id"), (1, "abc_class_outside_set"), (1, "duplicate_product_id"),
                   (1, "duplicate_product_id"), (2, "segment_outside_set")]


def test_hot_group_of_copies(spark):
    # Made-up feed: one line sent 3,000 times (the first copy lacks a price), plus two ordinary lines.
    t0 = dt.datetime(2025, 5, 1, 9, 0)
    base = (7, 1, t0, 1, "Quayside", 5, "Latte", "Coffee", "Espresso", 1)
    rows = [(*base, None if i == 0 else Decimal("3.00"), None, t0 + dt.timedelta(seconds=60 + i)) for i in range(3000)]
    rows += [(8, 1, t0, 1, "Quayside", 5, "Latte", "Coffee", "Espresso", 2, Decimal("3.00"), None, t0),
             (9, 1, None, 1, "Quayside", 5, "Latte", "Coffee", "Espresso", 2, Decimal("3.00"), None, t0)]
    raw = spark.createDataFrame(rows, schemas.RECEIPT_LINES).repartition(8)
    counts = {r["reason"]: r["rows"] for r in I.rejected_line_counts(raw).collect()}
    assert counts == {"duplicate_copy": 2999, "missing_ts": 1, "missing_price": 1, "accepted": 1}
    deduped = I.dedupe_receipt_lines(raw)
    assert deduped.count() == 3
    lines = {r["transaction_id"]: r for r in I.sale_lines(raw).collect()}
    # The first valid copy of line 7 is the second one sent.
    assert set(lines) == {7, 8} and lines[7]["received_ts"] == t0 + dt.timedelta(seconds=61)
    plan = I.rejected_line_counts(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
