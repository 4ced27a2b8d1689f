"""Sale times are wall-clock times without a zone: results do not depend on the session time zone."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same, duck_over, rows_of
from tillsight import schemas
from tillsight.operators.quality import delay_seconds
from tillsight.plans import jobs
from tillsight.plans import reference_sql as R
from tillsight.streaming.feed import hour_start

ZONED = ["late_line_report", "half_year_rank_change", "store_hour_revenue", "revenue_by_hour",
         "ingest_receipt_lines"]


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ZONED)
def test_same_answer_in_a_zone_with_daylight_saving(pacific, small, name):
    assert_same(getattr(jobs, name)(pacific, small), duck_over(small), getattr(R, name.upper()))


def test_delay_and_hour_across_the_spring_gap(pacific):
    # Made-up times around the 2025 spring-forward gap of that zone.
    t = dt.datetime(2025, 3, 9, 1, 30)
    r = dt.datetime(2025, 3, 9, 2, 30, 10)
    row = (1, 1, t, 1, "x", 1, "p", "c", "t", 1, Decimal("1.00"), None, r)
    df = pacific.createDataFrame([row], schemas.RECEIPT_LINES)
    got = df.select(delay_seconds().alias("d"), hour_start("received_ts").alias("h")).collect()
    assert rows_of(got) == rows_of([(3610, dt.datetime(2025, 3, 9, 2, 0))])
