"""Every exact analysis equals its reference SQL, on clean data and on data with odd rows."""

import pytest

from tests.compare import assert_same, duck_over
from tillsight.plans import jobs
from tillsight.plans import reference_sql as R

NAMES = sorted(
    n.lower() for n in dir(R)
    if n.isupper() and not n.startswith("_") and hasattr(jobs, n.lower()) and n not in ("MERGE_PRODUCT_SUMMARY",)
)


@pytest.fixture(scope="module")
def duck_small(small):
    return duck_over(small)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_over(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small, duck_small, name):
    assert_same(getattr(jobs, name)(spark, small), duck_small, getattr(R, name.upper()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck_odd, getattr(R, name.upper()))


def test_merge_equals_rebuild(spark, small, duck_small, tmp_path):
    out = jobs.merge_product_summary(spark, small, days_per_merge=45, target=str(tmp_path / "totals"))
    assert_same(out, duck_small, R.MERGE_PRODUCT_SUMMARY)
