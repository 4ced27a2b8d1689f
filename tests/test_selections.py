"""Analyses of a selection equal their reference SQL restricted to the same selection."""

import pytest

from tests.compare import assert_same, duck_over
from tillsight.plans import jobs
from tillsight.plans import reference_sql as R

SELECTIONS = [
    dict(stores=["Quayside", "Miller's Wharf"], categories=["Bakehouse", "Tea House"]),
    dict(categories=["Filter Coffee"], types=["Drip"]),
    dict(stores=[]),
]

NAMES = ["product_rollup", "product_performance", "sales_kpis", "revenue_by_store", "revenue_by_time_slot",
         "executive_summary", "breakdown_leaders", "portfolio_summary", "top_by_revenue", "pareto_curve",
         "segment_counts", "products_to_reach_share", "top_fraction_share", "product_medians", "peak_hour"]


def _quoted(values):
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def restrict(sql: str, stores=None, categories=None, types=None) -> str:
    conds = []
    for col, vals in (("store_location", stores), ("product_category", categories), ("product_type", types)):
        if vals is not None:
            conds.append(f"{col} IN ({_quoted(vals)})" if vals else "false")
    where = " AND ".join(conds) or "true"
    assert sql.count("\nsale_lines AS (") == 1
    head, tail = sql.split("\nsale_lines AS (", 1)
    inner, rest = tail.split("\n)", 1)
    return (f"{head}\nsale_lines_all AS ({inner}\n), sale_lines AS (SELECT * FROM sale_lines_all WHERE {where})"
            f"{rest}")


@pytest.fixture(scope="module")
def duck(small):
    return duck_over(small)


@pytest.mark.parametrize("sel", range(len(SELECTIONS)))
@pytest.mark.parametrize("name", NAMES)
def test_selection_matches_reference_sql(spark, small, duck, name, sel):
    params = SELECTIONS[sel]
    assert_same(getattr(jobs, name)(spark, small, **params), duck, restrict(getattr(R, name.upper()), **params))
