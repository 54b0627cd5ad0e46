"""Tests that every plan with a SQL equivalent returns exactly the same result as that query."""

import pytest

from sunledger.plans import catalogue, sql
from tests.comparison import assert_matches_sql

PLANS = catalogue.discover_plans()
REPORTS = [
    name
    for name in sql.names()
    if PLANS[name].__module__.endswith(("monitoring", "analytics"))
]


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_sql_on_edge_case_snapshot(spark, awkward, name):
    assert_matches_sql(PLANS[name](spark, awkward), name, awkward)
