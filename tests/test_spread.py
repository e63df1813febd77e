"""Joins of many rows that share one key."""

from __future__ import annotations

import pytest

from shoplytics.jobs import join_validation, order_fact_by_month
from shoplytics.operators.spread import spread_join
from shoplytics.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS


@pytest.fixture
def sides(spark):
    """A buyer with most of the orders, one with two registrations, and orders without a known buyer."""
    orders = spark.createDataFrame([(n, 1 if n < 90 else n % 4 or None) for n in range(100)], "order_id long, user_id long")
    users = spark.createDataFrame([(1, "FR"), (2, "ES"), (2, None)], "user_id long, country string")
    return orders, users


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_spread_join_gives_the_rows_of_a_plain_join(sides, how):
    orders, users = sides
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(spread_join(orders, users, "user_id", "order_id", how)) == rows(orders.join(users, "user_id", how))


def test_copies_never_go_through_the_driver(sides):
    """Spark underestimates the copies, so even a seemingly tiny side must stay in a shuffle."""
    plan = spread_join(*sides, "user_id", "order_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.fixture
def tables(spark, tmp_path):
    for table in (USERS, ORDERS, ITEMS):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def _join_of_buyers(report):
    plan = report._jdf.queryExecution().sparkPlan().toString()
    return next(line for line in plan.splitlines() if "Join [user_id" in line)


def test_monthly_order_fact_sends_no_copies_through_the_driver(spark, tables):
    """The report leaves out the country, which makes the copies look smaller still."""
    joined = _join_of_buyers(order_fact_by_month(spark, tables))
    assert "SortMergeJoin" in joined and "_share" in joined


def test_join_validation_deals_the_items_of_a_buyer_over_several_tasks(spark, tables):
    """Grouped right where they were joined, all items of a very active buyer would be in one task."""
    joined = _join_of_buyers(join_validation(spark, tables))
    assert "SortMergeJoin" in joined and "_share" in joined
