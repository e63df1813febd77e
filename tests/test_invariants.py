"""Cross-report invariants and plan properties on the sample tables."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.plans import clean, customers, model
from shoplytics.sources.tables import read_raw

BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "run_folder"
)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw(spark, os.path.join(data_root, "odd"))


def test_gross_is_net_plus_lost(raw):
    m = customers.customer_metrics(raw.orders, raw.items)
    bad = m.where(
        F.col("gross_revenue").isNotNull()
        & (F.abs(F.col("gross_revenue") - F.col("net_revenue") - F.col("lost_revenue")) > 0.011)
    )
    assert bad.count() == 0


def test_customer_dimension_has_one_row_per_user_row(raw):
    assert customers.customer_360(raw.users, raw.orders, raw.items).count() == raw.users.count()


def test_item_base_keeps_item_grain_with_unique_keys(raw):
    users = raw.users.dropDuplicates(["id"])
    orders = raw.orders.dropDuplicates(["order_id"])
    base = model.item_base(raw.items, orders, users)
    assert base.count() == clean.clean_items(raw.items).count()


def test_churn_groups_cover_all_buyers(raw):
    summary = customers.churn_summary(raw.orders, raw.items)
    buyers = raw.orders.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert summary.agg(F.sum("customer_count")).collect()[0][0] == buyers


def test_results_do_not_depend_on_partitioning(raw):
    base = customers.customer_metrics(raw.orders, raw.items)
    shuffled = customers.customer_metrics(raw.orders.repartition(7), raw.items.repartition(3, "user_id"))
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)
