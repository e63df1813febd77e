"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplytics.functions.dates import days_between, utc_month
from shoplytics.functions.text import upper_trim
from shoplytics.plans import approx
from shoplytics.sources.tables import read_raw


def _raw(spark, data_root, name="sf0.01"):
    return read_raw(spark, os.path.join(data_root, name))


def _rank_ok(values, value, q, slack):
    """True when ``value`` occurs in ``values`` at an ascending rank within slack of q*n."""
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(1 for v in values if v < value)
    hi = sum(1 for v in values if v <= value)
    return value in values and lo - slack <= target <= hi + slack


def test_distinct_estimates_within_five_percent(spark, data_root):
    raw = _raw(spark, data_root)
    est = approx.approx_monthly_active_customers(raw.orders)
    rows = raw.orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    exact = rows.groupBy(utc_month("created_at").alias("month")).agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    for r in est.join(exact, "month").collect():
        assert abs(r["active_customers_est"] - r["exact"]) <= 0.05 * r["exact"]
        assert r["orders"] == r["n"]
    by_country = approx.approx_distinct_buyers_by_country(raw.orders, raw.users)
    assert by_country.where(F.col("buyers_est") <= 0).count() == 0


def test_quantiles_within_one_percent_rank(spark, data_root):
    raw = _raw(spark, data_root, "odd")
    got = approx.approx_item_price_quantiles(raw.items).collect()
    prices = raw.items.where(F.col("sale_price").isNotNull()).select(
        utc_month("created_at").alias("month"), "sale_price"
    ).collect()
    by_month = {}
    for r in prices:
        by_month.setdefault(r["month"], []).append(r["sale_price"])
    for r in got:
        values = by_month[r["month"]]
        assert r["item_count"] == len(values)
        slack = 0.01 * len(values)
        for col, q in (("p50_price", 0.5), ("p90_price", 0.9), ("p99_price", 0.99)):
            assert _rank_ok(values, r[col], q, slack + 1)


def test_ship_day_quantiles_and_top_products(spark, data_root):
    raw = _raw(spark, data_root, "odd")
    got = approx.approx_ship_days_quantiles(raw.orders, raw.users).collect()
    users = raw.users.select(F.col("id").alias("user_id"), upper_trim("country").alias("country"))
    rows = (
        raw.orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("shipped_at").isNotNull())
        .join(users.where(F.col("country").isNotNull()), "user_id")
        .select("country", days_between("created_at", "shipped_at").alias("d"))
        .collect()
    )
    by_country = {}
    for r in rows:
        by_country.setdefault(r["country"], []).append(r["d"])
    for r in got:
        values = by_country[r["country"]]
        assert r["shipped_rows"] == len(values)
        assert _rank_ok(values, r["p50_days"], 0.5, 0.01 * len(values) + 1)
        assert _rank_ok(values, r["p90_days"], 0.9, 0.01 * len(values) + 1)

    top = approx.approx_top_products(raw.items).collect()
    exact = dict(
        (r[0], r[1])
        for r in raw.items.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()
    )
    n = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len({r["product_id"] for r in top}) == len(top) == 20
    for r in top:
        assert abs(r["item_count_est"] - exact[r["product_id"]]) <= 0.001 * n
        assert exact[r["product_id"]] >= twentieth - 0.002 * n
