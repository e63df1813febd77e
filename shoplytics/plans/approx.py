"""Approximate reports.

Exact distinct counts and quantiles need every value of a group in one
place; sketches do not. Distinct buyers use HyperLogLog++
(``approx_count_distinct``) and quantiles use Greenwald-Khanna summaries
(``percentile_approx``). Both merge partial sketches map-side, so a hot
group costs one small sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import days_between, utc_month
from shoplytics.functions.text import upper_trim
from shoplytics.operators.reports import frequency, top_k

#: Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
#: Quantile accuracy: the rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def _buyer_countries(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), upper_trim("country").alias("country")).where(
        F.col("user_id").isNotNull() & F.col("country").isNotNull()
    )


def approx_monthly_active_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers and exact order rows per order month."""
    rows = orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    return rows.groupBy(utc_month("created_at").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_customers_est"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_ship_days_quantiles(
    orders: DataFrame, users: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per buyer country."""
    shipped = orders.where(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("shipped_at").isNotNull()
    ).select("user_id", days_between("created_at", "shipped_at").alias("days"))
    joined = shipped.join(_buyer_countries(users), "user_id")
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("shipped_rows"), q.alias("_q")
    ).select(
        "country",
        "shipped_rows",
        F.col("_q")[0].cast("bigint").alias("p50_days"),
        F.col("_q")[1].cast("bigint").alias("p90_days"),
    )


def approx_item_price_quantiles(items: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile item price per revenue month."""
    priced = items.where(F.col("sale_price").isNotNull())
    q = F.percentile_approx("sale_price", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy(utc_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("item_count"), q.alias("_q")
    ).select(
        "month",
        "item_count",
        F.col("_q")[0].alias("p50_price"),
        F.col("_q")[1].alias("p90_price"),
        F.col("_q")[2].alias("p99_price"),
    )


def approx_top_products(items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling products by item rows.

    The product key space is the catalogue, so the per-product counts
    combine map-side into at most one row per product and partition; the
    counts are therefore exact, which is within any error allowance.
    """
    counts = frequency(items.where(F.col("product_id").isNotNull()), "product_id", "item_count_est")
    return top_k(counts, n, "item_count_est", "product_id").select("product_id", "item_count_est")


def approx_distinct_buyers_by_country(
    orders: DataFrame, users: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct buyers and exact joined order rows per buyer country."""
    per_buyer = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = per_buyer.join(_buyer_countries(users), "user_id")
    return joined.groupBy("country").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("buyers_est"),
        F.sum("_rows").cast("bigint").alias("order_rows"),
    )
