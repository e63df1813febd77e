"""Modelling (Silver joins).

The item base is the analytical grain: one row per clean item, enriched with
its cleaned order and user. Country reports work at order grain: the items
of each order are first summed per order (one shuffle of the largest table,
with map-side combining), and only those per-order totals travel through the
later joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import days_between
from shoplytics.functions.exact import exact_mean, money, percent, round_money, rounded_price
from shoplytics.functions.rules import (
    DEFAULT_THRESHOLDS,
    RETURNS_ONLY,
    Thresholds,
    is_late,
    kept_value,
    lost_value,
)
from shoplytics.functions.text import upper_trim
from shoplytics.plans.clean import clean_orders, clean_users, item_values, with_shipping_sla
from shoplytics.operators.reports import top_k
from shoplytics.operators.spread import spread_join


def item_base(items: DataFrame, orders: DataFrame, users: DataFrame, spread: bool = False) -> DataFrame:
    """One row per clean item with its clean order and clean user attached.

    Both joins are left joins: unmatched items keep NULLs (including a NULL
    late flag) and repeated order or user keys multiply rows. The user is
    matched on the item's own buyer.

    With ``spread``, the items of one buyer are dealt over several tasks, for reports that
    group the rows afterwards and read few columns of the users, which are copied for it.
    """
    # What can be worked out from other columns is added after the joins, so that it isn't shuffled.
    cents = rounded_price("sale_price").alias("_cents")
    it = items.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("id").alias("item_id"), "order_id", "user_id", "product_id", "status", cents
    )
    od = clean_orders(orders).drop("user_id", "days_to_ship", "days_to_deliver", "is_late").withColumn("_ordered", F.lit(True))
    us = clean_users(users).select(
        "user_id",
        "email",
        "country",
        "state",
        "city",
        "age",
        "gender",
        "age_band",
        "signup_year",
        F.col("created_at").alias("user_created_at"),
    )
    ordered = it.join(od, "order_id", "left")
    joined = spread_join(ordered, us, "user_id", "item_id") if spread else ordered.join(us, "user_id", "left")
    joined = with_shipping_sla(joined, created="order_created_at")
    price, net, returned = item_values(F.col("_cents"))
    return joined.select(
        "item_id",
        "order_id",
        "user_id",
        "product_id",
        "email",
        "country",
        "state",
        "city",
        "age",
        "gender",
        "age_band",
        "signup_year",
        "user_created_at",
        "order_status",
        "num_of_item",
        "order_created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        "days_to_ship",
        "days_to_deliver",
        F.when(F.col("_ordered"), F.col("is_late")).alias("is_late"),
        F.col("status").alias("item_status"),
        price,
        net,
        returned,
    )


def join_validation(base: DataFrame) -> DataFrame:
    """Control totals over the item base: rows, keys, revenue and SLA means."""
    # Summed per order and buyer first: the distinct counts then multiply few rows.
    per_order = base.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("sale_price").cast("decimal(18,2)")).alias("gross"),
        F.sum(F.col("net_revenue").cast("decimal(18,2)")).alias("net"),
        F.count_if(F.col("country").isNull()).alias("no_country"),
        F.count_if(F.col("is_late")).alias("late"),
        *(F.sum(c).alias(f"{c}_sum") for c in ("days_to_ship", "days_to_deliver")),
        *(F.count(c).alias(f"{c}_n") for c in ("days_to_ship", "days_to_deliver")),
    )
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_order.agg(
        count("items").alias("total_items"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("gross").alias("_gross"),
        F.sum("net").alias("_net"),
        count("no_country").alias("items_without_country"),
        count("late").alias("late_shipments"),
        F.sum("days_to_ship_sum").alias("_ship_days"),
        F.sum("days_to_ship_n").alias("_ship_n"),
        F.sum("days_to_deliver_sum").alias("_deliver_days"),
        F.sum("days_to_deliver_n").alias("_deliver_n"),
    ).select(
        "total_items",
        "distinct_orders",
        "distinct_users",
        round_money("_gross").alias("gross_revenue_total"),
        round_money("_net").alias("net_revenue_total"),
        round_money(F.col("_gross") - F.col("_net")).alias("lost_to_returns"),
        "items_without_country",
        "late_shipments",
        exact_mean("_ship_days", "_ship_n", 1).alias("avg_days_to_ship"),
        exact_mean("_deliver_days", "_deliver_n", 1).alias("avg_days_to_deliver"),
    )


def item_totals_by_order(
    items: DataFrame,
    excluded: tuple[str, ...],
    round_prices: bool = False,
) -> DataFrame:
    """Per order id: item rows, priced rows and exact gross, kept and lost value.

    Items without an order id are skipped. With ``round_prices`` every price
    is rounded to cents before summing.
    """
    price = money("sale_price")
    if round_prices:
        price = F.round(price, 2).cast("decimal(18,6)")
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.count(price).alias("priced_rows"),
            F.sum(price).alias("gross"),
            F.sum(kept_value(price, "status", excluded)).alias("kept"),
            F.sum(lost_value(price, "status", excluded)).alias("lost"),
        )
    )


def shipped_orders_by_country(
    orders: DataFrame,
    users: DataFrame,
    items: DataFrame,
    excluded: tuple[str, ...] = RETURNS_ONLY,
    round_prices: bool = False,
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Shipped orders with a buyer, one row per (order row, matching user row).

    Carries the buyer's standardised country, the order's SLA and the
    per-order item totals. ``weight`` is the number of joined item rows the
    order stands for (1 for an order without items), so item-weighted means
    can be formed without materialising item rows.
    """
    shipped = orders.where(F.col("user_id").isNotNull() & F.col("shipped_at").isNotNull()).select(
        "order_id",
        "user_id",
        days_between("created_at", "shipped_at").alias("days_to_ship"),
        days_between("created_at", "delivered_at").alias("days_to_deliver"),
    )
    shipped = shipped.withColumn("late", is_late("days_to_ship", t))
    buyers = users.select(F.col("id").alias("user_id"), upper_trim("country").alias("country")).where(
        F.col("user_id").isNotNull() & F.col("country").isNotNull()
    )
    totals = item_totals_by_order(items, excluded, round_prices)
    joined = shipped.join(buyers, "user_id").join(totals, "order_id", "left")
    return joined.withColumn(
        "weight", F.greatest(F.coalesce(F.col("item_rows"), F.lit(0)), F.lit(1)).cast("bigint")
    )


def _weighted(col: str) -> F.Column:
    return F.sum(F.col(col) * F.col("weight"))


def _weight_where_present(col: str) -> F.Column:
    return F.sum(F.when(F.col(col).isNotNull(), F.col("weight")))


def country_sla_top20(
    orders: DataFrame,
    users: DataFrame,
    items: DataFrame,
    n: int = 20,
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Shipping performance and net revenue of the countries with most shipped orders.

    Prices are rounded to cents before they are averaged or summed; net
    revenue excludes returned items only. Means are item-weighted.
    """
    rows = shipped_orders_by_country(orders, users, items, RETURNS_ONLY, True, t)
    per_country = rows.groupBy("country").agg(
        F.count_distinct("order_id").alias("order_count"),
        _weighted("days_to_ship").alias("_ship_days"),
        _weight_where_present("days_to_ship").alias("_ship_n"),
        _weighted("days_to_deliver").alias("_deliver_days"),
        _weight_where_present("days_to_deliver").alias("_deliver_n"),
        F.sum(F.when(F.col("late"), F.col("weight")).otherwise(0)).cast("bigint").alias("late_shipments"),
        F.sum("weight").alias("_rows"),
        F.sum("gross").alias("_gross"),
        F.sum("priced_rows").alias("_priced"),
        F.sum("kept").alias("_net"),
    )
    report = per_country.select(
        "country",
        "order_count",
        exact_mean("_ship_days", "_ship_n", 1).alias("avg_days_to_ship"),
        exact_mean("_deliver_days", "_deliver_n", 1).alias("avg_days_to_deliver"),
        "late_shipments",
        percent("late_shipments", "_rows", 1).alias("late_pct"),
        exact_mean("_gross", "_priced", 2).alias("avg_item_price"),
        round_money("_net").alias("net_revenue"),
    )
    return top_k(report, n, "order_count", "country")


def country_sales(
    orders: DataFrame,
    users: DataFrame,
    items: DataFrame,
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Sales performance per buyer country for shipped orders with a buyer.

    Exact sums of raw prices; net revenue excludes returned items only, and
    lost revenue is gross minus net. Means and the late share are weighted by
    item rows, an order without items counting once.
    """
    rows = shipped_orders_by_country(orders, users, items, RETURNS_ONLY, False, t)
    per_country = rows.groupBy("country").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("weight").cast("bigint").alias("item_count"),
        F.sum("gross").alias("_gross"),
        F.sum("kept").alias("_net"),
        F.sum("priced_rows").alias("_priced"),
        _weighted("days_to_ship").alias("_ship_days"),
        _weight_where_present("days_to_ship").alias("_ship_n"),
        _weighted("days_to_deliver").alias("_deliver_days"),
        _weight_where_present("days_to_deliver").alias("_deliver_n"),
        F.sum(F.when(F.col("late"), F.col("weight")).otherwise(0)).alias("_late"),
    )
    return per_country.select(
        "country",
        "order_count",
        "item_count",
        round_money("_gross").alias("gross_revenue"),
        round_money("_net").alias("net_revenue"),
        round_money(F.col("_gross") - F.col("_net")).alias("lost_revenue"),
        exact_mean("_gross", "_priced", 2).alias("avg_item_price"),
        exact_mean("_ship_days", "_ship_n", 1).alias("avg_days_to_ship"),
        exact_mean("_deliver_days", "_deliver_n", 1).alias("avg_days_to_deliver"),
        percent("_late", "item_count", 1).alias("late_pct"),
    )


__all__ = [
    "country_sales",
    "country_sla_top20",
    "item_base",
    "item_totals_by_order",
    "join_validation",
    "shipped_orders_by_country",
]
