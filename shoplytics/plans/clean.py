"""Cleaning (Silver views).

Each view standardises text, imputes missing ages, derives signup year, age
band, shipping SLA and net revenue, and drops only rows whose keys are
missing. Nothing is deduplicated: repeated rows stay visible downstream.
Views are plain projections and filters, so they fuse into the scan's
whole-stage code and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import days_between, utc_year
from shoplytics.functions.exact import rounded_price
from shoplytics.functions.rules import (
    DEFAULT_THRESHOLDS,
    RETURNS_ONLY,
    STATUS_RETURNED,
    Thresholds,
    age_band,
    is_late,
    status_in,
)
from shoplytics.functions.text import lower_trim, trim_ws, upper_trim
from shoplytics.operators.reports import frequency, top_k, with_share


def country_variants(users: DataFrame, n: int = 20) -> DataFrame:
    """How raw country spellings collapse once trimmed and upper-cased."""
    pairs = users.select(
        F.col("country").alias("country_raw"), upper_trim("country").alias("country_std")
    )
    counts = frequency(pairs, ["country_raw", "country_std"], "occurrences")
    return top_k(counts, n, "occurrences", ["country_raw", "country_std"]).select(
        "country_raw", "country_std", "occurrences"
    )


def cleaning_preview(users: DataFrame, n: int = 10) -> DataFrame:
    """Age imputation and signup year on the first ``n`` users by id."""
    preview = users.select(
        "id",
        F.coalesce(F.col("age"), F.lit(0)).cast("bigint").alias("age_clean"),
        utc_year("created_at").alias("signup_year"),
        F.col("created_at").alias("signup_at"),
    )
    return preview.orderBy(
        F.col("id").asc_nulls_last(), F.col("signup_at").asc_nulls_last()
    ).limit(n)


def clean_users(users: DataFrame, keep_null_ids: bool = False, normalise_gender: bool = False) -> DataFrame:
    """Silver users: one row per user row with an id, standardised and enriched.

    ``keep_null_ids`` and ``normalise_gender`` give the variant the customer
    dimension uses (every row kept, gender trimmed and upper-cased).
    """
    rows = users if keep_null_ids else users.where(F.col("id").isNotNull())
    gender = upper_trim("gender") if normalise_gender else F.col("gender")
    return rows.select(
        F.col("id").alias("user_id"),
        lower_trim("email").alias("email"),
        "first_name",
        "last_name",
        F.coalesce(F.col("age"), F.lit(0)).cast("bigint").alias("age"),
        gender.alias("gender"),
        upper_trim("country").alias("country"),
        upper_trim("state").alias("state"),
        "city",
        "postal_code",
        "created_at",
        utc_year("created_at").alias("signup_year"),
        age_band("age").alias("age_band"),
    )


def with_shipping_sla(
    orders: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS, created: str = "created_at"
) -> DataFrame:
    """Add days to ship, days to deliver and the late flag to order rows."""
    return (
        orders.withColumn("days_to_ship", days_between(created, "shipped_at"))
        .withColumn("days_to_deliver", days_between(created, "delivered_at"))
        .withColumn("is_late", is_late("days_to_ship", t))
    )


def clean_orders(orders: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Silver orders with a buyer, with shipping SLA columns."""
    base = orders.where(F.col("user_id").isNotNull()).select(
        "order_id",
        "user_id",
        F.col("status").alias("order_status"),
        "num_of_item",
        F.col("created_at").alias("order_created_at"),
        "shipped_at",
        "delivered_at",
        "returned_at",
    )
    return with_shipping_sla(base, t, created="order_created_at")


def item_values(price: Column) -> tuple[Column, Column, Column]:
    """Price, net revenue and return flag of an item, from its exact price in cents and its status."""
    price = price.cast("double")
    net = F.when(status_in("status", RETURNS_ONLY), F.lit(0.0)).otherwise(price)
    returned = status_in("status", (STATUS_RETURNED,))
    return price.alias("sale_price"), net.alias("net_revenue"), returned.alias("is_returned")


def _clean_item_columns() -> list:
    price, net, returned = item_values(rounded_price("sale_price"))
    return [
        F.col("id").alias("item_id"),
        "order_id",
        "user_id",
        "product_id",
        "status",
        price,
        "created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        returned,
        net,
    ]


def clean_items(items: DataFrame) -> DataFrame:
    """Silver items with order and buyer: rounded price, return flag, net revenue.

    Net revenue excludes returned items only; cancelled items keep their price.
    """
    return items.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()).select(
        *_clean_item_columns()
    )


QUARANTINE_REASON = "reason"


def split_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw items into (cleaned, quarantined); every row goes to one side.

    Quarantined rows keep their raw columns plus ``reason``:
    ``missing_order_id`` when the order id is NULL, else ``missing_user_id``.
    """
    clean = clean_items(items)
    quarantine = items.where(F.col("order_id").isNull() | F.col("user_id").isNull()).withColumn(
        QUARANTINE_REASON,
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id")).otherwise(
            F.lit("missing_user_id")
        ),
    )
    return clean, quarantine


def cleaning_impact(users: DataFrame) -> DataFrame:
    """What user cleaning changes, over all raw rows."""
    trimmed = trim_ws("country")
    return users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("age").isNull()).cast("bigint").alias("null_age_before"),
        F.count_if(trimmed != F.upper(trimmed)).cast("bigint").alias("country_case_variants"),
        F.count_if(F.col("age").isNull() | (F.col("age") == 0)).cast("bigint").alias("replaced_by_zero"),
        F.count_if(F.col("age").isNull() | (F.col("age") < 18)).cast("bigint").alias("without_age_band"),
    )


def age_band_distribution(users: DataFrame) -> DataFrame:
    """Users and their share in each age band after cleaning (rows with an id)."""
    bands = users.where(F.col("id").isNotNull()).select(age_band("age").alias("age_band"))
    counts = frequency(bands, "age_band", "user_count")
    return with_share(counts, "user_count", "pct_of_users", 2)


__all__ = [
    "age_band_distribution",
    "clean_items",
    "clean_orders",
    "clean_users",
    "cleaning_impact",
    "cleaning_preview",
    "country_variants",
    "item_values",
    "split_items",
    "with_shipping_sla",
]
