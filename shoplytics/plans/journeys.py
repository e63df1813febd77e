"""The course of a buyer's orders: what followed what, and what was known at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.dates import date_literal, utc_date
from shoplytics.functions.text import lower_trim, upper_trim
from shoplytics.operators.ranking import global_row_number


def second_order_survival(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Share of new buyers who still wait for a second order after so many days, per year of the first one.

    The Kaplan-Meier estimate also counts buyers who haven't ordered again before ``as_of``.
    """
    placed = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", utc_date("created_at").alias("day"))
    # At most one row per buyer and calendar day, however many orders there are.
    days = placed.where(F.col("day") < date_literal(as_of)).distinct().groupBy("user_id", "day").agg(F.count("*").alias("n"))
    first = F.array_sort(F.collect_list(F.struct("day", "n")))
    waits = days.groupBy("user_id").agg(first.alias("days")).select(
        F.year(F.col("days")[0]["day"]).cast("bigint").alias("cohort_year"),
        F.col("days")[0]["day"].alias("first"),
        F.when(F.col("days")[0]["n"] > 1, F.col("days")[0]["day"]).otherwise(F.get(F.col("days"), F.lit(1))["day"]).alias("second"),
    )
    wait = F.datediff(F.coalesce("second", date_literal(as_of)), "first").cast("bigint")
    ended = waits.groupBy("cohort_year", wait.alias("days")).agg(F.count("*").alias("n"), F.count("second").alias("second_orders"))
    # One row per cohort and day.
    later = Window.partitionBy("cohort_year").orderBy(F.desc("days"))
    risk = ended.withColumn("at_risk", F.sum("n").over(later)).where("second_orders > 0")
    so_far = F.collect_list(1 - F.col("second_orders") / F.col("at_risk")).over(Window.partitionBy("cohort_year").orderBy("days"))
    return risk.withColumn("shares", so_far).select(
        "cohort_year", "days", "at_risk", "second_orders",
        F.aggregate("shares", F.lit(1.0), lambda product, share: product * share).alias("share_waiting"),
    )


def buyer_details_at_order_time(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order with the buyer's registration that was valid when it was placed.

    A registration is valid from its time on, or from the beginning if it has none, until
    the next one of the same user.
    """
    details = users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("created_at").alias("registered_at"),
        lower_trim("email").alias("email"), upper_trim("country").alias("country"),
    )
    registrations = details.groupBy("user_id", "registered_at").agg(F.min("email").alias("email"), F.min("country").alias("country"))
    following = F.lead("registered_at").over(Window.partitionBy("user_id").orderBy(F.asc_nulls_first("registered_at")))
    registrations = registrations.withColumn("until", following).withColumnRenamed("user_id", "id")
    placed = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", F.col("created_at").alias("order_created_at"))
    at = F.col("order_created_at")
    valid = (
        (F.col("user_id") == F.col("id")) & at.isNotNull()
        & (F.col("registered_at").isNull() | (F.col("registered_at") <= at))
        & (F.col("until").isNull() | (at < F.col("until")))
    )
    return placed.distinct().join(registrations, valid, "left").select(
        "order_id", "user_id", "order_created_at", "registered_at", "email", "country"
    )


def next_order_products(orders: DataFrame, items: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Products that buyers had in the very next order after one with a given product.

    Orders without products are left out. A buyer counts once for each pair of products.
    """
    products = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    placed = orders.where("user_id is not null and created_at is not null").select("order_id", "user_id", "created_at").distinct()
    placed = placed.join(products, "order_id", "left_semi")
    # Numbering over the whole table spreads a buyer with very many orders over several tasks.
    numbered = global_row_number(placed, [F.col("user_id"), F.col("created_at"), F.col("order_id")], "place")
    numbered = numbered.select("order_id", "user_id", "place")
    after = numbered.select(F.col("order_id").alias("next_order"), F.col("user_id").alias("next_user"), (F.col("place") - 1).alias("place"))
    steps = numbered.join(after, "place").where("user_id = next_user").select("order_id", "user_id", "next_order")
    before = steps.join(products, "order_id").select("user_id", "product_id", "next_order")
    buyers = before.select("user_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("product_buyers"))
    bought = products.select(F.col("order_id").alias("next_order"), F.col("product_id").alias("next_product_id"))
    pairs = before.join(bought, "next_order").select("user_id", "product_id", "next_product_id").distinct()
    counted = pairs.groupBy("product_id", "next_product_id").agg(F.count("*").alias("buyer_count")).where(F.col("buyer_count") >= min_buyers)
    return counted.join(buyers, "product_id").select(
        "product_id", "next_product_id", "buyer_count", "product_buyers",
        (F.col("buyer_count") / F.col("product_buyers")).alias("next_share"),
    )
