"""Raw-data audits (Bronze).

Before any metric is built the raw tables are checked: is each key really a
key, how many values are missing, which spellings and statuses occur, and do
the tables agree with each other. Audits report; they never change data.
Column names are arguments, so the same operator audits any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.exact import percent, money, round_money
from shoplytics.functions.rules import (
    CANONICAL_STATUSES,
    STATUS_CANCELLED,
    STATUS_COMPLETE,
    STATUS_PROCESSING,
    STATUS_RETURNED,
    STATUS_SHIPPED,
)
from shoplytics.functions.text import lower_trim
from shoplytics.operators.reports import frequency, top_k


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def key_frequency(df: DataFrame, key: str, n: int = 10, count_name: str = "row_count") -> DataFrame:
    """The ``n`` key values with the most rows (NULL is a group), to check grain."""
    return top_k(frequency(df, key, count_name), n, count_name, key).select(
        key, count_name
    )


def order_grain(orders: DataFrame, n: int = 10) -> DataFrame:
    """Order ids with the most rows in the orders table; 1 everywhere when clean."""
    return key_frequency(orders, "order_id", n)


def item_grain(items: DataFrame, n: int = 10) -> DataFrame:
    """Order ids that occur most often among items: the item fan-out per order."""
    return key_frequency(items, "order_id", n)


def source_reconciliation(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders and total item revenue per source table.

    Orders carry no money, so their revenue is NULL. Each source is counted
    on its own; ids are not matched.
    """
    from_items = items.agg(
        F.count_distinct("order_id").alias("distinct_orders"),
        round_money(F.sum(money("sale_price"))).alias("total_revenue"),
    ).select(F.lit("order_items").alias("source"), "distinct_orders", "total_revenue")
    from_orders = orders.agg(F.count_distinct("order_id").alias("distinct_orders")).select(
        F.lit("shop_orders").alias("source"),
        "distinct_orders",
        F.lit(None).cast("double").alias("total_revenue"),
    )
    return from_items.unionByName(from_orders)


def key_integrity(users: DataFrame, key: str = "id") -> DataFrame:
    """Rows, distinct keys, surplus rows and the share of rows that are unique keys.

    NULL keys and extra copies count as surplus; the share is NULL when the
    table is empty.
    """
    return users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(key).alias("distinct_ids"),
    ).select(
        "total_rows",
        "distinct_ids",
        (F.col("total_rows") - F.col("distinct_ids")).alias("duplicate_rows"),
        percent("distinct_ids", "total_rows", 2).alias("integrity_pct"),
    )


def duplicate_keys(users: DataFrame, key: str = "id", n: int = 20) -> DataFrame:
    """Key values on more than one row, most frequent first (NULL is a group)."""
    repeated = frequency(users, key, "occurrences", min_count=2)
    return top_k(repeated, n, "occurrences", key).select(key, "occurrences")


def null_profile(users: DataFrame) -> DataFrame:
    """Missing values in the key user columns and the e-mail completeness."""
    return users.agg(
        F.count(F.lit(1)).alias("total_users"),
        _count_if(F.col("id").isNull()).alias("null_id"),
        _count_if(F.col("email").isNull()).alias("null_email"),
        _count_if(F.col("age").isNull()).alias("null_age"),
        _count_if(F.col("country").isNull()).alias("null_country"),
        _count_if(F.col("gender").isNull()).alias("null_gender"),
        _count_if(F.col("created_at").isNull()).alias("null_created_at"),
    ).withColumn(
        "email_completeness_pct",
        percent(F.col("total_users") - F.col("null_email"), F.col("total_users"), 1),
    )


def value_distribution(
    users: DataFrame, column: str = "country", n: int = 20
) -> DataFrame:
    """The most common raw values and their share of all rows.

    The grand total comes from the same aggregation as the counts, and only the
    first ``n`` values and the total are put in one place.
    """
    counts = users.rollup(column).agg(F.count(F.lit(1)).alias("user_count"), F.grouping(column).alias("_total"))
    first = counts.orderBy(
        F.col("_total").desc(), F.col("user_count").desc(), F.col(column).asc_nulls_last()
    ).limit(n + 1)
    total = F.max(F.when(F.col("_total") == 1, F.col("user_count"))).over(Window.partitionBy())
    shared = first.withColumn("pct_of_total", percent(F.col("user_count"), total, 2))
    return shared.where(F.col("_total") == 0).select(column, "user_count", "pct_of_total")


def range_profile(users: DataFrame, column: str = "age", lo: int = 0, hi: int = 120) -> DataFrame:
    """Minimum, maximum, unrounded mean and count of values outside ``[lo, hi]``.

    NULLs are ignored; invalid values stay in the mean.
    """
    c = F.col(column)
    return users.agg(
        F.min(c).cast("bigint").alias("min_age"),
        F.max(c).cast("bigint").alias("max_age"),
        F.avg(c).cast("double").alias("avg_age"),
        _count_if((c < lo) | (c > hi)).alias("invalid_ages"),
    )


def duplicate_emails(users: DataFrame, n: int = 20) -> DataFrame:
    """Normalised e-mails registered on more than one row. Reports only."""
    normalised = users.select(lower_trim("email").alias("normalised_email"))
    repeated = frequency(normalised, "normalised_email", "registrations", min_count=2)
    return top_k(repeated, n, "registrations", "normalised_email").select(
        "normalised_email", "registrations"
    )


def order_health(orders: DataFrame) -> DataFrame:
    """Row count, missing buyer and timestamps, and counts per canonical status."""
    s = F.col("status")
    return orders.agg(*order_health_columns(s))


def order_health_columns(s=None) -> list:
    """The aggregate columns of :func:`order_health` (shared with the stream)."""
    s = F.col("status") if s is None else s
    return [
        F.count(F.lit(1)).alias("total_orders"),
        _count_if(F.col("user_id").isNull()).alias("orders_without_user"),
        _count_if(F.col("created_at").isNull()).alias("orders_without_created_at"),
        _count_if(F.col("shipped_at").isNull()).alias("orders_without_shipped_at"),
        _count_if(F.col("delivered_at").isNull()).alias("orders_without_delivered_at"),
        _count_if(s == STATUS_COMPLETE).alias("completed"),
        _count_if(s == STATUS_CANCELLED).alias("cancelled"),
        _count_if(s == STATUS_RETURNED).alias("returned"),
        _count_if(s == STATUS_PROCESSING).alias("processing"),
        _count_if(s == STATUS_SHIPPED).alias("shipped"),
    ]


def orphan_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose buyer is NULL or matches no registered user."""
    known = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
    orphans = orders.select("user_id").join(known, "user_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_orders"))


def status_value_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every raw status value per source with its row count and canonical flag."""

    def per_source(df: DataFrame, source: str) -> DataFrame:
        return frequency(df, "status", "row_count").select(
            F.lit(source).alias("source"), "status", "row_count"
        )

    both = per_source(orders, "shop_orders").unionByName(per_source(items, "order_items"))
    return both.withColumn(
        "is_canonical", F.coalesce(F.col("status").isin(*CANONICAL_STATUSES), F.lit(False))
    )


def duplicate_rows(df: DataFrame, source: str) -> DataFrame:
    """Total, distinct and repeated rows of one table, comparing every column.

    Two NULLs count as equal: rows are compared as one struct, and grouping
    treats NULL fields alike.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(row).alias("distinct_rows"),
    ).select(
        F.lit(source).alias("source"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def exact_duplicate_rows(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Fully repeated rows in each raw table."""
    return (
        duplicate_rows(users, "shop_users")
        .unionByName(duplicate_rows(orders, "shop_orders"))
        .unionByName(duplicate_rows(items, "order_items"))
    )


def timeline_anomalies(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose logistics times run backwards or that predate the signup.

    A comparison with a NULL side never counts. An order predates the signup
    when some user row of its buyer was created later. That is a semi-join on the
    raw user rows, which Spark can split for a buyer with very many orders.
    """
    signups = users.select(F.col("id").alias("_id"), F.col("created_at").alias("_signup"))
    early = orders.select("user_id", "created_at").join(
        signups, (F.col("user_id") == F.col("_id")) & (F.col("_signup") > F.col("created_at")), "left_semi"
    )
    no = F.lit(False)
    flags = orders.select(
        (F.col("shipped_at") < F.col("created_at")).alias("shipped"),
        (F.col("delivered_at") < F.col("shipped_at")).alias("delivered"),
        (F.col("returned_at") < F.col("delivered_at")).alias("returned"),
        no.alias("early"),
    ).unionByName(
        early.select(no.alias("shipped"), no.alias("delivered"), no.alias("returned"), F.lit(True).alias("early"))
    )
    return flags.agg(
        _count_if(F.col("shipped")).alias("shipped_before_created"),
        _count_if(F.col("delivered")).alias("delivered_before_shipped"),
        _count_if(F.col("returned")).alias("returned_before_delivered"),
        _count_if(F.col("early")).alias("order_before_signup"),
    )


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items without an order id or pointing to an unknown order, and their value."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull())
    with_id = items.where(F.col("order_id").isNotNull()).select("order_id", "sale_price")
    unknown = with_id.join(known, "order_id", "left_anti").select(
        F.lit(False).alias("missing_id"), "sale_price"
    )
    missing = items.where(F.col("order_id").isNull()).select(
        F.lit(True).alias("missing_id"), "sale_price"
    )
    return unknown.unionByName(missing).agg(
        _count_if(F.col("missing_id")).alias("items_without_order_id"),
        _count_if(~F.col("missing_id")).alias("items_with_unknown_order"),
        round_money(F.sum(money("sale_price"))).alias("orphan_revenue"),
    )


def item_user_mismatch(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items whose own buyer differs from the buyer recorded on their order."""
    it = items.select(
        F.col("id").alias("item_id"), "order_id", F.col("user_id").alias("item_user_id")
    ).where(F.col("order_id").isNotNull() & F.col("item_user_id").isNotNull())
    od = orders.select("order_id", F.col("user_id").alias("order_user_id")).where(
        F.col("order_user_id").isNotNull()
    )
    # Few rows differ, so repeats are removed after the join.
    return (
        it.join(od, "order_id")
        .where(F.col("item_user_id") != F.col("order_user_id"))
        .select("item_id", "order_id", "item_user_id", "order_user_id")
        .distinct()
    )


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders that no item row refers to, per raw status."""
    referenced = items.select("order_id").where(F.col("order_id").isNotNull())
    lonely = orders.select("order_id", "status").distinct().join(referenced, "order_id", "left_anti")
    return lonely.groupBy("status").agg(F.count_distinct("order_id").alias("order_count"))


def item_count_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose recorded item count is NULL or differs from the items present."""
    actual = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("id").alias("actual_items"))
    )
    recorded = orders.select("order_id", "num_of_item").distinct()
    joined = recorded.join(actual, "order_id", "left").select(
        "order_id",
        "num_of_item",
        F.coalesce(F.col("actual_items"), F.lit(0)).cast("bigint").alias("actual_items"),
    )
    return joined.where(
        F.col("num_of_item").isNull() | (F.col("num_of_item") != F.col("actual_items"))
    )
