"""Customer analytics (Gold): lifetime metrics, segments and the customer dimension.

Per-buyer metrics are built in two aggregation levels. Order rows are first
collapsed per (order, buyer) together with that order's item totals, so a
buyer with millions of items never has them in one task; the second level
sums those order rows per buyer with map-side combining. No distinct-count
expansion is needed because the first level already makes orders distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.dates import days_until, utc_date, utc_month, months_apart, date_literal
from shoplytics.functions.exact import exact_mean, half_up_ratio, money, percent, round_money
from shoplytics.functions.rules import (
    DEFAULT_THRESHOLDS,
    NO_PURCHASE,
    RETURNS_AND_CANCELLATIONS,
    STATUS_COMPLETE,
    Thresholds,
    frequency_segment,
    kept_value,
    lifecycle_status,
    recency_segment,
    value_segment,
)
from shoplytics.functions.text import lower_trim, upper_trim
from shoplytics.operators.graph import bipartite_components, component_sizes
from shoplytics.operators.ranking import equal_buckets, global_row_number
from shoplytics.operators.reports import rank_rows, top_k, with_share
from shoplytics.plans.clean import clean_users
from shoplytics.plans.model import item_totals_by_order
from shoplytics.session import ensure_checkpoint_dir

AS_OF_DEFAULT = dt.date(2026, 1, 1)


def customer_metrics(
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.date | str = AS_OF_DEFAULT,
    excluded: tuple[str, ...] = RETURNS_AND_CANCELLATIONS,
) -> DataFrame:
    """Lifetime order and revenue metrics per buyer (orders of any status).

    Every order row with a buyer is joined to every item row of the order
    (the item's own buyer is ignored); repeated rows multiply. Net revenue
    excludes returned and cancelled items and lost revenue is their value.
    """
    per_order = (
        orders.where(F.col("user_id").isNotNull())
        # Rows that are equal in order_id are copies, so the order keeps its buyer
        # and the join below needs no further shuffle.
        .groupBy("order_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("copies"),
            F.max(F.coalesce(F.col("status") == STATUS_COMPLETE, F.lit(False))).alias("complete"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    totals = item_totals_by_order(items, excluded)
    rows = per_order.join(totals, "order_id", "left")
    c = F.col("copies")
    has_items = F.col("item_rows").isNotNull()
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("complete")).cast("bigint").alias("completed_orders"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
        F.sum(F.col("gross") * c).alias("_gross"),
        F.sum(F.col("kept") * c).alias("_net"),
        # An order without items still adds a lost term of 0, never NULL.
        F.sum(F.when(has_items, F.col("lost")).otherwise(F.lit(0)) * c).alias("_lost"),
        F.sum(F.col("priced_rows") * c).alias("_priced"),
    )
    return per_user.select(
        "user_id",
        "order_count",
        "completed_orders",
        "first_order_at",
        "last_order_at",
        days_until("last_order_at", as_of).alias("days_inactive"),
        round_money("_gross").alias("gross_revenue"),
        round_money("_net").alias("net_revenue"),
        round_money("_lost").alias("lost_revenue"),
        exact_mean("_gross", "_priced", 2).alias("avg_item_price"),
    )


def with_segments(metrics: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add the recency, frequency and value segments to buyer metrics."""
    return metrics.select(
        "*",
        recency_segment("days_inactive", t).alias("recency_segment"),
        frequency_segment("order_count", t).alias("frequency_segment"),
        value_segment("net_revenue", t).alias("value_segment"),
    )


def rfm_segments(metrics: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Independent recency, frequency and value segments with fixed thresholds.

    There is no combined score and no quantile: each dimension is classified
    on its own, on the already rounded metrics.
    """
    return with_segments(metrics, t).select(
        "user_id",
        "days_inactive",
        "order_count",
        "net_revenue",
        "recency_segment",
        "frequency_segment",
        "value_segment",
    )


CUSTOMER_360_COLUMNS = (
    "user_id",
    "email",
    "first_name",
    "last_name",
    "age",
    "age_band",
    "gender",
    "country",
    "state",
    "city",
    "user_created_at",
    "signup_year",
    "order_count",
    "completed_orders",
    "days_inactive",
    "first_order_at",
    "last_order_at",
    "gross_revenue",
    "net_revenue",
    "lost_revenue",
    "avg_item_price",
    "recency_segment",
    "frequency_segment",
    "value_segment",
    "tenure_days",
)


def assemble_customer_360(
    users: DataFrame, metrics: DataFrame, as_of: dt.date | str, t: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Attach buyer metrics and segments to every user row (no deduplication)."""
    people = clean_users(users, keep_null_ids=True, normalise_gender=True)
    # Rows without an id have no metrics; kept out of the join, they don't meet in one task.
    known = F.col("user_id").isNotNull()
    joined = (
        people.where(known)
        .join(with_segments(metrics, t), "user_id", "left")
        .unionByName(people.where(~known), allowMissingColumns=True)
    )

    def zero(name: str, cast: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(cast).alias(name)

    def label(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(NO_PURCHASE)).alias(name)

    return joined.select(
        "user_id",
        "email",
        "first_name",
        "last_name",
        "age",
        "age_band",
        "gender",
        "country",
        "state",
        "city",
        F.col("created_at").alias("user_created_at"),
        "signup_year",
        zero("order_count", "bigint"),
        zero("completed_orders", "bigint"),
        zero("days_inactive", "bigint"),
        "first_order_at",
        "last_order_at",
        zero("gross_revenue", "double"),
        zero("net_revenue", "double"),
        zero("lost_revenue", "double"),
        zero("avg_item_price", "double"),
        label("recency_segment"),
        label("frequency_segment"),
        label("value_segment"),
        days_until("created_at", as_of).alias("tenure_days"),
    )


def customer_360(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.date | str = AS_OF_DEFAULT,
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The customer dimension: every user row with metrics and segments."""
    return assemble_customer_360(users, customer_metrics(orders, items, as_of), as_of, t)


def rfm_segment_matrix(c360: DataFrame) -> DataFrame:
    """Customers and net revenue per combination of the three segments."""
    keys = ["recency_segment", "frequency_segment", "value_segment"]
    return c360.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customer_count"),
        round_money(F.sum(F.col("net_revenue").cast("decimal(18,2)"))).alias("net_revenue"),
    )


def signup_cohort_revenue(c360: DataFrame) -> DataFrame:
    """Users, buyers and net revenue per signup-year cohort (NULL is a cohort)."""
    agg = c360.groupBy("signup_year").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("order_count") > 0).cast("bigint").alias("buyer_count"),
        F.sum(F.col("net_revenue").cast("decimal(18,2)")).alias("_net"),
    )
    return agg.select(
        "signup_year",
        "user_count",
        "buyer_count",
        round_money("_net").alias("net_revenue"),
        exact_mean("_net", "user_count", 2).alias("avg_net_revenue"),
    )


def traffic_source_performance(users: DataFrame, metrics: DataFrame) -> DataFrame:
    """Users, buyers, conversion and net revenue per acquisition channel."""
    m = metrics.select("user_id", F.lit(True).alias("_buyer"), "net_revenue")
    rows = users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("user_id"), "traffic_source"
    ).join(m, "user_id", "left")
    agg = rows.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.coalesce(F.col("_buyer"), F.lit(False))).cast("bigint").alias("buyer_count"),
        F.sum(F.coalesce(F.col("net_revenue"), F.lit(0.0)).cast("decimal(18,2)")).alias("_net"),
    )
    return agg.select(
        "traffic_source",
        "user_count",
        "buyer_count",
        percent("buyer_count", "user_count", 2).alias("conversion_pct"),
        F.coalesce(round_money("_net"), F.lit(0.0)).alias("net_revenue"),
    )


def top_customers(metrics: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` buyers with the highest net revenue, ranked 1..n."""
    best = top_k(metrics, n, "net_revenue", "user_id")
    ranked = rank_rows(
        best, [F.col("net_revenue").desc_nulls_last(), F.col("user_id").asc_nulls_last()]
    )
    return ranked.select("rank", "user_id", "net_revenue", "order_count", "last_order_at")


def churn_summary(
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.date | str = AS_OF_DEFAULT,
    t: Thresholds = DEFAULT_THRESHOLDS,
    excluded: tuple[str, ...] = RETURNS_AND_CANCELLATIONS,
) -> DataFrame:
    """Size and revenue of the churned, new and repeat groups at ``as_of``.

    The population is every buyer id in orders, registered or not. Revenue
    is summed by the item's own buyer and rounded per buyer.
    """
    activity = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("order_count"))
        .select("user_id", days_until("_last", as_of).alias("days_inactive"), "order_count")
    )
    revenue = (
        items.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.round(F.sum(kept_value(money("sale_price"), "status", excluded)), 2).alias("_rev"))
    )
    people = activity.join(revenue, "user_id", "left").select(
        "days_inactive",
        "order_count",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        lifecycle_status("days_inactive", "order_count", t).alias("lifecycle_status"),
    )
    groups = people.groupBy("lifecycle_status").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("revenue").alias("_rev"),
        F.sum("days_inactive").alias("_days"),
        F.count("days_inactive").alias("_days_n"),
        F.sum("order_count").alias("_orders"),
    )
    return with_share(groups, "customer_count", "pct_of_base", 1).select(
        "lifecycle_status",
        "customer_count",
        "pct_of_base",
        round_money("_rev").alias("revenue"),
        exact_mean("_rev", "customer_count", 2).alias("avg_revenue"),
        exact_mean("_days", "_days_n", 0).alias("avg_days_inactive"),
        exact_mean("_orders", "customer_count", 1).alias("avg_orders"),
    )


def monthly_lost_customers(
    orders: DataFrame, as_of: dt.date | str = AS_OF_DEFAULT, churn_days: int = 90
) -> DataFrame:
    """Churned buyers counted by the month of their last order."""
    last = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(F.max("created_at").alias("_last"))
    )
    lost = last.where(days_until("_last", as_of) > churn_days)
    return lost.groupBy(utc_month("_last").alias("month")).agg(
        F.count(F.lit(1)).alias("lost_customers")
    )


def rfm_segment_migration(
    orders: DataFrame,
    as_of_1: dt.date | str = dt.date(2025, 7, 1),
    as_of_2: dt.date | str = dt.date(2026, 1, 1),
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """How buyers moved between recency segments from one date to the next.

    At each date only orders created before that date count.
    """
    day = utc_date("created_at")
    d1, d2 = date_literal(as_of_1), date_literal(as_of_2)
    last = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.when(day < d1, F.col("created_at"))).alias("_l1"),
            F.max(F.when(day < d2, F.col("created_at"))).alias("_l2"),
        )
    )
    moved = last.select(
        recency_segment(days_until("_l1", as_of_1), t).alias("segment_before"),
        recency_segment(days_until("_l2", as_of_2), t).alias("segment_after"),
    )
    return moved.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customer_count")
    )


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Day gaps between successive orders of every buyer with two or more.

    Orders are first reduced to distinct (buyer, order day) with a count, so
    the per-buyer window holds at most one row per calendar day even for a
    buyer with millions of orders.
    """
    distinct_orders = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select("user_id", "order_id", utc_date("created_at").alias("day"))
        .distinct()
    )
    days = distinct_orders.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("user_id").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    per_user = gaps.groupBy("user_id").agg(
        F.sum("_n").alias("order_count"),
        F.count(F.lit(1)).alias("_days"),
        F.min("_gap").alias("_min_gap"),
        F.max("_gap").alias("_max_gap"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
    )
    repeat = per_user.where(F.col("order_count") >= 2)
    return repeat.select(
        "user_id",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.when(F.col("order_count") > F.col("_days"), F.lit(0))
        .otherwise(F.col("_min_gap"))
        .cast("bigint")
        .alias("min_gap_days"),
        F.coalesce(F.col("_max_gap"), F.lit(0)).cast("bigint").alias("max_gap_days"),
        half_up_ratio(F.datediff("_last", "_first"), F.col("order_count") - 1, 2).alias(
            "avg_gap_days"
        ),
    )


def first_order_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again k months later."""
    active = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select("user_id", utc_month("created_at").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active.join(cohorts, "user_id")
        .select("cohort_month", months_apart(F.col("cohort_month"), F.col("month")).alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size", 1).alias("retention_pct"),
    )


def rfm_quintile_scores(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Score every buyer 1..5 on recency, frequency and value by quintiles.

    Each dimension is a distributed global ranking (ties broken by user id)
    cut into equal consecutive groups, earlier groups taking the extra rows.
    """
    buyers = metrics.where(F.col("days_inactive").isNotNull()).select(
        "user_id",
        "days_inactive",
        "order_count",
        F.coalesce(F.col("net_revenue"), F.lit(0.0)).alias("_value"),
    )
    # Ranked three times, so the buyer rows are built once.
    ensure_checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint()

    def score(key: str, descending: bool, name: str) -> DataFrame:
        direction = F.col(key).desc() if descending else F.col(key).asc()
        ranked = global_row_number(buyers.select("user_id", key), [direction, F.col("user_id").asc()])
        return ranked.select("user_id", equal_buckets("row_index", "row_total", buckets).alias(name))

    r = score("days_inactive", True, "r_score")
    f = score("order_count", False, "f_score")
    m = score("_value", False, "m_score")
    scores = r.join(f, "user_id").join(m, "user_id")
    return scores.select(
        "user_id",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_code"),
    )


__all__ = [
    "CUSTOMER_360_COLUMNS",
    "assemble_customer_360",
    "churn_summary",
    "customer_360",
    "customer_metrics",
    "first_order_cohort_retention",
    "golden_customer_records",
    "monthly_customer_flow",
    "monthly_lost_customers",
    "repeat_purchase_intervals",
    "rfm_quintile_scores",
    "rfm_segment_matrix",
    "rfm_segment_migration",
    "rfm_segments",
    "with_segments",
    "signup_cohort_revenue",
    "top_customers",
    "traffic_source_performance",
    "user_identity_clusters",
]


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """Group user ids linked through shared normalised e-mails into clusters.

    Two ids are linked when some row of each carries the same trimmed,
    lower-cased address; links are followed transitively. Each id gets the
    smallest id of its cluster and the cluster's size (1 when unlinked).
    """
    links = users.select(F.col("id").alias("user_id"), lower_trim("email").alias("email"))
    labels = bipartite_components(links, "user_id", "email", "cluster_id")
    return component_sizes(labels, "cluster_id", "cluster_size").select(
        "user_id", "cluster_id", F.col("cluster_size").cast("bigint").alias("cluster_size")
    )


def golden_customer_records(
    users: DataFrame, fact: DataFrame, as_of: dt.date | str = AS_OF_DEFAULT, t: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """One record per real customer: accounts that share an e-mail are one.

    ``fact`` is the order fact. Each detail is the newest known one of all the
    customer's registrations, of equally new ones the first in the alphabet. Orders
    are valued over all accounts.
    """
    accounts = user_identity_clusters(users).select("user_id", F.col("cluster_id").alias("customer_id"))
    details = {
        "email": lower_trim("email"), "first_name": F.col("first_name"),
        "last_name": F.col("last_name"), "country": upper_trim("country"),
    }
    age = F.coalesce(-F.unix_micros("created_at"), F.lit(2**63 - 1))
    rows = users.select(F.col("id").alias("user_id"), age.alias("_age"), *(c.alias(n) for n, c in details.items()))
    newest = lambda n: F.min(F.when(F.col(n).isNotNull(), F.struct("_age", n)))[n].alias(n)
    people = rows.join(accounts, "user_id").groupBy("customer_id").agg(
        F.count_distinct("user_id").alias("account_count"), *map(newest, details)
    )
    # Summed per account first, so that a very active one is a single row in the join.
    orders = (
        fact.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("order_created_at").alias("last"),
            F.sum(F.col("net_revenue").cast("decimal(18,2)")).alias("net"),
        )
        .join(accounts, "user_id")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("n"), F.max("last").alias("last_order_at"), F.sum("net").alias("net"))
    )
    count, revenue = F.coalesce(F.col("n"), F.lit(0)), F.coalesce(round_money("net"), F.lit(0.0))
    valued = people.join(orders, "customer_id", "left").select(
        "customer_id", "account_count", *details, count.alias("order_count"), "last_order_at", revenue.alias("net_revenue")
    )
    label = lambda segment, name: F.when(F.col("order_count") > 0, segment).otherwise(NO_PURCHASE).alias(name)
    return valued.select(
        "*",
        label(recency_segment(days_until("last_order_at", as_of), t), "recency_segment"),
        label(frequency_segment("order_count", t), "frequency_segment"),
        label(value_segment("net_revenue", t), "value_segment"),
    )


def monthly_customer_flow(
    orders: DataFrame, as_of: dt.date | str = AS_OF_DEFAULT, churn_days: int = 90
) -> DataFrame:
    """Customers gained, won back and lost per month, and the churn rate.

    A customer is active for ``churn_days`` days after each order. What counts is
    who is active at the end of a month, so each customer's orders are reduced to
    spans of such months; their first and last months are the gains and losses.
    Months run from the first order to the last month that ends before ``as_of``.
    """
    day = utc_date("created_at")
    days = orders.where(F.col("user_id").isNotNull() & (day < date_literal(as_of))).select("user_id", day.alias("day")).distinct()
    number = lambda d: F.year(d) * 12 + F.month(d) - 1
    cover = F.date_add("day", churn_days)
    # The last month whose final day the order still covers.
    until = F.when(cover == F.last_day(cover), number(cover)).otherwise(number(cover) - 1)
    months = days.groupBy("user_id", number("day").alias("begin")).agg(F.max(until).alias("end"))
    by_user = Window.partitionBy("user_id").orderBy("begin")
    covered = F.max("end").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    following = F.lead("begin").over(by_user)
    marks = months.select(
        "begin", "end", covered.alias("covered"), following.alias("following"),
    )
    new = F.col("covered").isNull()
    back = F.col("covered") + 1 < F.col("begin")
    lost = F.col("following").isNull() | (F.col("end") + 1 < F.col("following"))
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("bigint")
    begins = F.struct(F.col("begin").alias("n"), one(new).alias("new"), one(back).alias("back"), F.lit(0).cast("bigint").alias("lost"))
    zero = F.lit(0).cast("bigint")
    ends = F.struct((F.col("end") + 1).alias("n"), zero.alias("new"), zero.alias("back"), one(lost).alias("lost"))
    flows = marks.select(F.inline(F.array(begins, ends))).groupBy("n").agg(*(F.sum(c).alias(c) for c in ("new", "back", "lost")))

    # One row per month from here on.
    last = number(date_literal(as_of)) - 1
    by_month = Window.orderBy("n")
    until_next = F.least(F.coalesce(F.lead("n").over(by_month) - 1, last), last)
    closing = F.sum(F.col("new") + F.col("back") - F.col("lost")).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    spread = (
        flows.select("*", closing.alias("closing"), until_next.alias("until"))
        .where(F.col("n") <= last)
        .withColumn("at", F.explode(F.sequence("n", "until")))
    )
    here = F.col("at") == F.col("n")
    flow = lambda c: F.when(here, F.col(c)).otherwise(0)
    opening = F.col("closing") - flow("new") - flow("back") + flow("lost")
    return spread.select(
        F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        opening.alias("opening_customers"),
        flow("new").alias("new_customers"),
        flow("back").alias("won_back_customers"),
        flow("lost").alias("lost_customers"),
        F.col("closing").alias("closing_customers"),
        F.when(opening > 0, percent(flow("lost"), opening, 1)).alias("churn_pct"),
    )
