"""Sales analytics (Gold): order fact, monthly series and per-country reports.

Item rows are the largest input. Wherever a report needs items together
with orders or users, items are first summed per order (and month where the
report needs it); the later joins then move order-grain rows only. Monthly
series have one row per month, so their period-over-period windows run over
a few hundred rows at most.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.dates import days_between, utc_date, utc_month
from shoplytics.functions.exact import exact_mean, growth_pct, money, percent, round_money
from shoplytics.functions.rules import (
    DEFAULT_THRESHOLDS,
    RETURNS_AND_CANCELLATIONS,
    STATUS_CANCELLED,
    STATUS_RETURNED,
    Thresholds,
    is_late,
    kept_value,
    lost_value,
    status_in,
)
from shoplytics.functions.text import upper_trim
from shoplytics.operators.reports import frequency, rank_rows, top_k, with_share
from shoplytics.operators.spread import spread_join
from shoplytics.plans.clean import clean_orders
from shoplytics.plans.model import item_totals_by_order


def _buyer_countries(users: DataFrame) -> DataFrame:
    """(user_id, standardised country) for every user row with both present."""
    return users.select(F.col("id").alias("user_id"), upper_trim("country").alias("country")).where(
        F.col("user_id").isNotNull() & F.col("country").isNotNull()
    )


def with_latest_detail(orders: DataFrame, users: DataFrame, detail: Column, name: str) -> DataFrame:
    """Add a detail of each order's buyer as ``name``.

    That of the latest registration with one counts, of equally late ones the first in the alphabet.
    """
    age = F.coalesce(-F.unix_micros("created_at"), F.lit(2**63 - 1))
    latest = (
        users.where(F.col("id").isNotNull())
        .select(F.col("id").alias("user_id"), detail.alias(name), age.alias("age"))
        .where(F.col(name).isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("age", name))[name].alias(name))
    )
    return spread_join(orders, latest, "user_id", "order_id")


def order_fact(
    orders: DataFrame,
    users: DataFrame,
    items: DataFrame,
    t: Thresholds = DEFAULT_THRESHOLDS,
    excluded: tuple[str, ...] = RETURNS_AND_CANCELLATIONS,
) -> DataFrame:
    """One row per clean order with its buyer's country, value and SLA.

    Copies of an order count once. Of a buyer's countries, that of the latest
    registration counts, of equally late ones the first in the alphabet. Lost
    revenue is the value of returned or cancelled items, net is gross minus lost;
    an order without items or prices has zero revenue.
    """
    od = clean_orders(orders, t).dropDuplicates(["order_id"])
    joined = od.join(item_totals_by_order(items, excluded), "order_id", "left")
    gross = F.coalesce(F.col("gross"), F.lit(0))
    lost = F.coalesce(F.col("lost"), F.lit(0))
    # Rounded before the country is looked up: the exact sums would be shuffled once more.
    valued = joined.select(
        "order_id",
        "user_id",
        "order_status",
        "order_created_at",
        F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_count"),
        round_money(gross).alias("gross_revenue"),
        round_money(gross - lost).alias("net_revenue"),
        round_money(lost).alias("lost_revenue"),
        exact_mean("gross", "priced_rows", 2).alias("avg_item_price"),
        "days_to_ship",
        "days_to_deliver",
        "is_late",
    )
    first, second, *others = valued.columns
    return with_latest_detail(valued, users, upper_trim("country"), "country").select(first, second, "country", *others)


def order_fact_by_month(fact: DataFrame) -> DataFrame:
    """The order fact per order month, with growth over calendar months.

    Months without orders are no rows and count as unknown, not as zero. Orders
    without a time form a row of their own without growth.
    """
    total = lambda c: F.sum(F.col(c).cast("decimal(18,2)"))
    monthly = fact.groupBy(utc_month("order_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        *(total(f"{c}_revenue").alias(f"_{c}") for c in ("gross", "net", "lost")),
    )
    # One row per month: the windows stay small however many orders there are.
    number = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy(F.col("month").isNull()).orderBy(number)
    dated = F.col("month").isNotNull()
    before = lambda months: F.when(dated, F.sum("_gross").over(w.rangeBetween(-months, -months)))
    recent = w.rangeBetween(-2, 0)
    mean = exact_mean(F.sum("_gross").over(recent), F.count("_gross").over(recent), 2)
    return monthly.select(
        "month",
        "order_count",
        *(round_money(f"_{c}").alias(f"{c}_revenue") for c in ("gross", "net", "lost")),
        before(1).cast("double").alias("prev_month_revenue"),
        growth_pct("_gross", before(1), 1).alias("mom_pct"),
        before(12).cast("double").alias("prev_year_revenue"),
        growth_pct("_gross", before(12), 1).alias("yoy_pct"),
        F.when(dated, mean).alias("moving_avg_3m"),
    )


def sales_cube(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, buyers and revenue of the order fact by month, country and acquisition channel, with all subtotals.

    ``all_months``, ``all_countries`` and ``all_sources`` tell a total from a group that lacks the value.
    """
    rows = with_latest_detail(fact, users, F.col("traffic_source"), "traffic_source")
    keys = {"all_months": "month", "all_countries": "country", "all_sources": "traffic_source"}
    total = lambda c: F.sum(F.col(c).cast("decimal(18,2)"))
    # A buyer's orders are added up before each row goes into eight levels.
    buyers = rows.groupBy(utc_month("order_created_at").alias("month"), "country", "traffic_source", "user_id").agg(
        F.count(F.lit(1)).alias("orders"), total("gross_revenue").alias("gross"), total("net_revenue").alias("net")
    )
    cube = buyers.cube(*keys.values()).agg(
        *((F.grouping(key) == 1).alias(name) for name, key in keys.items()),
        F.sum("orders").alias("order_count"),
        F.count_distinct("user_id").alias("buyer_count"),
        round_money(F.sum("gross")).alias("gross_revenue"),
        round_money(F.sum("net")).alias("net_revenue"),
    )
    return cube.select(*keys, *keys.values(), "order_count", "buyer_count", "gross_revenue", "net_revenue")


BRIDGE = (
    "repeated_row", "no_order_id", "unknown_order", "no_buyer", "unregistered_buyer", "returned", "cancelled", "net",
)


def revenue_bridge(items: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Raw item revenue, broken down into each cause of loss and the net revenue of registered buyers.

    Every item row counts in the first category that fits it; all categories appear.
    """
    price = money("sale_price")
    once = items.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        *(F.first(c).alias(c) for c in ("order_id", "status")),
        F.first(price).alias("price"),
    )
    known = orders.groupBy("order_id").agg(F.first("user_id").alias("buyer"))
    registered = (
        known.join(users.select(F.col("id").alias("buyer")), "buyer", "left_semi")
        .select("order_id", F.lit(True).alias("registered"))
    )
    known = known.join(registered, "order_id", "left").withColumn("found", F.lit(True))
    rows = once.join(known, "order_id", "left")
    category = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("found").isNull(), "unknown_order")
        .when(F.col("buyer").isNull(), "no_buyer")
        .when(F.col("registered").isNull(), "unregistered_buyer")
        .when(F.col("status") == STATUS_RETURNED, "returned")
        .when(F.col("status") == STATUS_CANCELLED, "cancelled")
        .otherwise("net")
    )
    part = lambda name, n: F.struct(
        name.alias("category"), n.cast("bigint").alias("n"), (F.col("price") * n).cast("decimal(28,6)").alias("value")
    )
    first, others = part(category, F.lit(1)), part(F.lit(BRIDGE[0]), F.col("copies") - 1)
    # A row of zeros for each category keeps those without items in the result.
    zero = [(c, 0, Decimal(0)) for c in BRIDGE]
    none = items.sparkSession.createDataFrame(zero, "category string, n bigint, value decimal(28,6)")
    totals = (
        rows.select(F.inline(F.array(first, others)))
        .unionByName(none)
        .groupBy("category")
        .agg(F.sum("n").alias("item_rows"), F.sum("value").alias("_revenue"))
    )
    step = F.array_position(F.array(*map(F.lit, BRIDGE)), F.col("category"))
    return totals.select(step.cast("bigint").alias("step"), "category", "item_rows", round_money("_revenue").alias("revenue"))


def products_bought_together(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products in at least ``min_orders`` baskets, and their lift over chance.

    A basket is the set of products of an order. Products in fewer baskets are
    left out before pairs are formed.
    """
    baskets = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    total = baskets.select(F.count_distinct("order_id").alias("baskets"))
    frequent = baskets.join(sizes, "product_id")
    side = lambda x: frequent.select(
        "order_id", F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")
    )
    pairs = (
        side("a").join(side("b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"), F.first("orders_a").alias("orders_a"), F.first("orders_b").alias("orders_b"))
        .where(F.col("orders_together") >= min_orders)
    )
    lift = F.col("orders_together") * F.col("baskets") / (F.col("orders_a") * F.col("orders_b"))
    # One row with the number of baskets goes to every task.
    return pairs.join(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.cast("double").alias("lift")
    )


def _item_order_rows(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items with an order id, summed per (order id, item month), left-joined to orders.

    Each matching order row repeats the totals, as a row-level join would.
    """
    price = money("sale_price")
    per_order_month = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id", utc_month("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum(price).alias("gross"),
            F.sum(kept_value(price, "status", RETURNS_AND_CANCELLATIONS)).alias("kept"),
            F.sum(lost_value(price, "status", RETURNS_AND_CANCELLATIONS)).alias("lost"),
        )
    )
    od = orders.select(
        "order_id",
        F.col("order_id").alias("o_order_id"),
        "user_id",
        utc_month("created_at").alias("order_month"),
        F.col("created_at").alias("order_created_at"),
    )
    return per_order_month.join(od, "order_id", "left")


def _monthly_measures(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per item month (NULL month included): revenue, orders, active and new buyers.

    A buyer is new in a month when one of its rows there belongs to an order
    placed in the month of the buyer's earliest order over these rows.

    One pass over the items: rows are reduced to (item month, buyer, order
    month) groups carrying revenue and distinct orders (an order id has one
    buyer and one order time, since repeated order rows are copies). The
    buyer's first order month is a window over that buyer's groups, at most
    one row per pair of months however many orders the buyer has. Two more
    aggregations give per-buyer and per-month figures.
    """
    rows = _item_order_rows(items, orders)
    groups = rows.groupBy("month", "user_id", "order_month").agg(
        F.sum("gross").alias("gross"),
        F.sum("kept").alias("kept"),
        F.sum("lost").alias("lost"),
        F.count_distinct("o_order_id").alias("orders"),
    )
    first = F.min("order_month").over(Window.partitionBy("user_id"))
    per_buyer = (
        groups.withColumn("_is_new", F.coalesce(F.col("order_month") == first, F.lit(False)))
        .groupBy("month", "user_id")
        .agg(
            F.sum("gross").alias("gross"),
            F.sum("kept").alias("kept"),
            F.sum("lost").alias("lost"),
            F.sum("orders").alias("orders"),
            F.max("_is_new").alias("_is_new"),
        )
    )
    buyer = F.col("user_id").isNotNull()
    monthly = per_buyer.groupBy("month").agg(
        F.sum("gross").alias("_gross"),
        F.sum("kept").alias("_net"),
        F.sum("lost").alias("_lost"),
        F.sum("orders").cast("bigint").alias("order_count"),
        F.count_if(buyer).cast("bigint").alias("active_customers"),
        F.count_if(buyer & F.col("_is_new")).cast("bigint").alias("new_customers"),
    )
    return monthly.select(
        "month",
        round_money("_gross").cast("decimal(18,2)").alias("_g"),
        round_money("_gross").alias("gross_revenue"),
        round_money("_net").alias("net_revenue"),
        round_money("_lost").alias("lost_revenue"),
        "order_count",
        "active_customers",
        "new_customers",
    )


_GROWTH_COLUMNS = (
    "month",
    "gross_revenue",
    "net_revenue",
    "lost_revenue",
    "order_count",
    "active_customers",
    "new_customers",
    "prev_month_revenue",
    "mom_pct",
    "prev_year_revenue",
    "yoy_pct",
    "moving_avg_3m",
)


def _with_growth(monthly: DataFrame) -> DataFrame:
    """Add lag-1, lag-12 and 3-row moving-average columns by row position."""
    w = Window.orderBy(F.col("month").asc_nulls_first())
    prev_m = F.lag("_g", 1).over(w)
    prev_y = F.lag("_g", 12).over(w)
    moving = F.sum("_g").over(w.rowsBetween(-2, 0))
    moving_n = F.count("_g").over(w.rowsBetween(-2, 0))
    return monthly.select(
        "*",
        prev_m.cast("double").alias("prev_month_revenue"),
        growth_pct("_g", prev_m, 1).alias("mom_pct"),
        prev_y.cast("double").alias("prev_year_revenue"),
        growth_pct("_g", prev_y, 1).alias("yoy_pct"),
        exact_mean(moving, moving_n, 2).alias("moving_avg_3m"),
    ).select(*_GROWTH_COLUMNS)


def monthly_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly revenue and buyers with MoM, YoY and a 3-month moving average.

    Months are the item's revenue month; offsets count rows, so a month
    without items is skipped rather than filled (see
    :func:`monthly_growth_calendar` for calendar offsets).
    """
    return _with_growth(_monthly_measures(items, orders))


def monthly_growth_calendar(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly growth on a gap-free calendar: offsets are calendar months.

    The NULL month is left out; months without items get zero revenue and
    counts. Each month's row also stands for the empty months up to the next one.
    """
    measures = _monthly_measures(items, orders).where(F.col("month").isNotNull())
    following = F.lead("month").over(Window.orderBy("month"))
    last_empty = F.coalesce(F.add_months(following, -1), F.col("month"))
    months = measures.withColumn("_last", last_empty).withColumn(
        "_month", F.explode(F.sequence("month", "_last", F.expr("INTERVAL 1 MONTH")))
    )
    present = F.col("_month") == F.col("month")

    def fill(name: str, zero) -> F.Column:
        return F.when(present, F.col(name)).otherwise(zero).alias(name)

    counts = ("order_count", "active_customers", "new_customers")
    filled = months.select(
        F.col("_month").alias("month"),
        fill("_g", F.lit(0).cast("decimal(18,2)")),
        *(fill(c, F.lit(0.0)) for c in ("gross_revenue", "net_revenue", "lost_revenue")),
        *(fill(c, F.lit(0).cast("bigint")) for c in counts),
    )
    return _with_growth(filled)


def country_monthly_revenue(items: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Gross and net item revenue per buyer country (via the order's buyer) and month."""
    rows = _item_order_rows(items, orders).where(F.col("o_order_id").isNotNull())
    joined = rows.join(_buyer_countries(users), "user_id")
    agg = joined.groupBy("country", "month").agg(
        F.sum("item_rows").cast("bigint").alias("item_count"),
        F.sum("gross").alias("_gross"),
        F.sum("kept").alias("_net"),
    )
    return agg.select(
        "country",
        "month",
        "item_count",
        round_money("_gross").alias("gross_revenue"),
        round_money("_net").alias("net_revenue"),
    )


def new_vs_returning_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly net revenue from buyers' first orders versus their later orders.

    A buyer's first order is the one with the earliest time, ties broken by
    the smallest order id (a ``min`` over (time, id) pairs, which combines
    map-side so a very active buyer is not a hot spot).
    """
    valid = orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "order_id", "user_id", "created_at"
    )
    first = valid.groupBy("user_id").agg(
        F.min(F.struct("created_at", "order_id")).getField("order_id").alias("_first_order")
    )
    # Matched on the order, not the buyer: a very active buyer's orders stay spread out.
    first = first.select(F.col("_first_order").alias("order_id"), F.lit(True).alias("_is_first"))
    flagged = valid.join(first, "order_id", "left").select(
        "order_id",
        F.when(F.col("_is_first"), F.lit("first_order"))
        .otherwise(F.lit("returning"))
        .alias("buyer_type"),
    )
    price = money("sale_price")
    per_order_month = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id", utc_month("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum(kept_value(price, "status", RETURNS_AND_CANCELLATIONS)).alias("kept"),
        )
    )
    joined = per_order_month.join(flagged, "order_id")
    agg = joined.groupBy("month", "buyer_type").agg(
        F.sum("item_rows").cast("bigint").alias("item_count"),
        F.sum("kept").alias("_net"),
    )
    return agg.select("month", "buyer_type", "item_count", round_money("_net").alias("net_revenue"))


def order_value_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """True average order value and items per order, per order month.

    Only orders with at least one item count; repeated order rows are copies,
    so each order id counts once.
    """
    od = (
        orders.where(F.col("created_at").isNotNull())
        .select("order_id", "created_at")
        .distinct()
    )
    totals = item_totals_by_order(items, RETURNS_AND_CANCELLATIONS)
    joined = od.join(totals, "order_id")
    agg = joined.groupBy(utc_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("gross").alias("_gross"),
        F.sum("item_rows").alias("_items"),
    )
    return agg.select(
        "month",
        "order_count",
        round_money("_gross").alias("gross_revenue"),
        exact_mean("_gross", "order_count", 2).alias("avg_order_value"),
        exact_mean("_items", "order_count", 2).alias("avg_items_per_order"),
    )


def late_shipments_by_month(orders: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Monthly share of shipped orders (with a buyer) that left late."""
    shipped = clean_orders(orders, t).where(
        F.col("shipped_at").isNotNull() & F.col("order_created_at").isNotNull()
    )
    agg = shipped.groupBy(utc_month("order_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.count_if(F.col("is_late")).cast("bigint").alias("late_orders"),
        F.sum("days_to_ship").alias("_days"),
        F.count("days_to_ship").alias("_days_n"),
    )
    return agg.select(
        "month",
        "shipped_orders",
        "late_orders",
        percent("late_orders", "shipped_orders", 1).alias("late_pct"),
        exact_mean("_days", "_days_n", 1).alias("avg_days_to_ship"),
    )


def status_mix_by_month(orders: DataFrame) -> DataFrame:
    """Orders per raw status and their share within each order month."""
    od = (
        orders.where(F.col("created_at").isNotNull())
        .select("order_id", utc_month("created_at").alias("month"), "status")
        .distinct()
    )
    counts = od.groupBy("month", "status").agg(F.count_distinct("order_id").alias("order_count"))
    return with_share(counts, "order_count", "pct_of_month", 2, within="month")


def days_to_ship_distribution(orders: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Orders (with a buyer) per shipping delay in days, with shares."""
    rows = orders.where(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("shipped_at").isNotNull()
    ).select(days_between("created_at", "shipped_at").alias("days_to_ship"))
    counts = frequency(rows, "days_to_ship", "order_count")
    return with_share(counts, "order_count", "pct_of_orders", 2).withColumn(
        "is_late", is_late("days_to_ship", t)
    )


def returns_by_country(items: DataFrame, users: DataFrame) -> DataFrame:
    """Item returns, return rate and returned value per buyer country.

    Items are summed per buyer first, then attached to every user row of
    that buyer.
    """
    returned = status_in("status", (STATUS_RETURNED,))
    per_buyer = (
        items.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.count_if(returned).alias("_returned"),
            F.sum(F.when(returned, money("sale_price"))).alias("_value"),
        )
    )
    agg = per_buyer.join(_buyer_countries(users), "user_id").groupBy("country").agg(
        F.sum("_items").cast("bigint").alias("item_count"),
        F.sum("_returned").cast("bigint").alias("returned_items"),
        F.sum("_value").alias("_value"),
    )
    return agg.select(
        "country",
        "item_count",
        "returned_items",
        percent("returned_items", "item_count", 2).alias("return_rate_pct"),
        F.coalesce(round_money("_value"), F.lit(0.0)).alias("returned_value"),
    )


def cancellation_rate_by_country(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Cancelled and returned order shares per buyer country."""
    per_order = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(
            F.max(status_in("status", (STATUS_CANCELLED,))).alias("_c"),
            F.max(status_in("status", (STATUS_RETURNED,))).alias("_r"),
        )
    )
    per_country_order = (
        per_order.join(_buyer_countries(users), "user_id")
        .groupBy("country", "order_id")
        .agg(F.max("_c").alias("_c"), F.max("_r").alias("_r"))
    )
    agg = per_country_order.groupBy("country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("_c")).cast("bigint").alias("cancelled_orders"),
        F.count_if(F.col("_r")).cast("bigint").alias("returned_orders"),
    )
    return agg.select(
        "country",
        "order_count",
        "cancelled_orders",
        "returned_orders",
        percent("cancelled_orders", "order_count", 2).alias("cancel_pct"),
        percent("returned_orders", "order_count", 2).alias("return_pct"),
    )


def product_revenue_ranking(items: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` products with the highest net revenue, ranked 1..n."""
    price = money("sale_price")
    agg = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.sum(price).alias("_gross"),
            F.sum(F.when(~status_in("status", RETURNS_AND_CANCELLATIONS), price)).alias("_net"),
        )
        .select(
            "product_id",
            "item_count",
            F.coalesce(round_money("_gross"), F.lit(0.0)).alias("gross_revenue"),
            F.coalesce(round_money("_net"), F.lit(0.0)).alias("net_revenue"),
        )
    )
    best = top_k(agg, n, "net_revenue", "product_id")
    ranked = rank_rows(best, [F.col("net_revenue").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "item_count", "gross_revenue", "net_revenue")


def rolling_active_customers_daily(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily count of buyers with an order in the trailing ``window_days`` days.

    Each distinct (buyer, order day) covers the days up to ``window_days - 1``
    later, cut where that buyer's next order day starts its own cover. The
    covers of one buyer are then disjoint, so +1/-1 events summed per day and
    accumulated over the calendar give the distinct count with no per-day
    expansion of buyers.
    """
    buyer_days = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id", utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    cover_end = F.date_add("day", window_days)
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    begins = F.struct("day", F.lit(1).alias("change"), "orders")
    ends = F.struct(F.col("_end").alias("day"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("orders"))
    events = (
        buyer_days.withColumn("_end", F.least(cover_end, F.coalesce(next_day, cover_end)))
        .select(F.inline(F.array(begins, ends)))
        .groupBy("day")
        .agg(F.sum("change").alias("change"), F.sum("orders").alias("orders"))
    )
    # From here on there is one row per calendar day at most.
    by_day = Window.orderBy("day")
    last_order_day = F.max(F.when(F.col("orders") > 0, F.col("day"))).over(Window.partitionBy())
    totals = events.select(
        "day",
        "orders",
        F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("active"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day")).alias("_until"),
        last_order_day.alias("_last"),
    )
    calendar = totals.withColumn("_day", F.explode(F.sequence("day", "_until"))).where(F.col("_day") <= F.col("_last"))
    return calendar.select(
        F.col("_day").alias("day"),
        F.col("active").cast("bigint").alias("active_30d"),
        F.when(F.col("_day") == F.col("day"), F.col("orders")).otherwise(0).cast("bigint").alias("orders_on_day"),
    )


__all__ = [
    "cancellation_rate_by_country",
    "country_monthly_revenue",
    "days_to_ship_distribution",
    "late_shipments_by_month",
    "monthly_growth",
    "monthly_growth_calendar",
    "new_vs_returning_revenue",
    "order_fact",
    "order_fact_by_month",
    "order_value_by_month",
    "product_revenue_ranking",
    "products_bought_together",
    "returns_by_country",
    "revenue_bridge",
    "rolling_active_customers_daily",
    "status_mix_by_month",
]
