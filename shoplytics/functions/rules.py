"""Business rules as column expressions.

Each rule is a ``F.when`` chain in which the first matching case wins. The
thresholds are fields of :class:`Thresholds` so a team can change a policy
in one place; the labels are the published vocabulary of the reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order and item status values as the source systems write them; anything
# else (other case, padding, NULL) is not canonical.
STATUS_COMPLETE = "Complete"
STATUS_CANCELLED = "Cancelled"
STATUS_RETURNED = "Returned"
STATUS_PROCESSING = "Processing"
STATUS_SHIPPED = "Shipped"
CANONICAL_STATUSES = (
    STATUS_COMPLETE,
    STATUS_CANCELLED,
    STATUS_RETURNED,
    STATUS_PROCESSING,
    STATUS_SHIPPED,
)

# Statuses whose item value is not kept as revenue.
RETURNS_ONLY = (STATUS_RETURNED,)
RETURNS_AND_CANCELLATIONS = (STATUS_RETURNED, STATUS_CANCELLED)

# Labels of the published segments.
NO_PURCHASE = "no_purchase"
UNKNOWN_AGE = "unknown"
AGE_BANDS = ("18-25", "26-35", "36-45", "46-60", "60+")
RECENCY_LABELS = ("active", "at_risk", "churned")
FREQUENCY_LABELS = ("very_frequent", "frequent", "occasional", "one_time")
VALUE_LABELS = ("premium", "high", "medium", "low")
LIFECYCLE_LABELS = ("churned", "new", "repeat")


@dataclass(frozen=True)
class Thresholds:
    """Policy constants of the customer reports."""

    late_after_days: int = 3
    active_within_days: int = 30
    at_risk_within_days: int = 90
    churn_after_days: int = 90
    very_frequent_orders: int = 5
    frequent_orders: int = 3
    occasional_orders: int = 2
    premium_value: int = 500
    high_value: int = 200
    medium_value: int = 50


DEFAULT_THRESHOLDS = Thresholds()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: Column | str) -> Column:
    """Inclusive bands 18-25, 26-35, 36-45, 46-60; over 60 is ``60+``.

    NULL or under 18 is ``unknown``; invalid ages keep their band (130 is 60+).
    """
    a = _col(age)
    return (
        F.when(a.isNull() | (a < 18), F.lit(UNKNOWN_AGE))
        .when(a <= 25, F.lit("18-25"))
        .when(a <= 35, F.lit("26-35"))
        .when(a <= 45, F.lit("36-45"))
        .when(a <= 60, F.lit("46-60"))
        .otherwise(F.lit("60+"))
    )


def status_in(status: Column | str, statuses: tuple[str, ...]) -> Column:
    """True when the status equals one of ``statuses`` exactly; false for NULL."""
    return F.coalesce(_col(status).isin(*statuses), F.lit(False))


def kept_value(price: Column, status: Column | str, excluded: tuple[str, ...]) -> Column:
    """Revenue kept from an item: 0 for an excluded status, else the price."""
    return F.when(status_in(status, excluded), F.lit(0)).otherwise(price)


def lost_value(price: Column, status: Column | str, excluded: tuple[str, ...]) -> Column:
    """Revenue lost on an item: the price for an excluded status, else 0."""
    return F.when(status_in(status, excluded), price).otherwise(F.lit(0))


def is_late(days_to_ship: Column | str, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Shipped more than ``late_after_days`` after ordering; unshipped is false."""
    return F.coalesce(_col(days_to_ship) > t.late_after_days, F.lit(False))


def recency_segment(days_inactive: Column | str, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    d = _col(days_inactive)
    return (
        F.when(d.isNull(), F.lit(NO_PURCHASE))
        .when(d <= t.active_within_days, F.lit("active"))
        .when(d <= t.at_risk_within_days, F.lit("at_risk"))
        .otherwise(F.lit("churned"))
    )


def frequency_segment(order_count: Column | str, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    n = _col(order_count)
    return (
        F.when(n.isNull(), F.lit(NO_PURCHASE))
        .when(n >= t.very_frequent_orders, F.lit("very_frequent"))
        .when(n >= t.frequent_orders, F.lit("frequent"))
        .when(n == t.occasional_orders, F.lit("occasional"))
        .otherwise(F.lit("one_time"))
    )


def value_segment(net_revenue: Column | str, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Segment on rounded net revenue; zero revenue counts as no purchase."""
    v = _col(net_revenue)
    return (
        F.when(v.isNull() | (v == 0), F.lit(NO_PURCHASE))
        .when(v >= t.premium_value, F.lit("premium"))
        .when(v >= t.high_value, F.lit("high"))
        .when(v >= t.medium_value, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def lifecycle_status(
    days_inactive: Column | str, order_count: Column | str, t: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Churned after ``churn_after_days``; else one order is new, more is repeat.

    NULL days fall through to the order test.
    """
    d = _col(days_inactive)
    n = _col(order_count)
    return (
        F.when(d > t.churn_after_days, F.lit("churned"))
        .when(n == 1, F.lit("new"))
        .otherwise(F.lit("repeat"))
    )
