"""Entry points: one function per report, taking ``(spark, location)``.

``location`` is the folder holding the raw tables as ``<table>.parquet``.
Each entry point loads only the tables its report reads, with their
declared schemas, and returns the report as a lazy DataFrame. Jobs that
publish tables write to the ``warehouse`` folder, by default one inside the
session's SQL warehouse. Streams keep their state below the shared checkpoint
folder of the session (``spark.checkpoint.dir``).
Reports that count days back take their reference date as ``as_of``.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplytics.functions.dates import today
from shoplytics.plans import approx, audit, clean, customers, journeys, model, outlook, refresh, review, sales, segmentation
from shoplytics.session import checkpoint_root
from shoplytics.sources.schemas import ITEMS, ORDERS, USERS
from shoplytics.sources.sinks import default_warehouse
from shoplytics.sources.tables import read_raw, read_table


def _users(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, USERS)


def _orders(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, ORDERS)


def _items(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, ITEMS)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shoplytics/{job}/{uuid.uuid4().hex}"


# Audits ---------------------------------------------------------------------


def order_grain(spark: SparkSession, location: str) -> DataFrame:
    return audit.order_grain(_orders(spark, location))


def item_grain(spark: SparkSession, location: str) -> DataFrame:
    return audit.item_grain(_items(spark, location))


def source_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return audit.source_reconciliation(_items(spark, location), _orders(spark, location))


def user_key_integrity(spark: SparkSession, location: str) -> DataFrame:
    return audit.key_integrity(_users(spark, location))


def duplicate_user_ids(spark: SparkSession, location: str) -> DataFrame:
    return audit.duplicate_keys(_users(spark, location))


def user_null_profile(spark: SparkSession, location: str) -> DataFrame:
    return audit.null_profile(_users(spark, location))


def country_distribution(spark: SparkSession, location: str) -> DataFrame:
    return audit.value_distribution(_users(spark, location), "country", 20)


def age_range_profile(spark: SparkSession, location: str) -> DataFrame:
    return audit.range_profile(_users(spark, location))


def duplicate_emails(spark: SparkSession, location: str) -> DataFrame:
    return audit.duplicate_emails(_users(spark, location))


def order_health(spark: SparkSession, location: str) -> DataFrame:
    return audit.order_health(_orders(spark, location))


def orphan_orders(spark: SparkSession, location: str) -> DataFrame:
    return audit.orphan_orders(_orders(spark, location), _users(spark, location))


def status_value_audit(spark: SparkSession, location: str) -> DataFrame:
    return audit.status_value_audit(_orders(spark, location), _items(spark, location))


def exact_duplicate_rows(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return audit.exact_duplicate_rows(raw.users, raw.orders, raw.items)


def timeline_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return audit.timeline_anomalies(_orders(spark, location), _users(spark, location))


def orphan_items(spark: SparkSession, location: str) -> DataFrame:
    return audit.orphan_items(_items(spark, location), _orders(spark, location))


def item_user_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return audit.item_user_mismatch(_items(spark, location), _orders(spark, location))


def orders_without_items(spark: SparkSession, location: str) -> DataFrame:
    return audit.orders_without_items(_orders(spark, location), _items(spark, location))


def item_count_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return audit.item_count_mismatch(_orders(spark, location), _items(spark, location))


def raw_load_validation(spark: SparkSession, location: str) -> DataFrame:
    return review.raw_load_validation(spark, location)


def audit_summary(spark: SparkSession, location: str) -> DataFrame:
    return review.audit_summary(read_raw(spark, location))


# Cleaning -------------------------------------------------------------------


def country_variants(spark: SparkSession, location: str) -> DataFrame:
    return clean.country_variants(_users(spark, location))


def cleaning_preview(spark: SparkSession, location: str) -> DataFrame:
    return clean.cleaning_preview(_users(spark, location))


def clean_users(spark: SparkSession, location: str) -> DataFrame:
    return clean.clean_users(_users(spark, location))


def clean_orders(spark: SparkSession, location: str) -> DataFrame:
    return clean.clean_orders(_orders(spark, location))


def clean_items(spark: SparkSession, location: str) -> DataFrame:
    return clean.clean_items(_items(spark, location))


def cleaning_impact(spark: SparkSession, location: str) -> DataFrame:
    return clean.cleaning_impact(_users(spark, location))


def age_band_distribution(spark: SparkSession, location: str) -> DataFrame:
    return clean.age_band_distribution(_users(spark, location))


def clean_items_with_quarantine(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    return refresh.clean_items_with_quarantine(_items(spark, location), warehouse or default_warehouse(spark))


# Modelling ------------------------------------------------------------------


def item_base(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return model.item_base(raw.items, raw.orders, raw.users)


def join_validation(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return model.join_validation(model.item_base(raw.items, raw.orders, raw.users, spread=True))


def country_sla_top20(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return model.country_sla_top20(raw.orders, raw.users, raw.items)


def country_sales(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return model.country_sales(raw.orders, raw.users, raw.items)


# Customers ------------------------------------------------------------------


def customer_metrics(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.customer_metrics(_orders(spark, location), _items(spark, location), as_of or today())


def rfm_segments(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.rfm_segments(customer_metrics(spark, location, as_of))


def customer_360(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    raw = read_raw(spark, location)
    return customers.customer_360(raw.users, raw.orders, raw.items, as_of or today())


def rfm_segment_matrix(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.rfm_segment_matrix(customer_360(spark, location, as_of))


def signup_cohort_revenue(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.signup_cohort_revenue(customer_360(spark, location, as_of))


def traffic_source_performance(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.traffic_source_performance(
        _users(spark, location), customer_metrics(spark, location, as_of)
    )


def top_customers(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.top_customers(customer_metrics(spark, location, as_of))


def rfm_quintile_scores(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.rfm_quintile_scores(customer_metrics(spark, location, as_of))


def churn_summary(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.churn_summary(_orders(spark, location), _items(spark, location), as_of or today())


def monthly_lost_customers(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.monthly_lost_customers(_orders(spark, location), as_of or today())


def rfm_segment_migration(
    spark: SparkSession, location: str, as_of: dt.date | None = None, months: int = 6
) -> DataFrame:
    """Moves between the segments of ``months`` before ``as_of`` and those of ``as_of``."""
    as_of = as_of or today()
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    before = dt.date(year, month + 1, min(as_of.day, calendar.monthrange(year, month + 1)[1]))
    return customers.rfm_segment_migration(_orders(spark, location), before, as_of)


def golden_customer_records(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    raw = read_raw(spark, location)
    fact = sales.order_fact(raw.orders, raw.users, raw.items)
    return customers.golden_customer_records(raw.users, fact, as_of or today())


def monthly_customer_flow(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.monthly_customer_flow(_orders(spark, location), as_of or today())


def repeat_purchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    return customers.repeat_purchase_intervals(_orders(spark, location))


def first_order_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return customers.first_order_cohort_retention(_orders(spark, location))


def customer_kmeans_segments(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return segmentation.customer_kmeans_segments(customer_metrics(spark, location, as_of))


def user_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    return customers.user_identity_clusters(_users(spark, location))


def churn_propensity_model(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return outlook.churn_propensity(_orders(spark, location), _items(spark, location), as_of or today())


def customer_value_forecast(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return outlook.customer_value_forecast(_orders(spark, location), _items(spark, location), as_of or today())


def second_order_survival(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    return journeys.second_order_survival(_orders(spark, location), as_of or today())


def buyer_details_at_order_time(spark: SparkSession, location: str) -> DataFrame:
    return journeys.buyer_details_at_order_time(_orders(spark, location), _users(spark, location))


def next_order_products(spark: SparkSession, location: str) -> DataFrame:
    return journeys.next_order_products(_orders(spark, location), _items(spark, location))


# Sales ----------------------------------------------------------------------


def order_fact(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    return refresh.refresh_order_fact(read_raw(spark, location), warehouse or default_warehouse(spark))


def order_fact_by_month(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return sales.order_fact_by_month(sales.order_fact(raw.orders, raw.users, raw.items))


def sales_cube(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    return refresh.refresh_sales_cube(read_raw(spark, location), warehouse or default_warehouse(spark))


def revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return sales.revenue_bridge(raw.items, raw.orders, raw.users)


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    return sales.products_bought_together(_items(spark, location))


def monthly_growth(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_growth(_items(spark, location), _orders(spark, location))


def monthly_growth_calendar(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_growth_calendar(_items(spark, location), _orders(spark, location))


def country_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    raw = read_raw(spark, location)
    return sales.country_monthly_revenue(raw.items, raw.orders, raw.users)


def new_vs_returning_revenue(spark: SparkSession, location: str) -> DataFrame:
    return sales.new_vs_returning_revenue(_items(spark, location), _orders(spark, location))


def order_value_by_month(spark: SparkSession, location: str) -> DataFrame:
    return sales.order_value_by_month(_orders(spark, location), _items(spark, location))


def late_shipments_by_month(spark: SparkSession, location: str) -> DataFrame:
    return sales.late_shipments_by_month(_orders(spark, location))


def status_mix_by_month(spark: SparkSession, location: str) -> DataFrame:
    return sales.status_mix_by_month(_orders(spark, location))


def days_to_ship_distribution(spark: SparkSession, location: str) -> DataFrame:
    return sales.days_to_ship_distribution(_orders(spark, location))


def returns_by_country(spark: SparkSession, location: str) -> DataFrame:
    return sales.returns_by_country(_items(spark, location), _users(spark, location))


def cancellation_rate_by_country(spark: SparkSession, location: str) -> DataFrame:
    return sales.cancellation_rate_by_country(_orders(spark, location), _users(spark, location))


def product_revenue_ranking(spark: SparkSession, location: str) -> DataFrame:
    return sales.product_revenue_ranking(_items(spark, location))


def rolling_active_customers_daily(spark: SparkSession, location: str) -> DataFrame:
    return sales.rolling_active_customers_daily(_orders(spark, location))


# Publishing -----------------------------------------------------------------


def customer_dim_refresh(
    spark: SparkSession, location: str, as_of: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    return refresh.refresh_customer_dim(read_raw(spark, location), warehouse or default_warehouse(spark), as_of or today())


def country_sales_refresh(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    return refresh.refresh_country_sales(read_raw(spark, location), warehouse or default_warehouse(spark))


def gold_refresh(
    spark: SparkSession, location: str, as_of: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    return refresh.refresh_gold(read_raw(spark, location), warehouse or default_warehouse(spark), as_of or today())


def warehouse_refresh(
    spark: SparkSession, location: str, as_of: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    return refresh.refresh_warehouse(read_raw(spark, location), warehouse or default_warehouse(spark), as_of or today())


# Approximate ----------------------------------------------------------------


def approx_monthly_active_customers(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_orders(spark, location))


def approx_ship_days_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_ship_days_quantiles(_orders(spark, location), _users(spark, location))


def approx_item_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_item_price_quantiles(_items(spark, location))


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_products(_items(spark, location))


def approx_distinct_buyers_by_country(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_country(_orders(spark, location), _users(spark, location))
