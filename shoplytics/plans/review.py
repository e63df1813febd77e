"""Whole-table reviews: load validation and the combined audit report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.plans import audit
from shoplytics.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS
from shoplytics.sources.tables import RawTables, read_table


def raw_load_validation(spark: SparkSession, location: str | Mapping[str, str]) -> DataFrame:
    """Load the three raw tables with their declared schemas and count them.

    Loading fails on a missing or mistyped declared column; extra columns are
    ignored. Returns one row per table with its rows and declared columns.
    """
    frames = []
    for name in (USERS, ORDERS, ITEMS):
        df = read_table(spark, location, name)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(SCHEMAS[name].fields)).cast("bigint").alias("column_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long(df: DataFrame, audit_name: str, label: str | None = None) -> DataFrame:
    """Turn a one-row (or labelled) audit result into (audit, subject, metric, value) rows."""
    subject = F.col(label).cast("string") if label else F.lit(None).cast("string")
    value_cols = [c for c in df.columns if c != label]
    prepared = df.select(subject.alias("subject"), *[F.col(c).cast("double").alias(c) for c in value_cols])
    return prepared.unpivot("subject", value_cols, "metric", "value").select(
        F.lit(audit_name).alias("audit"), "subject", "metric", "value"
    )


def audit_summary(raw: RawTables) -> DataFrame:
    """Every raw-data audit in one long report: (audit, subject, metric, value).

    One-row audits contribute one row per measure. Per-table and per-source
    audits use ``subject`` for the table. Top-k listings contribute how many
    offending keys they found in total, not the listing itself.
    """
    u, o, i = raw.users, raw.orders, raw.items
    per_order = lambda df: audit.frequency(df.where(F.col("order_id").isNotNull()), "order_id", "n")
    parts = [
        _long(
            per_order(o).agg(F.max("n").alias("most_rows"), F.count_if(F.col("n") > 1).alias("repeated_orders")),
            "order_grain",
        ),
        _long(
            per_order(i).agg(F.max("n").alias("most_items"), F.count_if(F.col("n") > 1).alias("orders_with_several_items")),
            "item_grain",
        ),
        _long(
            audit.frequency(u, "country", "n").agg(F.count(F.lit(1)).alias("spellings"), F.max("n").alias("most_users")),
            "country_distribution",
        ),
        _long(
            audit.orders_without_items(o, i).agg(F.coalesce(F.sum("order_count"), F.lit(0)).alias("orders")),
            "orders_without_items",
        ),
        _long(audit.key_integrity(u), "user_key_integrity"),
        _long(audit.null_profile(u), "user_null_profile"),
        _long(audit.range_profile(u), "age_range_profile"),
        _long(audit.order_health(o), "order_health"),
        _long(audit.orphan_orders(o, u), "orphan_orders"),
        _long(audit.orphan_items(i, o), "orphan_items"),
        _long(audit.timeline_anomalies(o, u), "timeline_anomalies"),
        _long(audit.source_reconciliation(i, o), "source_reconciliation", "source"),
        _long(audit.exact_duplicate_rows(u, o, i), "exact_duplicate_rows", "source"),
        _long(
            audit.frequency(u, "id", "n", min_count=2).agg(F.count(F.lit(1)).alias("repeated_ids")),
            "duplicate_user_ids",
        ),
        _long(
            audit.frequency(
                u.select(audit.lower_trim("email").alias("e")), "e", "n", min_count=2
            ).agg(F.count(F.lit(1)).alias("shared_emails")),
            "duplicate_emails",
        ),
        _long(
            audit.item_count_mismatch(o, i).agg(F.count(F.lit(1)).alias("orders_with_wrong_count")),
            "item_count_mismatch",
        ),
        _long(
            audit.item_user_mismatch(i, o).agg(F.count(F.lit(1)).alias("items_with_other_buyer")),
            "item_user_mismatch",
        ),
        _long(
            audit.status_value_audit(o, i)
            .groupBy("source")
            .agg(F.count_if(~F.col("is_canonical")).alias("non_canonical_values")),
            "status_value_audit",
            "source",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
