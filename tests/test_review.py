"""The combined audit report holds the values of the single audits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplytics.functions.text import upper_trim
from shoplytics.plans import approx, audit, review
from shoplytics.sources.tables import read_raw


def test_audit_summary_equals_the_single_audits(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "odd"))
    u, o, i = raw.users, raw.orders, raw.items
    found = {(r["audit"], r["subject"], r["metric"]): r["value"] for r in review.audit_summary(raw).collect()}
    single = {
        "user_key_integrity": audit.key_integrity(u),
        "user_null_profile": audit.null_profile(u),
        "age_range_profile": audit.range_profile(u),
        "order_health": audit.order_health(o),
        "orphan_orders": audit.orphan_orders(o, u),
        "orphan_items": audit.orphan_items(i, o),
        "timeline_anomalies": audit.timeline_anomalies(o, u),
    }
    for name, report in single.items():
        for metric, value in report.first().asDict().items():
            assert found[name, None, metric] == value, (name, metric)
    for name, report in {
        "source_reconciliation": audit.source_reconciliation(i, o),
        "exact_duplicate_rows": audit.exact_duplicate_rows(u, o, i),
    }.items():
        for row in report.collect():
            for metric, value in row.asDict().items():
                assert metric == "source" or found[name, row["source"], metric] == value
    assert found["order_grain", None, "most_rows"] == audit.order_grain(o).agg(F.max("row_count")).first()[0]
    assert found["orders_without_items", None, "orders"] == (
        audit.orders_without_items(o, i).agg(F.sum("order_count")).first()[0] or 0
    )
    assert found["country_distribution", None, "spellings"] == u.select("country").distinct().count()
    assert found["item_count_mismatch", None, "orders_with_wrong_count"] == audit.item_count_mismatch(o, i).count()
    assert found["item_user_mismatch", None, "items_with_other_buyer"] == audit.item_user_mismatch(i, o).count()


def test_approximate_buyers_stay_within_their_error(spark, data_root):
    raw = read_raw(spark, os.path.join(data_root, "sf0.01"))
    report = {r["country"]: r.asDict() for r in approx.approx_distinct_buyers_by_country(raw.orders, raw.users).collect()}
    countries = raw.users.select(F.col("id").alias("user_id"), upper_trim("country").alias("country")).dropna()
    exact = raw.orders.join(countries, "user_id").groupBy("country").agg(
        F.count_distinct("user_id").alias("buyers"), F.count("*").alias("order_rows")
    ).collect()
    assert set(report) == {r["country"] for r in exact}
    for r in exact:
        got = report[r["country"]]
        assert got["order_rows"] == r["order_rows"]
        assert abs(got["buyers_est"] - r["buyers"]) <= max(1, 0.05 * r["buyers"])
