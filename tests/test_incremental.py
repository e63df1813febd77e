"""The incremental customer dimension: any split into batches, half-written batches and later dates."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from shoplytics.plans.customers import customer_360
from shoplytics.plans.incremental import current_dimension, merge_batch, merge_batches
from shoplytics.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS
from shoplytics.sources.tables import RawTables, read_raw

AS_OF, LATER = dt.date(2026, 1, 1), dt.date(2026, 3, 1)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_random_split_equals_full_rebuild(spark, data_root, tmp_path):
    raw = read_raw(spark, os.path.join(data_root, "odd"))
    part = lambda df, k: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == k)
    batches = [RawTables(part(raw.users, k), part(raw.orders, k), part(raw.items, k)) for k in range(3)]
    state = str(tmp_path / "state")
    merged = merge_batches(spark, state, batches, AS_OF, str(tmp_path / "gold"))
    full = customer_360(raw.users, raw.orders, raw.items, AS_OF)
    assert _rows(merged.select(full.columns)) == _rows(full)
    later = customer_360(raw.users, raw.orders, raw.items, LATER)
    assert _rows(current_dimension(spark, state, LATER).select(full.columns)) == _rows(later)

    # A batch whose write never finished has no success marker.
    shutil.copytree(f"{state}/dim_log/batch=3", f"{state}/dim_log/batch=4", ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert _rows(current_dimension(spark, state, AS_OF).select(full.columns)) == _rows(full)
    assert spark.newSession().table("dim_customers").count() == raw.users.count()


def test_many_and_few_touched_users_are_merged_alike(spark, tmp_path):
    """Buyer 1 has most of the orders; the second batch touches only buyers 1 and 2."""
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)

    def rows(table, values):
        filled = [tuple(v.get(f.name) for f in SCHEMAS[table]) for v in values]
        return spark.createDataFrame(filled, SCHEMAS[table])

    users = rows(USERS, [{"id": n, "created_at": at} for n in (1, 2, 3)])
    order = lambda n: {"order_id": n, "user_id": 1 if n < 30 else n % 4 or None, "status": "Complete", "created_at": at}
    item = lambda n: {"id": n, "order_id": n // 2, "user_id": 1, "status": "Complete", "sale_price": n + 0.5}
    orders, items = rows(ORDERS, map(order, range(40))), rows(ITEMS, map(item, range(78)))
    late = rows(ITEMS, [item(78) | {"order_id": 2}, item(79) | {"order_id": 34}])
    batches = [RawTables(users, orders, items), RawTables(users.limit(0), orders.limit(0), late)]
    full = customer_360(users, orders, items.union(late), AS_OF)
    for few in (0, 10):
        state = str(tmp_path / f"state{few}")
        for n, batch in enumerate(batches, start=1):
            merge_batch(spark, state, n, batch, AS_OF, str(tmp_path / f"gold{few}"), few)
        assert _rows(current_dimension(spark, state, AS_OF).select(full.columns)) == _rows(full)
