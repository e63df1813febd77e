"""Declared schemas of the three raw CRM tables.

Every column is nullable: keys are audited, not enforced. Extra columns in a
file are allowed and ignored; a missing or mistyped declared column fails the
load.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = "shop_users"
ORDERS = "shop_orders"
ITEMS = "order_items"

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS_SCHEMA = _schema(
    ("id", _L),
    ("email", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("age", _L),
    ("gender", _S),
    ("state", _S),
    ("postal_code", _S),
    ("city", _S),
    ("country", _S),
    ("traffic_source", _S),
    ("created_at", _TS),
)

ORDERS_SCHEMA = _schema(
    ("order_id", _L),
    ("user_id", _L),
    ("status", _S),
    ("gender", _S),
    ("created_at", _TS),
    ("returned_at", _TS),
    ("shipped_at", _TS),
    ("delivered_at", _TS),
    ("num_of_item", _L),
)

ITEMS_SCHEMA = _schema(
    ("id", _L),
    ("order_id", _L),
    ("user_id", _L),
    ("product_id", _L),
    ("status", _S),
    ("created_at", _TS),
    ("shipped_at", _TS),
    ("delivered_at", _TS),
    ("returned_at", _TS),
    ("sale_price", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    USERS: USERS_SCHEMA,
    ORDERS: ORDERS_SCHEMA,
    ITEMS: ITEMS_SCHEMA,
}
