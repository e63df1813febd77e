"""Raw table schemas, loading and publishing."""

from shoplytics.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS
from shoplytics.sources.tables import (
    RawTables,
    SchemaMismatch,
    conform,
    read_raw,
    read_stream,
    read_table,
)

__all__ = [
    "ITEMS",
    "ORDERS",
    "SCHEMAS",
    "USERS",
    "RawTables",
    "SchemaMismatch",
    "conform",
    "read_raw",
    "read_stream",
    "read_table",
]
