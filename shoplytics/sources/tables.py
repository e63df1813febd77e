"""Loading the raw tables.

A *location* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files). Loading checks the
file schema against the declared one before any data is read: a missing
column or a type that cannot be read losslessly as the declared type fails
at once. Only the declared columns are selected, so Catalyst prunes every
other column from the scan and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it in another type."""


# Physical types that can be read as the declared type without loss.
_READABLE_AS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType, T.DateType),
}


def table_path(location: str | Mapping[str, str], table: str) -> str:
    """Path of ``table`` below ``location`` (or looked up in a mapping)."""
    if isinstance(location, Mapping):
        return location[table]
    return f"{location.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    Raises :class:`SchemaMismatch` for a missing column or an unreadable type.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: missing column {field.name!r}")
        have = actual[field.name]
        allowed = _READABLE_AS.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(have, allowed):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        if have != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, location: str | Mapping[str, str], table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    df = spark.read.parquet(table_path(location, table))
    return conform(df, SCHEMAS[table], table)


def read_stream(
    spark: SparkSession,
    location: str | Mapping[str, str],
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one raw table as a stream of Parquet files in arrival order.

    The path is given as a glob so that a single file works as well as a
    folder of part files; the stream uses the declared schema.
    """
    path = table_path(location, table)
    if not any(ch in path for ch in "*?["):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs, loaded lazily."""

    users: DataFrame
    orders: DataFrame
    items: DataFrame


def read_raw(spark: SparkSession, location: str | Mapping[str, str]) -> RawTables:
    """Load users, orders and items with their declared schemas."""
    return RawTables(
        users=read_table(spark, location, USERS),
        orders=read_table(spark, location, ORDERS),
        items=read_table(spark, location, ITEMS),
    )
