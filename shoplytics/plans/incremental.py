"""Incremental maintenance of the customer dimension.

Raw rows arrive in numbered batches. Each merged batch leaves the published
dimension equal to a full rebuild over everything received so far, while
only the buyers the batch touches are recomputed.

State folder layout::

    history/<table>/batch=<n>/   raw rows of batch n, as received
    touched/batch=<n>/           ids of the users that batch n touched
    dim_log/batch=<n>/           dimension rows of those users

Merging batch ``n``:

1. its raw rows are written to ``history`` (overwriting that batch's folder,
   so a replay writes the same files);
2. the touched ids are the ids of its users, the buyers of its orders and
   the buyers of the orders its items belong to;
3. those users' dimension rows are rebuilt from the history of all batches
   up to ``n`` (semi-joins keep only their users, orders and items) and
   written to ``dim_log/batch=n``. The write's success marker commits the
   batch.

The current dimension is, per user id, the rows of the latest batch that
touched it; user rows without an id never change and are kept as written.
Committed batches are skipped, so reapplying a batch changes nothing and a
stopped run resumes after the last committed batch.

The published table is kept in buckets of users. After each batch, only the buckets
of the users it touched are written anew, and they become current together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions.dates import days_until
from shoplytics.functions.rules import recency_segment
from shoplytics.operators.spread import spread_join
from shoplytics.plans.customers import AS_OF_DEFAULT, assemble_customer_360, customer_metrics
from shoplytics.plans.refresh import DIM_CUSTOMERS
from shoplytics.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS
from shoplytics.sources.sinks import default_warehouse, make_current, read_published, versions, write_parts
from shoplytics.sources.tables import RawTables

BATCH = "batch"
#: Buckets of the published table; each holds some hundred MB of a dimension of a billion users.
BUCKETS = 64
#: So many ids of users, some ten MB, are sent to every task instead of shuffling all orders.
FEW_USERS = 500_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _batch_dir(root: str, n: int) -> str:
    return f"{root}/{BATCH}={n}"


def is_committed(spark: SparkSession, state_dir: str, n: int) -> bool:
    """Whether batch ``n`` has been merged into the dimension."""
    return _exists(spark, f"{_batch_dir(state_dir + '/dim_log', n)}/_SUCCESS")


def _history(spark: SparkSession, state_dir: str, table: str, upto: int) -> DataFrame:
    """Raw rows of ``table`` from batches 1..``upto``, with their batch number."""
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField(BATCH, T.IntegerType())])
    path = f"{state_dir}/history/{table}"
    return spark.read.schema(schema).parquet(path).where(F.col(BATCH) <= upto)


def merge_batch(
    spark: SparkSession,
    state_dir: str,
    n: int,
    batch: RawTables,
    as_of: dt.date | str = AS_OF_DEFAULT,
    warehouse: str | None = None,
    few: int = FEW_USERS,
) -> None:
    """Merge batch ``n`` and bring the published ``dim_customers`` up to date.

    A batch that is committed already changes nothing. If it touches no more than ``few``
    users, their ids are sent to every task.
    """
    if not is_committed(spark, state_dir, n):
        _merge(spark, state_dir, n, batch, as_of, few)
    publish_dimension(spark, state_dir, as_of, warehouse)


def _merge(
    spark: SparkSession, state_dir: str, n: int, batch: RawTables, as_of: dt.date | str, few: int
) -> None:
    for table, df in ((USERS, batch.users), (ORDERS, batch.orders), (ITEMS, batch.items)):
        df.write.mode("overwrite").parquet(_batch_dir(f"{state_dir}/history/{table}", n))

    users = _history(spark, state_dir, USERS, n)
    orders = _history(spark, state_dir, ORDERS, n).drop(BATCH)
    items = _history(spark, state_dir, ITEMS, n).drop(BATCH)

    new_users = batch.users.select(F.col("id").alias("user_id"))
    new_buyers = batch.orders.select("user_id")
    item_buyers = (
        batch.items.select("order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
        .join(orders.select("order_id", "user_id"), "order_id")
        .select("user_id")
    )
    ids = new_users.unionByName(new_buyers).unionByName(item_buyers).where(F.col("user_id").isNotNull()).distinct()
    ids.write.mode("overwrite").parquet(_batch_dir(f"{state_dir}/touched", n))
    touched = spark.read.schema(ids.schema).parquet(_batch_dir(f"{state_dir}/touched", n))

    # Rows of touched ids from every batch so far, plus this batch's rows
    # without an id (they have no metrics and enter the dimension once).
    their_users = users.join(touched.withColumnRenamed("user_id", "id"), "id", "left_semi").unionByName(
        users.where(F.col("id").isNull() & (F.col(BATCH) == n))
    ).drop(BATCH)
    if touched.count() <= few:
        their_orders = orders.join(F.broadcast(touched), "user_id", "left_semi")
        their_items = items.join(their_orders.select("order_id"), "order_id", "left_semi")
    else:
        # The metrics drop the items of other orders; looking for them first would only take memory.
        their_orders, their_items = spread_join(orders, touched, "user_id", "order_id", "left_semi"), items
    rebuilt = assemble_customer_360(
        their_users, customer_metrics(their_orders, their_items, as_of), as_of
    )
    rebuilt.write.mode("overwrite").parquet(_batch_dir(f"{state_dir}/dim_log", n))


def committed_batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Numbers of the batches whose write was completed."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/dim_log/{BATCH}=*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def current_dimension(spark: SparkSession, state_dir: str, as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """The dimension as of the last committed batch, seen from ``as_of``.

    Rows of a batch that was not committed are left out. Columns that depend on
    the reference date are worked out here, since most rows were written earlier.
    """
    log = spark.read.parquet(f"{state_dir}/dim_log").where(F.col(BATCH).isin(committed_batches(spark, state_dir)))
    inactive = days_until("last_order_at", as_of)
    log = log.withColumns(
        {
            "days_inactive": F.coalesce(inactive, F.lit(0)).cast("bigint"),
            "recency_segment": recency_segment(inactive),
            "tenure_days": days_until("user_created_at", as_of),
        }
    )
    keyed = log.where(F.col("user_id").isNotNull())
    latest = keyed.groupBy("user_id").agg(F.max(BATCH).alias(BATCH))
    current = keyed.join(latest, ["user_id", BATCH], "left_semi")
    return current.unionByName(log.where(F.col("user_id").isNull())).drop(BATCH)


def publish_dimension(
    spark: SparkSession,
    state_dir: str,
    as_of: dt.date | str = AS_OF_DEFAULT,
    warehouse: str | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Bring ``dim_customers`` up to the last committed batch.

    Buckets that no newer batch touched keep their files. If the published table
    comes from elsewhere or from another reference date, all of it is replaced.
    """
    warehouse = warehouse or default_warehouse(spark)
    newest = max(committed_batches(spark, state_dir))
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    origin = f"{state_dir} {buckets} {as_of} "
    of_table = versions(spark, warehouse).where(F.col("name").startswith(f"{DIM_CUSTOMERS}/"))
    note = of_table.agg(F.max_by("note", "at")).collect()[0][0] or ""
    known = int(note.removeprefix(origin)) if note.startswith(origin) else 0
    if known == newest:
        return
    touched = range(buckets)
    if known:
        newer = spark.read.parquet(f"{state_dir}/dim_log").where(F.col(BATCH).between(known + 1, newest))
        touched = [r[0] for r in newer.select(bucket).distinct().collect()]
    rows = current_dimension(spark, state_dir, as_of).withColumn("bucket", bucket).where(F.col("bucket").isin(list(touched)))
    written = write_parts(rows, warehouse, DIM_CUSTOMERS, "bucket", touched, whole=not known)
    make_current(spark, warehouse, [written], note=f"{origin}{newest}")


def merge_batches(
    spark: SparkSession,
    state_dir: str,
    batches: Sequence[RawTables],
    as_of: dt.date | str = AS_OF_DEFAULT,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge batches 1..n in order, skipping committed ones; return the published ``dim_customers``."""
    for n, batch in enumerate(batches, start=1):
        merge_batch(spark, state_dir, n, batch, as_of, warehouse)
    return read_published(spark, DIM_CUSTOMERS)
