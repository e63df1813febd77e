"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task, which
does not scale to hundreds of millions of rows. Here rows are
range-partitioned on the (unique) sort key, sorted inside each partition and
numbered locally; the per-partition counts (one row per partition) give each
partition its starting offset. The numbered rows are checkpointed to the
reliable checkpoint folder first, so both uses read the same numbering and a
lost executor cannot renumber a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based position of each row in ``order`` over the whole frame.

    ``order`` must be a total order (end it with a unique key) so ties cannot
    make the numbering depend on partitioning. Also adds ``row_total``, the
    number of rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table, safe to broadcast.
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("row_total"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def equal_buckets(index: Column | str, total: Column | str, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based position among ``total`` rows.

    Buckets are consecutive, differ in size by at most one, and the earlier
    buckets take the extra rows (the ``NTILE`` rule).
    """
    i = F.col(index) if isinstance(index, str) else index
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    small_bucket = r + F.floor((i - big) / F.greatest(q, F.lit(1)))
    bucket = F.when(i < big, F.floor(i / (q + 1))).otherwise(small_bucket)
    return (bucket + 1).cast("int")
