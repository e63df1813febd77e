"""Report-shaping operators: frequency tables, top-k and shares.

Top-k uses ``orderBy(...).limit(n)``, which Spark plans as a per-partition
top-k followed by a merge of n rows per partition, so the full table is
never sorted. Ties are always broken by the key so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.exact import percent


def _cols(keys: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def frequency(
    df: DataFrame,
    keys: str | Column | Sequence[str | Column],
    count_name: str = "row_count",
    min_count: int = 1,
) -> DataFrame:
    """Rows per key (NULL keys form their own group), optionally only repeats.

    The count is partially aggregated before the shuffle, so a hot key costs
    one row per map partition.
    """
    out = df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(count_name))
    if min_count > 1:
        out = out.where(F.col(count_name) >= min_count)
    return out


def top_k(
    df: DataFrame,
    n: int,
    by: str,
    tie_keys: str | Sequence[str],
) -> DataFrame:
    """The ``n`` rows with the largest ``by``; ties by ``tie_keys`` ascending, NULLs last."""
    ties = [tie_keys] if isinstance(tie_keys, str) else list(tie_keys)
    order = [F.col(by).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in ties]
    return df.orderBy(*order).limit(n)


def with_share(
    grouped: DataFrame,
    count_col: str,
    share_name: str,
    digits: int = 2,
    within: str | Sequence[str] | None = None,
) -> DataFrame:
    """Add ``count / total * 100`` (half away from zero) to a grouped result.

    ``within`` names the columns whose groups form the denominator; by
    default it is the grand total. Use this on aggregated rows only: with no
    ``within`` the total is a window over all groups, evaluated in one task.
    """
    parts = [] if within is None else ([within] if isinstance(within, str) else list(within))
    total = F.sum(count_col).over(Window.partitionBy(*parts))
    return grouped.withColumn(share_name, percent(F.col(count_col), total, digits))


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small, already limited result 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
