"""Joins on a key that a large part of the rows may share, such as the buyer of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
SHARES = 8


def spread_join(left: DataFrame, right: DataFrame, key: str, by: str, how: str = "left") -> DataFrame:
    """Join on ``key``, with the rows of ``left`` that have the same key dealt over several tasks by the column ``by``.

    Each of these tasks gets a copy of the matching rows of ``right``. Spark takes the copies for
    no larger than the rows themselves and might send all of them through the driver to every task; the
    hint keeps them in a shuffle.
    """
    copies = right.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))).hint("merge")
    dealt = left.withColumn("_share", F.pmod(F.hash(by), F.lit(SHARES)))
    return dealt.join(copies, [key, "_share"], how).drop("_share")
