"""Frequency tables and top-k cuts.

Shares are taken over all rows before the cut; the total is a scalar
subquery, so no unpartitioned window gathers the groups in one task.  The
top-k is Spark's ``TakeOrderedAndProject`` (per-partition top-k, then a
merge of k rows per partition); per-group top-k uses a ranked window that
Spark limits per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share(count_col: str, total: Column, scale: float = 100.0) -> Column:
    """Part of the total; null where there is nothing to share."""
    return F.try_divide(F.lit(scale) * F.col(count_col), total)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (ties broken inside ``order``), ranked 1..k."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
