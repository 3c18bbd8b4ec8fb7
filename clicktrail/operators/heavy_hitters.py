"""Frequent items with a guaranteed error, without counting every item.

A Misra-Gries summary keeps at most ``k`` counters; summaries merge by
adding counters and subtracting the (k+1)-th largest from all of them
(Agarwal et al., "Mergeable Summaries", PODS 2012).  Each partition sends
only its summary (at most ``k`` rows) and the amount it subtracted, so the
shuffle is bounded by ``k`` rows per partition whatever the number of
distinct items.  The total subtracted amount ``D`` is at most N / (k + 1),
and for every item the summary value ``s`` satisfies true - D <= s <= true,
so ``s + D`` lies between the true count and the true count plus ``D``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, n long, cut long"


def _partition_summaries(k: int):
    """Per-partition summary function; self-contained so that it travels to
    the Python workers by value."""

    def summarise(batches):
        import pandas as pd

        def reduce(counts):
            # Keep the counters above the (k+1)-th largest, lowered by it.
            if len(counts) <= k:
                return counts, 0
            cut = int(counts.nlargest(k + 1).iloc[-1])
            return counts[counts > cut] - cut, cut

        counts = pd.Series(dtype="int64")
        cut_total = 0
        for batch in batches:
            local = batch["item"].value_counts(dropna=False)
            counts = counts.add(local, fill_value=0).astype("int64")
            counts, cut = reduce(counts)
            cut_total += cut
        out = pd.DataFrame({"item": counts.index.astype(object), "n": counts.values.astype("int64")})
        out["cut"] = 0
        marker = pd.DataFrame({"item": [None], "n": [0], "cut": [cut_total]})
        yield pd.concat([out, marker], ignore_index=True)

    return summarise


def heavy_hitters(
    items: DataFrame, column: str, support: float, error: float, stage: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Items whose count may exceed ``support * N``, with ``n_est`` in
    [true, true + error * N] and ``total`` = N, exact. ``stage`` stores the
    summaries, so that items are read once for them."""
    k = max(1, math.ceil(1.0 / error))
    total = items.select(F.count(F.lit(1))).scalar()
    summaries = items.select(F.col(column).alias("item")).mapInPandas(_partition_summaries(k), SUMMARY_SCHEMA)
    summaries = stage(summaries, "path_summaries")
    # An item value null is a real item here; the one row per partition
    # with cut > 0 or n = 0 carries the partition's subtracted amount.
    marker = (F.col("n") == 0)
    partition_cut = summaries.where(marker).select(F.sum("cut")).scalar()
    merged = summaries.where(~marker).groupBy("item").agg(F.sum("n").alias("n"))
    # Final merge: subtract the (k+1)-th largest merged counter.
    kth = merged.orderBy(F.desc("n")).limit(k + 1).select(
        F.when(F.count(F.lit(1)) > k, F.min("n")).otherwise(F.lit(0)).alias("cut")
    ).scalar()
    cut_all = F.coalesce(partition_cut, F.lit(0)) + kth
    estimated = merged.select("item", (F.col("n") - kth + cut_all).alias("n_est"), total.alias("total"))
    return estimated.where((F.col("n") > kth) & (F.col("n_est") > F.lit(support) * F.col("total")))
