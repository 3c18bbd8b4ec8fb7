"""Exact quantiles of whole numbers, without a task that sees all of them.

Equal values are counted before anything moves. The counts are then summed up
in order of value by the two-level scan of ``clicktrail.operators.timeline``,
here over slices of values instead of time, and the rank of each quantile is
looked up in the sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.timeline import CHUNK, timeline_scan

#: Distinct values that one slice can hold.
SLICE = 4096


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Quantiles of ``value`` per group, linearly interpolated.

    Returns the columns of ``by``, ``n`` (values, nulls aside) and
    ``quantiles``, one double for each of ``qs``. Without groups there is
    always one row, with null quantiles if there are no values. Groups must not
    be null.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    sliced = counts.withColumns({CHUNK: F.floor(F.col("_value") / SLICE).cast("bigint"), "_all": F.lit(0)})
    summed = timeline_scan(
        sliced,
        keys=[*by, "_all"],
        order=["_value"],
        running={"_below": (F.col("_n"), False)},
        totals={"_total": F.col("_n")},
    )

    def at(rank: Column) -> Column:
        """The value at a 0-based rank."""
        holds = (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_n"))
        return F.max(F.when(holds, F.col("_value"))).cast("double")

    found = []
    for i, q in enumerate(qs):
        position = F.lit(float(q)) * (F.col("_total") - 1)
        found += [
            at(F.floor(position)).alias(f"_low{i}"),
            at(F.ceil(position)).alias(f"_high{i}"),
            F.max(position - F.floor(position)).alias(f"_part{i}"),
        ]
    ranked = summed.groupBy(*by).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n"), *found)
    between = [F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}")) for i in range(len(qs))]
    return ranked.select(*by, "n", F.array(*between).alias("quantiles"))
