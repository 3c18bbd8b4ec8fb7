"""Frequent sequences: entries that many lists share in order, with gaps.

A list holds a sequence when the sequence's entries occur in it in that order,
whatever lies between. Sequences grow entry by entry: what follows the first
occurrence of a frequent sequence in each list is all that a longer one can
use, and a sequence is never more frequent than its beginning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _merged(rests: DataFrame) -> DataFrame:
    """Equal rests of a sequence as one row; empty ones lead no further."""
    return rests.where(F.size("rest") > 0).groupBy("sequence", "rest").agg(F.sum("lists").alias("lists"))


def _extended(rests: DataFrame, enough: Column) -> DataFrame:
    """Sequences with one more entry that enough lists hold."""
    following = rests.select("sequence", "lists", F.explode(F.array_distinct("rest")).alias("entry"))
    return following.groupBy("sequence", "entry").agg(F.sum("lists").alias("lists")).where(enough)


def _followed(rests: DataFrame, frequent: DataFrame) -> DataFrame:
    """What lists hold after the first occurrence of each frequent sequence."""
    entries = frequent.groupBy("sequence").agg(F.collect_list("entry").alias("entries"))
    held = rests.join(entries, "sequence").select(
        "sequence", "rest", "lists", F.explode(F.array_intersect("rest", "entries")).alias("entry")
    )
    first = F.array_position("rest", F.col("entry")).cast("int")
    return held.select(
        F.concat("sequence", F.array("entry")).alias("sequence"), F.slice("rest", first + 1, F.size("rest")).alias("rest"), "lists"
    )


def frequent_sequences(
    lists: DataFrame, column: str, percent: float, stage: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Sequences of two or more entries that at least ``percent`` of all lists hold.

    lists: one row per list, an array of non-null texts in ``column``. Returns
    ``sequence`` and ``lists``, the lists that hold it, each counted once. No
    sequence is left out for its length.

    Equal lists are merged first. Entries that are too rare on their own are
    then removed, after which more lists are equal. ``stage`` stores what each
    length leaves for the next; there are as many steps as the longest frequent
    sequence has entries.
    """
    start = lists.select(F.array().cast("array<string>").alias("sequence"), F.col(column).alias("rest"), F.lit(1).alias("lists"))
    rests = stage(_merged(start), "distinct_lists")
    enough = F.col("lists") * 100 >= F.lit(percent) * lists.count()
    frequent = stage(_extended(rests, enough), "frequent_entries")
    known = frequent.select(F.collect_list("entry")).scalar()
    bound = rests.withColumn("_known", known)
    rests = _merged(bound.withColumn("rest", F.filter("rest", lambda x: F.array_contains(F.col("_known"), x))))
    found = []
    while not frequent.isEmpty():
        rests = stage(_merged(_followed(rests, frequent)), "rests")
        frequent = stage(_extended(rests, enough), "frequent_sequences")
        found.append(frequent)
    longer = [f.select(F.concat("sequence", F.array("entry")).alias("sequence"), "lists") for f in found]
    return reduce(DataFrame.union, longer) if longer else rests.select("sequence", "lists").limit(0)
