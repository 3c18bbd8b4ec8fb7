"""The small settings tables: host aliases, search engines and stop words.

They are read once per job and kept on the executors as one array value each
(through a scalar subquery), so no click is shuffled to meet them.  Their size
is fixed: these are lists of rules, not data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_rules(aliases: DataFrame) -> Column:
    """Alias rules as one ``array<struct<rule_order, find_text, replace_text>>``
    value in application order."""
    arr = aliases.select(
        F.array_sort(
            F.collect_list(F.struct("rule_order", "find_text", "replace_text"))
        ).alias("rules")
    )
    return arr.scalar()


def engine_rules(engines: DataFrame) -> Column:
    """Search engines as one ``array<struct<engine_order, engine_host, query_prefix>>``."""
    arr = engines.select(
        F.array_sort(
            F.collect_list(F.struct("engine_order", "engine_host", "query_prefix"))
        ).alias("engines")
    )
    return arr.scalar()
