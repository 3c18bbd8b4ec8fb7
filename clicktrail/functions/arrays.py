"""Array expressions for host lists and paths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.functions.urls import apply_aliases


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    A lambda that mentions an outer expression evaluates it again for every
    array entry; as the entry of a one-element array it is computed once.
    """
    return F.transform(F.array(value), use)[0]


def collapse_repeats(arr: Column) -> Column:
    """Drop each entry equal to the one just before it: ``a a b a`` -> ``a b a``."""
    return bind(arr, lambda a: F.filter(a, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(a, i - 1))))


def reduce_path(hosts: Column, placeholder_host: str, rules: Column) -> Column:
    """Journey host list -> path: placeholder removed, aliases applied, repeats
    collapsed.  An entry ``''`` stays."""
    kept = F.array_remove(hosts, F.lit(placeholder_host))
    canonical = F.transform(kept, lambda h: apply_aliases(h, rules))
    return collapse_repeats(canonical)


def path_text(path: Column) -> Column:
    return F.array_join(path, " > ")
