"""Search terms of search-engine URLs.

For a URL and a query-parameter prefix such as ``q=``: take the query, split
it at ``&``, take the first piece that starts with the prefix (``''`` when
none), remove every occurrence of the prefix from it, lower-case it and
split at each ``+``.  There is no percent-decoding, so ``rome%2C+Italy``
gives ``['rome%2c', 'italy']`` and a missing parameter gives ``['']``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.functions.urls import url_query


def search_terms(url: Column, prefix: Column | str) -> Column:
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    pieces = F.split(url_query(url), "&", -1)
    first = F.get(F.filter(pieces, lambda s: F.startswith(s, p)), 0)
    text = F.lower(F.replace(F.coalesce(first, F.lit("")), p, F.lit("")))
    return F.split(text, r"\+", -1)


def query_text(terms: Column) -> Column:
    """One search as text: its terms joined by a single space."""
    return F.array_join(terms, " ")
