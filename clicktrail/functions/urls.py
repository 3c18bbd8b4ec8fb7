"""URL expressions that tolerate malformed input.

``parse_url`` rejects URLs with spaces and drops ports and user info, so the
parts are cut with one regular expression instead:

    [scheme:][//authority][path][?query][#fragment]

The scheme is a letter followed by letters, digits, ``+``, ``.`` or ``-``.
The authority is kept whole (user info, port and case included), a missing
part is ``''``, and ``;params`` are removed from the last path segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_authority(url: Column | str) -> Column:
    """Authority after the scheme, or ``''`` when ``//`` does not follow it."""
    return F.regexp_extract(_col(url), URL_PATTERN, 1)


def url_path(url: Column | str) -> Column:
    """Path, with ``;`` and what follows removed from its last segment."""
    return F.regexp_replace(F.regexp_extract(_col(url), URL_PATTERN, 2), r";[^/]*$", "")


def url_query(url: Column | str) -> Column:
    """Text after the first ``?`` up to ``#``, or ``''``."""
    return F.regexp_extract(_col(url), URL_PATTERN, 3)


def apply_aliases(text: Column, rules: Column) -> Column:
    """Apply ordered alias rules as literal, case-sensitive replacements.

    ``rules`` is an array of structs with ``find_text`` and ``replace_text``
    in application order; each rule replaces every occurrence in the result
    of the previous one.
    """
    return F.aggregate(
        rules,
        text,
        lambda acc, r: F.when(acc.isNull(), acc).otherwise(F.replace(acc, r["find_text"], r["replace_text"])),
    )


def contains_text(text: Column, needle: str | Column) -> Column:
    """Literal, case-sensitive substring test (no pattern characters)."""
    return F.contains(text, needle if isinstance(needle, Column) else F.lit(needle))


def page_section(url: Column | str, keep_html: bool = True) -> Column:
    """Site section of a page: its path up to the first ``-``, lower-cased,
    leading ``/`` kept; with ``keep_html=False`` every ``.html`` is removed."""
    section = F.lower(F.substring_index(url_path(url), "-", 1))
    if not keep_html:
        section = F.replace(section, F.lit(".html"), F.lit(""))
    return section


def path_tokens(url: Column | str) -> Column:
    """Lower-case name tokens of a page path: ``.html`` and ``/`` removed,
    split at each ``-``."""
    path = url_path(url)
    cleaned = F.replace(F.replace(path, F.lit(".html"), F.lit("")), F.lit("/"), F.lit(""))
    return F.split(F.lower(cleaned), "-", -1)
