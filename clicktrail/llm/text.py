"""Column helpers for text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` does the same on pure ASCII text and is much faster there.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    A lambda that mentions an outer expression evaluates it again for every
    array entry; as the entry of a one-element array it is computed once.
    """
    return F.transform(F.array(value), use)[0]


def hex64(value: Column) -> Column:
    """A long as 16 lower-case hex digits, read as unsigned."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
