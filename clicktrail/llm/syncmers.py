"""Document fingerprints made of closed syncmers."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of an anchor, and of the inner substrings that are compared in it.
ANCHOR, INNER = 16, 8
#: A fingerprint keeps every anchor whose hash is below ``KEPT``, one in 64 by
#: chance, and of a short text at least the ``LEAST`` anchors with the least hashes.
KEPT, LEAST = 1 << 26, 64
#: Bytes looked at together, which bounds the memory a very long text takes.
CHUNK = 1 << 20

#: Odd constants of a 64-bit mixing function.
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX[0]
    values ^= values >> _HALF
    values *= _MIX[1]
    values ^= values >> _HALF
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and byte positions of the closed syncmers in ``data``.

    A run of ``ANCHOR`` bytes is one if the least hash of its inner
    substrings belongs to the first or the last of them. That depends on the
    run alone, so an edit elsewhere never moves it.
    """
    inner = _mixed(np.ndarray(len(data) - INNER + 1, "<u8", data, strides=(1,)))
    step = ANCHOR - INNER
    least, width = inner, 1
    while width <= step:
        more = min(width, step + 1 - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    first, last = inner[:-step], inner[step:]
    at = np.flatnonzero((least == first) | (least == last))
    return (_mixed(first[at] + (last[at] >> np.uint64(1))) >> _HALF).astype(np.uint32), at


@lru_cache(maxsize=4)
def fingerprint(text: str | None) -> str:
    """The anchors of a text with small hashes, in text order.

    Eight hex digits each. Their number grows with the text, so that a small
    edit shows in a long one too. A null text counts as empty. Texts are padded,
    so that even one shorter than an anchor has some.
    """
    pad = bytes(INNER)
    data = pad + (text or "").encode("utf-8", "surrogatepass") + pad
    kept = np.empty(0, np.uint32), np.empty(0, np.int64)
    for start in range(0, len(data) - ANCHOR + 1, CHUNK):
        hashes, at = anchors(data[start : start + CHUNK + ANCHOR - 1])
        hashes, first = np.unique(np.concatenate([kept[0], hashes]), return_index=True)
        size = max(LEAST, int(np.searchsorted(hashes, KEPT)))
        kept = hashes[:size], np.concatenate([kept[1], at + start])[first[:size]]
    return kept[0][np.argsort(kept[1], kind="stable")].astype(">u4").tobytes().hex()


def _complete_to(prints: list[str]) -> str:
    """The hash up to which a fingerprint holds all anchors of its text."""
    return "g" if len(prints) < LEAST else max(f"{KEPT - 1:08x}", max(prints))


def likeness(one: str | None, other: str | None) -> float | None:
    """How much of two texts agrees, from 0 to 1, by their fingerprints.

    Of the anchors with hashes so small that both fingerprints must have them,
    the share that both hold in the same order. Null if either fingerprint is null.
    """
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    a, b = ([x[i : i + 8] for i in range(0, len(x), 8)] for x in (one, other))
    limit = min(_complete_to(a), _complete_to(b))
    place = {x: i for i, x in enumerate(b) if x <= limit}
    total = len(place.keys() | {x for x in a if x <= limit})
    chain: list[int] = []  # ends of the increasing runs of each length
    for i in (place[x] for x in a if x in place):
        k = bisect_left(chain, i)
        chain[k : k + 1] = [i]
    return len(chain) / total if total else 0.0


def fingerprints(texts: Column) -> Column:
    """Fingerprints of the texts in an array column.

    A text that also stood in the array just before is computed once.
    """

    @F.pandas_udf("array<string>")
    def made(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield rows.map(lambda row: [fingerprint(t) for t in row], na_action="ignore")

    return made(texts)


def likeness_column(one: Column, other: Column) -> Column:
    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    return compared(one, other)
