"""Near-duplicate documents by SimHash."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.tables import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Words hashed at a time, which bounds the memory a very long text takes.
CHUNK_WORDS = 1 << 18

#: For each byte value, its eight bits from the highest down.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_ROWS = np.arange(8) * 256


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    total = len(words) - shingle_words + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, CHUNK_WORDS):
        part = words[start : min(start + CHUNK_WORDS, total) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(digest, shingles), dtype=">u8")
        cells = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_ROWS
        counts = np.bincount(cells.ravel(), minlength=8 * 256).reshape(8, 256)
        ones += (counts @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(most: int) -> Column:
    """All masks that flip at most so many bits."""
    masks = [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(BITS), n)]
    return F.lit(masks).cast("array<long>")


def _with_neighbour(prints: DataFrame, distance: int) -> DataFrame:
    """Drop fingerprints that surely have no other one within ``distance``.

    Of ``distance + 5`` bit blocks, two fingerprints that close agree on at
    least five; one that shares no five blocks with another is alone.
    """
    n = distance + 5
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = F.array(*[F.lit(_signed(sum(five))) for five in combinations(blocks, 5)])
    same = Window.partitionBy("block", "value")
    return (
        prints.select("fp", F.posexplode(masks).alias("block", "mask"))
        .select("fp", "block", F.col("fp").bitwiseAND(F.col("mask")).alias("value"))
        .select("fp", (F.min("fp").over(same) < F.max("fp").over(same)).alias("shared"))
        .where("shared")
        .select("fp")
        .distinct()
    )


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all fingerprints ``fp`` within ``max_distance`` bits.

    Every fingerprint emits its variants within half the distance, and equal
    variants meet. For an odd distance the two halves differ by one bit; two
    fingerprints an odd distance apart differ in parity, so only those of odd
    parity emit the larger ball.

    In a meeting place, everyone is close enough to each member of the
    smaller ball. One link to the least of those connects them all, so the
    links grow with the fingerprints and not with their pairs.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    odd = F.bit_count("fp") % 2 == 1
    variants = (
        _with_neighbour(prints, max_distance)
        .select("fp", F.explode(F.when(odd, _flips(far)).otherwise(_flips(near))).alias("flip"))
        .select(
            "fp",
            F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"),
            (F.bit_count("flip") <= near).alias("near"),
        )
    )
    least = F.min(F.when(F.col("near"), F.col("fp"))).over(Window.partitionBy("variant"))
    return (
        variants.select(F.col("fp").alias("a"), least.alias("b"))
        .where(F.col("a") != F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose SimHashes are connected by small bit distances.

    docs: any columns, among them ``doc_id`` and ``text``. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``max_distance`` bits.

    Null or empty text and text without words has fingerprint 0. Texts
    shorter than a shingle are hashed as one shingle. A null ``doc_id`` never
    names a component unless all its members are null.

    Equal fingerprints are one node of the graph, so a text with very many
    copies costs no more links than one without.
    """
    hashed = stored(docs.select("doc_id", simhash_column(F.col("text"), shingle_words).alias("fp")), "simhash")
    classes = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(fingerprint_links(classes.select("fp"), max_distance))
    rooted = classes.join(roots, classes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    linked = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(linked, "root").select("fp", "component_id")
    return hashed.join(members, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
