"""Finding benchmark passages inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import bind, lower_ascii

WINDOW_WORDS = 10
GRAM_WORDS = 5

#: Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def _grams(hashes: Column, size: int) -> Column:
    """A hash for each run of ``size`` entries; runs cut off by the end are hashed too."""
    return F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, size)]))


def _winnowed(words: Column, window: int, gram: int, short: list[int]) -> Column:
    """Fingerprints of a text: the least gram hash of each sliding window.

    A window of ``window`` words holds ``window - gram + 1`` grams, so two
    texts that share that many words in a row share a fingerprint. ``short``
    lists smaller window lengths whose every position is kept.
    """
    span = window - gram + 1

    def least(grams: Column) -> Column:
        return F.transform(grams, lambda x, i: F.least(x, *[F.get(grams, i + k) for k in range(1, span)]))

    def prints(hashes: Column) -> Column:
        kept = [bind(_grams(hashes, gram), least), *[_grams(hashes, n) for n in short]]
        return F.array_distinct(F.concat(*kept))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), prints)


def _positions(words: Column, size: Column | int) -> Column:
    """Structs ``start, size, window`` for each run of ``size`` words."""
    size = F.lit(size) if isinstance(size, int) else size

    def runs(all_words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(all_words) - size)
        found = F.transform(
            starts,
            lambda i: F.struct(
                i.alias("start"), size.alias("size"), F.array_join(F.slice(all_words, i + 1, size), " ").alias("window")
            ),
        )
        return F.when(F.size(all_words) >= size, found)

    return bind(words, runs)


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS
) -> DataFrame:
    """Count the words of each document that lie in a benchmark passage.

    docs: any columns, among them ``doc_id`` and ``text``; benchmark: among
    others ``item_id`` and ``text``. Returns one row per document row:
    ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the sorted ids (as text)
    of the items found.

    Words are runs of digits, letters and non-ASCII characters, compared
    without ASCII case. ``window`` words in a row of an item must occur; an
    item with fewer words must occur whole. Null, empty and wordless texts
    have no words and hit nothing, and neither does an empty benchmark.
    Repeated items count once; an item without id marks words but is not listed.

    Winnowed fingerprints pick the documents that may hold a passage, without
    a miss; only these are compared window by window.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", _words(lower_ascii(F.col("text"))).alias("words")).where(F.size("words") > 0)
    sizes = items.select(F.least(F.size("words"), F.lit(window)).alias("size")).distinct()
    short = sorted(row.size for row in sizes.where(F.col("size") < window).collect())

    # Lower-cased as in the exact comparison: full lower-casing writes a Greek
    # capital sigma in two ways, depending on what follows the word.
    prints = [
        table.select(*keys, F.explode(_winnowed(_words(lower_ascii(F.col("text"))), window, gram, short)).alias("fingerprint"))
        for table, keys in ((docs, ["doc_id"]), (benchmark, []))
    ]
    suspects = prints[0].join(prints[1].distinct(), "fingerprint").select(F.col("doc_id").alias("suspect")).distinct()

    passages = (
        items.select("item_id", F.explode(_positions(F.col("words"), F.least(F.size("words"), F.lit(window)))).alias("p"))
        .groupBy("p.window")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    )
    text_key = F.xxhash64("text").alias("text_key")
    windows = F.concat(
        *[F.coalesce(_positions(F.col("words"), n), F.array()) for n in [*short, window]]
    )
    hits = (
        docs.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
        .select("doc_id", text_key, _words(lower_ascii(F.col("text"))).alias("words"))
        .select("doc_id", "text_key", F.explode(windows).alias("p"))
        .select("doc_id", "text_key", "p.start", "p.size", "p.window")
        .join(passages, "window")
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(
            F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("covered"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"),
        )
        .select("hit_id", "hit_key", F.size(F.array_distinct(F.flatten("covered"))).cast("long").alias("n_hit"), "items")
    )
    counted = docs.select(
        "doc_id", text_key, F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
