"""Dropping lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored
from clicktrail.llm.text import ASCII_SPACE, bind, lower_ascii

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column, min_chars: int) -> Column:
    """Hash of a line without outer white space and ASCII case; null if short."""
    trimmed = F.btrim(line, F.lit(ASCII_SPACE))
    return F.when(F.char_length(trimmed) >= min_chars, F.xxhash64(lower_ascii(trimmed)))


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents.

    docs: any columns, among them ``doc_id`` and ``text``. Returns every row
    with ``text`` rewritten, plus ``n_lines`` (before) and ``n_dropped``;
    input columns with these two names are replaced.

    Lines are compared without outer white space and ASCII case, and only
    when at least ``min_chars`` characters remain. The document with the
    largest ``doc_id`` keeps its lines, so one copy of the text survives.

    Each row counts as a document. Null or empty text is one empty line.
    Rows that share a ``doc_id`` keep or lose a line together; a null
    ``doc_id`` ranks below all others.

    Only hashes are shuffled to find common lines, and they are counted
    before the shuffle. The lines to drop go back to each text as positions,
    so the work grows with a text's lines, however many of them are dropped.
    """
    rows = docs.select(F.struct("*").alias("row"))
    doc_id, text = F.col("row.doc_id"), F.col("row.text")
    copy = F.xxhash64(text)  # tells apart rows that share a doc_id

    keys = F.transform(_lines(text), lambda line: _line_key(line, min_chars))
    # Everything about a text is worked out before its lines become rows.
    keyed = rows.select(doc_id.alias("holder"), copy.alias("copy"), keys.alias("keys"))
    held = keyed.select("holder", F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
    # Stored, so that the join below can split a line which many documents hold.
    common = stored(
        held.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.max("holder").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("key", "keeper"),
        "common-lines",
    )
    placed = keyed.select("holder", "copy", F.posexplode("keys").alias("place", "key"))
    losses = (
        placed.where("key IS NOT NULL")
        .join(common, "key")
        .where(~F.col("holder").eqNullSafe(F.col("keeper")))
        .groupBy("holder", "copy")
        .agg(F.collect_set("place").alias("lost"))
    )
    joined = rows.join(losses, doc_id.eqNullSafe(F.col("holder")) & (copy == F.col("copy")), "left")

    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lost"))
        return F.transform(places, lambda i: F.get(lines, i))

    counted = joined.select(
        "row",
        F.size(_lines(text)).cast("long").alias("before"),
        F.when(F.col("lost").isNull(), _lines(text)).otherwise(bind(_lines(text), rest)).alias("kept"),
    )
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return counted.select(
        *[
            F.array_join("kept", "\n").alias(c) if c == "text" else F.col("row").getField(c).alias(c)
            for c in others
        ],
        F.col("before").alias("n_lines"),
        (F.col("before") - F.size("kept")).alias("n_dropped"),
    )
