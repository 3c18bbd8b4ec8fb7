"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the labels
and the benchmark, and works on everything its predecessor kept.

Decisions hold for rows, not ids: a document without an id, or with the id of
another one, is judged by its own text. Null and empty texts are documents
without words. They are near copies of each other, so one of them stays. Extra
columns pass through, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.common_lines import drop_common_lines
from clicktrail.llm.decontamination import benchmark_hits
from clicktrail.llm.packing import default_ranks, pack_documents
from clicktrail.llm.quality import judge_documents
from clicktrail.llm.simhash import near_duplicates
from clicktrail.llm.tables import read, stored


def _text_key() -> Column:
    """Tells apart rows that share a ``doc_id``, or have none."""
    return F.xxhash64("text")


def _row_key() -> Column:
    """A row's document and text. Rows with a ``doc_id`` sort first."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), _text_key().alias("text"))


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with (or without) their key in ``keys``, whatever other columns they have."""
    same = F.col("doc.doc_id").eqNullSafe(F.col("known.key.id")) & (F.xxhash64("doc.text") == F.col("known.key.text"))
    return docs.alias("doc").join(keys.alias("known"), same, how)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents judged poor or toxic, whether or not they have an id."""
    read_as = docs.select("doc_id", "text", "source", "lang", _text_key().alias("text_key"))
    judged = judge_documents(read_as, read(spark, folder, "labels"), carried=["text_key"]).where("NOT keep")
    return _matching(docs, judged.select(F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("text")).alias("key")), "left_anti")


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share; documents stay, if without text."""
    kept = drop_common_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id.

    Rows that are equal in id and text are copies too, so one of them stays.
    """
    found = near_duplicates(docs.select(_row_key().alias("doc_id"), "text"))
    first = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
    first = stored(first, "first-copies")
    # Whole rows are shuffled only where several are the first of their group.
    repeated = _matching(docs, first.where("copies > 1"), "left_semi")
    return _matching(docs, first.where("copies = 1"), "left_semi").union(repeated.dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = benchmark_hits(docs.select(_row_key().alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    return _matching(docs, hits.where("n_hit > 0").select(F.col("doc_id").alias("key")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, default_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("common lines", remove_common_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
