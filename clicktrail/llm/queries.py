"""The operators applied to whole tables, with results that can be compared.

Each query takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``. Long outputs, such as texts, are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.archives import read_archives, write_archives
from clicktrail.llm.common_lines import drop_common_lines
from clicktrail.llm.components import connected_components
from clicktrail.llm.decontamination import benchmark_hits
from clicktrail.llm.packing import default_ranks, pack_documents
from clicktrail.llm.passages import repeated_passages
from clicktrail.llm.private_data import private_spans
from clicktrail.llm.quality import judge_documents
from clicktrail.llm.simhash import near_duplicates
from clicktrail.llm.tables import read, stored
from clicktrail.llm.text import hex64
from clicktrail.llm.token_counts import default_tokenizer, token_count
from clicktrail.llm.whitening import on_grid, whiten
from clicktrail.session import new_workdir

#: Tokens that a model reads at once.
CONTEXT_TOKENS = 1024


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that many documents share, dropped from all but one of them."""
    kept = drop_common_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the benchmark, and which items."""
    hits = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(read(spark, folder, "documents"), default_ranks()).drop("ids")


def documents_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and all positions."""
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = read(spark, folder, "documents").select("doc_id", private_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to archives and read back from them."""
    archives = new_workdir(spark, "archives")
    write_archives(read(spark, folder, "pages"), archives)
    return (
        read_archives(spark, archives)
        .where("kind = 'record'")
        .select(
            F.col("record_id").cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            F.col("refers_to").cast("long").alias("refers_to"),
        )
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality and toxicity, and whether to keep it."""
    return judge_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def documents_by_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group it shares long passages with.

    ``class_id`` is the smallest ``doc_id`` reachable over shared passages, and
    ``passages`` lists its repeated passages as first and last word.
    """
    docs = read(spark, folder, "documents")
    pairs = stored(repeated_passages(docs), "passages")
    roots = connected_components(pairs.select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")))
    span = F.struct(F.col("first_word").alias("first"), F.col("last_word").alias("last"))
    other = F.struct(F.col("other_first_word").alias("first"), F.col("other_last_word").alias("last"))
    linked = (
        pairs.select(F.col("doc_id").alias("node"), span.alias("span"))
        .union(pairs.select("other_doc_id", other))
        .groupBy("node")
        .agg(F.array_sort(F.collect_set("span")).alias("passages"))
    )
    classes = linked.join(roots, "node", "left")
    return docs.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("class_id"),
        F.coalesce("passages", F.array().cast("array<struct<first: int, last: int>>")).alias("passages"),
    )


def documents_by_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and which exceed the context length."""
    tokens = token_count(F.col("text"), default_tokenizer())
    return read(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
        (tokens > CONTEXT_TOKENS).alias("over_limit"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The main components of every embedding, at variance one, a row each.

    Embeddings are kept as whole 64ths, counted from a million below zero.
    """
    vectors = read(spark, folder, "embeddings").select("vec_id", on_grid(F.col("embedding"), 64, 1_000_000).alias("x"))
    rows, fit = whiten(vectors, "x")
    return rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fit.explained).cast("array<double>"), F.col("i")).alias("explained"),
        F.lit(fit.identity_error).cast("double").alias("identity_error"),
    )
