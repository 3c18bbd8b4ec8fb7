"""Loading the raw log: valid clicks, rejected rows, repeats and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import CLICK_COLUMNS, PLATFORM, REFERRER, SEQ, TARGET, TIME, USER
from clicktrail.plans.run import Run
from clicktrail.sources import clicks as click_source
from clicktrail.sources.store import TableStore

VALID_COLUMNS = (USER, TIME, REFERRER, TARGET, PLATFORM, SEQ)


def load_clicks_job(spark: SparkSession, clicks_path: str, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Check the schema, then write valid clicks and rejected rows as two
    tables under ``out_root``; returns both, read back."""
    raw = click_source.raw_clicks(spark, clicks_path)
    store = TableStore(spark, out_root)
    store.write(click_source.valid_clicks(raw).select(*VALID_COLUMNS), "clicks")
    store.write(click_source.rejected_clicks(raw), "quarantine")
    return store.read("clicks"), store.read("quarantine")


def load_clicks(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    valid, _ = load_clicks_job(spark, run.clicks_path, f"{run.workdir}/tables")
    return valid


def quarantine_clicks(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    _, rejected = load_clicks_job(spark, run.clicks_path, f"{run.workdir}/tables")
    return rejected


def dedupe(valid: DataFrame) -> DataFrame:
    """One row per distinct click (null equal to null), with the smallest
    seq of its copies and the number of copies."""
    return valid.groupBy(*CLICK_COLUMNS).agg(F.min(SEQ).alias(SEQ), F.count(F.lit(1)).alias("copies")).select(
        SEQ, *CLICK_COLUMNS, "copies"
    )


def dedupe_clicks(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    store = TableStore(spark, f"{run.workdir}/tables")
    store.write(dedupe(run.valid), "clicks_deduplicated")
    return store.read("clicks_deduplicated")


def initial_log(valid: DataFrame) -> DataFrame:
    """The click log before any late delivery: every valid click identity."""
    return valid.select(
        *CLICK_COLUMNS, F.lit(False).alias("from_late"), F.lit(None).cast("timestamp").alias("first_delivered")
    )


def upsert_delivery(log: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a late delivery into the click log: one row per click identity
    (null equal to null, compared exactly).

    A row of the log keeps its flags; an identity only the delivery holds
    comes in with ``from_late`` true and its earliest ``deliveredat``.  The
    merge is a min over each identity's copies, so applying the same
    delivery again, or split deliveries in any order, gives the same rows.
    """
    incoming = delivery.select(
        *CLICK_COLUMNS, F.lit(True).alias("from_late"), F.col("deliveredat").alias("first_delivered")
    )
    merged = log.select(*CLICK_COLUMNS, "from_late", "first_delivered").unionByName(incoming)
    grouped = merged.groupBy(*CLICK_COLUMNS).agg(
        F.min("from_late").alias("from_late"), F.min("first_delivered").alias("first_delivered")
    )
    return grouped.select(
        *CLICK_COLUMNS,
        "from_late",
        F.when(F.col("from_late"), F.col("first_delivered")).alias("first_delivered"),
    )


def late_valid(spark: SparkSession, path: str) -> DataFrame:
    late = spark.read.parquet(path)
    return late.where(
        F.col(USER).isNotNull() & F.col(TIME).isNotNull() & F.col(TARGET).isNotNull()
    ).select(*CLICK_COLUMNS, F.col("deliveredat").cast("timestamp").alias("deliveredat"))


def late_rejected(spark: SparkSession, path: str) -> DataFrame:
    late = spark.read.parquet(path)
    return late.withColumn("reason", click_source.reject_reason()).where(F.col("reason").isNotNull())


def merge_late_clicks(spark: SparkSession, folder: str | Run) -> DataFrame:
    """Merge ``late_clicks`` into the valid click log as a new version of the
    log; rejected late rows are stored beside it."""
    run = Run.of(spark, folder)
    store = TableStore(spark, f"{run.workdir}/tables")
    store.write(dedupe_log(initial_log(run.valid)), "click_log")
    late_path = run.path("late_clicks")
    store.write(late_rejected(spark, late_path), "late_quarantine")
    store.write(upsert_delivery(store.read("click_log"), late_valid(spark, late_path)), "click_log")
    return store.read("click_log")


def dedupe_log(log: DataFrame) -> DataFrame:
    return log.groupBy(*CLICK_COLUMNS).agg(
        F.min("from_late").alias("from_late"), F.min("first_delivered").alias("first_delivered")
    ).select(*CLICK_COLUMNS, "from_late", "first_delivered")
