"""Structured Streaming jobs over arriving click files.

Each job reads files as a stream (``readStream`` on Parquet with the click
schema), and a ``foreachBatch`` sink applies every micro-batch to a
``BucketedTable`` (or, for late deliveries, an upsert).  The stream's own
checkpoint records which files each batch holds; the table's commit rows
make a replayed batch a no-op.  ``trigger(availableNow=True)`` processes
everything present and stops, which is also how a scheduled run catches up
after a stop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.config import CLICK_COLUMNS, DEFAULT, SEQ, Settings
from clicktrail.operators import journeys as J
from clicktrail.operators import visits as V
from clicktrail.operators.sessions import kept_clicks
from clicktrail.sources.clicks import CLICK_SCHEMA, click_columns, file_options, reject_reason, valid_clicks
from clicktrail.sources.store import TableStore
from clicktrail.streaming.incremental import BucketedTable, positioned


def click_file_stream(spark: SparkSession, path: str, schema=CLICK_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    reader = file_options(spark.readStream.schema(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_bucketed(
    spark: SparkSession,
    source: str,
    root: str,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    buckets: int = 64,
    files_per_batch: int | None = None,
    after_batch: Callable[[BucketedTable, int], None] | None = None,
    keeps_seq: bool = True,
    slices: tuple[int, int] = DEFAULT.slices,
) -> BucketedTable:
    """Stream ``source`` files into a click log, with rejected rows in its
    quarantine, and the table derived from it, all under ``root``."""
    table = BucketedTable(spark, root, derive, buckets, keeps_seq, slices)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)
        if after_batch:
            after_batch(table, batch_id)

    query = (
        positioned(click_file_stream(spark, source, files_per_batch=files_per_batch))
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def stream_click_ingest(spark: SparkSession, source: str, root: str) -> DataFrame:
    table = run_bucketed(spark, source, root)
    return table.numbered(table.clicks()).select(*CLICK_COLUMNS, SEQ)


def stream_site_events(spark: SparkSession, source: str, root: str, settings: Settings = DEFAULT) -> DataFrame:
    table = run_bucketed(spark, source, root, lambda clicks: V.site_events(clicks, settings), slices=settings.slices)
    return table.numbered(table.current()).select(*V.EVENT_COLUMNS)


def stream_visits(spark: SparkSession, source: str, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-visit rows are kept per user; the engagement flag uses the
    quantile over all visits and so is applied when the table is read."""

    def derive(clicks: DataFrame) -> DataFrame:
        events = V.sliced_site_events(clicks, settings)
        return V.visit_summaries(V.visit_numbers(events, settings), settings)

    base = run_bucketed(spark, source, root, derive, keeps_seq=False, slices=settings.slices).current()
    threshold = V.engagement_threshold(base, settings.engagement_q).select("threshold").scalar()
    flagged = base.withColumn("high_engagement", F.coalesce(F.col("duration") >= threshold, F.lit(False)))
    return flagged.select(*V.VISIT_COLUMNS)


def journeys_of(settings: Settings) -> Callable[[DataFrame], DataFrame]:
    def derive(clicks: DataFrame) -> DataFrame:
        return J.journeys_fixed_gap(kept_clicks(clicks, settings), settings).select(*J.JOURNEY_COLUMNS)

    return derive


def stream_journeys_fixed_gap(spark: SparkSession, source: str, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return run_bucketed(spark, source, root, journeys_of(settings), keeps_seq=False, slices=settings.slices).current()


def stream_top_paths(
    spark: SparkSession, source: str, root: str, aliases: DataFrame, settings: Settings = DEFAULT, k: int = 5
) -> DataFrame:
    """Journeys kept current per user; after each batch the ranking table
    is replaced by a new version computed over all current journeys.

    A stop may fall between a batch and its ranking, so a ranking older than
    the newest batch is also replaced at the end.
    """
    from clicktrail.functions.arrays import path_text, reduce_path
    from clicktrail.plans.paths import ranked_paths
    from clicktrail.sources.settings import alias_rules

    rankings = TableStore(spark, f"{root}/rankings")

    def paths_of(journeys: DataFrame) -> DataFrame:
        bound = journeys.withColumn("_alias_rules", alias_rules(aliases))
        path = reduce_path(F.col("host_list"), settings.placeholder_host, F.col("_alias_rules"))
        return bound.withColumn("path", path).drop("_alias_rules").withColumn("path_text", path_text(F.col("path")))

    def refresh(table: BucketedTable, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"
        latest = rankings.latest("top_paths")
        if latest is None or latest[0] < run_id:
            rankings.write(ranked_paths(paths_of(table.current()), k), "top_paths", run_id)

    table = run_bucketed(
        spark, source, root, journeys_of(settings), after_batch=refresh, keeps_seq=False, slices=settings.slices
    )
    refresh(table, max(table.committed(), default=0))
    return rankings.read("top_paths")


def identity_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in CLICK_COLUMNS]), F.lit(buckets)).cast("int")


def stream_late_merge(
    spark: SparkSession, target: DataFrame, source: str, root: str, buckets: int = 256
) -> DataFrame:
    """Insert late deliveries batch by batch into a click log that starts as
    ``target`` (valid clicks).

    The log is append-only and stored by a hash bucket of the click
    identity: its first part holds the target's identities (``from_late``
    false); each batch appends only the identities the log does not hold
    yet, with their earliest delivery time in the batch.  Deliveries stream
    in delivery order, so that is the earliest overall.  A batch reads only
    the log buckets its identities fall in.  A batch id already committed is
    skipped, and a replayed delivery finds its identities present and
    appends nothing.
    """
    from clicktrail.plans.load import dedupe_log, initial_log

    log_root = f"{root}/click_log"
    commits = TableStore(spark, f"{root}/commits")
    quarantine = TableStore(spark, f"{root}/quarantine")

    def committed() -> dict[str, str]:
        """Batches with the folder that holds each one's rows."""
        paths = commits.committed_paths("log")
        return {r.run_id: r.folder for r in spark.read.parquet(*paths).collect()} if paths else {}

    def append(rows: DataFrame, run_id: str) -> None:
        # Each attempt writes a fresh folder; only the committed one is read.
        folder = f"{run_id}-{uuid.uuid4().hex}"
        rows.withColumn("bucket", identity_bucket(buckets)).write.partitionBy("bucket").parquet(
            f"{log_root}/part={folder}"
        )
        commits.write(spark.createDataFrame([(run_id, folder)], "run_id string, folder string"), "log", run_id)

    def held(touched: list[int] | None = None) -> DataFrame:
        log = spark.read.parquet(log_root).where(F.col("part").isin(list(committed().values())))
        if touched is not None:
            log = log.where(F.col("bucket").isin(touched))
        return log.drop("part", "bucket")

    initial = "batch-000000000000-initial"
    if initial not in committed():
        append(dedupe_log(initial_log(target)), initial)
    schema = T.StructType(CLICK_SCHEMA.fields + [T.StructField("deliveredat", T.TimestampType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id + 1:012d}"
        if run_id in committed():
            return
        valid = valid_clicks(batch)
        rejected = batch.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
        quarantine.write(rejected, "late_quarantine", run_id)
        incoming = valid.groupBy(*CLICK_COLUMNS).agg(F.min("deliveredat").alias("first_delivered"))
        incoming = incoming.withColumn("_b", identity_bucket(buckets)).cache()
        try:
            touched = sorted(r["_b"] for r in incoming.select("_b").distinct().collect())
            present = held(touched).select(*CLICK_COLUMNS)
            same = [F.col(f"i.{c}").eqNullSafe(F.col(f"h.{c}")) for c in CLICK_COLUMNS]
            fresh = incoming.alias("i").join(present.alias("h"), same, "left_anti")
            append(fresh.select(*CLICK_COLUMNS, F.lit(True).alias("from_late"), "first_delivered"), run_id)
        finally:
            incoming.unpersist()

    query = (
        click_file_stream(spark, source, schema=schema)
        .select(*click_columns(), "deliveredat")
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return held()
