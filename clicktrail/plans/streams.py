"""Streaming and incremental jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.config import DEFAULT, Settings
from clicktrail.plans.run import Run
from clicktrail.sources import clicks as click_source
from clicktrail.streaming import jobs
from clicktrail.streaming.incremental import BucketedTable, positioned


def stream_click_ingest(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return jobs.stream_click_ingest(spark, run.clicks_path, f"{run.workdir}/ingest")


def stream_site_events(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return jobs.stream_site_events(spark, run.clicks_path, f"{run.workdir}/site_events", run.settings)


def stream_visits(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return jobs.stream_visits(spark, run.clicks_path, f"{run.workdir}/visits", run.settings)


def stream_journeys_fixed_gap(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return jobs.stream_journeys_fixed_gap(spark, run.clicks_path, f"{run.workdir}/journeys", run.settings)


def stream_top_paths(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return jobs.stream_top_paths(spark, run.clicks_path, f"{run.workdir}/top_paths", run.table("host_aliases"), run.settings)


def stream_late_merge(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return jobs.stream_late_merge(spark, run.valid, run.path("late_clicks"), f"{run.workdir}/late_merge")


def restart_journeys_incremental_job(
    spark: SparkSession, clicks_path: str, new_path: str, root: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Fixed-gap journeys over a processed click log plus newly arrived rows.

    Batch 0 is the processed log, batch 1 the new rows, which come after those
    of the log. A restart skips committed batches, and batch 1 only rewrites
    the users whose rows it holds.
    """
    table = BucketedTable(spark, root, jobs.journeys_of(settings), keeps_seq=False, slices=settings.slices)
    for batch, path in enumerate((clicks_path, new_path)):
        clicks = click_source.file_options(spark.read).schema(click_source.CLICK_SCHEMA).parquet(path)
        table.apply(positioned(clicks, batch), batch)
    return table.current()


def restart_journeys_incremental(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return restart_journeys_incremental_job(
        spark, run.clicks_path, run.path("late_clicks"), f"{run.workdir}/journeys_incremental", run.settings
    )
