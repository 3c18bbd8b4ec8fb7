"""Approximate reports for very many journeys and visits, each with a
stated error: rank error for quantiles, relative error for distinct users,
additive count error for frequent paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import TIME, USER
from clicktrail.operators.heavy_hitters import heavy_hitters
from clicktrail.plans.run import Run

# percentile_approx keeps a sketch whose rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_engagement_threshold(spark: SparkSession, folder: str | Run, q: float = 0.9) -> DataFrame:
    events = Run.of(spark, folder).numbered_events
    visits = events.groupBy(USER, "visit_no").agg((F.max(TIME) - F.min(TIME)).alias("duration"))
    return visits.agg(
        F.percentile_approx("duration", q, QUANTILE_ACCURACY).cast("bigint").alias("threshold"),
        F.count(F.lit(1)).alias("n_visits"),
    )


def approx_journey_duration_quantiles(spark: SparkSession, folder: str | Run, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    journeys = Run.of(spark, folder).journeys
    agg = journeys.agg(
        F.percentile_approx("duration", F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "_v", "n").select(
        "q", F.get(F.col("_v"), F.col("_i")).cast("bigint").alias("value"), "n"
    )


def approx_top_paths(spark: SparkSession, folder: str | Run, support: float = 0.01, error: float = 0.001) -> DataFrame:
    run = Run.of(spark, folder)
    found = heavy_hitters(run.paths, "path_text", support, error, run.stage)
    return found.select(
        F.col("item").alias("path_text"),
        F.col("n_est").cast("bigint").alias("journeys_est"),
        (F.lit(100.0) * F.col("n_est") / F.col("total")).alias("percent_est"),
    )


def approx_distinct_users_per_path(spark: SparkSession, folder: str | Run, rsd: float = 0.01) -> DataFrame:
    paths = Run.of(spark, folder).paths
    return paths.groupBy("path_text").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.approx_count_distinct(USER, rsd).cast("double").alias("users_est"),
    )
