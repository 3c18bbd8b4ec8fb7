"""Raw clicks to arrival sessions, gaps, parts and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.config import SEQ, USER
from clicktrail.functions.urls import apply_aliases, url_authority, url_path, url_query
from clicktrail.operators import journeys as J
from clicktrail.operators import outliers as M
from clicktrail.operators import sessions as S
from clicktrail.plans.run import Run
from clicktrail.sources.store import TableStore


def arrival_sessions(spark: SparkSession, folder: str | Run) -> DataFrame:
    return S.arrival_sessions(Run.of(spark, folder).kept)


def session_summary(spark: SparkSession, folder: str | Run) -> DataFrame:
    return S.session_summary(Run.of(spark, folder).kept)


def click_gaps(spark: SparkSession, folder: str | Run) -> DataFrame:
    return S.click_gaps(Run.of(spark, folder).kept)


def sample_per_user(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return M.sample_gaps(run.kept, run.settings.sample_fraction).select(
        SEQ, USER, "gap_seconds"
    )


def gap_outlier_scores(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return M.gap_outliers(run.kept, run.settings).select(
        SEQ, USER, "session_no", "gap_seconds", "sample_size", "depth", "score", "is_outlier"
    )


def gap_outliers(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return M.gap_outliers(run.kept, run.settings).select(SEQ, USER, "session_no", "gap_seconds", "is_outlier")


def subsessions_fixed_gap(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    sub = J.subsessions(run.kept, J.fixed_gap_breaks(run.settings.gap_limit))
    return sub.select(SEQ, USER, "session_no", "is_break", "subsession_no")


def last_subsession_clicks(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    sub = J.subsessions(run.kept, J.fixed_gap_breaks(run.settings.gap_limit))
    return J.last_subsession_clicks(sub).select(SEQ, USER, "session_no", "subsession_no")


def drop_redirects(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    sub = J.subsessions(run.kept, J.fixed_gap_breaks(run.settings.gap_limit))
    last = run.stage(J.last_subsession_clicks(sub), "last_subsession_clicks")
    return J.redirect_flags(last).select(SEQ, USER, "session_no", "gap_seconds", "keep")


def build_journeys_fixed_gap_job(run: Run, out_root: str) -> DataFrame:
    """Write fixed-gap journeys (and rejected rows) as new table versions."""
    store = TableStore(run.spark, out_root)
    from clicktrail.sources.clicks import rejected_clicks

    store.write(rejected_clicks(run.raw), "quarantine")
    store.write(run.journeys.select(*J.JOURNEY_COLUMNS), "journeys")
    return store.read("journeys")


def build_journeys_fixed_gap(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return build_journeys_fixed_gap_job(run, f"{run.workdir}/tables")


def build_journeys(spark: SparkSession, folder: str | Run) -> DataFrame:
    """The learned-split job: sessions split where the user's gap model finds
    a gap unusual, the last part packed into one journey row and written."""
    run = Run.of(spark, folder)
    unusual = run.stage(M.unusual_gaps(run.kept, run.settings), "unusual_gaps")
    sub = J.subsessions(M.flag_unusual(run.kept, unusual), F.col("is_outlier"))
    journeys = J.pack_journeys(J.last_subsession_clicks(sub)).select(*J.JOURNEY_COLUMNS)
    store = TableStore(spark, f"{run.workdir}/tables")
    store.write(journeys, "journeys_learned_split")
    return store.read("journeys_learned_split")


def load_journeys(spark: SparkSession, folder: str | Run) -> DataFrame:
    """Write fixed-gap journeys, then read the stored files back, tagging
    each row with the name of its file."""
    run = Run.of(spark, folder)
    store = TableStore(spark, f"{run.workdir}/tables")
    store.write(run.journeys.select(*J.JOURNEY_COLUMNS), "journeys")
    return read_journeys(spark, store.latest_path("journeys"))


def read_journeys(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*parquet").parquet(path)
    return stored.withColumn("document", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))


def url_parts(spark: SparkSession, folder: str | Run) -> DataFrame:
    v = Run.of(spark, folder).valid
    ref, tgt = F.col("referrerurl"), F.col("targeturl")
    return v.select(
        SEQ,
        url_authority(ref).alias("ref_host"),
        url_path(ref).alias("ref_path"),
        url_query(ref).alias("ref_query"),
        url_authority(tgt).alias("target_host"),
        url_path(tgt).alias("target_path"),
        url_query(tgt).alias("target_query"),
    )


def canonical_hosts(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    host = url_authority(F.col("targeturl"))
    return run.bind(run.valid).select(
        SEQ, host.alias("target_host"), apply_aliases(host, run.alias_rules).alias("canonical_host")
    )


def journey_paths(spark: SparkSession, folder: str | Run) -> DataFrame:
    return Run.of(spark, folder).paths.select(USER, "session_no", "path", "path_text")


def journey_funnel(spark: SparkSession, folder: str | Run) -> DataFrame:
    """How many browsing sessions get how far before they arrive or give up."""
    run = Run.of(spark, folder)
    sessions = S.browsing_sessions(run.valid, run.settings)
    ended = sessions.groupBy("steps").agg(
        F.count_if("arrived").alias("arrived"), F.count_if(~F.col("arrived")).alias("abandoned")
    )
    ended = run.stage(ended, "sessions_by_steps")
    # A row per step from here on: as many as the longest session has clicks.
    steps = ended.agg(F.max("steps").alias("most")).where("most IS NOT NULL")
    steps = steps.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("most"))).alias("steps"))
    none = F.lit(0).cast("bigint")
    filled = steps.join(ended, "steps", "left").select(
        F.col("steps").cast("int").alias("step"),
        F.coalesce("arrived", none).alias("arrived"),
        F.coalesce("abandoned", none).alias("abandoned"),
    )
    reached = F.sum(F.col("arrived") + F.col("abandoned")).over(Window.orderBy(F.desc("step")))
    total = ended.select(F.sum(F.col("arrived") + F.col("abandoned"))).scalar()
    return filled.withColumn("reached", reached).select(
        "step", "reached", (F.col("reached") / total).alias("reached_share"), "arrived", "abandoned"
    )
