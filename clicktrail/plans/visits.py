"""Visit reports: engagement on the site and where people leave it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.config import PLATFORM, REFERRER, SEQ, TIME, USER
from clicktrail.functions.arrays import collapse_repeats
from clicktrail.functions.times import utc_day, week_start
from clicktrail.functions.urls import apply_aliases, page_section, url_authority
from clicktrail.operators import visits as V
from clicktrail.operators.ranking import share, top_k
from clicktrail.operators.timeline import timeline_scan, with_busy_chunk
from clicktrail.plans.paths import ranked_paths
from clicktrail.plans.run import Run
from clicktrail.sources.clicks import rejected_clicks
from clicktrail.sources.store import TableStore


def build_site_events(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    store = TableStore(spark, f"{run.workdir}/tables")
    store.write(rejected_clicks(run.raw), "quarantine")
    store.write(run.site_events, "site_events")
    return store.read("site_events")


def build_visits(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    store = TableStore(spark, f"{run.workdir}/tables")
    store.write(run.visits.select(*V.VISIT_COLUMNS), "visits")
    return store.read("visits")


def visit_numbers(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return V.visit_numbers(run.site_events, run.settings).select(SEQ, USER, "state", "visit_no")


def click_links(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    raw, links = V.event_links(run.settings)
    return run.site_events.select(SEQ, raw.alias("raw_links"), links.alias("links"))


def engagement_threshold(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    return V.engagement_threshold(run.visit_spans, run.settings.engagement_q)


def high_engagement_visits(spark: SparkSession, folder: str | Run) -> DataFrame:
    return Run.of(spark, folder).visits.where("high_engagement").select(USER, "visit_no", "duration", "links")


def page_sections(spark: SparkSession, folder: str | Run) -> DataFrame:
    """One row per (visit, position in links) with the link's section."""
    link = F.col("item")
    return V.item_rows(Run.of(spark, folder).shown_items()).select(
        USER,
        "visit_no",
        "position",
        link.alias("link"),
        page_section(link).alias("section"),
        page_section(link, keep_html=False).alias("section_no_html"),
    )


def section_shares(run: Run, sections: DataFrame, k: int) -> DataFrame:
    """The k most frequent of ``section, n``; counts are stored, and their sum is the total."""
    counted = run.stage(sections.groupBy("section").agg(F.sum("n").alias("n")), "section_counts")
    total = counted.select(F.sum("n")).scalar()
    shares = counted.withColumn("percent", share("n", total))
    return top_k(shares, k, (F.desc("n"), F.asc("section"))).select("rank", "section", "n", "percent")


def sections_per_visit(run: Run, keep_html: bool = True) -> DataFrame:
    """The sections that each visit shows, as ``item``, stored."""
    items = V.items_per_visit(run.shown_items(lambda link: page_section(link, keep_html)))
    return run.stage(items, "visit_sections")


def engagement_sections(spark: SparkSession, folder: str | Run, k: int = 10) -> DataFrame:
    run = Run.of(spark, folder)
    shown = sections_per_visit(run, keep_html=False)
    high = run.flagged(V.visit_spans(shown, "start_time", "end_time")).where("high_engagement").select(USER, "visit_no")
    shown = shown.where(F.col("n") > 0).join(high, [USER, "visit_no"])
    return section_shares(run, shown.select(F.col("item").alias("section"), "n"), k)


def _edges(sections: DataFrame, edge: Column) -> DataFrame:
    """How many visits have each section at one end."""
    edges = sections.where(F.col("n") > 0).groupBy(USER, "visit_no").agg(edge.alias("section"))
    return edges.groupBy("section").agg(F.count(F.lit(1)).alias("n"))


def _first() -> Column:
    return F.min_by("item", "first_place")


def _last() -> Column:
    return F.max_by("item", "last_place")


def drop_off_sections(spark: SparkSession, folder: str | Run, k: int = 10) -> DataFrame:
    run = Run.of(spark, folder)
    return section_shares(run, _edges(V.items_per_visit(run.shown_items(page_section)), _last()), k)


def entry_sections(spark: SparkSession, folder: str | Run, k: int = 10) -> DataFrame:
    run = Run.of(spark, folder)
    return section_shares(run, _edges(V.items_per_visit(run.shown_items(page_section)), _first()), k)


def section_exit_rates(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    sections = sections_per_visit(run)
    shown = sections.where(F.col("n") > 0).groupBy(F.col("item").alias("section")).agg(F.count(F.lit(1)).alias("visits_with"))
    exits = _edges(sections, _last()).withColumnRenamed("n", "exits")
    joined = shown.join(exits, "section", "left").select(
        "section", "visits_with", F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits")
    )
    return joined.withColumn("exit_rate", F.col("exits") / F.col("visits_with"))


def visit_section_paths(spark: SparkSession, folder: str | Run, k: int = 5) -> DataFrame:
    """The section sequences that visits most often follow, repeats collapsed."""
    sections = F.transform("links", lambda link: page_section(link, keep_html=False))
    paths = Run.of(spark, folder).visits.select(collapse_repeats(sections).alias("path"))
    return ranked_paths(paths, k).withColumnRenamed("journeys", "visits")


def visit_return_gaps(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    visits = with_busy_chunk(
        run.visit_spans.select(USER, "visit_no", "start_time", "end_time"), USER, "start_time", *run.settings.slices
    )
    scanned = timeline_scan(visits, keys=[USER], order=("visit_no",), previous={"_prev_end": F.col("end_time")})
    return scanned.where(F.col("_prev_end").isNotNull()).select(
        USER, "visit_no", (F.col("start_time") - F.col("_prev_end")).alias("gap_seconds")
    )


def daily_arrivals(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    arrivals = run.kept.where("is_arrival").groupBy(utc_day(F.col(TIME)).alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct(USER).alias("arriving_users")
    )
    starts = run.visit_spans.groupBy(utc_day(F.col("start_time")).alias("day")).agg(F.count(F.lit(1)).alias("visits_started"))
    joined = arrivals.join(starts, "day", "full")
    return joined.select(
        "day",
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
        F.coalesce("arriving_users", F.lit(0)).cast("bigint").alias("arriving_users"),
        F.coalesce("visits_started", F.lit(0)).cast("bigint").alias("visits_started"),
    )


def hourly_visit_profile(spark: SparkSession, folder: str | Run) -> DataFrame:
    visits = Run.of(spark, folder).visit_spans
    days = F.floor(F.col("start_time") / 86400)
    weekday = (F.pmod(days + 3, F.lit(7)) + 1).cast("int")
    hour = F.floor(F.pmod(F.col("start_time"), F.lit(86400)) / 3600).cast("int")
    return visits.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        F.avg(F.col("high_engagement").cast("double")).alias("high_share"),
    )


def user_activity_summary(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    clicks = run.valid.groupBy(USER).agg(
        F.count(F.lit(1)).alias("clicks"), F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time")
    )
    arrivals = run.kept.where("is_arrival").groupBy(USER).agg(F.count(F.lit(1)).alias("arrivals"))
    journeys = run.counted_journeys.groupBy(USER).agg(F.count(F.lit(1)).alias("journeys"))
    visits = run.visit_spans.groupBy(USER).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("duration").alias("site_seconds")
    )
    out = clicks.join(arrivals, USER, "left").join(journeys, USER, "left").join(visits, USER, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        USER,
        "clicks",
        F.coalesce("arrivals", zero).alias("arrivals"),
        F.coalesce("journeys", zero).alias("journeys"),
        F.coalesce("visits", zero).alias("visits"),
        F.coalesce("site_seconds", zero).alias("site_seconds"),
        "first_time",
        "last_time",
    )


def platform_engagement(spark: SparkSession, folder: str | Run) -> DataFrame:
    run = Run.of(spark, folder)
    # Distinct platforms per visit (null is its own value), then one row per
    # visit and platform meets the visit's duration and flag.
    used = run.shown_items().groupBy(USER, "visit_no", PLATFORM).agg(F.min(TIME).alias("from"), F.max(TIME).alias("to"))
    used = run.stage(used, "visit_platforms")
    visits = run.flagged(V.visit_spans(used, "from", "to"))
    per = used.join(visits, [USER, "visit_no"]).select(PLATFORM, "duration", "high_engagement")
    return per.groupBy(PLATFORM).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        F.avg(F.col("high_engagement").cast("double")).alias("high_share"),
    )


def retention_cohorts(spark: SparkSession, folder: str | Run) -> DataFrame:
    """Of the users who first came in a given week, how many come back later.

    A user's weeks fit in one value: the log's time span bounds their number.
    """
    week = week_start("start_time")
    users = Run.of(spark, folder).visit_spans.groupBy(USER).agg(
        F.min(week).alias("cohort_week"), F.explode(F.collect_set(week)).alias("week")
    )
    after = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    active = users.groupBy("cohort_week", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active in the first week, so its count is the cohort's size.
    first = Window.partitionBy("cohort_week").orderBy("weeks_after")
    sized = active.withColumn("cohort_users", F.first("active_users").over(first))
    return sized.select(
        "cohort_week", "weeks_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def engagement_factors(spark: SparkSession, folder: str | Run) -> DataFrame:
    """How much likelier a visit is to be a long one when it has a feature.

    Features are the sections that a visit shows, the one it enters by, and the
    host it comes from. Every visit counts once for each value.
    """
    run = Run.of(spark, folder)
    visits = run.visit_times.select(USER, "visit_no", "first_link", F.col("high_engagement").alias("high"))
    came = run.numbered_events.groupBy(USER, "visit_no").agg(F.min_by(REFERRER, F.struct(TIME, SEQ)).alias("came_from"))
    shown = run.visit_links.select(
        USER, "visit_no", F.lit("section").alias("feature"), page_section(F.col("link"), keep_html=False).alias("value")
    ).distinct()
    edges = F.create_map(
        F.lit("entry_section"),
        page_section(F.col("first_link"), keep_html=False),
        F.lit("source_host"),
        apply_aliases(url_authority(F.col("came_from")), run.alias_rules),
    )
    single = run.bind(visits.join(came, [USER, "visit_no"])).select("high", F.explode(edges).alias("feature", "value"))
    rows = shown.join(visits, [USER, "visit_no"]).select("high", "feature", "value").unionByName(single)
    usual = visits.select(F.avg(F.col("high").cast("int"))).scalar()
    counted = rows.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("visits"), F.count_if("high").alias("high_visits"))
    share_high = F.col("high_visits") / F.col("visits")
    return counted.withColumns({"high_share": share_high, "lift": F.try_divide(share_high, usual)})
