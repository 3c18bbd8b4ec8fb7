"""All reports for several destination sites in one job.

Every click is taken once for each site and keyed by the pair of site and user,
so the operators that follow one user's clicks follow those pairs unchanged.
The log is read once per stored table however many sites there are, and a
site's rows don't depend on the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import USER, Settings
from clicktrail.functions.search import query_text
from clicktrail.functions.urls import page_section
from clicktrail.operators import visits as V
from clicktrail.operators.journeys import JOURNEY_COLUMNS, journeys_fixed_gap
from clicktrail.operators.quantiles import exact_quantiles
from clicktrail.operators.ranking import share, top_k_per_group
from clicktrail.operators.sessions import kept_clicks
from clicktrail.plans.paths import path_order
from clicktrail.plans.run import Run
from clicktrail.plans.search import with_searches
from clicktrail.sources.store import TableStore

SITES = ("https://www.trips.example", "https://www.find.example", "https://search.portal.example")

#: Names of the stored tables.
JOURNEYS, EVENTS = "site_journeys", "site_events"


def _keyed(rows: DataFrame, site: Column) -> DataFrame:
    """``userid`` becomes the pair of site and user."""
    return rows.withColumn(USER, F.struct(site.alias("site"), F.col(USER)))


def _plain(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The pair as two columns again."""
    return rows.select(F.col(f"{USER}.site"), F.col(f"{USER}.{USER}"), *[c for c in columns if c != USER])


def _scoped(settings: Settings) -> Settings:
    return replace(settings, site=F.col(USER)["site"])


def store_site_tables(run: Run, sites: Sequence[str], store: TableStore) -> None:
    """Write the journeys to each site and the events on it, from raw clicks."""
    settings = _scoped(run.settings)

    def for_each_site(clicks: DataFrame) -> DataFrame:
        return _keyed(clicks.withColumn("_site", F.explode(F.lit(sorted(set(sites))))), F.col("_site")).drop("_site")

    # From kept clicks to journeys, a user's clicks stay where they are, so
    # nothing is stored in between.
    kept = kept_clicks(for_each_site(run.valid), settings)
    store.write(_plain(journeys_fixed_gap(kept, settings), JOURNEY_COLUMNS), JOURNEYS)
    # A click's neighbours are the same for all sites.
    scanned = for_each_site(V.with_neighbours(run.valid, run.settings))
    store.write(_plain(V.labelled_events(scanned, settings), V.EVENT_COLUMNS), EVENTS)


def _most(counted: DataFrame, k: int) -> DataFrame:
    """The k most frequent items of each site, with their percentage of its total."""
    ranked = top_k_per_group(counted, ["site"], k, (F.desc("n"), F.asc("item")))
    totals = counted.groupBy("site").agg(F.sum("n").alias("total"))
    return ranked.join(totals, "site").select("site", "rank", "item", "n", share("n", F.col("total")).alias("percent"))


def _count(rows: DataFrame, item: Column) -> DataFrame:
    return rows.groupBy("site", item.alias("item")).agg(F.count(F.lit(1)).alias("n"))


def _path_reports(run: Run, journeys: DataFrame) -> dict[str, DataFrame]:
    paths = run.stage(run.with_paths(journeys), "site_paths")
    counted = paths.groupBy("site", "path", "path_text").agg(F.count(F.lit(1)).alias("journeys"))
    longest = paths.withColumn("n", F.size("path"))
    longest = top_k_per_group(longest, ["site"], 1, (F.desc("n"), F.asc(USER), F.asc("session_no")))
    top = top_k_per_group(counted, ["site"], 1, path_order()).select("site", "path")
    searched = with_searches(run, paths.join(top, ["site", "path"])).select("site", F.explode("searches").alias("terms"))
    searched = run.stage(searched, "site_searches")
    return {
        "top_paths": _most(counted.select("site", F.col("path_text").alias("item"), F.col("journeys").alias("n")), 5),
        "longest_journeys": longest.select("site", "rank", F.col("path_text").alias("item"), "n"),
        "top_search_queries": _most(_count(searched, query_text(F.col("terms"))), 10).drop("percent"),
        "top_search_words": _most(_count(searched.select("site", F.explode("terms").alias("word")), F.col("word")), 20).drop("percent"),
    }


def _visit_reports(run: Run, events: DataFrame) -> dict[str, DataFrame]:
    settings = _scoped(run.settings)
    numbered = run.stage(V.visit_numbers(_keyed(events, F.col("site")).drop("site"), settings), "site_visit_numbers")
    visits = run.stage(V.visit_times(numbered, settings).withColumn("site", F.col(USER)["site"]), "site_visit_times")
    thresholds = exact_quantiles(visits, "duration", [settings.engagement_q], by=["site"])
    long = visits.join(thresholds, "site").where(F.col("duration") >= F.get("quantiles", F.lit(0)))
    shown = V.visit_items(V.visit_link_rows(numbered, settings), page_section(F.col("link"), keep_html=False))
    shown = shown.join(long.select(USER, "visit_no", "site"), [USER, "visit_no"])
    left = visits.where(F.col("last_link").isNotNull())
    return {
        "engagement_sections": _most(shown.groupBy("site", "item").agg(F.sum("n").alias("n")), 10),
        "drop_off_sections": _most(_count(left, page_section(F.col("last_link"))), 10),
    }


def reports_from_tables(run: Run, store: TableStore) -> DataFrame:
    """All reports of all stored sites; raw clicks aren't read."""
    reports = _path_reports(run, store.read(JOURNEYS)) | _visit_reports(run, store.read(EVENTS))
    rows = None
    for name, report in reports.items():
        if "percent" not in report.columns:
            report = report.withColumn("percent", F.lit(None).cast("double"))
        listed = report.select("site", F.lit(name).alias("report"), "rank", "item", F.col("n").cast("bigint").alias("n"), "percent")
        rows = listed if rows is None else rows.unionByName(listed)
    return rows


def site_reports(spark: SparkSession, folder: str | Run, sites: Sequence[str] = SITES) -> DataFrame:
    """Store journeys and events for every site, then report on them."""
    run = Run.of(spark, folder)
    store = TableStore(spark, f"{run.workdir}/tables")
    store_site_tables(run, sites, store)
    return reports_from_tables(run, store)
