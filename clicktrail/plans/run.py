"""One run of the jobs over one folder of input tables.

A ``Run`` builds each shared intermediate table at most once, writes it to
the run's own folder under the shared checkpoint folder and reads it back.
Reports that need journeys or visits therefore start from stored columnar
tables rather than from a long lineage, and a lost executor costs at most
the step that was running.

Every report takes the folder of its input tables, or a ``Run`` over it that
sets another site or names journeys and site events stored before::

    run = Run(spark, folder, Settings(site="https://shop.example"), stored={"journeys": path})
    top_paths(spark, run)
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, Settings
from clicktrail.functions.arrays import path_text, reduce_path
from clicktrail.operators.journeys import journeys_fixed_gap
from clicktrail.operators.sessions import kept_clicks
from clicktrail.operators import visits as V
from clicktrail.operators.visits import site_events, visits_with_flag
from clicktrail.session import new_workdir
from clicktrail.sources import clicks as click_source
from clicktrail.sources.settings import alias_rules, engine_rules
from clicktrail.sources.store import stage


class Run:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULT,
        workdir: str | None = None,
        clicks_path: str | None = None,
        stored: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.settings = settings
        self.workdir = workdir or new_workdir(spark, "run")
        self.clicks_path = clicks_path or self.path("clickstream")
        self.stored = dict(stored or {})

    @classmethod
    def of(cls, spark: SparkSession, source: str | Run) -> Run:
        """``source`` itself if it is a run, else a run over that folder."""
        return source if isinstance(source, cls) else cls(spark, source)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, self.workdir, name)

    def stored_or(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` as stored before; built and staged otherwise."""
        if name in self.stored:
            return self.spark.read.parquet(self.stored[name])
        return self.stage(build(), name)

    # Settings tables, each as one bounded array value.  Spark allows no
    # subquery inside a lambda, so ``bind`` projects them as two columns
    # first and expressions refer to those columns.
    @property
    def alias_rules(self) -> Column:
        return F.col("_alias_rules")

    @property
    def engines(self) -> Column:
        return F.col("_engines")

    def bind(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "_alias_rules": alias_rules(self.table("host_aliases")),
                "_engines": engine_rules(self.table("search_engines")),
            }
        )

    @staticmethod
    def unbind(df: DataFrame) -> DataFrame:
        return df.drop("_alias_rules", "_engines")

    @property
    def main_engine(self) -> Column:
        return F.get(F.filter(self.engines, lambda e: e["engine_order"] == 1), 0)

    # Click tables.
    @cached_property
    def raw(self) -> DataFrame:
        return click_source.raw_clicks(self.spark, self.clicks_path)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid clicks; a plain filtered scan of the raw files, so it is not
        stored."""
        return click_source.valid_clicks(self.raw)

    @cached_property
    def kept(self) -> DataFrame:
        return self.stage(kept_clicks(self.valid, self.settings), "kept_clicks")

    @cached_property
    def journeys(self) -> DataFrame:
        """Fixed-gap journeys. Those built here also have ``arrival_time``,
        which only the weekly ranking needs."""
        return self.stored_or("journeys", lambda: journeys_fixed_gap(self.kept, self.settings))

    @property
    def counted_journeys(self) -> DataFrame:
        """The same journeys for reports that don't read their lists: nothing is
        stored, so the URLs of the clicks needn't move."""
        return self.journeys if "journeys" in self.stored else journeys_fixed_gap(self.kept, self.settings)

    def with_paths(self, journeys: DataFrame) -> DataFrame:
        path = reduce_path(F.col("host_list"), self.settings.placeholder_host, self.alias_rules)
        with_path = self.bind(journeys).withColumn("path", path)
        return self.unbind(with_path).withColumn("path_text", path_text(F.col("path")))

    @cached_property
    def paths(self) -> DataFrame:
        return self.with_paths(self.journeys)

    @cached_property
    def site_events(self) -> DataFrame:
        return self.stored_or("site_events", lambda: site_events(self.valid, self.settings))

    @cached_property
    def visits(self) -> DataFrame:
        """Visits with their link lists, as published by the visit job."""
        return visits_with_flag(self.site_events, self.settings, self.stage)

    @cached_property
    def numbered_events(self) -> DataFrame:
        if "site_events" in self.stored:
            events = self.site_events
        else:
            events = V.sliced_site_events(self.valid, self.settings)
        return self.stage(V.visit_numbers(events, self.settings), "numbered_events")

    @cached_property
    def visit_links(self) -> DataFrame:
        """One row per link occurrence of every visit."""
        return V.visit_link_rows(self.numbered_events, self.settings)

    @cached_property
    def visit_times(self) -> DataFrame:
        """One row per visit without link lists, with ``high_engagement``."""
        return self.flagged(V.visit_times(self.numbered_events, self.settings))

    def shown_items(self, shown: Callable[[Column], Column] = lambda link: link) -> DataFrame:
        """Site events with ``visit_no`` and, in place of their URLs, what
        ``shown`` makes of their links; nothing is stored."""
        if "site_events" in self.stored:
            events = V.stored_shown_events(self.site_events, self.settings, shown)
        else:
            events = V.shown_events(self.valid, self.settings, shown)
        return V.numbered_items(events)

    @cached_property
    def visit_spans(self) -> DataFrame:
        """One row per visit with its times and ``high_engagement``, for reports
        that need no link."""
        return self.flagged(V.visit_spans(self.shown_items()))

    def flagged(self, visits: DataFrame) -> DataFrame:
        """Store ``visits`` and add ``high_engagement``."""
        base = self.stage(visits, "visit_times")
        threshold = V.engagement_threshold(base, self.settings.engagement_q).select("threshold").scalar()
        return base.withColumn("high_engagement", F.coalesce(F.col("duration") >= threshold, F.lit(False)))
