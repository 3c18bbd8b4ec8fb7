"""Streams and incremental runs give the batch results, across replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktrail.config import Settings
from clicktrail.operators import visits as V
from clicktrail.plans import journeys, load, paths, streams, visits
from clicktrail.plans.run import Run
from clicktrail.sources.clicks import CLICK_SCHEMA, file_options, raw_clicks, valid_clicks
from clicktrail.streaming import jobs
from clicktrail.streaming.incremental import BucketedTable, positioned
from tests.compare import rows_of_spark


def test_stream_site_events_equal_batch(spark, sf001):
    assert rows_of_spark(streams.stream_site_events(spark, sf001)) == rows_of_spark(visits.build_site_events(spark, sf001))


def test_stream_journeys_equal_batch(spark, sf001):
    assert rows_of_spark(streams.stream_journeys_fixed_gap(spark, sf001)) == rows_of_spark(
        journeys.build_journeys_fixed_gap(spark, sf001)
    )


def files_of_the_log(spark, run, names):
    """The log in row order, cut into one file for each name, written in turn."""
    source = tempfile.mkdtemp(prefix="run-")
    n, parts = run.raw.count(), len(names)
    for i, name in enumerate(names):
        part = run.raw.where((F.col("seq") >= i * n // parts) & (F.col("seq") < (i + 1) * n // parts))
        part.orderBy("seq").drop("seq").coalesce(1).write.parquet(os.path.join(source, name))
    return source


class Stop(Exception):
    """Made up for the test: the job stops here."""


def test_stop_after_each_write_and_restart(spark, sf0001, monkeypatch):
    """However far a batch got before the stop, the restarted job ends with
    the batch result and every rejected row once."""
    run = Run(spark, sf0001)
    want = rows_of_spark(journeys.build_journeys_fixed_gap(spark, run))
    rejected = rows_of_spark(load.quarantine_clicks(spark, run))
    root = tempfile.mkdtemp(prefix="run-")
    write = BucketedTable._write
    derive = jobs.journeys_of(run.settings)
    for kind in ("log", "files", "users", "out"):

        def stopping(self, df, what, *rest, kind=kind):
            write(self, df, what, *rest)
            if what == kind:
                raise Stop

        monkeypatch.setattr(BucketedTable, "_write", stopping)
        with pytest.raises(Exception, match="Stop"):
            jobs.run_bucketed(spark, run.clicks_path, root, derive)
    monkeypatch.setattr(BucketedTable, "_write", write)
    for _ in range(2):
        table = jobs.run_bucketed(spark, run.clicks_path, root, derive)
        assert len(table.committed()) == 1
        assert rows_of_spark(table.current()) == want
        assert rows_of_spark(table.quarantine()) == rejected


def test_ranking_is_caught_up_after_a_stop(spark, sf0001, monkeypatch):
    run = Run(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-")
    jobs.run_bucketed(spark, run.clicks_path, root, jobs.journeys_of(run.settings))
    got = jobs.stream_top_paths(spark, run.clicks_path, root, run.table("host_aliases"))
    assert rows_of_spark(got) == rows_of_spark(paths.top_paths(spark, run))


def test_files_out_of_path_order(spark, sf0001):
    """Files that arrive one per batch, the last in path order first, give the
    events and the seq of one load over the folder."""
    source = files_of_the_log(spark, Run(spark, sf0001), ("c", "b", "a"))
    run = Run(spark, sf0001, clicks_path=source)
    root = tempfile.mkdtemp(prefix="run-")
    table = jobs.run_bucketed(spark, source, root, lambda clicks: V.site_events(clicks, run.settings), files_per_batch=1)
    assert len(table.committed()) == 3
    got = table.numbered(table.current()).select(*V.EVENT_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(visits.build_site_events(spark, run))


def test_a_file_without_a_required_column_fails_both_loads(spark, sf0001):
    run = Run(spark, sf0001)
    source = files_of_the_log(spark, run, ("a", "b"))
    for column in ("targeturl", "referrerurl", "eventtimestamp"):
        folder = tempfile.mkdtemp(prefix="run-")
        run.raw.drop("seq").write.parquet(f"{folder}/good")
        run.raw.drop("seq", column).write.parquet(f"{folder}/lacking")
        with pytest.raises(Exception, match=f"missing column {column}"):
            load.load_clicks(spark, Run(spark, sf0001, clicks_path=folder))
        with pytest.raises(Exception, match=f"missing column {column}"):
            jobs.stream_click_ingest(spark, folder, tempfile.mkdtemp(prefix="run-"))
    assert load.load_clicks(spark, Run(spark, sf0001, clicks_path=source)).count() == run.valid.count()


def test_incremental_restart_equals_batch_over_union(spark, sf0001):
    """Late clicks in several files come after the log, in path order; users
    without late clicks keep their stored rows."""
    run = Run(spark, sf0001)
    late = tempfile.mkdtemp(prefix="run-")
    some = run.table("late_clicks").where(F.pmod(F.xxhash64("userid"), F.lit(5)) == 0)
    for i in range(2):
        some.where(F.pmod(F.col("eventtimestamp"), F.lit(2)) == i).coalesce(1).write.parquet(f"{late}/{i}")
    root = tempfile.mkdtemp(prefix="run-")
    got = streams.restart_journeys_incremental_job(spark, run.clicks_path, late, root)
    again = streams.restart_journeys_incremental_job(spark, run.clicks_path, late, root)
    assert rows_of_spark(got) == rows_of_spark(again)

    n = run.raw.count()
    union = run.valid.unionByName(valid_clicks(raw_clicks(spark, late)).withColumn("seq", F.col("seq") + n))
    assert rows_of_spark(got) == rows_of_spark(jobs.journeys_of(run.settings)(union))

    newest = BucketedTable(spark, root, jobs.journeys_of(run.settings)).committed()[1]
    rewritten = spark.read.parquet(f"{root}/out/part={newest}").select("userid").distinct()
    assert 0 < rewritten.count() <= some.select("userid").distinct().count()
    assert rewritten.join(some, "userid", "left_anti").count() == 0


def test_later_batch_looks_for_its_users_once(spark, sf0001, monkeypatch):
    """Busy users, here those with over 40 clicks, are derived apart, with the
    same journeys; the others are matched with the users of the batch once."""
    plans, write = [], BucketedTable._write

    def noting(self, df, kind, *rest):
        if kind == "out":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(self, df, kind, *rest)

    monkeypatch.setattr(BucketedTable, "_write", noting)
    run = Run(spark, sf0001, Settings(whole_rows=40))
    got = rows_of_spark(streams.restart_journeys_incremental(spark, run))
    late = valid_clicks(raw_clicks(spark, run.path("late_clicks"))).withColumn("seq", F.col("seq") + run.raw.count())
    assert got == rows_of_spark(jobs.journeys_of(Settings())(run.valid.unionByName(late)))
    assert [plan.count("LeftSemi") for plan in plans] == [0, 1]


def test_late_merge_stream_equals_batch_merge(spark, sf001):
    assert rows_of_spark(streams.stream_late_merge(spark, sf001)) == rows_of_spark(load.merge_late_clicks(spark, sf001))


def test_stream_ingest_equals_batch_load(spark, sf001):
    assert rows_of_spark(streams.stream_click_ingest(spark, sf001)) == rows_of_spark(load.load_clicks(spark, sf001))


def test_stream_visits_equal_batch(spark, sf001):
    assert rows_of_spark(streams.stream_visits(spark, sf001)) == rows_of_spark(visits.build_visits(spark, sf001))


def test_stream_top_paths_equal_batch(spark, sf001):
    assert rows_of_spark(streams.stream_top_paths(spark, sf001)) == rows_of_spark(paths.top_paths(spark, sf001))


def first_batch(spark, run, derive):
    """What ``derive`` is given for the first batch of a click log."""
    given = []
    root = tempfile.mkdtemp(prefix="run-")
    table = BucketedTable(spark, root, lambda clicks: given.append(clicks) or derive(clicks), keeps_seq=False)
    table.apply(positioned(file_options(spark.read).schema(CLICK_SCHEMA).parquet(run.clicks_path)), 0)
    return given[0]


def test_first_batch_looks_for_no_users(spark, sf0001):
    clicks = first_batch(spark, Run(spark, sf0001), lambda clicks: clicks.select("userid"))
    assert "LeftSemi" not in clicks._jdf.queryExecution().optimizedPlan().toString()
    assert clicks.count() == Run(spark, sf0001).valid.count()


def test_clicks_are_numbered_before_they_move(spark, sf0001):
    run = Run(spark, sf0001)
    clicks = first_batch(spark, run, lambda clicks: clicks.select("userid"))
    assert rows_of_spark(clicks.select("seq", "targeturl")) == rows_of_spark(run.valid.select("seq", "targeturl"))


def test_visits_of_a_batch_move_events_once(spark, sf0001, monkeypatch):
    """Numbering gets events that still lie by user and slice."""
    given, number = [], V.visit_numbers
    monkeypatch.setattr(V, "visit_numbers", lambda events, s: given.append(events.columns) or number(events, s))
    streams.stream_visits(spark, sf0001)
    assert given and all("chunk" in columns for columns in given)
