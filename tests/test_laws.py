"""Laws the jobs promise, checked over a whole test table."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.operators import journeys as J
from clicktrail.operators import visits as V
from clicktrail.operators.sessions import kept_clicks
from clicktrail.plans import paths, visits
from clicktrail.plans.load import dedupe, initial_log, late_valid, upsert_delivery
from clicktrail.plans.run import Run
from clicktrail.sources.clicks import rejected_clicks
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def run(spark, sf001):
    return Run(spark, sf001)


def test_load_and_quarantine_partition_the_input(run):
    valid, rejected = run.valid, rejected_clicks(run.raw)
    assert valid.count() + rejected.count() == run.raw.count()
    assert valid.join(rejected, "seq").count() == 0


def test_dedupe_keeps_every_copy_count_and_is_idempotent(run):
    once = dedupe(run.valid)
    assert once.agg(F.sum("copies")).first()[0] == run.valid.count()
    twice = dedupe(once.drop("copies"))
    assert twice.where("copies <> 1").count() == 0
    assert rows_of_spark(twice.drop("copies")) == rows_of_spark(once.drop("copies"))


def test_merge_is_idempotent_and_order_free(run):
    late = late_valid(run.spark, run.path("late_clicks"))
    base = initial_log(run.valid)
    once = upsert_delivery(base, late)
    again = upsert_delivery(once, late)
    assert rows_of_spark(once) == rows_of_spark(again)
    halves = late.randomSplit([0.5, 0.5], seed=1)
    ab = upsert_delivery(upsert_delivery(base, halves[0]), halves[1])
    ba = upsert_delivery(upsert_delivery(base, halves[1]), halves[0])
    assert rows_of_spark(ab) == rows_of_spark(ba) == rows_of_spark(once)


def test_every_session_ends_with_its_one_arrival(run):
    w = Window.partitionBy("userid", "session_no").orderBy(F.desc("eventtimestamp"), F.desc("seq"))
    ranked = run.kept.withColumn("pos", F.row_number().over(w))
    assert ranked.groupBy("userid", "session_no").agg(F.sum(F.col("is_arrival").cast("int")).alias("a")).where("a <> 1").count() == 0
    assert ranked.where("pos = 1 AND NOT is_arrival").count() == 0


def test_gaps_are_never_negative_and_add_up(run):
    kept = run.kept
    assert kept.where("gap_seconds < 0").count() == 0
    per_user = kept.groupBy("userid").agg(
        F.sum("gap_seconds").alias("s"), (F.max("eventtimestamp") - F.min("eventtimestamp")).alias("span")
    )
    assert per_user.where("s <> span").count() == 0


def test_one_journey_per_session_with_even_matching_lists(run):
    journeys = run.journeys
    sessions = run.kept.select("userid", "session_no").distinct().count()
    assert journeys.count() == sessions
    bad = journeys.where((F.size("url_list") != F.size("host_list")) | (F.size("url_list") % 2 != 0))
    assert bad.count() == 0


def test_paths_have_no_equal_neighbours(run):
    p = run.paths
    repeats = p.select(
        F.size(F.filter(F.col("path"), lambda x, i: (i > 0) & (x == F.get(F.col("path"), i - 1)))).alias("r")
    )
    assert repeats.where("r > 0").count() == 0


def test_parts_never_decrease_and_rise_at_breaks(run):
    sub = J.subsessions(run.kept, J.fixed_gap_breaks(1800))
    w = Window.partitionBy("userid").orderBy("eventtimestamp", "seq")
    step = sub.withColumn("d", F.col("subsession_no") - F.coalesce(F.lag("subsession_no").over(w), F.lit(0)))
    assert step.where("d <> CAST(is_break AS INT)").count() == 0
    last = J.last_subsession_clicks(sub)
    assert last.where("is_arrival").count() == run.kept.select("userid", "session_no").distinct().count()


def test_visits_have_a_legal_shape(run):
    events = V.visit_numbers(run.site_events, run.settings)
    shapes = events.groupBy("userid", "visit_no").agg(
        F.array_sort(F.collect_list(F.struct("eventtimestamp", "seq", "state"))).alias("e")
    ).select(F.array_join(F.transform("e", lambda x: x["state"]), " ").alias("s"))
    legal = F.col("s").rlike(r"^(init-end|init( during)* end)$")
    assert shapes.where(~legal).count() == 0
    starts = events.groupBy("userid").agg(F.min("visit_no").alias("m"))
    assert starts.where("m <> 1").count() == 0


def test_input_order_does_not_matter(run):
    shuffled = run.valid.repartition(5, "seq")
    a = J.journeys_fixed_gap(kept_clicks(run.valid, run.settings), run.settings).select(*J.JOURNEY_COLUMNS)
    b = J.journeys_fixed_gap(kept_clicks(shuffled, run.settings), run.settings).select(*J.JOURNEY_COLUMNS)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_shares_and_rates(spark, sf001):
    assert paths.path_transitions(spark, sf001).agg(F.sum("share")).first()[0] == pytest.approx(1.0)
    assert paths.journey_length_distribution(spark, sf001).agg(F.sum("percent")).first()[0] == pytest.approx(100.0)
    assert visits.section_exit_rates(spark, sf001).where("exits > visits_with").count() == 0
    assert paths.arrival_sources(spark, sf001).agg(F.sum("percent")).first()[0] == pytest.approx(100.0)


def test_session_summary_counts_every_click(spark, sf001, run):
    from clicktrail.operators.sessions import session_summary

    assert session_summary(run.kept).agg(F.sum("n_clicks")).first()[0] == run.kept.count()




def test_slicing_users_changes_nothing(spark, run):
    """The same jobs with every user cut into one-minute slices, and with
    nobody cut, give the same rows."""
    from clicktrail.config import Settings

    sliced = Settings(chunk_seconds=60, whole_rows=0)
    whole = Settings(chunk_seconds=10**12)
    valid = run.valid
    for build in (
        lambda s: J.journeys_fixed_gap(kept_clicks(valid, s), s).select(*J.JOURNEY_COLUMNS),
        lambda s: V.site_events(valid, s),
        lambda s: V.visit_summaries(V.visit_numbers(V.site_events(valid, s), s), s),
        lambda s: V.visit_link_rows(V.visit_numbers(V.site_events(valid, s), s), s).drop("chunk"),
    ):
        assert rows_of_spark(build(sliced)) == rows_of_spark(build(whole))
