"""Plan shape: no Python in the hot path, no cartesian products, filters and
projections reach the scan."""

from clicktrail.operators import outliers
from clicktrail.operators import visits as V
from clicktrail.plans import journeys, paths, visits
from clicktrail.plans.run import Run
from tests.compare import rows_of_spark


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_journey_plan_stays_in_the_jvm(spark, sf001):
    plan = plan_of(journeys.journey_paths(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_visit_plan_stays_in_the_jvm(spark, sf001):
    plan = plan_of(visits.engagement_sections(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = plan_of(paths.host_transitions(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "userid" in line)
    # The report needs user, referrer and target; time only for the validity
    # filter, which is pushed to the scan.  The platform is never read.
    assert "ReadSchema: struct<userid:string,eventtimestamp:bigint,referrerurl:string,targeturl:string," in scan
    assert "platform" not in scan
    assert "IsNotNull(userid)" in scan


def test_links_of_visits_move_no_event(spark, sf0001):
    links = Run(spark, sf0001).visit_links
    assert "Exchange" not in plan_of(links)
    assert links.count() > 0


def test_times_of_visits_move_no_link(spark, sf0001):
    plan = V.visit_spans(Run(spark, sf0001).shown_items())._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan
    assert "items" not in plan


def test_items_of_visits_are_their_links(spark, sf0001):
    run = Run(spark, sf0001)
    links = run.visit_links.select("userid", "visit_no", "position", "link")
    for source in (run, Run(spark, sf0001, stored={"site_events": run.site_events.inputFiles()[0].rsplit("/", 1)[0]})):
        assert rows_of_spark(V.item_rows(source.shown_items()).withColumnRenamed("item", "link")) == rows_of_spark(links)


def test_flagging_unusual_gaps_moves_clicks_by_user_and_slice(spark, sf0001):
    run = Run(spark, sf0001)
    unusual = run.stage(outliers.unusual_gaps(run.kept, run.settings), "unusual_gaps")
    flagged = outliers.flag_unusual(run.kept, unusual)
    assert "gap_seconds" not in "".join(line for line in plan_of(flagged).splitlines() if "Exchange" in line)
    columns = ["seq", "userid", "is_outlier"]
    assert rows_of_spark(flagged.select(*columns)) == rows_of_spark(outliers.gap_outliers(run.kept, run.settings).select(*columns))
