"""Reports over click logs of a few rows. All sites and users are made up."""

import pytest

from clicktrail.config import Settings
from clicktrail.plans.journeys import journey_funnel
from clicktrail.plans.paths import (
    last_steps,
    longest_journey_steps,
    search_arrival_share,
    source_attribution,
    split_rule_comparison,
    top_paths,
    top_paths_by_platform,
)
from clicktrail.plans.run import Run
from clicktrail.plans.visits import platform_engagement
from tests.test_golden import CLICKS

SITE = "https://www.trips.example"


@pytest.fixture
def folder(spark, tmp_path):
    def write(*clicks):
        tables = {
            "clickstream": (clicks, "userid string, eventtimestamp long, referrerurl string, targeturl string, platform string"),
            "host_aliases": ([(1, "us.find.example", "www.find.example")], "rule_order long, find_text string, replace_text string"),
            "search_engines": ([(1, "www.find.example", "q=")], "engine_order long, engine_host string, query_prefix string"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_a_step_that_matches_two_hosts_is_listed_twice(spark, folder):
    path = folder(
        ("u", 10, "https://shop.example/a", "https://news.example/b", "desktop"),
        ("u", 20, "https://news.example/b", f"{SITE}/?from=shop.example", "desktop"),
    )
    rows = [(r["rank"], r.position, r.key) for r in last_steps(spark, path).collect()]
    assert rows == [
        (1, 3, "shop.example"),
        (2, 3, "shop.example"),
        (3, 2, "news.example"),
        (4, 1, "news.example"),
        (5, 0, "shop.example"),
    ]


def test_no_journeys(spark, folder):
    path = folder(("u", 10, "https://shop.example/a", "https://news.example/", "desktop"))
    rows = search_arrival_share(spark, path).collect()
    assert {(r.engine_host, r.journeys, r.percent) for r in rows} == {("www.find.example", 0, None), (None, 0, None)}


def test_another_site_and_stored_journeys(spark, folder, tmp_path):
    path = folder(
        ("u", 10, "https://news.example/a", "https://news.example/b", "desktop"),
        ("u", 20, "https://news.example/b", "https://shop.example/", "desktop"),
        ("v", 10, "https://blog.example/a", "https://blog.example/b", "desktop"),
        ("v", 20, "https://blog.example/b", f"{SITE}/", "desktop"),
    )
    shop = Run(spark, path, Settings(site="https://shop.example"))
    assert [r.path_text for r in top_paths(spark, shop).collect()] == ["news.example > shop.example"]

    stored = f"{tmp_path}/journeys"
    shop.journeys.write.parquet(stored)
    later = Run(spark, path, shop.settings, clicks_path=f"{tmp_path}/no-clicks", stored={"journeys": stored})
    assert top_paths(spark, later).collect() == top_paths(spark, shop).collect()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_over_the_hand_written_clicks(spark, folder):
    """Rows derived by hand from the journeys and visits of ``CLICKS``."""
    run = Run(spark, folder(*[c[1:6] for c in CLICKS]))
    long, short, back = "a.example > www.find.example > www.trips.example", "www.find.example > www.trips.example", "www.trips.example > b.example"
    third = pytest.approx(100 / 3)
    assert sorted(rows(top_paths_by_platform(spark, run))) == [
        ("desktop", 1, long, 1, third),
        ("desktop", 2, short, 1, third),
        ("desktop", 3, back, 1, third),
        ("mobile", 1, long, 1, 100.0),
        ("tablet", 1, back, 1, 100.0),
    ]
    assert sorted(rows(platform_engagement(spark, run))) == [("desktop", 4, 247.5, 0.25), ("tablet", 1, 960.0, 1.0)]
    find = "https://www.find.example"
    search, jump = (f"{find}/search?q=Best+Hotels", "www.find.example", ["best", "hotels"]), (f"{find}/url?x=1", "www.find.example", [""])
    steps = [("https://a.example/1", "a.example", None), search, search, jump, jump, (f"{SITE}/Hotel_Review-g1.html", "www.trips.example", None)]
    assert sorted(rows(longest_journey_steps(spark, run))) == [(i, *step) for i, step in enumerate(steps)]
    assert sorted(rows(source_attribution(spark, run))) == [
        ("a.example", 1, 1, 0, 0.5),
        ("b.example", 1, 1, 1, 1.0),
        ("www.find.example", 2, 1, 2, 1.5),
    ]
    # u1 gives up after its first and its last click, u3 after its only one. Both of
    # u1's arrivals follow two clicks; its visit without a referrer doesn't count.
    assert sorted(rows(journey_funnel(spark, run))) == [
        (0, 7, 1.0, 1, 0),
        (1, 6, pytest.approx(6 / 7), 1, 3),
        (2, 2, pytest.approx(2 / 7), 2, 0),
    ]


def test_a_limit_between_two_gaps_changes_paths(spark, folder):
    path = folder(
        ("u", 0, "https://b.example/0", "https://a.example/9", "desktop"),
        ("u", 2000, "https://www.find.example/s?q=x", "https://www.find.example/r", "desktop"),
        ("u", 2010, "https://www.find.example/r", f"{SITE}/", "desktop"),
        ("v", 0, "https://b.example/1", "https://b.example/2", "desktop"),
        ("v", 5, "https://b.example/2", f"{SITE}/", "desktop"),
    )
    cut, whole = "b.example > www.trips.example", "b.example > a.example > www.find.example > www.trips.example"
    assert sorted(rows(split_rule_comparison(spark, path))) == [
        (900, 2, 2.0, 1, cut),
        (1800, 2, 2.0, 1, cut),
        (3600, 2, 3.0, 0, whole),
        (86400, 2, 3.0, 0, whole),
    ]
