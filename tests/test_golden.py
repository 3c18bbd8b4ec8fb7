"""Fourteen hand-written clicks with outputs derived by hand.

The users, sites and URLs are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from clicktrail.config import Settings
from clicktrail.functions.arrays import path_text, reduce_path
from clicktrail.operators import journeys as J
from clicktrail.operators import visits as V
from clicktrail.operators.sessions import kept_clicks

S = "https://www.trips.example"
G = "https://www.find.example"
A = "https://a.example"
B = "https://b.example"

# seq, user, time, referrer, target, platform, session (or None), state (or None)
CLICKS = [
    (1, "u1", 100, "", f"{A}/1", "desktop", 0, None),
    (2, "u1", 5000, f"{A}/1", f"{G}/search?q=Best+Hotels", "mobile", 0, None),
    (3, "u1", 5000, f"{G}/search?q=Best+Hotels", f"{G}/url?x=1", "mobile", 0, None),
    (4, "u1", 5010, f"{G}/url?x=1", f"{S}/Hotel_Review-g1.html", "desktop", 0, "init"),
    (5, "u1", 5020, f"{S}/Hotel_Review-g1.html", f"{S}/Flights.html", "desktop", None, "during"),
    (6, "u1", 5030, "", f"{S}/", "desktop", None, "during"),
    (7, "u1", 5040, f"{S}/", f"{B}/1", "desktop", 2, "end"),
    (8, "u1", 5040, f"{B}/1", f"{B}/2", "desktop", 2, None),
    (9, "u1", 5040, f"{B}/2", f"{S}/Flights.html", "tablet", 2, "init"),
    (10, "u1", 6000, f"{S}/Flights.html", f"{A}/2", "desktop", None, "end"),
    (11, "u2", 100, f"{G}/search?q=x", f"{S}/", "desktop", None, "init-end"),
    (12, "u3", 100, "", f"{A}/1", "desktop", None, None),
    (13, "u4", 100, "", f"{G}/search?q=food+near+me", "desktop", 0, None),
    (14, "u4", 130, f"{G}/search?q=food+near+me", f"{S}/Attractions-g7-Rome,Italy.html", "desktop", 0, "init-end"),
]

SETTINGS = Settings(chunk_seconds=20, whole_rows=0)  # every user cut into small slices


@pytest.fixture(scope="module")
def clicks(spark):
    rows = [(u, t, r, g, p, s) for s, u, t, r, g, p, _, _ in CLICKS]
    return spark.createDataFrame(
        rows, "userid string, eventtimestamp bigint, referrerurl string, targeturl string, platform string, seq bigint"
    )


def test_sessions(clicks):
    kept = kept_clicks(clicks, SETTINGS)
    got = {r["seq"]: r["session_no"] for r in kept.collect()}
    want = {s: sess for s, *_, sess, _ in CLICKS if sess is not None}
    assert got == want


def test_states(clicks):
    events = V.site_events(clicks, SETTINGS)
    got = {r["seq"]: r["state"] for r in events.collect()}
    want = {s: st for s, *_, st in CLICKS if st is not None}
    assert got == want


def test_fixed_gap_journeys(clicks, spark):
    rules = spark.createDataFrame(
        [(1, "r.search.portal.example", "search.portal.example")], "rule_order long, find_text string, replace_text string"
    )
    from clicktrail.sources.settings import alias_rules

    journeys = J.journeys_fixed_gap(kept_clicks(clicks, SETTINGS), SETTINGS)
    bound = journeys.withColumn("_r", alias_rules(rules))
    paths = bound.withColumn("path", reduce_path(F.col("host_list"), SETTINGS.placeholder_host, F.col("_r")))
    got = {
        (r["userid"], r["session_no"]): (r["subsession_no"], r["duration"], list(r["platforms"]), r["text"])
        for r in paths.withColumn("text", path_text(F.col("path"))).collect()
    }
    assert got == {
        ("u1", 0): (1, 10, ["mobile", "desktop"], "a.example > www.find.example > www.trips.example"),
        ("u1", 2): (1, 0, ["desktop", "tablet"], "www.trips.example > b.example"),
        ("u4", 0): (0, 30, ["desktop"], "www.find.example > www.trips.example"),
    }


def test_visits_and_engagement(clicks):
    events = V.site_events(clicks, SETTINGS)
    base = V.visit_summaries(V.visit_numbers(events, SETTINGS), SETTINGS)
    got = {
        (r["userid"], r["visit_no"]): (r["start_time"], r["duration"], [x.replace(S, "") for x in r["links"]], r["n_unique"])
        for r in base.collect()
    }
    assert got == {
        ("u1", 1): (5010, 30, ["/Hotel_Review-g1.html"] * 2 + ["/Flights.html"] * 2 + ["/"] * 2, 3),
        ("u1", 2): (5040, 960, ["/Flights.html"] * 2, 1),
        ("u2", 1): (100, 0, ["/"], 1),
        ("u4", 1): (130, 0, ["/Attractions-g7-Rome"], 1),
    }
    threshold = V.engagement_threshold(base, 0.9).first()["threshold"]
    assert threshold == pytest.approx(681.0)


def test_hosts_of_journey_urls(spark):
    """A host follows a '//' at the start or after the scheme, nowhere else."""
    urls = [
        (f" {S}/ ", ""),  # a leading space leaves no scheme
        (f"{A}:8080/1?u={B}", "a.example:8080"),
        ("//b.example/x", "b.example"),
        (f"b.example/to/{A}", ""),
        ("mailto:someone//b.example", ""),
        (f"{S}?from=//x", "www.trips.example"),
    ]
    rows = [("u1", 100 * i, "https://x.example", url, None, i) for i, (url, _) in enumerate(urls)]
    rows.append(("u1", 900, "https://x.example", S, None, 9))
    clicks = spark.createDataFrame(
        rows, "userid string, eventtimestamp bigint, referrerurl string, targeturl string, platform string, seq bigint"
    )
    journeys = J.journeys_fixed_gap(kept_clicks(clicks, SETTINGS), SETTINGS)
    hosts = {u: h for r in journeys.collect() for u, h in zip(r["url_list"], r["host_list"], strict=True)}
    assert {u: hosts[u] for u, _ in urls} == dict(urls)
