"""Reports for several sites at once, against a run for each site alone."""

import pytest

from clicktrail.config import Settings
from clicktrail.plans import paths, search, visits
from clicktrail.plans.run import Run
from clicktrail.plans.site_reports import SITES, reports_from_tables, site_reports, store_site_tables
from clicktrail.sources.store import TableStore


def alone(spark, folder, site):
    """(report, rank, item, n, percent) of the reports that know one site."""
    run = Run(spark, folder, Settings(site=site))
    reports = {
        "top_paths": paths.top_paths(spark, run).select("rank", "path_text", "journeys", "percent"),
        "longest_journeys": paths.longest_journeys(spark, run).selectExpr("rank", "path_text", "path_length", "NULL"),
        "top_search_queries": search.top_search_queries(spark, run).selectExpr("rank", "query", "n", "NULL"),
        "top_search_words": search.top_search_words(spark, run).selectExpr("rank", "word", "n", "NULL"),
        "engagement_sections": visits.engagement_sections(spark, run),
        "drop_off_sections": visits.drop_off_sections(spark, run),
    }
    return {(name, *r[:3]): r[3] for name, report in reports.items() for r in report.collect()}


def by_site(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.site, {})[r.report, r.rank, r["item"], r.n] = r.percent
    return found


def test_each_site_as_if_alone(spark, sf001):
    found = by_site(site_reports(spark, sf001, [*SITES, SITES[0]]))
    assert found.keys() == set(SITES)
    for site in SITES:
        wanted = alone(spark, sf001, site)
        assert found[site].keys() == wanted.keys()
        assert all(found[site][k] == (None if p is None else pytest.approx(p)) for k, p in wanted.items())


def test_reports_need_only_the_stored_tables(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    run = Run(spark, sf0001)
    store_site_tables(run, SITES[:2], store)
    first = by_site(reports_from_tables(run, store))
    again = Run(spark, sf0001, clicks_path=str(tmp_path / "missing"))
    assert by_site(reports_from_tables(again, store)) == first


def test_a_site_without_clicks_has_no_rows(spark, sf0001):
    assert site_reports(spark, sf0001, ["https://nowhere.example"]).count() == 0
