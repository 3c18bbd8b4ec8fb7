"""Jobs over the small copy of the tables with nulls, repeated rows and
repeated keys, against the reference SQL."""

import os

import pytest

from clicktrail.plans import journeys, load, paths, reference_sql as R, visits
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    ("quarantine_clicks", load.quarantine_clicks, R.QUARANTINE_CLICKS_SQL),
    ("dedupe_clicks", load.dedupe_clicks, R.DEDUPE_CLICKS_SQL),
    ("merge_late_clicks", load.merge_late_clicks, R.MERGE_LATE_CLICKS_SQL),
    ("build_journeys_fixed_gap", journeys.build_journeys_fixed_gap, R.BUILD_JOURNEYS_FIXED_GAP_SQL),
    ("top_paths", paths.top_paths, R.TOP_PATHS_SQL),
    ("build_visits", visits.build_visits, R.BUILD_VISITS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, job, sql):
    folder = os.path.join(data_root(), "odd")
    assert_same(job(spark, folder), folder, sql)
