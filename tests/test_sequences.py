"""Frequent sequences with gaps, against other ways to find them."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from clicktrail.operators.sequences import frequent_sequences
from clicktrail.plans import paths
from clicktrail.plans.run import Run


@pytest.fixture(scope="module")
def run(spark, sf001):
    return Run(spark, sf001)


def found(df):
    return {tuple(r.sequence): r.lists for r in df.collect()}


def test_every_subsequence_of_small_lists(spark, run):
    lists = [list("abcab"), list("aab"), list("bacb"), list("xyz"), [""], [], list("abcab"), list("a") * 6]
    counts = Counter()
    for entries in lists:
        counts.update({c for n in range(2, len(entries) + 1) for c in combinations(entries, n)})
    table = spark.createDataFrame([(entries,) for entries in lists], "p array<string>")
    for percent, least in ((12.5, 1), (20, 2), (37.5, 3), (38, 4), (100, 8)):
        wanted = {s: n for s, n in counts.items() if n >= least}
        assert found(frequent_sequences(table, "p", percent, run.stage)) == wanted
    assert found(frequent_sequences(table.limit(0), "p", 1, run.stage)) == {}


def test_whole_table_against_prefix_span(spark, sf001, run):
    rows = paths.frequent_host_sequences(spark, run).collect()
    total = run.paths.count()
    items = run.paths.select(F.transform("path", lambda h: F.array(h)).alias("sequence"))
    # Half a journey below the limit, so that rounding can't drop a sequence.
    span = PrefixSpan(minSupport=(-(-total // 100) - 0.5) / total, maxPatternLength=1000)
    wanted = {tuple(i[0] for i in r.sequence): r.freq for r in span.findFrequentSequentialPatterns(items).collect()}
    assert {tuple(r.hosts): r.journeys for r in rows} == {s: n for s, n in wanted.items() if len(s) > 1}
    assert max(r.length for r in rows) > 3
    assert all(r.percent == pytest.approx(100 * r.journeys / total) and r.hosts_text == " > ".join(r.hosts) for r in rows)
