"""Jobs without a SQL statement of their own, against brute-force Python."""

import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from clicktrail.operators.outliers import sample_gaps
from clicktrail.plans import reference_sql as R
from clicktrail.plans import search
from clicktrail.plans.run import Run
from tests.compare import duck


def test_search_term_weights(spark, sf001):
    con = duck(sf001)
    sql = R.TOP_SEARCH_QUERIES_SQL.split("counted AS")[0].rstrip().rstrip(",") + " SELECT query FROM texts"
    queries = [row[0] for row in con.execute(sql).fetchall()]
    stop = {row[0] for row in con.execute("SELECT word FROM stop_words").fetchall()}
    tokens = [t for q in queries for t in re.findall(r"\w[\w']*", q)]
    kept = [t for t in tokens if not re.fullmatch(r"\d+", t) and t not in stop]
    counts = Counter(kept)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
    largest = top[0][1]
    want = sorted((t, n, round(n / largest, 6)) for t, n in top)
    got = sorted((r["term"], r["n"], round(r["weight"], 6)) for r in search.search_term_weights(spark, sf001).collect())
    assert got == want


def test_sample_sizes_over_the_whole_table(spark, sf001):
    kept = Run(spark, sf001).kept
    sizes = {r["userid"]: r["n"] for r in sample_gaps(kept, 0.1).groupBy("userid").agg(F.count("*").alias("n")).collect()}
    totals = {r["userid"]: r["n"] for r in kept.groupBy("userid").agg(F.count("*").alias("n")).collect()}
    for user, n in totals.items():
        want = int((Decimal(n) * Decimal("0.1")).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        assert sizes.get(user, 0) == want, user
