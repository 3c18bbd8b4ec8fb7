"""Approximate reports keep their stated error bounds."""

import math

from pyspark.sql import functions as F

from clicktrail.operators.heavy_hitters import heavy_hitters
from clicktrail.plans import approx, paths, visits
from clicktrail.plans.run import Run


def test_heavy_hitters_bounds_with_many_items(spark, sf0001):
    stage = Run(spark, sf0001).stage
    # Skewed item counts over many partitions, so the summaries really cut.
    rows = [(f"p{i % 7}",) for i in range(7000)] + [(f"rare{i}",) for i in range(5000)] + [("top",)] * 3000
    items = spark.createDataFrame(rows, "item string").repartition(6)
    support, error = 0.01, 0.001
    found = {r["item"]: (r["n_est"], r["total"]) for r in heavy_hitters(items, "item", support, 0.001, stage).collect()}
    exact = {r["item"]: r["n"] for r in items.groupBy("item").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    for item, count in exact.items():
        if count > support * n:
            assert item in found
    for item, (est, total) in found.items():
        assert total == n
        assert exact[item] >= (support - error) * n
        assert exact[item] <= est <= exact[item] + error * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    run_visits = Run(spark, sf001).visits
    durations = sorted(r["duration"] for r in run_visits.select("duration").collect())
    n = len(durations)
    row = approx.approx_engagement_threshold(spark, sf001).first()
    assert row["n_visits"] == n
    ranks = [i + 1 for i, d in enumerate(durations) if d == row["threshold"]]
    assert any(abs(r - 0.9 * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_users_estimates(spark, sf001):
    est = approx.approx_distinct_users_per_path(spark, sf001)
    exact = Run(spark, sf001).paths.groupBy("path_text").agg(F.count_distinct("userid").alias("users"))
    rows = est.join(exact, "path_text").collect()
    assert rows
    close = 0
    for r in rows:
        assert abs(r["users_est"] - r["users"]) <= 0.1 * r["users"]
        close += abs(r["users_est"] - r["users"]) <= 0.05 * r["users"]
    assert close >= math.ceil(0.95 * len(rows))


def test_top_paths_shares_sum_to_100(spark, sf001):
    counted = paths.path_counts(Run(spark, sf001).paths)
    assert abs(counted.agg(F.sum("percent")).first()[0] - 100.0) < 1e-6


def test_high_engagement_is_at_least_a_tenth(spark, sf001):
    all_visits = Run(spark, sf001).visits.count()
    high = visits.high_engagement_visits(spark, sf001).count()
    assert high >= 0.1 * all_visits


def test_approx_top_paths_on_the_table(spark, sf001):
    found = {r["path_text"]: r["journeys_est"] for r in approx.approx_top_paths(spark, sf001).collect()}
    exact = {r["path_text"]: r["n"] for r in Run(spark, sf001).paths.groupBy("path_text").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(found)
    for p, est in found.items():
        assert exact[p] >= (0.01 - 0.001) * n
        assert exact[p] <= est <= exact[p] + 0.001 * n


def test_approx_journey_quantiles_within_rank_error(spark, sf001):
    durations = sorted(r["duration"] for r in Run(spark, sf001).journeys.select("duration").collect())
    n = len(durations)
    for row in approx.approx_journey_duration_quantiles(spark, sf001).collect():
        assert row["n"] == n
        ranks = [i + 1 for i, d in enumerate(durations) if d == row["value"]]
        assert any(abs(r - row["q"] * n) <= 0.01 * n + 1 for r in ranks), row
