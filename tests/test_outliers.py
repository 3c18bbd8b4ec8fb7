"""The closed-form isolation depths and the per-user sample sizes."""

import random

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.outliers import c_value, fit_depths, sample_gaps, score_gaps
from clicktrail.operators.timeline import with_chunk


def test_depths_of_a_small_sample(spark):
    sample = spark.createDataFrame(
        [(i, "u", g, i + 1) for i, g in enumerate([0, 10, 20, 1000])], "seq long, userid string, gap_seconds long, sample_rank long"
    )
    model = fit_depths(sample)
    probes = [0, 10, 15, 20, 510, 1000, 5000]
    gaps = spark.createDataFrame([(100 + i, "u", g, 0) for i, g in enumerate(probes)], "seq long, userid string, gap_seconds long, t long")
    scored = score_gaps(with_chunk(gaps, "t", 60), model)
    got = {r["gap_seconds"]: (r["depth"], r["is_outlier"]) for r in scored.collect()}
    want = {0: 2.4800, 10: 2.9899, 15: 2.7449, 20: 2.5000, 510: 1.7601, 1000: 1.0201, 5000: 1.0201}
    for g, depth in want.items():
        assert got[g][0] == pytest.approx(depth, abs=1e-4)
    assert [got[g][1] for g in probes] == [False, False, False, False, True, True, True]
    assert c_value(4) == pytest.approx(1.8517, abs=1e-4)


def test_depths_match_a_simulated_forest(spark):
    """Many random uncapped isolation trees over one feature, written here
    from the paper's definition, give the same expected depth."""
    rng = random.Random(3)
    sample = [1.0, 2.0, 2.0, 7.0, 30.0, 31.0]

    def depth(x, values, level=0):
        if len(values) <= 1 or min(values) == max(values):
            return level + c_value(len(values))
        cut = rng.uniform(min(values), max(values))
        side = [v for v in values if (v < cut) == (x < cut)]
        return depth(x, side, level + 1)

    trees = 20000
    sim = {x: sum(depth(x, sample) for _ in range(trees)) / trees for x in [2.0, 7.0, 30.0]}
    df = spark.createDataFrame([(i, "u", int(g), i + 1) for i, g in enumerate(sample)], "seq long, userid string, gap_seconds long, sample_rank long")
    model = fit_depths(df)
    gaps = spark.createDataFrame([(100 + i, "u", int(g), 0) for i, g in enumerate(sim)], "seq long, userid string, gap_seconds long, t long")
    got = {r["gap_seconds"]: r["depth"] for r in score_gaps(with_chunk(gaps, "t", 60), model).collect()}
    for x, d in sim.items():
        assert got[int(x)] == pytest.approx(d, abs=0.03)


def test_sample_sizes_round_half_to_even(spark):
    rows = []
    seq = 0
    for user, n in [("n5", 5), ("n6", 6), ("n14", 14), ("n15", 15), ("n25", 25), ("n26", 26)]:
        for i in range(n):
            rows.append((seq, user, i, i))
            seq += 1
    gaps = spark.createDataFrame(rows, "seq long, userid string, gap_seconds long, eventtimestamp long")
    sizes = {r["userid"]: r["n"] for r in sample_gaps(gaps, 0.1).groupBy("userid").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"n6": 1, "n14": 1, "n15": 2, "n25": 2, "n26": 3}
    again = sample_gaps(gaps.repartition(3), 0.1).select("seq").collect()
    assert sorted(r["seq"] for r in again) == sorted(r["seq"] for r in sample_gaps(gaps, 0.1).select("seq").collect())


def test_edge_rules_over_a_whole_table(spark, sf001):
    """Empty samples (n <= 5) flag every click; samples of one or two values
    (6 <= n <= 25) score 0.5 everywhere and flag nothing."""
    from clicktrail.operators.outliers import gap_outliers
    from clicktrail.plans.run import Run

    run = Run(spark, sf001)
    flagged = gap_outliers(run.kept, run.settings)
    per_user = flagged.groupBy("userid").agg(
        F.count("*").alias("n"), F.sum(F.col("is_outlier").cast("int")).alias("flags")
    )
    assert per_user.where("n <= 5 AND flags <> n").count() == 0
    assert per_user.where("n BETWEEN 6 AND 25 AND flags <> 0").count() == 0
    assert per_user.where("n > 25").count() > 0
