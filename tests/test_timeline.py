"""The chunked scans equal plain whole-user windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.operators.timeline import timeline_scan, with_busy_chunk, with_chunk


@pytest.fixture(scope="module")
def clicks(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    # One heavy user with bursts, several light users, ties in time and nulls.
    for user, n in [("heavy", 3000), ("a", 5), ("b", 40), ("c", 1), ("d", 300)]:
        t = 1_000
        for _ in range(n):
            t += rng.choice([0, 0, 1, 2, 30, 900, 4000])
            value = rng.choice([None, 0, 1, 2, 5])
            rows.append((user, t, seq, value, rng.random() < 0.2))
            seq += 1
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "u string, t bigint, s bigint, v int, flag boolean")


@pytest.mark.parametrize("whole_rows", [0, 100, 10_000])
def test_scan_equals_plain_windows(clicks, whole_rows):
    df = with_busy_chunk(clicks, "u", "t", 60, whole_rows)
    scanned = timeline_scan(
        df,
        keys=["u"],
        order=("t", "s"),
        running={"inc": (F.coalesce("v", F.lit(0)), True), "exc": (F.col("flag"), False)},
        previous={"prev": F.col("v")},
        following={"next": F.col("v")},
        last_seen={"last_nn": (F.col("v"), False), "last_nn_inc": (F.col("v"), True)},
        next_seen={"next_nn": (F.col("v"), False), "next_nn_inc": (F.col("v"), True)},
        totals={"tot": F.col("flag")},
    )
    w = Window.partitionBy("u").orderBy("t", "s")
    plain = clicks.select(
        "s",
        F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("inc"),
        F.coalesce(F.sum(F.col("flag").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("exc"),
        F.lag("v").over(w).alias("prev"),
        F.lead("v").over(w).alias("next"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("last_nn"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_nn_inc"),
        F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("next_nn"),
        F.first("v", True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("next_nn_inc"),
        F.sum(F.col("flag").cast("int")).over(Window.partitionBy("u")).alias("tot"),
    )
    cols = ["s", "inc", "exc", "prev", "next", "last_nn", "last_nn_inc", "next_nn", "next_nn_inc", "tot"]
    got = sorted(tuple(r) for r in scanned.select(*cols).collect())
    want = sorted(tuple(r) for r in plain.select(*cols).collect())
    assert got == want


def test_heavy_user_spreads_over_slices(clicks):
    slices = with_chunk(clicks, "t", 60).where("u = 'heavy'").select("chunk").distinct().count()
    assert slices > 50


def test_only_busy_users_are_sliced(clicks):
    slices = with_busy_chunk(clicks, "u", "t", 60, 100).groupBy("u").agg(F.count_distinct("chunk").alias("n"))
    found = {r.u: r.n for r in slices.collect()}
    assert found["heavy"] > 50 and found["d"] > 50
    assert found["a"] == found["b"] == found["c"] == 1


def test_looking_ahead_takes_linear_time(spark):
    """A frame computed anew for every row would need hours for these."""
    n = 400_000
    rows = spark.range(n).select(F.lit("u").alias("u"), F.col("id").alias("t"), (F.col("id") == n - 1).alias("end"))
    at = F.when(F.col("end"), F.col("t"))
    found = timeline_scan(with_chunk(rows, "t", n), keys=["u"], order=("t",), next_seen={"at": (at, True)})
    assert found.where(F.col("at") == n - 1).count() == n
