"""Per-user gap model: which click gaps are unusual for their user.

The model is an isolation forest over one feature, the gap in seconds,
fitted on a repeatable sample of the user's gaps (``sample_fraction`` of
them, rounded half to even).
In one dimension the depth that an isolation forest with many trees and no
depth cap assigns to a point has a closed form (Liu, Ting and Zhou,
"Isolation Forest", ICDM 2008, for the score and ``c(n)``): with the
sample's distinct values ``v[1] < ... < v[m]`` and counts ``cnt[j]``,

    h[j] = c(cnt[j]) + sum_{i>j} (v[i] - v[i-1]) / (v[i] - v[j])
                     + sum_{i<j} (v[i+1] - v[i]) / (v[j] - v[i])

since the interval between two neighbouring values adds a level to ``v[j]``
exactly when it is cut before every interval between it and ``v[j]``.  Any
other gap takes ``h`` interpolated linearly between the two nearest sample
values (held constant beyond the ends).  The score is ``2^(-h / c(psi))``
and a gap is unusual when the score is above 0.5.  A user whose sample is
empty has every click flagged; a sample of one value scores 0.5 everywhere
and flags nothing.

A user's sample is held as its distinct gaps with their counts. The gaps of a
user add up to at most the time span of the log, so there are few distinct
ones however many clicks the user has (about 3,300 in two months). They are
packed into one array per user and the depth sum runs inside that row; no
pairs are emitted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, SEQ, USER, Settings
from clicktrail.operators.timeline import CHUNK, WHOLE, attach_per_key, timeline_scan

EULER_GAMMA = 0.5772156649015329


def c_of(n: Column) -> Column:
    """Average path length of an unsuccessful search in a binary search tree."""
    nd = n.cast("double")
    return (
        F.when(n <= 1, F.lit(0.0))
        .when(n == 2, F.lit(1.0))
        .otherwise(F.lit(2.0) * (F.log(nd - 1) + F.lit(EULER_GAMMA)) - F.lit(2.0) * (nd - 1) / nd)
    )


def c_value(n: int) -> float:
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def sample_gaps(gaps: DataFrame, fraction: float) -> DataFrame:
    """Repeatable sample of each user's gaps, without replacement.

    A user with n gaps gets exactly round(fraction * n) of them (halves to
    even), the ones with the smallest hash of (user, seq).  The rank in hash
    order is a skew-safe scan whose slices are hash ranges, so a heavy user
    is ranked by many tasks.  Users that ``gaps`` holds in one piece stay so.  Columns: seq, userid, gap_seconds, sample_rank.
    """
    whole = F.col(CHUNK) == WHOLE if CHUNK in gaps.columns else F.lit(False)
    hashed = gaps.select(SEQ, USER, "gap_seconds", whole.alias("_whole")).withColumn("_h", F.xxhash64(F.col(USER), F.col(SEQ)))
    hashed = hashed.withColumn(CHUNK, F.when(F.col("_whole"), F.lit(WHOLE)).otherwise(F.shiftright(F.col("_h"), 54)))
    ranked = timeline_scan(
        hashed,
        keys=[USER],
        order=("_h", SEQ),
        running={"sample_rank": (F.lit(1), True)},
        totals={"_n": F.lit(1)},
    )
    size = F.bround(F.col("_n").cast("decimal(20,0)") * F.lit(str(fraction)).cast("decimal(20,10)"), 0)
    return ranked.where(F.col("sample_rank") <= size).select(SEQ, USER, "gap_seconds", "sample_rank")


def fit_depths(sample: DataFrame) -> DataFrame:
    """Per user: psi, the distinct sample values and their expected depths."""
    counted = sample.groupBy(USER, F.col("gap_seconds").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    fitted = counted.groupBy(USER).agg(
        F.sum("n").alias("psi"), F.array_sort(F.collect_list(F.struct("v", "n"))).alias("_gaps")
    )
    gaps = F.col("_gaps")

    def depth(x: Column, j: Column) -> Column:
        def term(acc: Column, i: Column) -> Column:
            vi = F.get(gaps, i)["v"]
            later = (vi - F.get(gaps, i - 1)["v"]) / (vi - x["v"])
            earlier = (F.get(gaps, i + 1)["v"] - vi) / (x["v"] - vi)
            return acc + F.when(i > j, later).when(i < j, earlier).otherwise(F.lit(0.0))

        return c_of(x["n"]) + F.aggregate(F.sequence(F.lit(0), F.size(gaps) - 1), F.lit(0.0), term)

    return fitted.select(USER, "psi", gaps["v"].alias("vals"), F.transform(gaps, depth).alias("depths"))


def score_gaps(gaps: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``sample_size``, ``depth``, ``score`` and ``is_outlier`` to gaps.

    ``gaps`` needs ``chunk`` (the user's time slices). Each distinct gap of a
    user is scored once, and the scores are attached slice by slice, so a
    heavy user is not gathered in one task.
    """
    return attach_per_key(gaps, distinct_scores(gaps, model), [USER, "gap_seconds"])


def distinct_scores(gaps: DataFrame, model: DataFrame) -> DataFrame:
    """Each distinct gap of a user with its score."""
    with_model = gaps.select(USER, "gap_seconds").distinct().join(model, USER, "left")
    g = F.col("gap_seconds").cast("double")
    v = F.col("vals")
    d = F.col("depths")
    below = F.size(F.filter(v, lambda x: x <= g))  # values <= g
    lo = below - 1
    hi = below
    m = F.size(v)
    v_lo, v_hi = F.get(v, lo), F.get(v, hi)
    d_lo, d_hi = F.get(d, lo), F.get(d, hi)
    depth = (
        F.when(below == 0, F.get(d, 0))
        .when(below == m, F.get(d, m - 1))
        .when(v_lo == g, d_lo)
        .otherwise(d_lo + (d_hi - d_lo) * (g - v_lo) / (v_hi - v_lo))
    )
    cpsi = c_of(F.col("psi"))
    score = F.when(cpsi > 0, F.pow(F.lit(2.0), -depth / cpsi)).otherwise(F.lit(0.5))
    fitted = F.col("psi").isNotNull()
    scored = with_model.withColumn("depth", F.when(fitted, depth)).withColumn("score", F.when(fitted, score))
    flag = F.when(fitted, (cpsi > 0) & (depth < cpsi - F.lit(1e-9))).otherwise(F.lit(True))
    return scored.select(
        USER, "gap_seconds", "depth", "score", F.coalesce("psi", F.lit(0)).cast("bigint").alias("sample_size"), flag.alias("is_outlier")
    )


def gap_outliers(kept: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Kept clicks with ``sample_size``, ``depth``, ``score`` and
    ``is_outlier``.  Users with an empty sample have no model; all their
    clicks are flagged."""
    model = fit_depths(sample_gaps(kept, settings.sample_fraction))
    return score_gaps(kept, model)


def unusual_gaps(kept: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per user with the distinct gaps that are unusual for the user,
    as few as the distinct gaps that the model itself holds."""
    scores = distinct_scores(kept, fit_depths(sample_gaps(kept, settings.sample_fraction)))
    return scores.where("is_outlier").groupBy(USER).agg(F.collect_list("gap_seconds").alias("unusual"))


def flag_unusual(kept: DataFrame, unusual: DataFrame) -> DataFrame:
    """Kept clicks with ``is_outlier``. They move once, by user and slice, and
    so are in place for the scans that follow."""
    found = F.coalesce(F.array_contains("unusual", F.col("gap_seconds")), F.lit(False))
    return attach_per_key(kept, unusual, [USER], "left").withColumn("is_outlier", found).drop("unusual")
