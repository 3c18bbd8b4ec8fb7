"""Journeys: the last stretch of each arrival session, packed into one row.

A session is split into parts ("subsessions") at break clicks; a break is a
click whose gap is unusual, either longer than a fixed limit or flagged by
the per-user gap model (``clicktrail.operators.outliers``).  The break
counter runs over the user's whole timeline and does not restart per
session.  The journey is the part that holds the session's arrival.

A click belongs to that last part exactly when no break lies after it and
at or before the session's arrival, so one scan finds it with two
"next value" lookups and no grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, PLATFORM, REFERRER, SEQ, TARGET, TIME, TIMELINE, USER, Settings
from clicktrail.functions.arrays import bind
from clicktrail.functions.urls import url_authority
from clicktrail.operators.timeline import CHUNK, WHOLE, timeline_scan

JOURNEY_COLUMNS = (
    USER,
    "session_no",
    "subsession_no",
    "duration",
    "platforms",
    "url_list",
    "host_list",
)


def fixed_gap_breaks(gap_limit: int) -> Column:
    return F.col("gap_seconds") > F.lit(gap_limit)


def subsessions(kept: DataFrame, breaks: Column) -> DataFrame:
    """Add ``is_break``, ``subsession_no`` and ``in_last`` to kept clicks."""
    marked = kept.withColumn("is_break", F.coalesce(breaks, F.lit(False)))
    okey = F.struct(TIME, SEQ)
    scanned = timeline_scan(
        marked,
        keys=[USER],
        order=TIMELINE,
        running={"subsession_no": (F.col("is_break"), True)},
        next_seen={
            "_next_arrival": (F.when(F.col("is_arrival"), okey), True),
            "_next_break": (F.when(F.col("is_break"), okey), False),
        },
    )
    in_last = F.col("_next_break").isNull() | (F.col("_next_break") > F.col("_next_arrival"))
    return scanned.withColumn("in_last", in_last).drop("_next_arrival", "_next_break")


def last_subsession_clicks(sub: DataFrame) -> DataFrame:
    return sub.where("in_last")


def redirect_flags(last: DataFrame) -> DataFrame:
    """Mark every zero-gap click of a journey after its first one with
    ``keep = false``; gaps are the user's, not the journey's."""
    counted = timeline_scan(
        last,
        keys=[USER, "session_no"],
        order=TIMELINE,
        running={"_zeros_before": ((F.col("gap_seconds") == 0), False)},
    )
    keep = (F.col("gap_seconds") != 0) | (F.col("_zeros_before") == 0)
    return counted.withColumn("keep", keep).drop("_zeros_before")


def pack_journeys(last: DataFrame) -> DataFrame:
    """Clicks of last parts -> one row per journey with its lists.

    duration and platforms cover every click of the journey; the URL lists
    skip the redirects (zero-gap clicks after the journey's first one).
    """
    lists = (
        F.max("subsession_no").alias("subsession_no"),
        (F.max(TIME) - F.min(TIME)).alias("duration"),
        F.max(TIME).alias("arrival_time"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col(TIME).alias("t"),
                    F.col(SEQ).alias("s"),
                    F.col("gap_seconds").alias("g"),
                    F.col(REFERRER).alias("r"),
                    F.col(TARGET).alias("u"),
                    F.col(PLATFORM).alias("p"),
                )
            )
        ).alias("_clicks"),
    )
    # All clicks of a user who isn't sliced are in one place already.
    whole = last.where(F.col(CHUNK) == WHOLE).groupBy(USER, "session_no", CHUNK).agg(*lists).drop(CHUNK)
    packed = whole.unionByName(last.where(F.col(CHUNK) != WHOLE).groupBy(USER, "session_no").agg(*lists))
    clicks = F.col("_clicks")
    first_zero = F.array_position(F.transform(clicks, lambda c: c["g"] == 0), True)
    kept = bind(first_zero, lambda first: F.filter(clicks, lambda c, i: (c["g"] != 0) | (i + 1 == first)))
    url_list = F.flatten(F.transform(kept, lambda c: F.array(c["r"], c["u"])))
    platforms = F.array_distinct(
        F.filter(F.transform(clicks, lambda c: c["p"]), lambda p: p.isNotNull())
    )
    return packed.select(
        USER,
        "session_no",
        "subsession_no",
        "duration",
        platforms.alias("platforms"),
        url_list.alias("url_list"),
        F.transform(url_list, url_authority).alias("host_list"),
        "arrival_time",
    )


def journeys_fixed_gap(kept: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    sub = subsessions(kept, fixed_gap_breaks(settings.gap_limit))
    return pack_journeys(last_subsession_clicks(sub))


__all__ = [
    "CHUNK",
    "JOURNEY_COLUMNS",
    "fixed_gap_breaks",
    "journeys_fixed_gap",
    "last_subsession_clicks",
    "pack_journeys",
    "redirect_flags",
    "subsessions",
]
