"""Arrival sessions: each user's clicks cut into sessions that end at the site.

Steps, in this order (the order changes results, so it is kept fixed):

1. a missing referrer (``''`` or null) becomes the placeholder URL;
2. clicks with both referrer and target on the site are dropped;
3. an arrival is a remaining click whose target is on the site, and
   ``session_no`` counts the user's arrivals strictly before the click, so
   an arrival closes its session;
4. clicks after the user's last arrival are dropped;
5. sessions of one click whose referrer is the placeholder are dropped,
   without renumbering;
6. users with fewer than two clicks left are dropped.

Step 5 needs no grouping: all trailing clicks come after the last arrival,
so a session has one click exactly when its arrival follows another arrival
(or nothing).  The two timeline scans are the skew-safe scans of
``clicktrail.operators.timeline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, PLATFORM, REFERRER, SEQ, TARGET, TIME, TIMELINE, USER, Settings
from clicktrail.functions.urls import contains_text
from clicktrail.operators.timeline import CHUNK, chunk_of, timeline_scan, with_busy_chunk

SESSION_COLUMNS = (USER, TIME, REFERRER, TARGET, PLATFORM, SEQ, "session_no", "is_arrival")


def on_site(url: Column, settings: Settings) -> Column:
    """True when the URL contains the site text anywhere (case-sensitive)."""
    return F.coalesce(contains_text(url, settings.site), F.lit(False))


def fill_missing_referrer(settings: Settings = DEFAULT) -> Column:
    return F.coalesce(F.nullif(F.col(REFERRER), F.lit("")), F.lit(settings.placeholder))


def clicks_to_site(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid clicks with referrers filled, without those inside the site.

    Adds ``is_arrival``, true where the target is on the site, and ``chunk``.
    """
    site_ref = on_site(F.col(REFERRER), settings)
    site_tgt = on_site(F.col(TARGET), settings)
    clicks = (
        valid.withColumn(REFERRER, fill_missing_referrer(settings))
        .select(USER, TIME, REFERRER, TARGET, PLATFORM, SEQ, *chunk_of(valid))
        .where(~(site_ref & site_tgt))
        .withColumn("is_arrival", site_tgt)
    )
    return with_busy_chunk(clicks, USER, TIME, *settings.slices)


def browsing_sessions(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per browsing session, whether it reaches the site or not.

    A session ends with an arrival at the site or before a gap longer than
    ``gap_limit``. ``steps`` counts its clicks without the arrival. Arrivals
    out of nowhere, without any step or referrer, are left out.
    """
    clicks = timeline_scan(
        clicks_to_site(valid, settings),
        keys=[USER],
        order=TIMELINE,
        previous={"_prev_time": F.col(TIME), "_prev_arrival": F.col("is_arrival")},
    )
    starts = F.col("_prev_arrival") | (F.col(TIME) - F.col("_prev_time") > settings.gap_limit)
    numbered = timeline_scan(
        clicks.withColumn("_starts", F.coalesce(starts, F.lit(True))),
        keys=[USER],
        order=TIMELINE,
        running={"browsing_no": (F.col("_starts"), True)},
    )
    sessions = numbered.groupBy(USER, "browsing_no").agg(
        F.count_if(~F.col("is_arrival")).alias("steps"),
        F.bool_or("is_arrival").alias("arrived"),
        F.bool_and(F.col("is_arrival") & (F.col(REFERRER) == settings.placeholder)).alias("_lone_direct"),
    )
    return sessions.where(~F.col("_lone_direct")).drop("_lone_direct")


def kept_clicks(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid clicks -> clicks of arrival sessions, with ``gap_seconds``.

    Columns: the click columns (referrer filled), ``seq``, ``session_no``,
    ``is_arrival``, ``gap_seconds`` (seconds since the user's previous kept
    click, 0 for the first) and ``chunk``.
    """
    numbered = timeline_scan(
        clicks_to_site(valid, settings),
        keys=[USER],
        order=TIMELINE,
        running={"session_no": (F.col("is_arrival"), False)},
        previous={"_prev_arrival": F.col("is_arrival")},
        totals={"_arrivals": F.col("is_arrival")},
    )
    lone_direct = (
        F.col("is_arrival")
        & F.coalesce(F.col("_prev_arrival"), F.lit(True))
        & (F.col(REFERRER) == F.lit(settings.placeholder))
    )
    sessions = numbered.where((F.col("session_no") < F.col("_arrivals")) & ~lone_direct).drop(
        "_prev_arrival", "_arrivals"
    )
    gapped = timeline_scan(
        sessions,
        keys=[USER],
        order=TIMELINE,
        previous={"_prev_time": F.col(TIME)},
        totals={"_kept": F.lit(1)},
    )
    return (
        gapped.where(F.col("_kept") >= 2)
        .withColumn("gap_seconds", F.coalesce(F.col(TIME) - F.col("_prev_time"), F.lit(0)).cast("bigint"))
        .select(*SESSION_COLUMNS, "gap_seconds", CHUNK)
    )


def arrival_sessions(kept: DataFrame) -> DataFrame:
    """The published view of ``kept_clicks``: one row per kept click."""
    return kept.select(*SESSION_COLUMNS)


def click_gaps(kept: DataFrame) -> DataFrame:
    return kept.select(
        SEQ, USER, "session_no", "gap_seconds", (F.col("gap_seconds") / F.lit(86400.0)).alias("gap_days")
    )


def session_summary(kept: DataFrame) -> DataFrame:
    """One row per arrival session: size, time span, entry referrer and the
    destination page reached (the target of its last click)."""
    okey = F.struct(TIME, SEQ)
    return (
        kept.groupBy(USER, "session_no")
        .agg(
            F.count(F.lit(1)).alias("n_clicks"),
            F.min(TIME).alias("start_time"),
            F.max(TIME).alias("end_time"),
            F.min_by(REFERRER, okey).alias("entry_referrer"),
            F.max_by(TARGET, okey).alias("arrival_url"),
        )
        .select(
            USER,
            "session_no",
            "n_clicks",
            "start_time",
            "end_time",
            (F.col("end_time") - F.col("start_time")).alias("seconds_to_arrival"),
            "entry_referrer",
            "arrival_url",
        )
    )
