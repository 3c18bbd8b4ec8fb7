"""Visits: runs of consecutive clicks on the site itself.

Each valid click is labelled from four facts about its user's timeline:
P, the previous target is on the site; R, the filled referrer is on the
site; T, the target is on the site; N, the next click's filled referrer is
on the site.  A referrer ``''`` is filled with the previous target, and a
null one (or ``''`` with no previous click) with the placeholder.  A missing
neighbour is off the site.

    T and P and R       -> 'during' if N else 'end'
    T otherwise         -> 'init'   if N else 'init-end'
    not T, P and R      -> 'end'    (the click that leaves the site)
    otherwise           -> no site event

One row's "T and N" is the next row's "P and R", so every visit reads
'init-end' alone, or 'init', any number of 'during', then 'end'.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, PLATFORM, REFERRER, SEQ, TARGET, TIME, TIMELINE, USER, Settings
from clicktrail.functions.urls import contains_text
from clicktrail.operators.quantiles import exact_quantiles
from clicktrail.operators.timeline import CHUNK, chunk_of, timeline_scan, with_busy_chunk

EVENT_COLUMNS = (USER, TIME, REFERRER, TARGET, PLATFORM, SEQ, "state")
VISIT_COLUMNS = (
    USER,
    "visit_no",
    "start_time",
    "end_time",
    "duration",
    "links",
    "unique_links",
    "n_unique",
    "first_link",
    "last_link",
    "high_engagement",
)


def _on(url: Column, settings: Settings) -> Column:
    return F.coalesce(contains_text(url, settings.site), F.lit(False))


def with_neighbours(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add what the labels need of the clicks before and after, and ``chunk``.

    This is the same for every site.
    """
    clicks = valid.select(USER, TIME, REFERRER, TARGET, PLATFORM, SEQ, *chunk_of(valid))
    clicks = with_busy_chunk(clicks, USER, TIME, *settings.slices)
    return timeline_scan(
        clicks,
        keys=[USER],
        order=TIMELINE,
        previous={"_prev_target": F.col(TARGET)},
        following={"_next_ref": F.struct(F.col(REFERRER).alias("r"))},
    )


def site_events(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid clicks -> labelled site events (filled referrer, ``state``)."""
    return sliced_site_events(valid, settings).select(*EVENT_COLUMNS)


def sliced_site_events(valid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Site events that keep their ``chunk``.

    A click from elsewhere to elsewhere is no event. All that counts of its
    referrer is that it is off the site, so the first letter moves for it.
    """
    near = _on(F.col(REFERRER), settings) | _on(F.col(TARGET), settings)
    short = F.when(near, F.col(REFERRER)).otherwise(F.left(F.col(REFERRER), F.lit(1)))
    return labelled_events(with_neighbours(valid.withColumn(REFERRER, short), settings), settings)


def labelled_events(scanned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clicks with their neighbours -> site events that keep their ``chunk``."""
    placeholder = F.lit(settings.placeholder)
    filled = F.coalesce(
        F.when(F.col(REFERRER) == "", F.col("_prev_target")).otherwise(F.col(REFERRER)), placeholder
    )
    nxt = F.col("_next_ref")
    next_filled = F.when(nxt.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.when(nxt["r"] == "", F.col(TARGET)).otherwise(nxt["r"]), placeholder)
    )
    p = _on(F.col("_prev_target"), settings)
    r = _on(filled, settings)
    t = _on(F.col(TARGET), settings)
    n = _on(next_filled, settings)
    state = (
        F.when(t & p & r, F.when(n, F.lit("during")).otherwise(F.lit("end")))
        .when(t, F.when(n, F.lit("init")).otherwise(F.lit("init-end")))
        .when(p & r, F.lit("end"))
    )
    return (
        scanned.withColumn(REFERRER, filled)
        .withColumn("state", state)
        .where(F.col("state").isNotNull())
        .select(*EVENT_COLUMNS, CHUNK)
    )


def visit_numbers(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add ``visit_no``, the user's count of 'init'/'init-end' rows so far, and
    ``links_before``, how many links the visit has before the event.

    Events that keep their ``chunk`` don't move again.
    """
    starts = F.col("state").startswith("init")
    _, links = event_links(settings)
    sliced = with_busy_chunk(events, USER, TIME, *settings.slices)
    counted = timeline_scan(
        sliced,
        keys=[USER],
        order=TIMELINE,
        running={"visit_no": (starts, True), "_links": (F.size(links), False)},
    )
    scanned = timeline_scan(
        counted,
        keys=[USER],
        order=TIMELINE,
        last_seen={"_at_start": (F.when(starts, F.col("_links")), True)},
    )
    before = F.col("_links") - F.coalesce("_at_start", F.lit(0))
    return scanned.withColumn("links_before", before).drop(CHUNK, "_links", "_at_start")


def shown_events(valid: DataFrame, settings: Settings = DEFAULT, shown: Callable[[Column], Column] = lambda link: link) -> DataFrame:
    """Valid clicks -> the same site events for reports, without their URLs.

    ``starts`` marks the event that begins a visit, and ``items`` holds what
    ``shown`` makes of each on-site link.  Both are taken from the URLs before
    the clicks move, so that only what a report uses moves and is sorted.
    """
    placeholder, referrer = F.lit(settings.placeholder), F.col(REFERRER)

    def items(url: Column) -> Column:
        return F.transform(site_links(url, settings), lambda link: shown(link))

    clicks = valid.select(
        USER,
        TIME,
        PLATFORM,
        SEQ,
        _on(F.col(TARGET), settings).alias("_on_site"),
        items(F.col(TARGET)).alias("_items"),
        # Null for a referrer that the previous target fills.
        F.when(referrer.isNull(), _on(placeholder, settings)).when(referrer != "", _on(referrer, settings)).alias("_from_site"),
        F.when(referrer.isNull(), items(placeholder)).when(referrer != "", items(referrer)).alias("_from_items"),
    )
    scanned = timeline_scan(
        with_busy_chunk(clicks, USER, TIME, *settings.slices),
        keys=[USER],
        order=TIMELINE,
        previous={"_prev_on_site": F.col("_on_site"), "_prev_items": F.col("_items")},
    )
    from_site = F.coalesce("_from_site", "_prev_on_site", _on(placeholder, settings))
    goes_on = F.coalesce("_prev_on_site", F.lit(False)) & from_site
    return scanned.where(F.col("_on_site") | goes_on).select(
        USER,
        TIME,
        PLATFORM,
        SEQ,
        CHUNK,
        (F.col("_on_site") & ~goes_on).alias("starts"),
        F.concat(F.coalesce("_from_items", "_prev_items", items(placeholder)), "_items").alias("items"),
    )


def stored_shown_events(events: DataFrame, settings: Settings = DEFAULT, shown: Callable[[Column], Column] = lambda link: link) -> DataFrame:
    """What ``shown_events`` gives, from labelled site events."""
    _, links = event_links(settings)
    starts = F.col("state").startswith("init")
    slim = events.select(USER, TIME, PLATFORM, SEQ, starts.alias("starts"), F.transform(links, lambda link: shown(link)).alias("items"))
    return with_busy_chunk(slim, USER, TIME, *settings.slices)


def numbered_items(events: DataFrame) -> DataFrame:
    """Add ``visit_no`` to shown events, and ``items_before``, how many items
    the user has before the event."""
    return timeline_scan(
        events,
        keys=[USER],
        order=TIMELINE,
        running={"visit_no": (F.col("starts"), True), "items_before": (F.size("items"), False)},
    )


def item_rows(numbered: DataFrame) -> DataFrame:
    """One row per item of every visit; ``position`` is its 0-based index in
    the visit."""
    first = {"_at_start": (F.when(F.col("starts"), F.col("items_before")), True)}
    scanned = timeline_scan(numbered, keys=[USER], order=TIMELINE, last_seen=first)
    before = F.col("items_before") - F.coalesce("_at_start", F.lit(0))
    return scanned.select(USER, "visit_no", before.alias("_before"), F.posexplode("items").alias("_i", "item")).select(
        USER, "visit_no", (F.col("_before") + F.col("_i")).cast("int").alias("position"), "item"
    )


def items_per_visit(numbered: DataFrame) -> DataFrame:
    """One row per visit and distinct item: how often the visit shows it (``n``),
    where first and last, and the times of the events that do."""
    rows = numbered.select(USER, "visit_no", TIME, "items_before", F.posexplode_outer("items").alias("_i", "item"))
    place = F.col("items_before") + F.col("_i")
    return rows.groupBy(USER, "visit_no", "item").agg(
        F.count("_i").alias("n"),
        F.min(place).alias("first_place"),
        F.max(place).alias("last_place"),
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
    )


def visit_spans(rows: DataFrame, start: str = TIME, end: str = TIME) -> DataFrame:
    """One row per visit with its times and duration, from rows of the visit."""
    spans = rows.groupBy(USER, "visit_no").agg(F.min(start).alias("start_time"), F.max(end).alias("end_time"))
    return spans.withColumn("duration", F.col("end_time") - F.col("start_time"))


def site_links(url: Column, settings: Settings = DEFAULT) -> Column:
    """The pieces between the commas of ``url`` that are on the site."""
    return F.filter(F.split(url, ",", -1), lambda x: contains_text(x, settings.site))


def event_links(settings: Settings = DEFAULT) -> tuple[Column, Column]:
    """(raw_links, links) of a site event: referrer and target joined by ','
    and split at every ','; links keeps the pieces on the site."""
    raw = F.split(F.concat_ws(",", F.col(REFERRER), F.col(TARGET)), ",", -1)
    links = F.filter(raw, lambda x: contains_text(x, settings.site))
    return raw, links


def visit_summaries(numbered: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per (user, visit) without the engagement flag."""
    _, links = event_links(settings)
    grouped = numbered.groupBy(USER, "visit_no").agg(
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
        F.array_sort(F.collect_list(F.struct(F.col(TIME).alias("t"), F.col(SEQ).alias("s"), links.alias("l")))).alias(
            "_parts"
        ),
    )
    links_col = F.flatten(F.transform(F.col("_parts"), lambda p: p["l"]))
    unique = F.array_sort(F.array_distinct(F.col("links")))
    return (
        grouped.withColumn("links", links_col)
        .withColumn("duration", F.col("end_time") - F.col("start_time"))
        .withColumn("unique_links", unique)
        .withColumn("n_unique", F.size("unique_links"))
        .withColumn("first_link", F.get(F.col("links"), 0))
        .withColumn("last_link", F.get(F.col("links"), F.size("links") - 1))
        .drop("_parts")
    )


def engagement_threshold(visits: DataFrame, q: float) -> DataFrame:
    """Exact q quantile of visit duration, linearly interpolated, and n."""
    found = exact_quantiles(visits, "duration", [q])
    return found.select(F.get("quantiles", 0).alias("threshold"), F.col("n").alias("n_visits"))


def visits_with_flag(
    events: DataFrame, settings: Settings, stage: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Site events -> visits with ``high_engagement``; the per-visit table is
    stored once, then the threshold is one scalar over it."""
    base = stage(visit_summaries(visit_numbers(events, settings), settings), "visit_summaries")
    threshold = engagement_threshold(base, settings.engagement_q).select("threshold").scalar()
    return base.withColumn("high_engagement", F.coalesce(F.col("duration") >= threshold, F.lit(False)))


def visit_link_rows(numbered: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per on-site link occurrence of every visit.

    ``position`` is the link's 0-based index in the visit's link list.  Reports
    built on these rows never gather a visit's links into one value, and no
    event moves to make them.
    """
    _, links = event_links(settings)
    return numbered.select(USER, "visit_no", TIME, SEQ, "links_before", F.posexplode(links).alias("_i", "link")).select(
        USER, "visit_no", TIME, SEQ, "link", (F.col("links_before") + F.col("_i")).cast("int").alias("position")
    )


def visit_times(numbered: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per visit without its link list: times, duration, entry and
    exit link, all partially aggregated before the shuffle."""
    _, links = event_links(settings)
    events = numbered.select(USER, "visit_no", TIME, SEQ, links.alias("_links"))
    okey = F.when(F.size("_links") > 0, F.struct(TIME, SEQ))
    return (
        events.groupBy(USER, "visit_no")
        .agg(
            F.min(TIME).alias("start_time"),
            F.max(TIME).alias("end_time"),
            F.min_by(F.get("_links", F.lit(0)), okey).alias("first_link"),
            F.max_by(F.get("_links", F.size("_links") - 1), okey).alias("last_link"),
        )
        .withColumn("duration", F.col("end_time") - F.col("start_time"))
    )


def visit_items(link_rows: DataFrame, item: Column) -> DataFrame:
    """How often each visit shows each ``item`` of its links: few small rows,
    which can meet the visits however many links one of them has."""
    return link_rows.groupBy(USER, "visit_no", item.alias("item")).agg(F.count(F.lit(1)).alias("n"))
