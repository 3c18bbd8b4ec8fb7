"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a plain-window restatement of one job over the input
tables registered as views under their own names (``clickstream``,
``host_aliases``, ``search_engines``).  The tests run them in DuckDB and
compare with the Spark jobs, which compute the same results with skew-safe
scans instead of whole-user windows.
"""

from __future__ import annotations

SITE = "https://www.trips.example"
PLACEHOLDER = "https://www.this_is_an_empty_string.com"

# Valid clicks with their load position, and the arrival sessions.
_SESSIONS = f"""
raw AS (SELECT *, row_number() OVER () - 1 AS seq FROM clickstream),
valid AS (
  SELECT userid, eventtimestamp, referrerurl, targeturl, platform, seq FROM raw
  WHERE userid IS NOT NULL AND eventtimestamp IS NOT NULL AND targeturl IS NOT NULL),
c0 AS (
  SELECT userid, eventtimestamp,
         coalesce(nullif(referrerurl, ''), '{PLACEHOLDER}') AS referrerurl,
         targeturl, platform, seq FROM valid),
c1 AS (
  SELECT *, contains(targeturl, '{SITE}') AS is_arrival FROM c0
  WHERE NOT (contains(referrerurl, '{SITE}') AND contains(targeturl, '{SITE}'))),
c2 AS (
  SELECT *,
    coalesce(sum(is_arrival::INT) OVER (PARTITION BY userid ORDER BY eventtimestamp, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS session_no,
    sum(is_arrival::INT) OVER (PARTITION BY userid) AS n_arrivals
  FROM c1),
c3 AS (SELECT *, count(*) OVER (PARTITION BY userid, session_no) AS session_clicks
       FROM c2 WHERE session_no < n_arrivals),
c4 AS (SELECT * FROM c3 WHERE NOT (session_clicks = 1 AND referrerurl = '{PLACEHOLDER}')),
c5 AS (SELECT *, count(*) OVER (PARTITION BY userid) AS user_clicks FROM c4),
sessions AS (
  SELECT userid, eventtimestamp, referrerurl, targeturl, platform, seq,
         session_no::BIGINT AS session_no, is_arrival
  FROM c5 WHERE user_clicks >= 2),
gaps AS (
  SELECT *, coalesce(eventtimestamp - lag(eventtimestamp) OVER
           (PARTITION BY userid ORDER BY eventtimestamp, seq), 0)::BIGINT AS gap_seconds
  FROM sessions)
"""

ARRIVAL_SESSIONS_SQL = f"WITH {_SESSIONS} SELECT * FROM sessions"

CLICK_GAPS_SQL = f"""WITH {_SESSIONS}
SELECT seq, userid, session_no, gap_seconds, gap_seconds / 86400.0 AS gap_days FROM gaps"""

SESSION_SUMMARY_SQL = f"""WITH {_SESSIONS}
SELECT userid, session_no, count(*)::BIGINT AS n_clicks,
       min(eventtimestamp) AS start_time, max(eventtimestamp) AS end_time,
       max(eventtimestamp) - min(eventtimestamp) AS seconds_to_arrival,
       arg_min(referrerurl, (eventtimestamp, seq)) AS entry_referrer,
       arg_max(targeturl, (eventtimestamp, seq)) AS arrival_url
FROM sessions GROUP BY userid, session_no"""

# Authority of a URL: text after a '//' that starts it or follows its scheme.
_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"

_PARTS = f"""
parts AS (
  SELECT *, gap_seconds > 1800 AS is_break,
    sum((gap_seconds > 1800)::INT) OVER (PARTITION BY userid ORDER BY eventtimestamp, seq
        ROWS UNBOUNDED PRECEDING)::BIGINT AS subsession_no
  FROM gaps),
last_part AS (
  SELECT * FROM parts
  QUALIFY subsession_no = max(subsession_no) OVER (PARTITION BY userid, session_no)),
flagged AS (
  SELECT *, gap_seconds <> 0 OR coalesce(sum((gap_seconds = 0)::INT) OVER
      (PARTITION BY userid, session_no ORDER BY eventtimestamp, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS keep
  FROM last_part),
first_platform AS (
  SELECT userid, session_no, platform, min((eventtimestamp, seq)) AS first_seen
  FROM flagged WHERE platform IS NOT NULL GROUP BY ALL),
platform_lists AS (
  SELECT userid, session_no, list(platform ORDER BY first_seen) AS platforms
  FROM first_platform GROUP BY ALL),
packed AS (
  SELECT userid, session_no, max(subsession_no) AS subsession_no,
         (max(eventtimestamp) - min(eventtimestamp))::BIGINT AS duration,
         flatten(list([referrerurl, targeturl] ORDER BY eventtimestamp, seq) FILTER (WHERE keep)) AS url_list
  FROM flagged GROUP BY userid, session_no),
journeys AS (
  SELECT p.userid, p.session_no, p.subsession_no, p.duration,
         coalesce(l.platforms, []::VARCHAR[]) AS platforms, p.url_list,
         list_transform(p.url_list, lambda u: regexp_extract(u, '{_AUTHORITY}', 1)) AS host_list
  FROM packed p LEFT JOIN platform_lists l USING (userid, session_no))
"""

SUBSESSIONS_FIXED_GAP_SQL = f"""WITH {_SESSIONS}, {_PARTS}
SELECT seq, userid, session_no, is_break, subsession_no FROM parts"""

LAST_SUBSESSION_CLICKS_SQL = f"""WITH {_SESSIONS}, {_PARTS}
SELECT seq, userid, session_no, subsession_no FROM last_part"""

DROP_REDIRECTS_SQL = f"""WITH {_SESSIONS}, {_PARTS}
SELECT seq, userid, session_no, gap_seconds, keep FROM flagged"""

BUILD_JOURNEYS_FIXED_GAP_SQL = f"WITH {_SESSIONS}, {_PARTS} SELECT * FROM journeys"

# Alias rules applied in rule order; the settings table holds three rules.
_PATHS = """
rules AS (SELECT find_text, replace_text, row_number() OVER (ORDER BY rule_order) AS k FROM host_aliases),
rule_row AS (
  SELECT coalesce(max(find_text) FILTER (WHERE k = 1), '') AS f1, coalesce(max(replace_text) FILTER (WHERE k = 1), '') AS r1,
         coalesce(max(find_text) FILTER (WHERE k = 2), '') AS f2, coalesce(max(replace_text) FILTER (WHERE k = 2), '') AS r2,
         coalesce(max(find_text) FILTER (WHERE k = 3), '') AS f3, coalesce(max(replace_text) FILTER (WHERE k = 3), '') AS r3
  FROM rules),
cleaned AS (
  SELECT userid, session_no, url_list, duration, platforms,
    list_transform(
      list_filter(host_list, lambda h: h <> 'www.this_is_an_empty_string.com'),
      lambda h: replace(replace(replace(h, f1, r1), f2, r2), f3, r3)) AS hosts
  FROM journeys, rule_row),
paths AS (
  SELECT userid, session_no, url_list, duration, platforms,
         list_filter(hosts, lambda x, i: i = 1 OR x <> hosts[i - 1]) AS path
  FROM cleaned),
named AS (SELECT *, array_to_string(path, ' > ') AS path_text FROM paths)
"""

JOURNEY_PATHS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}
SELECT userid, session_no, path, path_text FROM named"""

TOP_PATHS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS},
counted AS (
  SELECT path, any_value(path_text) AS path_text, count(*)::BIGINT AS journeys,
         100.0 * count(*) / (SELECT count(*) FROM named) AS percent
  FROM named GROUP BY path)
SELECT row_number() OVER (ORDER BY journeys DESC, path_text)::INT AS rank, path, path_text, journeys, percent
FROM counted ORDER BY journeys DESC, path_text LIMIT 5"""

PATH_TRANSITIONS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS},
pairs AS (
  SELECT userid, session_no, path[i] AS from_host, path[i + 1] AS to_host
  FROM named, range(1, len(path)) t(i)),
counted AS (
  SELECT from_host, to_host, count(*)::BIGINT AS transitions,
         count(DISTINCT (userid, session_no))::BIGINT AS journeys
  FROM pairs GROUP BY ALL)
SELECT *, transitions / (SELECT sum(transitions) FROM counted) AS share FROM counted"""

JOURNEY_LENGTH_DISTRIBUTION_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}
SELECT len(path)::INT AS path_length, len(url_list)::INT AS list_length, count(*)::BIGINT AS journeys,
       100.0 * count(*) / (SELECT count(*) FROM named) AS percent
FROM named GROUP BY ALL"""

JOURNEY_DURATION_QUANTILES_SQL = f"""WITH {_SESSIONS}, {_PARTS}
SELECT 0.5::DOUBLE AS q, quantile_cont(duration, 0.5) AS value, count(*)::BIGINT AS n FROM journeys
UNION ALL SELECT 0.9::DOUBLE, quantile_cont(duration, 0.9), count(*)::BIGINT FROM journeys
UNION ALL SELECT 0.99::DOUBLE, quantile_cont(duration, 0.99), count(*)::BIGINT FROM journeys"""

# Site events and visits.
_VISITS = f"""
raw AS (SELECT *, row_number() OVER () - 1 AS seq FROM clickstream),
valid AS (
  SELECT userid, eventtimestamp, referrerurl, targeturl, platform, seq FROM raw
  WHERE userid IS NOT NULL AND eventtimestamp IS NOT NULL AND targeturl IS NOT NULL),
n0 AS (
  SELECT *, lag(targeturl) OVER w AS prev_target, lead(referrerurl) OVER w AS next_ref,
         lead(seq) OVER w AS next_seq
  FROM valid WINDOW w AS (PARTITION BY userid ORDER BY eventtimestamp, seq)),
n1 AS (
  SELECT *,
    coalesce(CASE WHEN referrerurl = '' THEN prev_target ELSE referrerurl END, '{PLACEHOLDER}') AS filled,
    CASE WHEN next_seq IS NULL THEN NULL
         ELSE coalesce(CASE WHEN next_ref = '' THEN targeturl ELSE next_ref END, '{PLACEHOLDER}') END AS next_filled
  FROM n0),
n2 AS (
  SELECT *,
    coalesce(contains(prev_target, '{SITE}'), false) AS p,
    coalesce(contains(filled, '{SITE}'), false) AS r,
    coalesce(contains(targeturl, '{SITE}'), false) AS t,
    coalesce(contains(next_filled, '{SITE}'), false) AS n
  FROM n1),
events AS (
  SELECT userid, eventtimestamp, filled AS referrerurl, targeturl, platform, seq,
    CASE WHEN t AND p AND r THEN (CASE WHEN n THEN 'during' ELSE 'end' END)
         WHEN t THEN (CASE WHEN n THEN 'init' ELSE 'init-end' END)
         WHEN p AND r THEN 'end' END AS state
  FROM n2),
site_events AS (SELECT * FROM events WHERE state IS NOT NULL),
numbered AS (
  SELECT *, sum((state LIKE 'init%')::INT) OVER (PARTITION BY userid ORDER BY eventtimestamp, seq
           ROWS UNBOUNDED PRECEDING)::BIGINT AS visit_no,
         list_filter(string_split(concat_ws(',', referrerurl, targeturl), ','), lambda x: contains(x, '{SITE}')) AS ev_links
  FROM site_events),
visit_base AS (
  SELECT userid, visit_no, min(eventtimestamp) AS start_time, max(eventtimestamp) AS end_time,
         (max(eventtimestamp) - min(eventtimestamp))::BIGINT AS duration,
         flatten(list(ev_links ORDER BY eventtimestamp, seq)) AS links
  FROM numbered GROUP BY userid, visit_no),
visits AS (
  SELECT userid, visit_no, start_time, end_time, duration, links,
         list_sort(list_distinct(links)) AS unique_links,
         len(list_distinct(links))::INT AS n_unique,
         links[1] AS first_link, links[-1] AS last_link,
         duration >= (SELECT quantile_cont(duration, 0.9) FROM visit_base) AS high_engagement
  FROM visit_base)
"""

BUILD_SITE_EVENTS_SQL = f"WITH {_VISITS} SELECT * FROM site_events"

VISIT_NUMBERS_SQL = f"WITH {_VISITS} SELECT seq, userid, state, visit_no FROM numbered"

BUILD_VISITS_SQL = f"WITH {_VISITS} SELECT * FROM visits"

ENGAGEMENT_THRESHOLD_SQL = f"""WITH {_VISITS}
SELECT quantile_cont(duration, 0.9) AS threshold, count(*)::BIGINT AS n_visits FROM visits"""

_SECTION = "lower(split_part(regexp_replace(regexp_extract({u}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '-', 1))"

DROP_OFF_SECTIONS_SQL = f"""WITH {_VISITS},
sections AS (SELECT {_SECTION.format(u='last_link')} AS section FROM visits WHERE last_link IS NOT NULL),
counted AS (SELECT section, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM sections) AS percent
            FROM sections GROUP BY section)
SELECT row_number() OVER (ORDER BY n DESC, section)::INT AS rank, section, n, percent
FROM counted ORDER BY n DESC, section LIMIT 10"""

ENGAGEMENT_SECTIONS_SQL = f"""WITH {_VISITS},
links AS (SELECT unnest(links) AS link FROM visits WHERE high_engagement),
sections AS (SELECT replace({_SECTION.format(u='link')}, '.html', '') AS section FROM links),
counted AS (SELECT section, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM sections) AS percent
            FROM sections GROUP BY section)
SELECT row_number() OVER (ORDER BY n DESC, section)::INT AS rank, section, n, percent
FROM counted ORDER BY n DESC, section LIMIT 10"""

VISIT_RETURN_GAPS_SQL = f"""WITH {_VISITS}
SELECT userid, visit_no, start_time - lag(end_time) OVER (PARTITION BY userid ORDER BY visit_no) AS gap_seconds
FROM visits QUALIFY gap_seconds IS NOT NULL"""

# Loading.
LOAD_CLICKS_SQL = """
SELECT userid, eventtimestamp, referrerurl, targeturl, platform, seq
FROM (SELECT *, row_number() OVER () - 1 AS seq FROM clickstream)
WHERE userid IS NOT NULL AND eventtimestamp IS NOT NULL AND targeturl IS NOT NULL"""

QUARANTINE_CLICKS_SQL = """
SELECT seq, userid, eventtimestamp, referrerurl, targeturl, platform,
  CASE WHEN userid IS NULL THEN 'null_userid' WHEN eventtimestamp IS NULL THEN 'null_eventtimestamp'
       ELSE 'null_targeturl' END AS reason
FROM (SELECT *, row_number() OVER () - 1 AS seq FROM clickstream)
WHERE userid IS NULL OR eventtimestamp IS NULL OR targeturl IS NULL"""

DEDUPE_CLICKS_SQL = f"""
SELECT min(seq) AS seq, userid, eventtimestamp, referrerurl, targeturl, platform, count(*)::BIGINT AS copies
FROM ({LOAD_CLICKS_SQL}) GROUP BY ALL"""

MERGE_LATE_CLICKS_SQL = """
WITH t AS (
  SELECT userid, eventtimestamp, referrerurl, targeturl, platform FROM clickstream
  WHERE userid IS NOT NULL AND eventtimestamp IS NOT NULL AND targeturl IS NOT NULL),
s AS (
  SELECT userid, eventtimestamp, referrerurl, targeturl, platform, deliveredat FROM late_clicks
  WHERE userid IS NOT NULL AND eventtimestamp IS NOT NULL AND targeturl IS NOT NULL),
u AS (
  SELECT *, true AS in_t, NULL::TIMESTAMPTZ AS d FROM t
  UNION ALL SELECT userid, eventtimestamp, referrerurl, targeturl, platform, false, deliveredat FROM s)
SELECT userid, eventtimestamp, referrerurl, targeturl, platform, NOT bool_or(in_t) AS from_late,
       CASE WHEN bool_or(in_t) THEN NULL ELSE min(d) END AS first_delivered
FROM u GROUP BY userid, eventtimestamp, referrerurl, targeturl, platform"""

URL_PARTS_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER () - 1 AS seq FROM clickstream)
           WHERE userid IS NOT NULL AND eventtimestamp IS NOT NULL AND targeturl IS NOT NULL)
SELECT seq,
  regexp_extract(referrerurl, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://([^/?#]*))?', 1) AS ref_host,
  regexp_replace(regexp_extract(referrerurl, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS ref_path,
  regexp_extract(referrerurl, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?[^?#]*(?:[?]([^#]*))?', 1) AS ref_query,
  regexp_extract(targeturl, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://([^/?#]*))?', 1) AS target_host,
  regexp_replace(regexp_extract(targeturl, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS target_path,
  regexp_extract(targeturl, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?[^?#]*(?:[?]([^#]*))?', 1) AS target_query
FROM v"""

# Search terms of a URL for a prefix, as DuckDB text.
_QUERY = "regexp_extract({u}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?[^?#]*(?:[?]([^#]*))?', 1)"
_TERMS = (
    "string_split(lower(replace(coalesce(list_filter(string_split(" + _QUERY + ", '&'), "
    "lambda s: starts_with(s, {p}))[1], ''), {p}, '')), '+')"
)
_AUTH = "regexp_extract({u}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://([^/?#]*))?', 1)"
_ALIASED = "replace(replace(replace({x}, f1, r1), f2, r2), f3, r3)"
_RULE_ROW = """
rules AS (SELECT find_text, replace_text, row_number() OVER (ORDER BY rule_order) AS k FROM host_aliases),
rule_row AS (
  SELECT coalesce(max(find_text) FILTER (WHERE k = 1), '') AS f1, coalesce(max(replace_text) FILTER (WHERE k = 1), '') AS r1,
         coalesce(max(find_text) FILTER (WHERE k = 2), '') AS f2, coalesce(max(replace_text) FILTER (WHERE k = 2), '') AS r2,
         coalesce(max(find_text) FILTER (WHERE k = 3), '') AS f3, coalesce(max(replace_text) FILTER (WHERE k = 3), '') AS r3
  FROM rules)
"""
_MAIN = "(SELECT engine_host FROM search_engines WHERE engine_order = 1)"
_MAIN_P = "(SELECT query_prefix FROM search_engines WHERE engine_order = 1)"

CANONICAL_HOSTS_SQL = f"""WITH {_RULE_ROW},
v AS (SELECT * FROM ({LOAD_CLICKS_SQL}))
SELECT seq, {_AUTH.format(u='targeturl')} AS target_host,
       {_ALIASED.format(x=_AUTH.format(u='targeturl'))} AS canonical_host
FROM v, rule_row"""

SEARCH_TERMS_SQL = f"""WITH {_RULE_ROW},
v AS (SELECT * FROM ({LOAD_CLICKS_SQL}))
SELECT seq, e.engine_host, {_TERMS.format(u='targeturl', p='e.query_prefix')} AS terms
FROM v, rule_row, search_engines e
WHERE contains({_ALIASED.format(x='targeturl')}, e.engine_host)"""

PATH_TOKENS_SQL = f"""WITH v AS (SELECT * FROM ({LOAD_CLICKS_SQL}))
SELECT seq, string_split(lower(replace(replace(regexp_replace(regexp_extract(targeturl,
  '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '.html', ''), '/', '')), '-') AS tokens
FROM v WHERE contains(targeturl, '{SITE}')"""

HOST_TRANSITIONS_SQL = f"""WITH {_RULE_ROW},
v AS (SELECT * FROM ({LOAD_CLICKS_SQL}))
SELECT {_ALIASED.format(x=_AUTH.format(u='referrerurl'))} AS from_host,
       {_ALIASED.format(x=_AUTH.format(u='targeturl'))} AS to_host,
       count(*)::BIGINT AS clicks, count(DISTINCT userid)::BIGINT AS users
FROM v, rule_row GROUP BY ALL"""

ARRIVAL_SOURCES_SQL = f"""WITH {_SESSIONS}, {_RULE_ROW},
a AS (SELECT {_ALIASED.format(x=_AUTH.format(u='referrerurl'))} AS source_host FROM sessions, rule_row WHERE is_arrival)
SELECT source_host, count(*)::BIGINT AS arrivals, 100.0 * count(*) / (SELECT count(*) FROM a) AS percent
FROM a GROUP BY source_host"""

_TOP1 = "(SELECT path FROM (SELECT path, any_value(path_text) AS t, count(*) AS c FROM named GROUP BY path) ORDER BY c DESC, t LIMIT 1)"
_TOPK = "(SELECT path FROM (SELECT path, any_value(path_text) AS t, count(*) AS c FROM named GROUP BY path) ORDER BY c DESC, t LIMIT {k})"

TOP_PATH_JOURNEYS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}
SELECT userid, session_no, path_text, url_list FROM named WHERE path = {_TOP1}"""

RELEVANT_HOSTS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}
SELECT DISTINCT unnest(path) AS host FROM {_TOPK.format(k=10)}"""

LONGEST_JOURNEYS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}
SELECT 1 AS rank, userid, session_no, len(path)::INT AS path_length, path_text, duration, url_list
FROM named ORDER BY len(path) DESC, userid, session_no LIMIT 1"""

_STEPS = f"""
longest AS (SELECT url_list FROM named ORDER BY len(path) DESC, userid, session_no LIMIT 1),
hosts AS (SELECT DISTINCT unnest(path) AS host FROM {_TOPK.format(k=10)}),
steps AS (SELECT (i - 1)::INT AS position, url_list[i] AS url FROM longest, range(1, len(url_list) + 1) t(i)),
matched AS (SELECT position, url, host FROM steps, hosts, rule_row WHERE contains({_ALIASED.format(x='url')}, host)),
keyed AS (SELECT *, min(host) OVER (PARTITION BY position) AS key FROM matched),
annotated AS (
  SELECT k.position, k.url, k.key,
         CASE WHEN e.engine_host IS NOT NULL THEN {_TERMS.format(u='k.url', p='e.query_prefix')} END AS additional_info
  FROM keyed k LEFT JOIN search_engines e ON e.engine_host = k.key)
"""

LONGEST_JOURNEY_STEPS_SQL = f"WITH {_SESSIONS}, {_PARTS}, {_PATHS}, {_STEPS} SELECT * FROM annotated"

STEP_HOST_COUNTS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}, {_STEPS}
SELECT key, count(*)::BIGINT AS n FROM annotated GROUP BY key"""

LAST_STEPS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}, {_STEPS},
one AS (SELECT position, url, key, additional_info FROM annotated)
SELECT row_number() OVER (ORDER BY position DESC)::INT AS rank, position, url, key, additional_info
FROM one ORDER BY position DESC LIMIT 5"""

TOP_PATHS_BY_PLATFORM_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS},
per AS (SELECT unnest(CASE WHEN len(platforms) = 0 THEN [NULL::VARCHAR] ELSE list_distinct(platforms) END) AS platform,
               path, path_text FROM named),
counted AS (SELECT platform, path, any_value(path_text) AS path_text, count(*)::BIGINT AS journeys FROM per GROUP BY platform, path),
ranked AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY journeys DESC, path_text)::INT AS rank,
                  100.0 * journeys / sum(journeys) OVER (PARTITION BY platform) AS percent FROM counted)
SELECT platform, rank, path_text, journeys, percent FROM ranked WHERE rank <= 5"""

WEEKLY_TOP_PATHS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS},
arrival AS (SELECT userid, session_no, max(eventtimestamp) AS t FROM sessions GROUP BY ALL),
per AS (SELECT DATE '1970-01-01' + (t // 86400 - ((t // 86400 + 3) % 7))::INT AS week, path, path_text
        FROM named JOIN arrival USING (userid, session_no)),
counted AS (SELECT week, path, any_value(path_text) AS path_text, count(*)::BIGINT AS journeys FROM per GROUP BY week, path),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY journeys DESC, path_text)::INT AS rank,
                  100.0 * journeys / sum(journeys) OVER (PARTITION BY week) AS percent FROM counted)
SELECT week, rank, path_text, journeys, percent FROM ranked WHERE rank <= 5"""

SEARCH_ARRIVAL_SHARE_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS},
used AS (SELECT e.engine_host, count(n.path) FILTER (WHERE list_contains(n.path, e.engine_host))::BIGINT AS journeys
         FROM search_engines e, named n GROUP BY e.engine_host),
none AS (SELECT NULL::VARCHAR AS engine_host, count(*)::BIGINT AS journeys FROM named n
         WHERE NOT EXISTS (SELECT 1 FROM search_engines e WHERE list_contains(n.path, e.engine_host)))
SELECT engine_host, journeys, 100.0 * journeys / (SELECT count(*) FROM named) AS percent
FROM (SELECT * FROM used UNION ALL SELECT * FROM none)"""

_SEARCHES = f"""
searched AS (
  SELECT userid, session_no, path, path_text,
         list_transform(list_filter(url_list, lambda u: contains(u, me.h)), lambda u: {_TERMS.format(u='u', p='me.p')}) AS searches
  FROM named, (SELECT {_MAIN} AS h, {_MAIN_P} AS p) me)
"""

JOURNEY_SEARCHES_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}, {_SEARCHES}
SELECT userid, session_no, searches FROM searched"""

_TOP_QUERIES = f"""
top_queries AS (
  SELECT unnest(searches) AS terms FROM searched WHERE path = {_TOP1}),
texts AS (SELECT terms, array_to_string(terms, ' ') AS query FROM top_queries)
"""

TOP_SEARCH_QUERIES_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}, {_SEARCHES}, {_TOP_QUERIES},
counted AS (SELECT query, count(*)::BIGINT AS n FROM texts GROUP BY query)
SELECT row_number() OVER (ORDER BY n DESC, query)::INT AS rank, query, n FROM counted ORDER BY n DESC, query LIMIT 10"""

TOP_SEARCH_WORDS_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS}, {_SEARCHES}, {_TOP_QUERIES},
words AS (SELECT unnest(terms) AS word FROM texts),
counted AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM counted ORDER BY n DESC, word LIMIT 20"""

SEARCH_QUERIES_BY_ENGINE_SQL = f"""WITH {_SESSIONS}, {_PARTS},
urls AS (SELECT unnest(url_list) AS u FROM journeys),
q AS (SELECT e.engine_host, array_to_string({_TERMS.format(u='u', p='e.query_prefix')}, ' ') AS query
      FROM urls, search_engines e WHERE contains(u, e.engine_host)),
counted AS (SELECT engine_host, query, count(*)::BIGINT AS n FROM q GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY engine_host ORDER BY n DESC, query)::INT AS rank FROM counted)
SELECT engine_host, rank, query, n FROM ranked WHERE rank <= 10"""

CLICK_LINKS_SQL = f"""WITH {_VISITS}
SELECT seq, string_split(concat_ws(',', referrerurl, targeturl), ',') AS raw_links,
       list_filter(string_split(concat_ws(',', referrerurl, targeturl), ','), lambda x: contains(x, '{SITE}')) AS links
FROM site_events"""

HIGH_ENGAGEMENT_VISITS_SQL = f"""WITH {_VISITS}
SELECT userid, visit_no, duration, links FROM visits WHERE high_engagement"""

PAGE_SECTIONS_SQL = f"""WITH {_VISITS},
l AS (SELECT userid, visit_no, (i - 1)::INT AS position, links[i] AS link FROM visits, range(1, len(links) + 1) t(i))
SELECT userid, visit_no, position, link, {_SECTION.format(u='link')} AS section,
       replace({_SECTION.format(u='link')}, '.html', '') AS section_no_html FROM l"""

ENTRY_SECTIONS_SQL = f"""WITH {_VISITS},
sections AS (SELECT {_SECTION.format(u='first_link')} AS section FROM visits WHERE first_link IS NOT NULL),
counted AS (SELECT section, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM sections) AS percent
            FROM sections GROUP BY section)
SELECT row_number() OVER (ORDER BY n DESC, section)::INT AS rank, section, n, percent
FROM counted ORDER BY n DESC, section LIMIT 10"""

SECTION_EXIT_RATES_SQL = f"""WITH {_VISITS},
shown AS (SELECT DISTINCT userid, visit_no, {_SECTION.format(u='link')} AS section
          FROM (SELECT userid, visit_no, unnest(links) AS link FROM visits)),
w AS (SELECT section, count(*)::BIGINT AS visits_with FROM shown GROUP BY section),
x AS (SELECT {_SECTION.format(u='last_link')} AS section, count(*)::BIGINT AS exits FROM visits
      WHERE last_link IS NOT NULL GROUP BY 1)
SELECT section, visits_with, coalesce(exits, 0)::BIGINT AS exits, coalesce(exits, 0) / visits_with AS exit_rate
FROM w LEFT JOIN x USING (section)"""

DAILY_ARRIVALS_SQL = f"""WITH {_SESSIONS}, {_VISITS.replace('raw AS', 'raw2 AS').replace('FROM raw', 'FROM raw2').replace('valid AS', 'valid2 AS').replace('FROM valid', 'FROM valid2')},
a AS (SELECT DATE '1970-01-01' + (eventtimestamp // 86400)::INT AS day, count(*)::BIGINT AS arrivals,
             count(DISTINCT userid)::BIGINT AS arriving_users FROM sessions WHERE is_arrival GROUP BY 1),
s AS (SELECT DATE '1970-01-01' + (start_time // 86400)::INT AS day, count(*)::BIGINT AS visits_started FROM visits GROUP BY 1)
SELECT coalesce(a.day, s.day) AS day, coalesce(arrivals, 0)::BIGINT AS arrivals,
       coalesce(arriving_users, 0)::BIGINT AS arriving_users, coalesce(visits_started, 0)::BIGINT AS visits_started
FROM a FULL JOIN s ON a.day = s.day"""

HOURLY_VISIT_PROFILE_SQL = f"""WITH {_VISITS}
SELECT (((start_time // 86400) + 3) % 7 + 1)::INT AS weekday, ((start_time % 86400) // 3600)::INT AS hour,
       count(*)::BIGINT AS visits, avg(duration)::DOUBLE AS mean_duration, avg(high_engagement::INT)::DOUBLE AS high_share
FROM visits GROUP BY ALL"""

PLATFORM_ENGAGEMENT_SQL = f"""WITH {_VISITS},
vp AS (SELECT DISTINCT userid, visit_no, platform FROM numbered)
SELECT vp.platform, count(*)::BIGINT AS visits, avg(v.duration)::DOUBLE AS mean_duration,
       avg(v.high_engagement::INT)::DOUBLE AS high_share
FROM vp JOIN visits v USING (userid, visit_no) GROUP BY vp.platform"""


def _parts_for(limit: int, name: str) -> str:
    """Journeys and paths of one fixed gap limit, under CTE names ending in ``name``."""
    return f"""
parts_{name} AS (
  SELECT *, sum((gap_seconds > {limit})::INT) OVER (PARTITION BY userid ORDER BY eventtimestamp, seq
        ROWS UNBOUNDED PRECEDING) AS sub FROM gaps),
last_{name} AS (SELECT * FROM parts_{name} QUALIFY sub = max(sub) OVER (PARTITION BY userid, session_no)),
flag_{name} AS (
  SELECT *, gap_seconds <> 0 OR coalesce(sum((gap_seconds = 0)::INT) OVER
      (PARTITION BY userid, session_no ORDER BY eventtimestamp, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS keep FROM last_{name}),
hosts_{name} AS (
  SELECT userid, session_no,
    list_transform(list_filter(list_transform(
      flatten(list([referrerurl, targeturl] ORDER BY eventtimestamp, seq) FILTER (WHERE keep)),
      lambda u: regexp_extract(u, '{_AUTHORITY}', 1)), lambda h: h <> 'www.this_is_an_empty_string.com'),
      lambda h: replace(replace(replace(h, f1, r1), f2, r2), f3, r3)) AS hosts
  FROM flag_{name}, rule_row GROUP BY userid, session_no, f1, r1, f2, r2, f3, r3),
path_{name} AS (
  SELECT userid, session_no, list_filter(hosts, lambda x, i: i = 1 OR x <> hosts[i - 1]) AS path,
         array_to_string(list_filter(hosts, lambda x, i: i = 1 OR x <> hosts[i - 1]), ' > ') AS path_text
  FROM hosts_{name})
"""


_LIMITS = (900, 1800, 3600, 86400)
_WHOLE_SESSION = 10**15  # a limit no gap exceeds: the whole session is one journey

SPLIT_RULE_COMPARISON_SQL = (
    f"WITH {_SESSIONS}, {_RULE_ROW}, "
    + ", ".join(_parts_for(g, str(g)) for g in (*_LIMITS, _WHOLE_SESSION))
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT {g}::BIGINT AS gap_limit, count(*)::BIGINT AS journeys, avg(len(p.path))::DOUBLE AS mean_path_length,
       count(*) FILTER (WHERE p.path_text IS DISTINCT FROM w.path_text)::BIGINT AS changed,
       (SELECT path_text FROM (SELECT path, any_value(path_text) AS path_text, count(*) AS c FROM path_{g} GROUP BY path)
        ORDER BY c DESC, path_text LIMIT 1) AS top_path_text
FROM path_{g} p LEFT JOIN path_{_WHOLE_SESSION} w USING (userid, session_no)"""
        for g in _LIMITS
    )
)

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {_SESSIONS}, {_PARTS},
{_VISITS.replace('raw AS', 'raw2 AS').replace('FROM raw', 'FROM raw2').replace('valid AS', 'valid2 AS').replace('FROM valid', 'FROM valid2')},
c AS (SELECT userid, count(*)::BIGINT AS clicks, min(eventtimestamp) AS first_time, max(eventtimestamp) AS last_time
      FROM valid GROUP BY userid),
a AS (SELECT userid, count(*)::BIGINT AS arrivals FROM sessions WHERE is_arrival GROUP BY userid),
j AS (SELECT userid, count(*)::BIGINT AS journeys FROM journeys GROUP BY userid),
v AS (SELECT userid, count(*)::BIGINT AS visits, sum(duration)::BIGINT AS site_seconds FROM visits GROUP BY userid)
SELECT c.userid, clicks, coalesce(arrivals, 0)::BIGINT AS arrivals, coalesce(journeys, 0)::BIGINT AS journeys,
       coalesce(visits, 0)::BIGINT AS visits, coalesce(site_seconds, 0)::BIGINT AS site_seconds, first_time, last_time
FROM c LEFT JOIN a USING (userid) LEFT JOIN j USING (userid) LEFT JOIN v USING (userid)"""

SOURCE_ATTRIBUTION_SQL = f"""WITH {_SESSIONS}, {_PARTS}, {_PATHS},
touched AS (
  SELECT userid, session_no, list_filter(path, lambda h: NOT contains(h, 'www.trips.example')) AS touches FROM named),
credits AS (
  SELECT userid, session_no, touches[i] AS host, (i = 1)::INT AS first_touch, (i = len(touches))::INT AS last_touch,
         1.0::DOUBLE / len(touches) AS part
  FROM touched, range(1, len(touches) + 1) t(i)
  UNION ALL SELECT userid, session_no, NULL, 1, 1, 1.0 FROM touched WHERE len(touches) = 0)
SELECT host, count(DISTINCT (userid, session_no))::BIGINT AS journeys, sum(first_touch)::BIGINT AS first_touch,
       sum(last_touch)::BIGINT AS last_touch, sum(part) AS equal_share
FROM credits GROUP BY host"""

JOURNEY_FUNNEL_SQL = f"""WITH {_SESSIONS},
marked AS (
  SELECT *, coalesce(lag(is_arrival) OVER w OR eventtimestamp - lag(eventtimestamp) OVER w > 1800, true) AS starts
  FROM c1 WINDOW w AS (PARTITION BY userid ORDER BY eventtimestamp, seq)),
pieces AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY userid ORDER BY eventtimestamp, seq ROWS UNBOUNDED PRECEDING) AS piece
  FROM marked),
browsing AS (
  SELECT userid, piece, count(*) FILTER (WHERE NOT is_arrival) AS steps, bool_or(is_arrival) AS arrived
  FROM pieces GROUP BY userid, piece
  HAVING NOT (count(*) = 1 AND bool_or(is_arrival) AND max(referrerurl) = '{PLACEHOLDER}'))
SELECT step::INT AS step, count(*) FILTER (WHERE steps >= step)::BIGINT AS reached,
       count(*) FILTER (WHERE steps >= step) / (SELECT count(*) FROM browsing) AS reached_share,
       count(*) FILTER (WHERE steps = step AND arrived)::BIGINT AS arrived,
       count(*) FILTER (WHERE steps = step AND NOT arrived)::BIGINT AS abandoned
FROM range(0, (SELECT max(steps) + 1 FROM browsing)) r(step), browsing GROUP BY step"""

RETENTION_COHORTS_SQL = f"""WITH {_VISITS},
weeks AS (SELECT DISTINCT userid, date_trunc('week', make_timestamp(start_time * 1000000))::DATE AS week FROM visits),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY userid) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT userid)::BIGINT AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_after, any_value(cohort_users) AS cohort_users,
       count(*)::BIGINT AS active_users, count(*) / any_value(cohort_users) AS retention
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""

ENGAGEMENT_FACTORS_SQL = f"""WITH {_VISITS}, {_RULE_ROW},
came AS (SELECT userid, visit_no, arg_min(referrerurl, (eventtimestamp, seq)) AS came_from FROM numbered GROUP BY ALL),
features AS (
  SELECT DISTINCT userid, visit_no, high_engagement, 'section' AS feature,
         replace({_SECTION.format(u='link')}, '.html', '') AS value
  FROM (SELECT *, unnest(links) AS link FROM visits)
  UNION ALL
  SELECT userid, visit_no, high_engagement, 'entry_section', replace({_SECTION.format(u='first_link')}, '.html', '') FROM visits
  UNION ALL
  SELECT userid, visit_no, high_engagement, 'source_host', {_ALIASED.format(x=_AUTH.format(u='came_from'))}
  FROM visits JOIN came USING (userid, visit_no), rule_row)
SELECT feature, value, count(*)::BIGINT AS visits, count(*) FILTER (WHERE high_engagement)::BIGINT AS high_visits,
       avg(high_engagement::INT) AS high_share,
       avg(high_engagement::INT) / (SELECT avg(high_engagement::INT) FROM visits) AS lift
FROM features GROUP BY feature, value"""

VISIT_SECTION_PATHS_SQL = f"""WITH {_VISITS},
sections AS (SELECT list_transform(links, lambda u: replace({_SECTION.format(u='u')}, '.html', '')) AS s FROM visits),
paths AS (SELECT list_filter(s, lambda x, i: i = 1 OR x <> s[i - 1]) AS path FROM sections),
counted AS (SELECT path, array_to_string(path, ' > ') AS path_text, count(*)::BIGINT AS visits,
                   100.0 * count(*) / (SELECT count(*) FROM paths) AS percent FROM paths GROUP BY path)
SELECT row_number() OVER (ORDER BY visits DESC, path_text)::INT AS rank, path, path_text, visits, percent
FROM counted ORDER BY visits DESC, path_text LIMIT 5"""

SEARCH_LANDINGS_SQL = f"""WITH {_SESSIONS}, {_PARTS},
urls AS (SELECT userid, session_no, unnest(url_list) AS u FROM journeys),
terms AS (
  SELECT userid, session_no, unnest({_TERMS.format(u='u', p='e.query_prefix')}) AS word
  FROM urls JOIN search_engines e ON contains(u, e.engine_host)),
words AS (SELECT DISTINCT * FROM terms WHERE word <> ''),
landed AS (SELECT userid, session_no, replace({_SECTION.format(u='targeturl')}, '.html', '') AS section FROM sessions WHERE is_arrival),
both_known AS (SELECT * FROM words JOIN landed USING (userid, session_no)),
by_section AS (SELECT section, count(DISTINCT (userid, session_no)) AS landed FROM both_known GROUP BY section),
by_word AS (SELECT word, count(*) AS with_word FROM words GROUP BY word)
SELECT section, word, count(*)::BIGINT AS journeys,
       (count(*) / any_value(landed)) / (any_value(with_word) / (SELECT sum(landed) FROM by_section)) AS lift
FROM both_known JOIN by_section USING (section) JOIN by_word USING (word) GROUP BY section, word"""
