"""Jobs against plain-window DuckDB restatements of what they compute."""

import pytest

from clicktrail.plans import journeys, load, paths, reference_sql as R, search, visits
from tests.compare import assert_same

CASES = [
    ("load_clicks", load.load_clicks, R.LOAD_CLICKS_SQL),
    ("quarantine_clicks", load.quarantine_clicks, R.QUARANTINE_CLICKS_SQL),
    ("dedupe_clicks", load.dedupe_clicks, R.DEDUPE_CLICKS_SQL),
    ("merge_late_clicks", load.merge_late_clicks, R.MERGE_LATE_CLICKS_SQL),
    ("url_parts", journeys.url_parts, R.URL_PARTS_SQL),
    ("arrival_sessions", journeys.arrival_sessions, R.ARRIVAL_SESSIONS_SQL),
    ("session_summary", journeys.session_summary, R.SESSION_SUMMARY_SQL),
    ("click_gaps", journeys.click_gaps, R.CLICK_GAPS_SQL),
    ("subsessions_fixed_gap", journeys.subsessions_fixed_gap, R.SUBSESSIONS_FIXED_GAP_SQL),
    ("last_subsession_clicks", journeys.last_subsession_clicks, R.LAST_SUBSESSION_CLICKS_SQL),
    ("drop_redirects", journeys.drop_redirects, R.DROP_REDIRECTS_SQL),
    ("build_journeys_fixed_gap", journeys.build_journeys_fixed_gap, R.BUILD_JOURNEYS_FIXED_GAP_SQL),
    ("journey_paths", journeys.journey_paths, R.JOURNEY_PATHS_SQL),
    ("top_paths", paths.top_paths, R.TOP_PATHS_SQL),
    ("path_transitions", paths.path_transitions, R.PATH_TRANSITIONS_SQL),
    ("journey_length_distribution", paths.journey_length_distribution, R.JOURNEY_LENGTH_DISTRIBUTION_SQL),
    ("journey_duration_quantiles", paths.journey_duration_quantiles, R.JOURNEY_DURATION_QUANTILES_SQL),
    ("build_site_events", visits.build_site_events, R.BUILD_SITE_EVENTS_SQL),
    ("visit_numbers", visits.visit_numbers, R.VISIT_NUMBERS_SQL),
    ("build_visits", visits.build_visits, R.BUILD_VISITS_SQL),
    ("engagement_threshold", visits.engagement_threshold, R.ENGAGEMENT_THRESHOLD_SQL),
    ("drop_off_sections", visits.drop_off_sections, R.DROP_OFF_SECTIONS_SQL),
    ("engagement_sections", visits.engagement_sections, R.ENGAGEMENT_SECTIONS_SQL),
    ("visit_return_gaps", visits.visit_return_gaps, R.VISIT_RETURN_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


MORE = [
    ("canonical_hosts", journeys.canonical_hosts, R.CANONICAL_HOSTS_SQL),
    ("search_terms", search.search_terms_table, R.SEARCH_TERMS_SQL),
    ("path_tokens", search.path_tokens, R.PATH_TOKENS_SQL),
    ("host_transitions", paths.host_transitions, R.HOST_TRANSITIONS_SQL),
    ("arrival_sources", paths.arrival_sources, R.ARRIVAL_SOURCES_SQL),
    ("top_path_journeys", paths.top_path_journeys, R.TOP_PATH_JOURNEYS_SQL),
    ("relevant_hosts", paths.relevant_hosts, R.RELEVANT_HOSTS_SQL),
    ("longest_journeys", paths.longest_journeys, R.LONGEST_JOURNEYS_SQL),
    ("longest_journey_steps", paths.longest_journey_steps, R.LONGEST_JOURNEY_STEPS_SQL),
    ("step_host_counts", paths.step_host_counts, R.STEP_HOST_COUNTS_SQL),
    ("last_steps", paths.last_steps, R.LAST_STEPS_SQL),
    ("top_paths_by_platform", paths.top_paths_by_platform, R.TOP_PATHS_BY_PLATFORM_SQL),
    ("weekly_top_paths", paths.weekly_top_paths, R.WEEKLY_TOP_PATHS_SQL),
    ("search_arrival_share", paths.search_arrival_share, R.SEARCH_ARRIVAL_SHARE_SQL),
    ("journey_searches", search.journey_searches, R.JOURNEY_SEARCHES_SQL),
    ("top_search_queries", search.top_search_queries, R.TOP_SEARCH_QUERIES_SQL),
    ("top_search_words", search.top_search_words, R.TOP_SEARCH_WORDS_SQL),
    ("search_queries_by_engine", search.search_queries_by_engine, R.SEARCH_QUERIES_BY_ENGINE_SQL),
    ("click_links", visits.click_links, R.CLICK_LINKS_SQL),
    ("high_engagement_visits", visits.high_engagement_visits, R.HIGH_ENGAGEMENT_VISITS_SQL),
    ("page_sections", visits.page_sections, R.PAGE_SECTIONS_SQL),
    ("entry_sections", visits.entry_sections, R.ENTRY_SECTIONS_SQL),
    ("section_exit_rates", visits.section_exit_rates, R.SECTION_EXIT_RATES_SQL),
    ("daily_arrivals", visits.daily_arrivals, R.DAILY_ARRIVALS_SQL),
    ("hourly_visit_profile", visits.hourly_visit_profile, R.HOURLY_VISIT_PROFILE_SQL),
    ("platform_engagement", visits.platform_engagement, R.PLATFORM_ENGAGEMENT_SQL),
    ("split_rule_comparison", paths.split_rule_comparison, R.SPLIT_RULE_COMPARISON_SQL),
    ("user_activity_summary", visits.user_activity_summary, R.USER_ACTIVITY_SUMMARY_SQL),
    ("source_attribution", paths.source_attribution, R.SOURCE_ATTRIBUTION_SQL),
    ("journey_funnel", journeys.journey_funnel, R.JOURNEY_FUNNEL_SQL),
    ("retention_cohorts", visits.retention_cohorts, R.RETENTION_COHORTS_SQL),
    ("engagement_factors", visits.engagement_factors, R.ENGAGEMENT_FACTORS_SQL),
    ("visit_section_paths", visits.visit_section_paths, R.VISIT_SECTION_PATHS_SQL),
    ("search_landings", search.search_landings, R.SEARCH_LANDINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_reports_match_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
