"""Jobs against DuckDB statements of what they return, over the sf0.01 tables."""

import pytest

from feedloom.plans import catalog, contacts, publish, refresh
from feedloom.plans import reference_sql as sql
from tests.compare import duckdb_rows, rows_of

CASES = [
    ("read_catalog", catalog.read_catalog, sql.READ_CATALOG_SQL),
    ("filter_indexed", refresh.filter_indexed, sql.FILTER_INDEXED_SQL),
    ("filter_with_feed", contacts.filter_with_feed, sql.FILTER_WITH_FEED_SQL),
    ("decode_feeds", refresh.decode_feeds, sql.DECODE_FEEDS_SQL),
    ("dedupe_episodes", refresh.dedupe_episodes, sql.DEDUPE_EPISODES_SQL),
    ("latest_episode", refresh.latest_episode, sql.LATEST_EPISODE_SQL),
    ("cap_episodes", refresh.cap_episodes, sql.CAP_EPISODES_SQL),
    ("month_cutoffs", refresh.month_cutoffs, sql.MONTH_CUTOFFS_SQL),
    ("archive_flags", refresh.archive_flags, sql.ARCHIVE_FLAGS_SQL),
    ("freshness_status", refresh.freshness_status, sql.FRESHNESS_STATUS_SQL),
    ("freshness_counts", refresh.freshness_counts, sql.FRESHNESS_COUNTS_SQL),
    ("episode_count_drift", refresh.episode_count_drift, sql.EPISODE_COUNT_DRIFT_SQL),
    ("listing_eligibility", refresh.listing_eligibility, sql.LISTING_ELIGIBILITY_SQL),
    ("enrich_from_feeds", refresh.enrich_from_feeds, sql.ENRICH_FROM_FEEDS_SQL),
    ("attach_latest", refresh.attach_latest, sql.ATTACH_LATEST_SQL),
    ("archive_transitions", refresh.archive_transitions, sql.ARCHIVE_TRANSITIONS_SQL),
    ("cover_file_names", refresh.cover_file_names, sql.COVER_FILE_NAMES_SQL),
    ("match_asset_exact", refresh.match_asset_exact, sql.MATCH_ASSET_EXACT_SQL),
    ("match_asset_prefix", refresh.match_asset_prefix, sql.MATCH_ASSET_PREFIX_SQL),
    ("resolve_covers", refresh.resolve_covers, sql.RESOLVE_COVERS_SQL),
    ("cover_outcomes", refresh.cover_outcomes, sql.COVER_OUTCOMES_SQL),
    ("refresh_outcomes", refresh.refresh_outcomes, sql.REFRESH_OUTCOMES_SQL),
    ("section_counts", publish.section_counts, sql.SECTION_COUNTS_SQL),
    ("assign_section", publish.assign_section, sql.ASSIGN_SECTION_SQL),
    ("store_links", publish.store_links, sql.STORE_LINKS_SQL),
    ("tag_lists", publish.tag_lists, sql.TAG_LISTS_SQL),
    ("escape_markup", publish.escape_markup, sql.ESCAPE_MARKUP_SQL),
    ("project_outlines", publish.project_outlines, sql.PROJECT_OUTLINES_SQL),
    ("render_opml", publish.render_opml, sql.RENDER_OPML_SQL),
    ("display_dates", publish.display_dates, sql.DISPLAY_DATES_SQL),
    ("sort_by_name", publish.sort_by_name, sql.SORT_BY_NAME_SQL),
    ("duplicate_index_ids", catalog.duplicate_index_ids, sql.DUPLICATE_INDEX_IDS_SQL),
    ("duplicate_feed_urls", catalog.duplicate_feed_urls, sql.DUPLICATE_FEED_URLS_SQL),
    ("unreferenced_assets", catalog.unreferenced_assets, sql.UNREFERENCED_ASSETS_SQL),
    ("catalog_audit", catalog.catalog_audit, sql.CATALOG_AUDIT_SQL),
    ("extract_emails", contacts.extract_emails, sql.EXTRACT_EMAILS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, statement):
    got = rows_of(job(spark, sf001))
    want = duckdb_rows(sf001, statement)
    assert len(got) == len(want)
    assert got == want
