"""DuckDB SQL that states what several jobs return, used to test them.

The SQL runs over the input tables registered as views under their own names. Shared
building blocks come first as common table expressions; each query constant starts with
``WITH`` and one or more of them.
"""

# Decoded stored catalog: counted '.json' files holding one JSON object, zero-filled.
CATALOG_ROWS = """
catalog_rows AS (
  SELECT substr(file_name, 1, length(file_name) - 5) AS record_key,
         coalesce(json_extract_string(content, '$.name'), '') AS name,
         coalesce(json_extract_string(content, '$.slug'), '') AS slug,
         coalesce(json_extract_string(content, '$.website'), '') AS website,
         coalesce(TRY_CAST(json_extract_string(content, '$.podcastIndexID') AS BIGINT), 0) AS index_id,
         coalesce(json_extract_string(content, '$.rssFeed'), '') AS rss_feed,
         coalesce(json_extract_string(content, '$.spotify'), '') AS spotify,
         coalesce(json_extract_string(content, '$.description'), '') AS description,
         CAST(json_extract(content, '$.tags') AS VARCHAR[]) AS tags,
         coalesce(TRY_CAST(json_extract_string(content, '$.weekly_downloads_avg.value') AS BIGINT), 0) AS weekly_value,
         coalesce(json_extract_string(content, '$.weekly_downloads_avg.updated'), '') AS weekly_updated,
         coalesce(TRY_CAST(json_extract_string(content, '$.episodeCount') AS BIGINT), 0) AS episode_count,
         coalesce(TRY_CAST(json_extract_string(content, '$.latestEpisodePublished') AS BIGINT), 0) AS latest_published,
         coalesce(TRY_CAST(json_extract_string(content, '$.archive') AS BOOLEAN), false) AS archive,
         coalesce(TRY_CAST(json_extract_string(content, '$.itunesID') AS BIGINT), 0) AS itunes_id,
         coalesce(json_extract_string(content, '$.image'), '') AS image
  FROM catalog_files
  WHERE ends_with(file_name, '.json') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
    AND length(content) > 0 AND json_valid(content) AND json_type(content) = 'OBJECT'
)"""

# Current delivery per episode.
EPISODES = """
episodes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY fetched_at DESC) AS _r FROM episode_items)
  WHERE _r = 1
)"""

# Latest publish time per feed, never below 0.
LATEST = """
latest AS (SELECT index_id, greatest(max(date_published), 0) AS latest_published FROM episodes GROUP BY index_id)"""

# Latest lookup per index id decoded into a feed state.
FEEDS = """
lookups AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY index_id ORDER BY fetched_at DESC, lookup_id DESC) AS _r
    FROM feed_lookups) WHERE _r = 1
),
feeds AS (
  SELECT index_id, lookup_id, outcome,
         CASE WHEN outcome = 'found' THEN coalesce(json_extract_string(body, '$.feed.title'), '') END AS title,
         CASE WHEN outcome = 'found' THEN coalesce(json_extract_string(body, '$.feed.image'), '') END AS image,
         CASE WHEN outcome = 'found' THEN coalesce(json_extract_string(body, '$.feed.artwork'), '') END AS artwork,
         CASE WHEN outcome = 'found' THEN coalesce(TRY_CAST(json_extract_string(body, '$.feed.lastUpdateTime') AS BIGINT), 0) END AS last_update_time,
         CASE WHEN outcome = 'found' THEN coalesce(TRY_CAST(json_extract_string(body, '$.feed.itunesId') AS BIGINT), 0) END AS itunes_id,
         CASE WHEN outcome = 'found' THEN coalesce(TRY_CAST(json_extract_string(body, '$.feed.episodeCount') AS BIGINT), 0) END AS episode_count
  FROM (
    SELECT *, CASE
      WHEN http_status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'error'
      WHEN json_type(body, '$.feed') = 'OBJECT' THEN 'found'
      WHEN json_type(body, '$.feed') IS NULL OR json_type(body, '$.feed') = 'ARRAY' THEN 'removed'
      ELSE 'error' END AS outcome
    FROM lookups)
)"""


def _shift(ts: str, months: int) -> str:
    """SQL for an epoch-seconds instant shifted by calendar months, the day rolling forward."""
    day = f"(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"
    secs = f"({ts} - floor({ts} / 86400) * 86400)"
    target = f"(date_trunc('month', {day}) + INTERVAL ({months}) MONTH)"
    shifted = f"(CAST({target} AS DATE) + CAST(day({day}) - 1 AS INTEGER))"
    return f"(CAST(date_diff('day', DATE '1970-01-01', {shifted}) AS BIGINT) * 86400 + CAST({secs} AS BIGINT))"


AS_OF = 1786854689  # 2026-08-16 04:31:29 UTC, the default run instant
C6 = _shift(str(AS_OF), -6)
C2 = _shift(str(AS_OF), -2)


def _status(col: str) -> str:
    return (f"CASE WHEN {col} < {C6} THEN 'red' WHEN {col} > {C6} AND {col} < {C2} THEN 'yellow' "
            "ELSE 'green' END")


READ_CATALOG_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, name, slug, website, index_id, rss_feed, spotify, description, tags,
       {'value': weekly_value, 'updated': weekly_updated} AS weekly_downloads_avg,
       episode_count, latest_published, archive, itunes_id, image
FROM catalog_rows"""

FILTER_INDEXED_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, index_id FROM catalog_rows WHERE index_id > 0"""

FILTER_WITH_FEED_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, rss_feed FROM catalog_rows WHERE rss_feed <> ''"""

DECODE_FEEDS_SQL = "WITH" + FEEDS + """
SELECT * FROM feeds"""

DEDUPE_EPISODES_SQL = "WITH" + EPISODES + """
SELECT episode_id, index_id, fetched_at, title, link, description, date_published, duration, episode,
       season, image FROM episodes"""

LATEST_EPISODE_SQL = "WITH" + EPISODES + "," + LATEST + """
SELECT * FROM latest"""

CAP_EPISODES_SQL = "WITH" + EPISODES + """
SELECT index_id, CAST(r - 1 AS INTEGER) AS pos, episode_id, date_published FROM (
  SELECT *, row_number() OVER (PARTITION BY index_id ORDER BY date_published DESC, episode_id DESC) AS r
  FROM episodes) WHERE r <= 1000"""

MONTH_CUTOFFS_SQL = "WITH" + EPISODES + f"""
SELECT episode_id, date_published, {_shift('date_published', -6)} AS shifted
FROM episodes WHERE date_published > 0"""

ARCHIVE_FLAGS_SQL = "WITH" + EPISODES + "," + LATEST + f"""
SELECT index_id, latest_published, latest_published < {C6} AS archive FROM latest"""

FRESHNESS_STATUS_SQL = "WITH" + CATALOG_ROWS + f"""
SELECT record_key, latest_published, {_status('latest_published')} AS status FROM catalog_rows"""

FRESHNESS_COUNTS_SQL = "WITH" + CATALOG_ROWS + "," + EPISODES + "," + LATEST + f""",
cur AS (
  SELECT CASE WHEN c.index_id > 0 AND l.latest_published IS NOT NULL THEN l.latest_published
              ELSE c.latest_published END AS t
  FROM catalog_rows c LEFT JOIN latest l USING (index_id)
),
s AS (SELECT {_status('t')} AS status FROM cur)
SELECT st.status, CAST(count(s.status) AS BIGINT) AS n
FROM (VALUES ('green'), ('yellow'), ('red')) st(status) LEFT JOIN s USING (status)
GROUP BY st.status"""

EPISODE_COUNT_DRIFT_SQL = "WITH" + FEEDS + "," + EPISODES + """,
counted AS (SELECT index_id, count(DISTINCT episode_id) AS counted FROM episodes GROUP BY index_id)
SELECT f.index_id, f.episode_count AS reported, coalesce(c.counted, 0) AS counted,
       coalesce(c.counted, 0) - f.episode_count AS diff
FROM feeds f LEFT JOIN counted c USING (index_id)
WHERE f.outcome = 'found' AND f.episode_count <> coalesce(c.counted, 0)"""

LISTING_ELIGIBILITY_SQL = "WITH" + CATALOG_ROWS + "," + EPISODES + f""",
st AS (
  SELECT index_id, count(*) AS n, min(date_published) AS first_published, max(date_published) AS latest_published
  FROM episodes WHERE date_published > 0 AND date_published <= {AS_OF} GROUP BY index_id
)
SELECT c.record_key, c.index_id, coalesce(st.n, 0) AS n_episodes, st.first_published, st.latest_published,
       coalesce(st.n, 0) >= 3 AS enough_episodes,
       coalesce(st.first_published <= {C2}, false) AS old_enough,
       coalesce(st.latest_published >= {C2}, false) AS active
FROM catalog_rows c LEFT JOIN st USING (index_id) WHERE c.index_id > 0"""

ENRICHED = """
enriched AS (
  SELECT c.*,
         CASE WHEN c.index_id <= 0 THEN 'skipped' WHEN f.outcome IS NULL THEN 'missing' ELSE f.outcome END AS feed_outcome,
         f.episode_count AS f_episode_count, f.itunes_id AS f_itunes_id, f.artwork AS f_artwork
  FROM catalog_rows c LEFT JOIN feeds f USING (index_id)
)"""

ENRICH_FROM_FEEDS_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + """
SELECT record_key, index_id, feed_outcome,
       CASE WHEN feed_outcome = 'found' THEN f_episode_count ELSE episode_count END AS episode_count,
       CASE WHEN feed_outcome = 'found' THEN f_itunes_id ELSE itunes_id END AS itunes_id,
       CASE WHEN feed_outcome = 'found' THEN f_artwork END AS artwork
FROM enriched"""

ATTACH_LATEST_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + "," + EPISODES + "," + LATEST + f"""
SELECT e.record_key,
       CASE WHEN feed_outcome = 'found' THEN coalesce(l.latest_published, 0) ELSE e.latest_published END AS latest_published,
       CASE WHEN feed_outcome = 'found' THEN coalesce(l.latest_published, 0) < {C6} ELSE e.archive END AS archive
FROM enriched e LEFT JOIN latest l USING (index_id)"""

# Records whose stored archive flag the refresh flips, with the feed's newest episode.
ARCHIVE_TRANSITIONS_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + "," + EPISODES + "," + LATEST + f""",
newest AS (
  SELECT index_id, episode_id, title FROM (
    SELECT index_id, episode_id, title,
           row_number() OVER (PARTITION BY index_id ORDER BY date_published DESC, episode_id DESC) AS _r
    FROM episodes) WHERE _r = 1
),
after AS (
  SELECT e.record_key, e.index_id, e.archive AS was_archived, e.latest_published AS stored_latest,
         CASE WHEN feed_outcome = 'found' THEN coalesce(l.latest_published, 0) ELSE e.latest_published END AS latest_published,
         CASE WHEN feed_outcome = 'found' THEN coalesce(l.latest_published, 0) < {C6} ELSE e.archive END AS archive
  FROM enriched e LEFT JOIN latest l USING (index_id)
)
SELECT a.record_key, a.index_id, CASE WHEN a.archive THEN 'archived' ELSE 'revived' END AS direction,
       a.stored_latest, a.latest_published, n.episode_id, n.title AS episode_title
FROM after a LEFT JOIN newest n USING (index_id)
WHERE a.archive <> a.was_archived"""

# Wanted cover file of found records: key plus the artwork URL's extension cut at '?'.
WANTED = """
wanted AS (
  SELECT record_key, f_artwork AS artwork, image,
         record_key || coalesce(split_part(regexp_extract(coalesce(f_artwork, ''), '(\\.[^./]*)$', 1), '?', 1), '') AS file_name
  FROM enriched WHERE feed_outcome = 'found'
)"""

COVER_FILE_NAMES_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + "," + WANTED + """
SELECT record_key, artwork, file_name FROM wanted"""

MATCH_ASSET_EXACT_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + "," + WANTED + """
SELECT record_key, file_name FROM wanted WHERE file_name IN (SELECT file_name FROM cover_assets)"""

# Smallest image named key + '.' + anything + .jpg/.jpeg/.png, per catalog record.
PREFIX = """
prefix AS (
  SELECT c.record_key, min(a.file_name) AS file_name
  FROM catalog_rows c JOIN cover_assets a
    ON starts_with(a.file_name, c.record_key || '.')
   AND (ends_with(a.file_name, '.jpg') OR ends_with(a.file_name, '.jpeg') OR ends_with(a.file_name, '.png'))
  GROUP BY c.record_key
)"""

MATCH_ASSET_PREFIX_SQL = "WITH" + CATALOG_ROWS + "," + PREFIX + """
SELECT record_key, file_name FROM prefix"""

COVERS = """
dl AS (
  SELECT record_key, http_status FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY fetched_at DESC, download_id DESC) AS _r
    FROM cover_downloads) WHERE _r = 1
),
covers AS (
  SELECT w.record_key, w.image AS old_image, w.file_name, p.file_name AS prefix_file,
    CASE WHEN coalesce(w.artwork, '') <> '' AND dl.http_status = 200 THEN 'downloaded'
         WHEN coalesce(w.artwork, '') <> '' AND w.file_name IN (SELECT file_name FROM cover_assets) THEN 'existing'
         WHEN coalesce(w.artwork, '') <> '' THEN 'failed'
         WHEN w.file_name IN (SELECT file_name FROM cover_assets) THEN 'exact'
         WHEN p.file_name IS NOT NULL THEN 'prefix'
         ELSE 'failed' END AS cover_source
  FROM wanted w LEFT JOIN dl USING (record_key) LEFT JOIN prefix p USING (record_key)
)"""

RESOLVE_COVERS_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + "," + WANTED + "," + PREFIX + "," + COVERS + """
SELECT record_key, cover_source,
       CASE cover_source WHEN 'failed' THEN old_image WHEN 'prefix' THEN 'images/' || prefix_file
            ELSE 'images/' || file_name END AS image
FROM covers"""

COVER_OUTCOMES_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + "," + WANTED + "," + PREFIX + "," + COVERS + """
SELECT cover_source, count(*) AS n FROM covers GROUP BY cover_source"""

REFRESH_OUTCOMES_SQL = "WITH" + CATALOG_ROWS + "," + FEEDS + "," + ENRICHED + "," + WANTED + "," + PREFIX + "," + COVERS + """
SELECT outcome, count(*) AS n FROM (
  SELECT CASE WHEN e.feed_outcome = 'skipped' THEN 'skipped' WHEN e.feed_outcome = 'removed' THEN 'removed'
              WHEN e.feed_outcome IN ('missing', 'error') THEN 'error'
              WHEN c.cover_source = 'failed' THEN 'error' ELSE 'refreshed' END AS outcome
  FROM enriched e LEFT JOIN covers c USING (record_key))
GROUP BY outcome"""

SECTION_COUNTS_SQL = "WITH" + CATALOG_ROWS + """
SELECT 'active' AS section, count(*) FILTER (WHERE NOT archive) AS n FROM catalog_rows
UNION ALL SELECT 'archived', count(*) FILTER (WHERE archive) FROM catalog_rows"""

ASSIGN_SECTION_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, CASE WHEN archive THEN 'archived' ELSE 'active' END AS section FROM catalog_rows"""

STORE_LINKS_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, CASE WHEN itunes_id <> 0 THEN 'https://podcasts.apple.com/de/podcast/' || itunes_id END AS store_url
FROM catalog_rows"""

TAG_LISTS_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, coalesce(array_to_string(tags, ', '), '') AS tag_list FROM catalog_rows"""

_LISTING = ("replace(replace(replace(replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            "'\"', '&#34;'), '''', '&#39;'), '+', '&#43;')")
_XML = ("replace(replace(replace(replace(replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), "
        "'>', '&gt;'), '\"', '&#34;'), '''', '&#39;'), chr(9), '&#x9;'), chr(10), '&#xA;'), chr(13), '&#xD;')")

ESCAPE_MARKUP_SQL = "WITH" + CATALOG_ROWS + f"""
SELECT record_key, {_LISTING} AS listing_name, {_XML.format(c='name')} AS xml_name FROM catalog_rows"""

PROJECT_OUTLINES_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, name AS title, name AS text, 'rss' AS type, rss_feed AS xml_url, website AS html_url
FROM catalog_rows"""

RENDER_OPML_SQL = "WITH" + CATALOG_ROWS + f"""
SELECT record_key, '<outline title="' || {_XML.format(c='name')} || '" text="' || {_XML.format(c='name')}
       || '" type="rss" xmlUrl="' || {_XML.format(c='rss_feed')} || '" htmlUrl="' || {_XML.format(c='website')}
       || '"></outline>' AS text
FROM catalog_rows"""

DISPLAY_DATES_SQL = "WITH" + CATALOG_ROWS + f"""
SELECT record_key, strftime(to_timestamp(latest_published), '%A, %d %B %Y') AS published_text,
       strftime(to_timestamp({AS_OF}), '%a, %d %b %Y %H:%M:%S UTC') AS created_text
FROM catalog_rows"""

SORT_BY_NAME_SQL = "WITH" + CATALOG_ROWS + """
SELECT section, row_number() OVER (PARTITION BY section ORDER BY sort_key, record_key) AS rank, record_key, sort_key
FROM (SELECT *, CASE WHEN archive THEN 'archived' ELSE 'active' END AS section,
             lower(replace(replace(name, 'İ', 'i'), 'Σ', 'σ')) AS sort_key FROM catalog_rows)"""

DUPLICATE_INDEX_IDS_SQL = "WITH" + CATALOG_ROWS + """
SELECT index_id, count(*) AS n, list_sort(list(record_key)) AS record_keys
FROM catalog_rows WHERE index_id > 0 GROUP BY index_id HAVING count(*) >= 2"""

DUPLICATE_FEED_URLS_SQL = "WITH" + CATALOG_ROWS + """
SELECT rss_feed, count(*) AS n, list_sort(list(record_key)) AS record_keys
FROM catalog_rows WHERE rss_feed <> '' GROUP BY rss_feed HAVING count(*) >= 2"""

UNREFERENCED_ASSETS_SQL = "WITH" + CATALOG_ROWS + """
SELECT file_name, CAST(octet_length(content) AS BIGINT) AS n_bytes FROM cover_assets
WHERE 'images/' || file_name NOT IN (SELECT image FROM catalog_rows)"""

CATALOG_AUDIT_SQL = "WITH" + CATALOG_ROWS + """
SELECT record_key, rule, value FROM (
  SELECT record_key, 'name_empty' AS rule, name AS value, name = '' AS broken FROM catalog_rows
  UNION ALL SELECT record_key, 'description_empty', description, description = '' FROM catalog_rows
  UNION ALL SELECT record_key, 'website_url', website, website <> '' AND NOT regexp_matches(website, '^https?://') FROM catalog_rows
  UNION ALL SELECT record_key, 'rss_feed_url', rss_feed, rss_feed <> '' AND NOT regexp_matches(rss_feed, '^https?://') FROM catalog_rows
  UNION ALL SELECT record_key, 'spotify_url', spotify, spotify <> '' AND NOT regexp_matches(spotify, '^https?://') FROM catalog_rows
  UNION ALL SELECT record_key, 'rss_feed_empty', rss_feed, rss_feed = '' FROM catalog_rows
  UNION ALL SELECT record_key, 'index_id_negative', CAST(index_id AS VARCHAR), index_id < 0 FROM catalog_rows
  UNION ALL SELECT record_key, 'updated_format', weekly_updated,
    weekly_updated <> '' AND NOT (regexp_matches(weekly_updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                  AND try_strptime(weekly_updated, '%Y-%m-%d') IS NOT NULL) FROM catalog_rows
  UNION ALL SELECT record_key, 'tags_missing', '', tags IS NULL OR len(tags) = 0 FROM catalog_rows
) WHERE broken"""

EXTRACT_EMAILS_SQL = "WITH" + EPISODES + """
SELECT episode_id, email, count(*) AS n FROM (
  SELECT episode_id,
         regexp_replace(unnest(regexp_extract_all(description, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')),
                        '^[.,;!?]+|[.,;!?]+$', '', 'g') AS email
  FROM episodes WHERE description IS NOT NULL)
GROUP BY episode_id, email"""
