"""DuckDB SQL equivalents of the loading plans, assuming a freshly seeded store."""

from reelchatter.plans.crawls_sql import PAGES_CTE, SEGMENTS_CTE
from reelchatter.plans.shared_sql import (
    FEED_CTE,
    ANTI_JOIN_STORED,
    POSTED_AT,
    parse_int_sql,
)

_CATALOG_FIELDS = "type, nation, popularity, update_time, introduction"
_MAX_ID_SQL = "(SELECT coalesce(max(id), 0) FROM timed_comments)"

# Defines ``updates``: valid catalog feed rows with their sequence number ``seq``.
TITLE_UPDATES_CTE = f"""
updates AS (
    SELECT ingest_seq AS seq, title,
           coalesce(nullif(COLUMNS('^({_CATALOG_FIELDS.replace(", ", "|")})$'), ''), '无')
    FROM title_feed
    WHERE title <> '' AND greatest(length(title), length(type), length(nation), length(popularity),
                                   length(update_time)) <= 255
)"""

_MERGED_CATALOG_SQL = f"""
latest AS (
    SELECT title, {_CATALOG_FIELDS}, min(seq) OVER (PARTITION BY title) AS first_seq FROM updates
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY seq DESC) = 1
)
SELECT *, 'unchanged' AS action FROM title_info ANTI JOIN latest USING (title)
UNION ALL
SELECT id, title, {_CATALOG_FIELDS}, CASE WHEN earlier = [{_CATALOG_FIELDS}] THEN 'unchanged' ELSE 'updated' END
FROM latest JOIN (SELECT id, title, [{_CATALOG_FIELDS}] AS earlier FROM title_info) USING (title)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM title_info) + row_number() OVER (ORDER BY first_seq),
       title, {_CATALOG_FIELDS}, 'inserted'
FROM latest ANTI JOIN title_info USING (title)"""

_CRAWLED_CTE = f"""{PAGES_CTE}, {SEGMENTS_CTE},
crawled AS (
    SELECT *, left(content, 255) AS content_key
    FROM entries JOIN cut_off USING (page_id, video_code, segment_index)
    JOIN videos USING (page_id, video_code)
    WHERE valid AND kept AND title_key <> ''
),
added AS (
    SELECT * FROM crawled {ANTI_JOIN_STORED}
    QUALIFY row_number() OVER (
        PARTITION BY title_key, episode, time_offset, create_time, content_key
        ORDER BY page_id, segment_index, fetch_id, position) = 1
)"""

SCHEMA_CONFORM = f"WITH {FEED_CTE} SELECT * FROM conformed"

DROP_INVALID_TIMES = f"""
SELECT ingest_seq, title_key, episode, {POSTED_AT} AS posted_at
FROM (SELECT * REPLACE ({parse_int_sql("create_time")} AS create_time) FROM comment_feed)
WHERE create_time IS NOT NULL"""

ASSIGN_ROW_IDS = f"""
WITH {FEED_CTE}
SELECT ingest_seq, {_MAX_ID_SQL} + row_number() OVER (ORDER BY ingest_seq) AS id, title_key, episode
FROM valid"""

UNION_COMMENT_BATCHES = f"""
WITH {FEED_CTE}, {_CRAWLED_CTE}
SELECT valid.* FROM valid JOIN comment_feed USING (ingest_seq)
UNION ALL BY NAME
SELECT title_key, episode, time_offset, create_time, content, crawled.page_id
FROM crawled JOIN comment_segments USING (fetch_id)"""

TITLE_PARTITIONED_SINK = "SELECT * FROM timed_comments"

COMMENTS_INSERT_IGNORE = (
    f"WITH {FEED_CTE} SELECT * EXCLUDE (content_key) FROM firsts {ANTI_JOIN_STORED}"
)

LOAD_COMMENT_FEED = f"""
WITH {FEED_CTE}
SELECT ingest_seq, {_MAX_ID_SQL} + row_number() OVER (ORDER BY ingest_seq) AS id,
       title_key, episode, time_offset, create_time, content
FROM firsts {ANTI_JOIN_STORED}"""

CATALOG_UPSERT = f"WITH {TITLE_UPDATES_CTE}, {_MERGED_CATALOG_SQL}"

INGEST_CATALOG_PAGES = f"""
WITH {PAGES_CTE}, updates AS (SELECT page_id AS seq, * FROM accepted), {_MERGED_CATALOG_SQL}"""

INGEST_CRAWLS = f"""
WITH {_CRAWLED_CTE}
SELECT {_MAX_ID_SQL}
           + row_number() OVER (ORDER BY page_id, episode, segment_index, fetch_id, position) AS id,
       title_key, episode, time_offset, create_time, content, page_id
FROM added"""

INGEST_RESUME = f"""
WITH {_CRAWLED_CTE}
SELECT title_key, episode, count(id) AS stored_count, count(page_id) AS added_count,
       sum(length(content))::BIGINT AS total_length
FROM (FROM timed_comments UNION ALL BY NAME FROM added) GROUP BY ALL"""

RECRAWL_COPY_AUDIT = f"""
WITH {_CRAWLED_CTE},
placed AS (
    SELECT title_key, episode, row_number() OVER posting AS place,
           first_value(title_key) OVER posting AS original_key,
           first_value(episode) OVER posting AS original_episode,
           count(*) OVER (PARTITION BY title_key, episode) AS comment_count
    FROM (FROM timed_comments UNION ALL BY NAME FROM added)
    WINDOW posting AS (PARTITION BY time_offset, create_time, left(content, 255)
                       ORDER BY id NULLS LAST, page_id, episode)
)
SELECT title_key, episode, original_key, original_episode, count(*) AS copy_count, comment_count,
       count(*) / comment_count AS copy_share
FROM placed WHERE place > 1 GROUP BY 1, 2, 3, 4, comment_count"""

REFRESH_EPISODE_SUMMARY = f"""
WITH {FEED_CTE}
SELECT title_key, episode, count(*) AS comment_count, count(ingest_seq) AS added_count,
       avg(length(content)) AS avg_length
FROM (FROM timed_comments UNION ALL BY NAME FROM firsts {ANTI_JOIN_STORED}) GROUP BY ALL"""
