"""DuckDB SQL equivalents of the catalog plans, using their default arguments."""

from reelchatter.plans.shared_sql import POSTED_AT, storage_key_sql

_KEYED_CATALOG_CTE = (
    f"keyed AS (SELECT *, {storage_key_sql('title')} AS title_key FROM title_info)"
)

TITLE_KEYS = f"""
WITH {_KEYED_CATALOG_CTE}
SELECT id, title, title_key, count(*) OVER (PARTITION BY title_key) AS sharing_count,
       sharing_count > 1 OR title_key IN ('', 'info') AS conflict
FROM keyed"""

CATALOG_SEARCH_BY_TYPE = (
    "SELECT * FROM title_info WHERE title ILIKE '%第_季%' AND type = '动漫'"
)

TITLE_DASHBOARD = f"""
WITH {_KEYED_CATALOG_CTE},
volume AS (
    SELECT title_key, count(*) AS comments, count(DISTINCT episode) AS episodes,
           avg(length(content)) AS avg_length
    FROM timed_comments GROUP BY ALL
)
SELECT id, title, type, coalesce(comments, 0) AS comment_count,
       coalesce(episodes, 0) AS episode_count, avg_length,
       (SELECT episode FROM timed_comments c WHERE c.title_key = keyed.title_key
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS busiest_episode,
       (SELECT hour({POSTED_AT})::INT FROM timed_comments c WHERE c.title_key = keyed.title_key
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_hour,
       (SELECT content FROM timed_comments c WHERE c.title_key = keyed.title_key AND content <> ''
        GROUP BY 1 ORDER BY count(*) DESC, min(c.id) LIMIT 1) AS top_comment
FROM keyed LEFT JOIN volume USING (title_key)"""

CATALOG_STORE_AUDIT = f"""
WITH {_KEYED_CATALOG_CTE},
figures AS (
    SELECT title_key, count(title) AS title_count, count(episode) AS comment_count,
           greatest(max(episode), 0) - count(DISTINCT episode) FILTER (episode > 0)
               AS missing_episodes
    FROM (SELECT title_key, title FROM keyed
          UNION ALL BY NAME SELECT title_key, episode FROM timed_comments)
    GROUP BY ALL
)
SELECT *, CASE WHEN title_count = 0 THEN 'orphan' WHEN title_count > 1 THEN 'shared'
               WHEN comment_count = 0 THEN 'no_comments' WHEN missing_episodes > 0 THEN 'gaps'
               ELSE 'ok' END AS status
FROM figures"""

CATEGORY_ROLLUP = f"""
WITH {_KEYED_CATALOG_CTE},
owned AS (
    SELECT k.id, k.type AS genre, k.nation AS region, c.content
    FROM (SELECT *, id = min(id) OVER (PARTITION BY title_key) AS is_owner FROM keyed) k
    LEFT JOIN timed_comments c ON c.title_key = CASE WHEN is_owner THEN k.title_key END
)
SELECT ['type_nation', 'type', 'nation', 'total'][grouping(genre, region) + 1] AS level,
       coalesce(genre, '全部') AS type, coalesce(region, '全部') AS nation,
       count(DISTINCT id) AS title_count, count(content) AS comment_count,
       avg(length(content)) AS avg_length
FROM owned GROUP BY CUBE (genre, region)"""
