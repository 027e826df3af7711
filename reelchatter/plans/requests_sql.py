"""DuckDB SQL equivalents of the request plans, joining each request directly to its comments."""

from reelchatter.plans.shared_sql import (
    MINUTE,
    POSTED_AT,
    TOKENS_CTE,
    WEEKDAY,
    WEEKDAY_LABEL,
    storage_key_sql,
)


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'
                    THEN try_cast({expr} AS TIMESTAMP) END"""


_REQUESTS_CTE = f"""
asked AS (
    SELECT * EXCLUDE (episode, type), {storage_key_sql("title")} AS title_key,
           try_cast(episode AS INT) AS wanted_episode, coalesce(type, '全部') AS requested_type,
           {_parse_timestamp_sql("start_date")} AS starts, {_parse_timestamp_sql("end_date")} AS ends,
           list_position(['list', 'search', 'info', 'counts', 'lengths', 'episodes', 'summary',
                          'words', 'sentiment', 'hourly', 'weekday', 'playback'], route) AS number,
           CASE WHEN number IS NULL THEN 'unknown_route'
                WHEN number = 2 AND coalesce(keyword, '') = '' THEN 'missing_keyword'
                WHEN number > 2 AND coalesce(title, '') = '' THEN 'missing_title'
                WHEN number > 6 AND NOT regexp_full_match(episode, 'all|[0-9]{{1,9}}')
                    THEN 'bad_episode'
                WHEN number > 9 AND (start_date <> '' AND starts IS NULL
                                     OR end_date <> '' AND ends IS NULL) THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM api_requests
)"""

_DATE_RANGE_FILTER = f"""
(starts IS NULL OR ends IS NULL OR {POSTED_AT}::DATE BETWEEN starts::DATE AND ends::DATE)"""


def _request_source_sql(route: str, table: str = "timed_comments") -> str:
    return f"""
FROM asked JOIN {table} USING (title_key)
WHERE route = '{route}' AND status = 'ok' AND episode = coalesce(wanted_episode, episode)"""


def _search_sql(condition: str) -> str:
    return f"""
WITH {_REQUESTS_CTE}
SELECT DISTINCT keyword, requested_type, t.* FROM asked, title_info t
WHERE route = 'search' AND status = 'ok' AND requested_type IN ('全部', t.type) AND {condition}"""


VALIDATE_REQUESTS = (
    f"WITH {_REQUESTS_CTE} SELECT request_id, route, title_key, status FROM asked"
)

CATALOG_LIST = f"""
WITH {_REQUESTS_CTE}
SELECT DISTINCT requested_type, t.* FROM asked, title_info t
WHERE route = 'list' AND requested_type IN ('全部', t.type)"""

CATALOG_LOOKUP = """
SELECT request_id, title, id IS NOT NULL AS found, t.* EXCLUDE (title)
FROM api_requests LEFT JOIN title_info t USING (title) WHERE route = 'info' AND title <> ''"""

CATALOG_SEARCH_LIKE = _search_sql(
    r"lower(t.title) LIKE '%' || lower(keyword) || '%' ESCAPE '\'"
)

CATALOG_SEARCH_CONTAINS = _search_sql("contains(t.title, keyword)")

REQUEST_EPISODE_SUMMARY = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, episode, count(*) AS comment_count, avg(length(content)) AS avg_length
{_request_source_sql("summary")} GROUP BY ALL"""

REQUEST_HOURLY_COUNTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, hour({POSTED_AT})::INT AS hour, count(*) AS comment_count
{_request_source_sql("hourly")} AND {_DATE_RANGE_FILTER} GROUP BY ALL"""

REQUEST_WEEKDAY_COUNTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, weekday, {WEEKDAY_LABEL} AS label, count(*) AS comment_count
FROM (SELECT request_id, {WEEKDAY} AS weekday {_request_source_sql("weekday")} AND {_DATE_RANGE_FILTER})
GROUP BY ALL"""

REQUEST_PLAYBACK_MINUTES = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, {MINUTE} AS minute, count(*) AS comment_count
{_request_source_sql("playback")} AND {_DATE_RANGE_FILTER} GROUP BY ALL"""

REQUEST_TIME_RANGE_COUNTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id,
       CASE WHEN starts IS NULL THEN 'open' WHEN ends IS NULL THEN 'instant'
            ELSE 'range' END AS mode,
       count(id) FILTER (
           episode = coalesce(wanted_episode, episode)
           AND (starts IS NULL OR {POSTED_AT} BETWEEN starts AND coalesce(ends, starts))
       ) AS comment_count
FROM asked LEFT JOIN timed_comments USING (title_key)
WHERE route IN ('hourly', 'weekday', 'playback') AND status = 'ok' GROUP BY 1, 2"""

REQUEST_WORD_CLOUD = f"""
WITH RECURSIVE {_REQUESTS_CTE}, {TOKENS_CTE}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS occurrences
{_request_source_sql("words", "tokens")} AND length(word) > 1
GROUP BY request_id, word QUALIFY rank <= 100"""
