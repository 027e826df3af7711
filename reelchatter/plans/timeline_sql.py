"""DuckDB SQL equivalents of the timeline plans, using their default arguments."""

from reelchatter.plans.shared_sql import MINUTE, POSTED_AT, WEEKDAY, WEEKDAY_LABEL

FILTER_EPISODE = "SELECT * FROM timed_comments WHERE episode = 1"

FILTER_DATE_RANGE = f"""
SELECT * FROM timed_comments WHERE {POSTED_AT}::DATE BETWEEN '2024-03-01' AND '2024-06-30'"""

FILTER_EPISODE_DATES = f"{FILTER_DATE_RANGE} AND episode = 1"

FILTER_TIMESTAMP_RANGE = f"""
SELECT * FROM timed_comments
WHERE {POSTED_AT} BETWEEN '2024-03-01 12:00:00' AND '2024-06-30 00:00:00'"""

FILTER_EXACT_INSTANT = (
    f"SELECT * FROM timed_comments WHERE {POSTED_AT} = '1970-01-01 00:00:00'"
)

DAILY_COUNTS = f"""
SELECT title_key, {POSTED_AT}::DATE AS post_date, count(*) AS comment_count
FROM timed_comments GROUP BY ALL"""

HOURLY_COUNTS = f"""
SELECT title_key, hour({POSTED_AT})::INT AS hour, count(*) AS comment_count
FROM timed_comments GROUP BY ALL"""

HOURLY_COUNTS_DENSE = f"""
SELECT title_key, hour, coalesce(comment_count, 0) AS comment_count
FROM (SELECT DISTINCT title_key, unnest(range(24))::INT AS hour FROM timed_comments)
LEFT JOIN ({HOURLY_COUNTS}) USING (title_key, hour)"""

WEEKDAY_COUNTS = f"""
SELECT title_key, weekday, {WEEKDAY_LABEL} AS label, count(*) AS comment_count
FROM (SELECT title_key, {WEEKDAY} AS weekday FROM timed_comments) GROUP BY ALL"""

WEEKDAY_COUNTS_DENSE = f"""
SELECT title_key, weekday, {WEEKDAY_LABEL} AS label, coalesce(comment_count, 0) AS comment_count
FROM (SELECT DISTINCT title_key, unnest(range(7))::INT AS weekday FROM timed_comments)
LEFT JOIN ({WEEKDAY_COUNTS}) USING (title_key, weekday)"""

WEEKDAY_HOUR_HEATMAP = """
SELECT *, comment_count / sum(comment_count) OVER (PARTITION BY title_key) AS share
FROM (SELECT title_key, (isodow(wall) - 1)::INT AS weekday, hour(wall)::INT AS hour,
             count(*) AS comment_count
      FROM (SELECT title_key, timezone('Asia/Shanghai', to_timestamp(create_time)) AS wall
            FROM timed_comments)
      GROUP BY ALL)"""

PLAYBACK_MINUTE_COUNTS = f"""
SELECT title_key, episode, {MINUTE} AS minute, count(*) AS comment_count
FROM timed_comments GROUP BY ALL"""

PLAYBACK_HISTOGRAM = f"""
SELECT title_key, episode, minute, count(id) AS comment_count
FROM (SELECT DISTINCT title_key, episode, unnest(range(30))::INT AS minute FROM timed_comments)
LEFT JOIN (SELECT *, least({MINUTE}, 29) AS minute FROM timed_comments
           WHERE time_offset BETWEEN 0 AND 1800000) USING (title_key, episode, minute)
GROUP BY ALL"""

PLAYBACK_HIGHLIGHTS = """
WITH placed AS (
    SELECT *, time_offset::BIGINT // 30000 * 30000 AS start_ms
    FROM timed_comments WHERE time_offset >= 0
),
segments AS (
    SELECT title_key, episode, start_ms, count(*) AS comment_count FROM placed GROUP BY ALL
),
peaks AS (
    SELECT * FROM segments s WHERE NOT EXISTS (
        SELECT 1 FROM segments n WHERE n.title_key = s.title_key AND n.episode = s.episode
        AND (n.start_ms = s.start_ms - 30000 AND n.comment_count >= s.comment_count
             OR n.start_ms = s.start_ms + 30000 AND n.comment_count > s.comment_count))
),
favourites AS (
    SELECT title_key, episode, start_ms, content, count(*) AS repeats
    FROM placed WHERE content <> '' GROUP BY title_key, episode, start_ms, content
    QUALIFY row_number() OVER (
        PARTITION BY title_key, episode, start_ms ORDER BY count(*) DESC, min(id)) = 1
)
SELECT title_key, episode,
       row_number() OVER (
           PARTITION BY title_key, episode ORDER BY comment_count DESC, start_ms)::INT AS rank,
       start_ms, comment_count, content AS top_comment, coalesce(repeats, 0) AS top_count
FROM peaks LEFT JOIN favourites USING (title_key, episode, start_ms) QUALIFY rank <= 3"""

REPEAT_BURSTS = """
WITH gaps AS (
    SELECT *, time_offset::BIGINT - lag(time_offset) OVER (
        PARTITION BY title_key, episode, content ORDER BY time_offset, id) AS gap
    FROM timed_comments WHERE content <> ''
),
bursts AS (
    SELECT *, count(*) FILTER (gap > 5000) OVER (
        PARTITION BY title_key, episode, content ORDER BY time_offset, id) AS burst
    FROM gaps
)
SELECT title_key, episode, content, min(time_offset)::BIGINT AS start_ms,
       max(time_offset)::BIGINT AS end_ms, count(*) AS comment_count
FROM bursts GROUP BY title_key, episode, content, burst HAVING count(*) >= 3"""
