"""DuckDB SQL equivalents of the episode plans."""

EPISODE_SUMMARY = """
SELECT title_key, episode, count(*) AS comment_count, avg(length(content)) AS avg_length
FROM timed_comments GROUP BY ALL"""

EPISODE_COUNTS = f"SELECT title_key, episode, comment_count FROM ({EPISODE_SUMMARY})"

EPISODE_AVG_LENGTH = f"SELECT title_key, episode, avg_length FROM ({EPISODE_SUMMARY})"

EPISODE_LIST = """
SELECT title_key, list_sort(list(DISTINCT episode)) AS episodes FROM timed_comments GROUP BY ALL"""

EPISODE_COUNTS_EXPORT = f"""
SELECT *, '{{"集数":' || episode || ',"弹幕数量":' || comment_count || '}}' AS record
FROM ({EPISODE_COUNTS})"""

JSON_RECORDS_EXPORT = EPISODE_SUMMARY

COMMENT_LENGTH_HISTOGRAM = """
SELECT *, sum(comment_count) OVER (PARTITION BY title_key ORDER BY content_length)
          / sum(comment_count) OVER (PARTITION BY title_key) AS cumulative_share
FROM (SELECT title_key, length(content)::INT AS content_length, count(*) AS comment_count
      FROM timed_comments GROUP BY ALL)"""

SET_FINGERPRINT = """
SELECT title_key, episode, count(*) AS comment_count,
       md5(count(*) || ':' || sum(('0x' || left(md5(id || ':' || content), 15))::BIGINT))
           AS fingerprint
FROM timed_comments GROUP BY ALL"""

CORPUS_FINGERPRINT = """
SELECT title_key, episode, count(*) AS comment_count,
       md5(string_agg(content, '' ORDER BY id) || count(*)) AS fingerprint
FROM timed_comments GROUP BY ALL"""
