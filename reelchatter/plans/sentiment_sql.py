"""DuckDB SQL equivalents of the sentiment plans that do not require model inference."""

from reelchatter.plans.shared_sql import TOKENS_CTE

_VOCABULARY_SQL = (
    "(SELECT token, row_index FROM sentiment_weights WHERE layer = 'embedding')"
)

_ENCODED_CTE = f"""
encoded AS (
    SELECT id, title_key, length(content) AS size, coalesce(found, []) AS ids
    FROM timed_comments LEFT JOIN (
        SELECT id, list(row_index ORDER BY place) AS found
        FROM (SELECT id, unnest(string_split(content, '')) AS token,
                     unnest(range(length(content))) AS place FROM timed_comments)
        JOIN {_VOCABULARY_SQL} USING (token) GROUP BY id
    ) USING (id)
)"""

SENTIMENT_TEXTS = "SELECT id, content FROM timed_comments WHERE content <> ''"

ENCODE_CHARS_SERVE = f"""
WITH {_ENCODED_CTE}
SELECT id, list_reverse(list_resize(list_reverse(ids), 100, 0)) AS char_ids FROM encoded"""

ENCODE_WORDS = f"""
WITH RECURSIVE {TOKENS_CTE},
encoded AS (
    SELECT id, list(coalesce(row_index, 0) ORDER BY place)[-180:] AS ids
    FROM tokens LEFT JOIN {_VOCABULARY_SQL} ON token = word GROUP BY id
)
SELECT id, list_resize(coalesce(ids, []), 180, 0) AS word_ids,
       coalesce(len(ids), 0)::INT AS token_count
FROM timed_comments LEFT JOIN encoded USING (id)"""

VOCABULARY_COVERAGE = f"""
WITH {_ENCODED_CTE}
SELECT title_key, sum(size)::BIGINT AS char_count, sum(size - len(ids))::BIGINT AS unknown_count,
       unknown_count / greatest(char_count, 1) AS unknown_share,
       count(*) FILTER (size > 0 AND len(ids) = 0) AS blind_count,
       count(*) FILTER (len(ids) > 100) AS truncated_count
FROM encoded GROUP BY title_key"""
