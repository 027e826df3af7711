"""DuckDB SQL fragments shared across plan modules."""

# Posting timestamp in UTC, regardless of the connection's time zone.
POSTED_AT = "make_timestamp(create_time::BIGINT * 1000000)"
WEEKDAY = f"(isodow({POSTED_AT}) - 1)::INT"
WEEKDAY_LABEL = "['周一', '周二', '周三', '周四', '周五', '周六', '周日'][weekday + 1]"
MINUTE = "floor(time_offset / 60000)::INT"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def storage_key_sql(title_expr: str) -> str:
    """Return SQL that normalizes a title to its storage key."""
    return rf"regexp_replace(replace({title_expr}, ' ', '_'), '[^\p{{L}}\p{{N}}_]', '', 'g')"


def parse_int_sql(expr: str) -> str:
    """Return SQL that parses digits with an optional minus as a 32-bit integer, null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS INT) END"


# Defines ``conformed``, its ``valid`` rows and ``firsts`` (earliest valid row per natural key).
FEED_CTE = f"""
conformed AS (
    SELECT *, CASE WHEN coalesce(title_key, '') = '' THEN 'no_title_key'
                   WHEN episode IS NULL THEN 'no_episode'
                   WHEN time_offset IS NULL THEN 'bad_time_offset'
                   WHEN create_time IS NULL THEN 'bad_create_time'
                   WHEN content IS NULL THEN 'no_content' END AS reject_reason
    FROM (SELECT DISTINCT ingest_seq, title_key, episode,
                 {parse_int_sql("time_offset")} AS time_offset,
                 {parse_int_sql("create_time")} AS create_time, content
          FROM comment_feed)
),
valid AS (SELECT * EXCLUDE (reject_reason) FROM conformed WHERE reject_reason IS NULL),
firsts AS (
    SELECT *, left(content, 255) AS content_key FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY title_key, episode, time_offset, create_time, content_key
        ORDER BY ingest_seq) = 1
)"""

ANTI_JOIN_STORED = """
ANTI JOIN (SELECT *, left(content, 255) AS content_key FROM timed_comments)
    USING (title_key, episode, time_offset, create_time, content_key)"""


def build_tokens_cte(table: str) -> str:
    """Build the ``tokens`` CTE, which explodes ``table`` into one row per token.

    ``word`` is the token and ``place`` is its start position. Requires ``WITH RECURSIVE``.
    """
    return rf"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, content FROM (SELECT DISTINCT content FROM {table})
),
characters AS (
    SELECT text_id, place, symbol,
           CASE WHEN regexp_matches(symbol, '[{WHITESPACE_CHARS}]') THEN 'space'
                WHEN regexp_matches(symbol, '\p{{Han}}') THEN 'han' || place
                WHEN regexp_matches(symbol, '[\p{{L}}\p{{N}}_]') THEN 'letter'
                ELSE 'other' END AS kind
    FROM (SELECT text_id, unnest(string_split(content, '')) AS symbol,
                 unnest(range(1, length(content) + 1)) AS place
          FROM texts WHERE content <> '')
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY text_id, kind ORDER BY place) AS run
    FROM characters
),
matches AS (
    SELECT text_id, place, max(size) AS size
    FROM characters JOIN texts USING (text_id),
         (SELECT DISTINCT length(word) AS size FROM word_lexicon)
    WHERE kind <> 'space'
      AND (size, substr(content, place, size)) IN (SELECT (length(word), word) FROM word_lexicon)
    GROUP BY ALL
),
steps AS MATERIALIZED (
    SELECT text_id, place, kind,
           coalesce(size, max(place) OVER (PARTITION BY text_id, kind, run) - place + 1) AS size
    FROM runs LEFT JOIN matches USING (text_id, place)
),
-- A place that no earlier step could jump over starts a token; the rest are reached from those.
starts AS (
    SELECT text_id, place, kind, size FROM steps
    QUALIFY place >= coalesce(max(place + size) OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    UNION
    SELECT steps.* FROM starts
    JOIN steps ON steps.text_id = starts.text_id AND steps.place = starts.place + starts.size
),
tokens AS (
    SELECT {table}.*, place, kind, substr(content, place, size) AS word
    FROM starts JOIN texts USING (text_id) JOIN {table} USING (content)
    WHERE kind <> 'space'
)"""


TOKENS_CTE = build_tokens_cte("timed_comments")

# Defines ``words``: tokens excluding single characters, punctuation and stop words.
WORDS_CTE = rf"""{TOKENS_CTE},
words AS (
    SELECT * FROM tokens ANTI JOIN stop_words USING (word)
    WHERE length(word) > 1 AND regexp_matches(word, '^[\p{{L}}\p{{N}}_]')
)"""
