"""DuckDB SQL equivalents of the word plans."""

from reelchatter.plans.shared_sql import POSTED_AT, TOKENS_CTE, WORDS_CTE

TOKENIZE_COMMENTS = f"""
WITH RECURSIVE {TOKENS_CTE}
SELECT id, coalesce(cut, []) AS tokens
FROM timed_comments
LEFT JOIN (SELECT id, list(word ORDER BY place) AS cut FROM tokens GROUP BY id) USING (id)"""

WORD_FREQUENCIES = f"""
WITH RECURSIVE {WORDS_CTE}
SELECT title_key, word, count(*) AS occurrences FROM words GROUP BY ALL"""

TOP_WORDS = f"""
WITH RECURSIVE {TOKENS_CTE}
SELECT title_key, episode,
       row_number() OVER (
           PARTITION BY title_key, episode ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS occurrences
FROM tokens WHERE length(word) > 1 GROUP BY title_key, episode, word QUALIFY rank <= 100"""

EPISODE_KEYWORDS = f"""
WITH RECURSIVE {WORDS_CTE},
counts AS (SELECT title_key, episode, word, count(*) AS occurrences FROM words GROUP BY ALL),
scores AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT (title_key, episode)) FROM counts)
                               / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT title_key, episode,
       row_number() OVER (
           PARTITION BY title_key, episode ORDER BY round(score, 6) DESC, word)::INT AS rank,
       word, occurrences, score
FROM scores QUALIFY rank <= 10"""

TRENDING_WORDS = f"""
WITH RECURSIVE {WORDS_CTE},
weekly AS (
    SELECT date_trunc('week', {POSTED_AT})::DATE AS week_start, word, count(*) AS occurrences
    FROM words GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY coalesce(earlier, 0) - occurrences, word)::INT AS rank,
       word, occurrences, coalesce(earlier, 0) AS previous_occurrences
FROM weekly
LEFT JOIN (SELECT week_start + 7 AS week_start, word, occurrences AS earlier FROM weekly)
    USING (week_start, word)
WHERE occurrences > previous_occurrences QUALIFY rank <= 20"""

NEW_WORD_CANDIDATES = f"""
WITH RECURSIVE {TOKENS_CTE},
leftovers AS (
    SELECT *, place - row_number() OVER (PARTITION BY id ORDER BY place) AS run
    FROM tokens ANTI JOIN word_lexicon USING (word) WHERE starts_with(kind, 'han')
)
SELECT candidate, count(*) AS occurrences, count(DISTINCT content) AS text_count,
       count(DISTINCT title_key) AS title_count
FROM (SELECT id, title_key, content, run, string_agg(word, '' ORDER BY place) AS candidate
      FROM leftovers GROUP BY ALL)
WHERE length(candidate) BETWEEN 2 AND 4 GROUP BY ALL HAVING count(*) >= 5"""

WORD_RANK = f"""
WITH RECURSIVE {WORDS_CTE},
pairs AS (
    SELECT title_key, word, lead(word) OVER (PARTITION BY id ORDER BY place) AS other
    FROM words QUALIFY word <> other
),
flows AS MATERIALIZED (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY title_key, word) AS flow
    FROM (FROM pairs UNION ALL SELECT title_key, other, word FROM pairs)
    GROUP BY title_key, word, other
),
scores AS (
    SELECT DISTINCT title_key, word, 1::DOUBLE AS score, 0 AS iteration FROM flows
    UNION ALL
    SELECT title_key, other, 0.15 + 0.85 * sum(flow * score), iteration + 1
    FROM scores JOIN flows USING (title_key, word) WHERE iteration < 10
    GROUP BY title_key, other, iteration
)
SELECT title_key, word, score FROM scores WHERE iteration = 10"""
