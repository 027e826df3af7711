"""DuckDB SQL equivalents of the vocabulary, label index and encoding plans."""

_DICTIONARIES_CTE = """
characters AS (
    SELECT row_id, unnest(string_split(evaluation, '')) AS token,
           unnest(range(length(evaluation))) AS place
    FROM labelled_reviews WHERE evaluation <> ''
),
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token)::INT AS token_id, count(*) AS occurrences
    FROM characters GROUP BY token
),
classes AS (
    SELECT label, (row_number() OVER (ORDER BY min(row_id)) - 1)::INT AS label_id
    FROM labelled_reviews WHERE label <> '' GROUP BY label
),
encoded AS (
    SELECT row_id, list_resize(list(token_id ORDER BY place)[-180:], 180, 0) AS char_ids
    FROM characters JOIN vocabulary USING (token) GROUP BY row_id
),
targets AS (
    SELECT row_id, list((r.label = classes.label)::INT ORDER BY label_id) AS label_one_hot
    FROM labelled_reviews r, classes WHERE r.label <> '' GROUP BY row_id
)"""

CHAR_VOCABULARY = f"WITH {_DICTIONARIES_CTE} SELECT * FROM vocabulary"

LABEL_INDEX = f"WITH {_DICTIONARIES_CTE} SELECT * FROM classes"

LABEL_ONE_HOT = f"WITH {_DICTIONARIES_CTE} SELECT * FROM targets"

ENCODE_CHARS_TRAIN = f"""
WITH {_DICTIONARIES_CTE}
SELECT row_id, coalesce(char_ids, list_resize([0], 180, 0)) AS char_ids
FROM labelled_reviews LEFT JOIN encoded USING (row_id)"""

ENCODE_TRAINING_SET = (
    f"WITH {_DICTIONARIES_CTE} SELECT * FROM encoded JOIN targets USING (row_id)"
)
