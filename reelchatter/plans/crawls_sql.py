"""DuckDB SQL equivalents of the crawl plans. Assumes browser-serialized HTML."""

from reelchatter.plans.shared_sql import (
    WHITESPACE_CHARS,
    storage_key_sql,
    parse_int_sql,
)


def _extract_field_sql(field_name: str) -> str:
    return rf"""coalesce(nullif(regexp_extract(state, '"{field_name}"\s*:\s*"([^"]+)"', 1), ''), '无')"""


# Defines ``states``, ``images``, ``fields``, ``accepted`` (valid pages) and their ``videos``.
PAGES_CTE = rf"""
elements AS (
    SELECT page_id, regexp_extract_all(
        coalesce(html, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<[a-z](?:"[^"]*"|[^">])*>'
    ) AS found FROM video_pages
),
states AS (
    SELECT page_id, len(scripts)::INT AS script_count,
           CASE WHEN len(scripts) >= 14 THEN regexp_extract(scripts[13],
               '(?is)^<(?:"[^"]*"|[^">])*>[{WHITESPACE_CHARS}]*(.*?)[{WHITESPACE_CHARS}]*</script\s*>$', 1) END AS state
    FROM (SELECT page_id, [e FOR e IN found IF e ILIKE '<script%'] AS scripts FROM elements)
),
images AS (
    SELECT page_id, generate_subscripts(urls, 1)::INT AS position, unnest(urls) AS image_url
    FROM (SELECT page_id, [
        replace(url, '&amp;', '&')
        FOR url IN [regexp_extract(e, '(?i)^<img\b.*?\ssrc="([^"]*)"', 1) FOR e IN found]
        IF starts_with(url, 'https://img.example.com/cover/')] AS urls FROM elements)
),
fields AS (
    SELECT page_id, regexp_extract(state, '"video_ids":\s*(\[.*?])', 1) AS id_list,
           regexp_extract(state, '"title":\s*"([^"]+)"', 1) AS title,
           {_extract_field_sql("type_name")} AS type,
           {_extract_field_sql("area_name")} AS nation,
           {_extract_field_sql("hotval")} AS popularity,
           {_extract_field_sql("holly_online_time")} AS update_time,
           {_extract_field_sql("cover_description")} AS introduction,
           CASE WHEN coalesce(state, '') = '' THEN 'no_script'
                WHEN id_list = '' THEN 'no_video_ids'
                WHEN NOT json_valid(id_list) OR regexp_matches(id_list, ',\s*]')
                    THEN 'bad_video_ids'
                WHEN NOT list_has_all(['VARCHAR'], json_type(id_list, '$[*]')) THEN 'bad_video_ids'
                WHEN title = '' THEN 'no_title'
                WHEN greatest(length(title), length(type), length(nation), length(popularity),
                              length(update_time)) > 255 THEN 'too_long'
                ELSE 'accepted' END AS status
    FROM states
),
accepted AS (
    SELECT page_id, title, from_json(id_list, '["VARCHAR"]') AS video_ids,
           type, nation, popularity, update_time, introduction
    FROM fields WHERE status = 'accepted'
),
videos AS (
    SELECT page_id, generate_subscripts(video_ids, 1)::INT AS episode,
           unnest(video_ids) AS video_code, title, {storage_key_sql("title")} AS title_key
    FROM accepted
)"""

# Defines ``readable`` (parseable fetches), their ``entries`` and per-segment ``cut_off`` flags.
SEGMENTS_CTE = f"""
lists AS (
    SELECT fetch_id, page_id, video_code, segment_index,
           CASE WHEN json_valid(payload) THEN payload::JSON -> 'barrage_list' END AS items
    FROM (SELECT DISTINCT * FROM comment_segments)
),
readable AS (
    SELECT *, json_array_length(items)::INT AS entry_count FROM lists
    WHERE json_type(items) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(items, '$[*]'))
),
entries AS (
    SELECT * EXCLUDE (item), {parse_int_sql("item ->> 'time_offset'")} AS time_offset,
           {parse_int_sql("item ->> 'create_time'")} AS create_time, item ->> 'content' AS content,
           time_offset IS NOT NULL AND create_time IS NOT NULL AND content IS NOT NULL AS valid
    FROM (SELECT fetch_id, unnest(range(1, entry_count + 1))::INT AS position, page_id, video_code,
                 segment_index, unnest(items -> '$[*]') AS item FROM readable)
),
cut_off AS (
    SELECT *, min(segment_index) FILTER (entry_count = 0)
                  OVER (PARTITION BY page_id, video_code) AS stop_index,
           segment_index BETWEEN 0 AND 9999 AND coalesce(segment_index < stop_index, true) AS kept
    FROM (SELECT page_id, video_code, segment_index, min(entry_count) AS entry_count
          FROM readable GROUP BY ALL)
)"""

PAGE_STATE_SCRIPT = f"WITH {PAGES_CTE} SELECT * FROM states"

PAGE_FIELDS = f"""
WITH {PAGES_CTE}
SELECT * FROM (SELECT page_id, status FROM fields) LEFT JOIN accepted USING (page_id)"""

PAGE_TITLE_VIDEO_IDS = (
    f"WITH {PAGES_CTE} SELECT page_id, title, video_ids FROM accepted"
)

PAGE_METADATA = f"WITH {PAGES_CTE} SELECT * EXCLUDE (video_ids) FROM accepted"

PAGE_IMAGE_URLS = f"WITH {PAGES_CTE} SELECT * FROM images"

COVER_MANIFEST = f"""
WITH {PAGES_CTE}
SELECT title, page_id, image_url AS cover_url, title || '.jpg' AS file_name
FROM accepted JOIN images USING (page_id)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY page_id DESC, position DESC) = 1"""

EPISODE_NUMBERING = f"WITH {PAGES_CTE} SELECT * FROM videos"

TITLE_ALIAS_GROUPS = f"""
WITH RECURSIVE {PAGES_CTE},
holdings AS (
    SELECT title, 'video ' || video_code AS item FROM videos
    UNION SELECT title, 'key ' || nullif({storage_key_sql("title")}, '') FROM accepted
),
reachable AS (
    SELECT title, title AS other FROM accepted
    UNION
    SELECT reachable.title, far.title
    FROM reachable JOIN holdings near ON near.title = other JOIN holdings far USING (item)
)
SELECT title, min(other) AS group_title, count(*) AS group_size FROM reachable GROUP BY ALL"""

SEGMENT_FLATTEN = f"WITH {SEGMENTS_CTE} SELECT * FROM entries"

SEGMENTS_UNTIL_EMPTY = f"WITH {SEGMENTS_CTE} SELECT * FROM cut_off"

SEGMENT_FETCH_PLAN = f"""
WITH {PAGES_CTE}, {SEGMENTS_CTE},
ends AS (
    SELECT page_id, video_code,
           coalesce(min(segment_index) FILTER (entry_count = 0), max(segment_index::BIGINT) + 1, 0)
               AS last_index
    FROM videos LEFT JOIN (FROM readable WHERE segment_index >= 0) USING (page_id, video_code)
    GROUP BY ALL
)
SELECT *, segment_index::BIGINT * 30000 AS start_ms, start_ms + 30000 AS end_ms,
       concat_ws('/', 'https://comments.example.com/segment', video_code, start_ms, end_ms) AS url
FROM (SELECT page_id, video_code, unnest(range(least(last_index, 9999) + 1))::INT AS segment_index
      FROM ends)
ANTI JOIN readable USING (page_id, video_code, segment_index)"""
