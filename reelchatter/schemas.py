"""Input table schemas, plus the column lists and constants shared by all jobs."""

COMMENTS = "id bigint, title_key string, episode int, time_offset int, create_time int, content string"
TITLE_COMMENTS = (
    "id bigint, episode int, time_offset int, create_time int, content string"
)
_CATALOG_STRING_FIELDS = (
    "title string, type string, nation string, popularity string, update_time string, "
    "introduction string"
)
CATALOG = f"id bigint, {_CATALOG_STRING_FIELDS}"
PAGES = "page_id bigint, url string, fetched_at timestamp, html string"
SEGMENTS = (
    "fetch_id bigint, page_id bigint, video_code string, segment_index int, "
    "fetched_at timestamp, payload string"
)
COMMENT_FEED = (
    "ingest_seq bigint, landed_at timestamp, title_key string, episode int, "
    "time_offset string, create_time string, content string"
)
TITLE_FEED = f"ingest_seq bigint, landed_at timestamp, {_CATALOG_STRING_FIELDS}"
REQUESTS = (
    "request_id bigint, received_at timestamp, route string, title string, episode string, "
    "start_date string, end_date string, keyword string, type string"
)
LABELLED_TEXT = "row_id bigint, evaluation string, label string"
CSV_FILES = "file_id bigint, file_name string, body string"
LEXICON = "word string, frequency bigint"
STOP_WORDS = "word string"
WEIGHTS = "layer string, row_index int, token string, weights array<double>"

TABLES = {
    "timed_comments": COMMENTS,
    "title_info": CATALOG,
    "video_pages": PAGES,
    "comment_segments": SEGMENTS,
    "comment_feed": COMMENT_FEED,
    "title_feed": TITLE_FEED,
    "api_requests": REQUESTS,
    "labelled_reviews": LABELLED_TEXT,
    "review_files": CSV_FILES,
    "word_lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "sentiment_weights": WEIGHTS,
}

TITLE_KEY_COLUMNS = ("title_key",)
EPISODE_KEY_COLUMNS = ("title_key", "episode")
VIDEO_KEY_COLUMNS = ("page_id", "video_code")
COMMENT_COLUMNS = (
    "id",
    "title_key",
    "episode",
    "time_offset",
    "create_time",
    "content",
)
CATALOG_FIELDS = ("type", "nation", "popularity", "update_time", "introduction")
CATALOG_COLUMNS = ("id", "title", *CATALOG_FIELDS)

# Sentinel values the front end expects: "none" for a missing field, "all" for genres and episodes.
MISSING_VALUE = "无"
ALL_TYPES = "全部"
ALL_EPISODES = "all"
