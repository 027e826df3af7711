"""Process comment segments: crawled JSON responses that each cover 30 seconds of playback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    format_string,
    from_json,
    isnull,
    json_array_length,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from reelchatter.functions.columns import pushdown_barrier
from reelchatter.functions.text import has_text, parse_strict_int
from reelchatter.operators.feeds import comment_reject_reason
from reelchatter.operators.joins import skew_join
from reelchatter.schemas import VIDEO_KEY_COLUMNS
from reelchatter.scratch import materialize

# A crawl requests at most 10,000 segments of 30,000 ms, each with its comments in ENTRY_LIST_FIELD.
MAX_SEGMENTS = 10_000
SEGMENT_MS = 30_000
ENTRY_LIST_FIELD = "barrage_list"

# The placeholders are the video code and the start and end of the range in milliseconds.
SEGMENT_URL = "https://comments.example.com/segment/%s/%d/%d"

# Sort key that reproduces the comment order of a sequential crawl.
CRAWL_ORDER = ("page_id", "episode", "segment_index", "fetch_id", "position")

_ENTRY_SCHEMA = "struct<time_offset string, create_time string, content string>"
_ENVELOPE_SCHEMA = f"payload struct<{ENTRY_LIST_FIELD} array<{_ENTRY_SCHEMA}>>, complete boolean, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_segments(segments: DataFrame) -> DataFrame:
    """Parse each valid ``payload`` into raw ``entries``, leaving malformed payloads unchanged.

    A valid payload is a complete JSON object whose entry list contains only objects. Spark's reader
    ignores trailing content after the first value, so the payload is wrapped in an envelope object.
    The reader also skips some errors within a value, reporting them only in the corrupt-record
    column. Trailing content could inject extra envelope fields, so the payload must also parse as
    the only element of an array.
    """
    envelope = concat(lit('{"payload":'), "payload", lit(',"complete":true}'))
    parsed = from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    entries = col(f"parsed.payload.{ENTRY_LIST_FIELD}")
    is_well_formed = (
        col("parsed.complete") & isnull("parsed.damage") & ~exists(entries, isnull)
    )
    is_valid = is_well_formed & (
        json_array_length(concat(lit("["), "payload", lit("]"))) == 1
    )
    return (
        segments.withColumn("parsed", pushdown_barrier(parsed))
        .withColumn("entries", when(is_valid, entries))
        .withColumn("payload", when(~is_readable(), col("payload")))
        .drop("parsed")
    )


def deduplicate_fetches(segments: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. Retries have their own ``fetch_id`` and are kept."""
    return segments.select(
        "fetch_id", *VIDEO_KEY_COLUMNS, "segment_index", "payload"
    ).distinct()


def is_readable() -> Column:
    """Check whether a row from ``parse_segments`` was parsed successfully."""
    return col("entries").isNotNull()


def is_empty() -> Column:
    """Check whether a row from ``parse_segments`` has the empty list that marks a video's end."""
    return array_size("entries") == 0


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the fetches that failed to parse, with their raw payload and a ``reject_reason``."""
    reason = when(has_text("payload"), "unreadable_payload").otherwise("no_payload")
    return parsed.where(~is_readable()).select(
        "fetch_id",
        *VIDEO_KEY_COLUMNS,
        "segment_index",
        "payload",
        reason.alias("reject_reason"),
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Explode segments into one typed row per entry, with a 1-based ``position``.

    Invalid entries get a ``reject_reason``. The original values are preserved in ``raw``.
    """
    passthrough_columns = [
        name for name in parsed.columns if name not in ("payload", "entries")
    ]
    return (
        parsed.select(
            *passthrough_columns, posexplode("entries").alias("position", "raw")
        )
        .withColumns(
            {
                "position": col("position") + 1,
                "time_offset": parse_strict_int(col("raw.time_offset")),
                "create_time": parse_strict_int(col("raw.create_time")),
                "content": col("raw.content"),
            }
        )
        .withColumn("reject_reason", comment_reject_reason())
    )


def _first_empty_index(entry_count: Column) -> Column:
    return F.min(when(entry_count == 0, col("segment_index"))).alias("stop_index")


def _is_before_cutoff() -> Column:
    index = col("segment_index")
    return (index >= 0) & (index < least("stop_index", lit(MAX_SEGMENTS)))


def flag_segments_before_cutoff(parsed: DataFrame) -> DataFrame:
    """Return valid segments, flagged as ``kept`` if they precede the video's first empty segment.

    A segment fetched multiple times uses its minimum ``entry_count``. Missing and malformed
    segments do not trigger the cutoff.
    """
    entry_counts = materialize(
        parsed.where(is_readable())
        .groupBy(*VIDEO_KEY_COLUMNS, "segment_index")
        .agg(F.min(array_size("entries")).alias("entry_count"))
    )
    cutoffs = entry_counts.groupBy(*VIDEO_KEY_COLUMNS).agg(
        _first_empty_index(col("entry_count"))
    )
    return skew_join(
        entry_counts, cutoffs, VIDEO_KEY_COLUMNS, ["segment_index"]
    ).withColumn("kept", _is_before_cutoff())


def comments(
    parsed: DataFrame, episodes: DataFrame, stop_at_empty: bool = True
) -> DataFrame:
    """Return valid segment entries, joined to every episode that references their video.

    Videos without a page in ``episodes`` and titles without a storage key are dropped.
    """
    episode_lookup = episodes.where(has_text("title_key")).select(
        *VIDEO_KEY_COLUMNS, "title_key", "episode"
    )
    if stop_at_empty:
        cutoffs = parsed.groupBy(*VIDEO_KEY_COLUMNS).agg(
            _first_empty_index(array_size("entries"))
        )
        episode_lookup = episode_lookup.join(cutoffs, list(VIDEO_KEY_COLUMNS))
    episode_segments = skew_join(
        parsed.where(is_readable()), episode_lookup, VIDEO_KEY_COLUMNS, ["fetch_id"]
    )
    if stop_at_empty:
        episode_segments = episode_segments.where(_is_before_cutoff())
    return (
        flatten(episode_segments)
        .where(isnull("reject_reason"))
        .select("title_key", *CRAWL_ORDER, "time_offset", "create_time", "content")
    )


def fetch_plan(
    episodes: DataFrame,
    parsed: DataFrame,
    url_template: str = SEGMENT_URL,
    lookahead: int = 1,
) -> DataFrame:
    """Return the playback ranges left to fetch: gaps and the next segments of incomplete videos.

    ``lookahead`` is the number of segments to plan beyond the last one fetched. Pass
    ``MAX_SEGMENTS`` to plan every possible range. That limit also bounds the set of indexes
    collected per video.
    """
    index = col("segment_index")
    fetch_progress = (
        parsed.where(is_readable() & (index >= 0))
        .groupBy(*VIDEO_KEY_COLUMNS)
        .agg(
            _first_empty_index(array_size("entries")),
            F.max(least(index, lit(MAX_SEGMENTS))).alias("highest"),
            collect_set(when(index < MAX_SEGMENTS, index)).alias("fetched"),
        )
    )
    end_index = coalesce("stop_index", coalesce("highest", lit(-1)) + lookahead)
    required_indexes = sequence(lit(0), least(end_index, lit(MAX_SEGMENTS - 1)))
    missing_indexes = coalesce(
        array_except(required_indexes, "fetched"), required_indexes
    )
    return (
        episodes.select(*VIDEO_KEY_COLUMNS)
        .distinct()
        .join(fetch_progress, list(VIDEO_KEY_COLUMNS), "left")
        .select(*VIDEO_KEY_COLUMNS, explode(missing_indexes).alias("segment_index"))
        .withColumn("start_ms", index.cast("bigint") * SEGMENT_MS)
        .withColumn("end_ms", col("start_ms") + SEGMENT_MS)
        .withColumn(
            "url", format_string(url_template, "video_code", "start_ms", "end_ms")
        )
    )
