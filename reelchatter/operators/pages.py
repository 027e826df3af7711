"""Extract catalog entries, video lists and cover images from raw title pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    try_element_at,
    when,
)

from reelchatter.functions import markup
from reelchatter.functions.columns import pushdown_barrier
from reelchatter.functions.text import storage_key, strip_whitespace
from reelchatter.operators.feeds import exceeds_catalog_limit
from reelchatter.schemas import CATALOG_FIELDS, MISSING_VALUE

COVER_PREFIX = "https://img.example.com/cover/"

# A fully rendered page has at least 14 scripts and stores its state in the 13th.
STATE_SCRIPT_POSITION = 13
MIN_SCRIPTS = 14

# Patterns and keys for the video list, title and catalog fields in the state script.
VIDEO_IDS_PATTERN = r'"video_ids":\s*(\[.*?])'
TITLE_PATTERN = r'"title":\s*"([^"]+)"'
FIELD_PATTERN = r'"{}"\s*:\s*"([^"]+)"'
STATE_FIELD_NAMES = {
    "type": "type_name",
    "nation": "area_name",
    "popularity": "hotval",
    "update_time": "holly_online_time",
    "introduction": "cover_description",
}

ACCEPTED = "accepted"

# The output columns of ``parse_pages`` that ``episodes`` requires.
VIDEO_LIST_COLUMNS = ("page_id", "status", "title", "video_ids")

# Spark's JSON reader coerces numbers and objects to strings, so reject them before parsing.
_STRING_ARRAY_PATTERN = r'\A\[(?:[\s,]++|"(?:[^"\\]++|\\.)*+")*+\]\z'


def scan_pages(
    pages: DataFrame,
    cover_prefix: str = COVER_PREFIX,
    state_position: int = STATE_SCRIPT_POSITION,
    min_scripts: int = MIN_SCRIPTS,
) -> DataFrame:
    """Extract each page's ``script_count``, ``state`` script and cover ``images`` in one pass."""
    elements = col("elements")
    state = markup.extract_script_body(get("scripts", state_position - 1))
    return (
        pages.select(
            "page_id",
            pushdown_barrier(markup.extract_scripts_and_images(col("html"))).alias(
                "elements"
            ),
        )
        .withColumn("scripts", markup.scripts(elements))
        .select(
            "page_id",
            size("scripts").alias("script_count"),
            when(size("scripts") >= min_scripts, strip_whitespace(state)).alias(
                "state"
            ),
            F.filter(
                markup.extract_image_sources(elements),
                lambda source: source.startswith(cover_prefix),
            ).alias("images"),
        )
    )


def extract_cover_images(
    pages: DataFrame, cover_prefix: str = COVER_PREFIX
) -> DataFrame:
    """Return one row per cover image, with its 1-based ``position`` on the page."""
    return (
        scan_pages(pages, cover_prefix)
        .select("page_id", posexplode_outer("images").alias("position", "image_url"))
        .dropna(subset="position")
        .withColumn("position", col("position") + 1)
    )


def parse_pages(
    pages: DataFrame, cover_prefix: str = COVER_PREFIX, **scan_options: int
) -> DataFrame:
    """Return each page's ``status`` and, if ``ACCEPTED``, its title, videos, fields and cover.

    The cover is the page's last matching image. ``scan_options`` is forwarded to ``scan_pages``.
    """
    extracted_fields = struct(
        (length("state") > 0).alias("has_state"),
        _extract_first_match(VIDEO_IDS_PATTERN).alias("id_list"),
        _extract_first_match(TITLE_PATTERN).alias("title"),
        *(
            _extract_first_match(FIELD_PATTERN.format(STATE_FIELD_NAMES[f])).alias(f)
            for f in CATALOG_FIELDS
        ),
    )
    id_list = col("id_list")
    video_ids = when(
        id_list.rlike(_STRING_ARRAY_PATTERN), from_json(id_list, "array<string>")
    )
    status = (
        when(~col("has_state").eqNullSafe(True), "no_script")
        .when(id_list == "", "no_video_ids")
        .when(col("video_ids").isNull(), "bad_video_ids")
        .when(col("title") == "", "no_title")
        .when(exceeds_catalog_limit(), "too_long")
        .otherwise(ACCEPTED)
    )
    output_columns = {
        "title": col("title"),
        "video_ids": col("video_ids"),
        **{
            f: when(col(f) != "", col(f)).otherwise(MISSING_VALUE)
            for f in CATALOG_FIELDS
        },
        "cover_url": try_element_at("images", lit(-1)),
    }
    return (
        scan_pages(pages, cover_prefix, **scan_options)
        .withColumn("state", pushdown_barrier(col("state")))
        .select("page_id", "images", pushdown_barrier(extracted_fields).alias("values"))
        .select("page_id", "images", "values.*")
        .withColumn("video_ids", video_ids)
        .withColumn("status", pushdown_barrier(status))
        .select(
            "page_id",
            "status",
            *(
                when(is_accepted(), value).alias(name)
                for name, value in output_columns.items()
            ),
        )
    )


def _extract_first_match(pattern: str) -> Column:
    # (?dU) treats only line feed as a line terminator and makes \s match all Unicode whitespace.
    return regexp_extract("state", f"(?dU){pattern}", 1)


def is_accepted() -> Column:
    """Check whether a row from ``parse_pages`` passed validation."""
    return col("status") == ACCEPTED


def episodes(parsed: DataFrame) -> DataFrame:
    """Explode accepted pages into one row per video, using its 1-based position as ``episode``."""
    return (
        parsed.where(is_accepted())
        .select(
            "page_id",
            posexplode("video_ids").alias("episode", "video_code"),
            "title",
            storage_key("title").alias("title_key"),
        )
        .withColumn("episode", col("episode") + 1)
    )


def covers(parsed: DataFrame) -> DataFrame:
    """Return the latest non-null cover URL and a target file name for each title.

    Include previous results in the input to update a stored manifest incrementally.
    """
    return (
        parsed.dropna(subset="cover_url")
        .groupBy("title")
        .agg(F.max(struct("page_id", "cover_url")).alias("latest"))
        .select("title", "latest.*", concat("title", lit(".jpg")).alias("file_name"))
    )
