"""Track each video's crawl progress from the stream of fetch responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from reelchatter.operators import segments
from reelchatter.operators.joins import semi_join_keys, union_by_name
from reelchatter.schemas import VIDEO_KEY_COLUMNS
from reelchatter.sources.dataset import Commit
from reelchatter.sources.rolling import RollingTable
from reelchatter.streaming.changes import deduplicate_by_key
from reelchatter.streaming.runner import start

_SEGMENTS_PER_BLOCK = 32

# Readable segments are tracked in one bitmap per block of 32 indexes, so rows have a fixed size
# and can be merged in any order, however many segments a video has.
BLOCKS = RollingTable(
    "crawl_blocks",
    "page_id bigint, video_code string, block bigint, fetch_count bigint, failed_count bigint, "
    "readable_bits bigint, first_empty int, last_fetch_id bigint",
    (*VIDEO_KEY_COLUMNS, "block"),
    {
        "fetch_count": F.sum,
        "failed_count": F.sum,
        "readable_bits": bit_or,
        "first_empty": F.min,
        "last_fetch_id": F.max,
    },
)

# Every metric is monotonically non-decreasing, so the maximum is the latest value.
PROGRESS = RollingTable(
    "crawl_progress",
    "page_id bigint, video_code string, fetch_count bigint, failed_count bigint, next_index int, "
    "finished boolean, last_fetch_id bigint",
    VIDEO_KEY_COLUMNS,
    dict.fromkeys(
        ("fetch_count", "failed_count", "next_index", "finished", "last_fetch_id"),
        F.max,
    ),
)


def track_crawls(
    landed: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``PROGRESS``.

    ``next_index`` is a video's first segment without a readable payload, and the video is
    ``finished`` once an empty segment precedes that index. A late retry fills its gap.
    """
    index = col("segment_index")
    segment_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(index, _SEGMENTS_PER_BLOCK)
    )
    fetches = segments.parse_segments(landed).select(
        *VIDEO_KEY_COLUMNS,
        floor(greatest(index, lit(0)) / _SEGMENTS_PER_BLOCK).alias("block"),
        lit(1).alias("fetch_count"),
        (~segments.is_readable()).cast("int").alias("failed_count"),
        when(segments.is_readable() & (index >= 0), segment_bit).alias("readable_bits"),
        when(segments.is_empty() & (index >= 0), index).alias("first_empty"),
        col("fetch_id").alias("last_fetch_id"),
    )
    return start(
        deduplicate_by_key(fetches, "last_fetch_id"),
        store_path,
        "progress",
        _add,
        interval,
    )


def _add(commit: Commit, fetches: DataFrame) -> None:
    stored_blocks = commit.dataset.read(BLOCKS.name, BLOCKS.schema)
    affected_blocks = semi_join_keys(
        stored_blocks, fetches.select(*VIDEO_KEY_COLUMNS), ["block"]
    )
    PROGRESS.add(commit, _aggregate_progress(affected_blocks.unionByName(fetches)))
    BLOCKS.add(commit, fetches)


def _aggregate_progress(blocks: DataFrame) -> DataFrame:
    # The first gap may be in a block with no fetches: block 0, or the one after a full block.
    first_and_next = array(lit(0), col("block") + 1)
    candidate_blocks = blocks.select(
        *VIDEO_KEY_COLUMNS, explode(first_and_next).alias("block")
    )
    bitmap = zeroifnull("readable_bits")
    trailing_ones = bit_count(bitmap.bitwiseAND(bitwise_not(bitmap + 1)))
    next_index = F.min(
        when(
            trailing_ones < _SEGMENTS_PER_BLOCK,
            col("block") * _SEGMENTS_PER_BLOCK + trailing_ones,
        )
    )
    return (
        BLOCKS.fold(union_by_name([blocks, candidate_blocks]))
        .groupBy(*VIDEO_KEY_COLUMNS)
        .agg(
            F.sum("fetch_count").alias("fetch_count"),
            F.sum("failed_count").alias("failed_count"),
            next_index.cast("int").alias("next_index"),
            (F.min("first_empty") < next_index).eqNullSafe(True).alias("finished"),
            F.max("last_fetch_id").alias("last_fetch_id"),
        )
    )
