"""Sentiment analysis. ``scored`` is always a comments DataFrame with a ``sentiment`` column."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    inline,
    isnull,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from reelchatter.functions import clock
from reelchatter.functions.columns import collection_literal, share
from reelchatter.operators import timeline, words
from reelchatter.operators.encoding import SERVING_LENGTH
from reelchatter.operators.episodes import SCOPE_KEY, semi_join_scopes
from reelchatter.operators.filters import filter_non_empty_content
from reelchatter.operators.joins import union_by_name
from reelchatter.operators.ordering import top_k
from reelchatter.operators.sequence_model import (
    NEGATIVE,
    POSITIVE,
    UNKNOWN,
    SequenceModel,
    sort_by_content,
)
from reelchatter.operators.tokens import Tokenizer
from reelchatter.schemas import ALL_EPISODES, EPISODE_KEY_COLUMNS, TITLE_KEY_COLUMNS
from reelchatter.scratch import materialize

# Class labels displayed by the front end.
CLASS_LABELS = {POSITIVE: "正面", NEGATIVE: "负面", UNKNOWN: "未知"}

TOP_COMMENTS = 20

_TOP_COMMENTS_SCHEMA = (
    "title_key string, scope string, sentiment string, repeats bigint, "
    "leaders array<struct<rank: bigint, first_id: bigint, content: string>>"
)


class Classifier(Protocol):
    """The model interface required to build sentiment reports."""

    @property
    def fingerprint(self) -> str:
        """An identifier that changes whenever the model changes."""

    def classify(self, df: DataFrame, spread_by: Sequence[str] = ("id",)) -> DataFrame:
        """Add ``sentiment`` for each row's ``content``. An empty ``spread_by`` skips the shuffle."""


def _class_count_aggs(weight: Column | int = 1) -> list[Column]:
    """Build class count aggregates, treating every non-positive class as negative."""
    is_positive = col("sentiment") == POSITIVE
    return [
        zeroifnull(F.sum(when(is_positive, weight))).alias("positive_count"),
        zeroifnull(F.sum(when(~is_positive, weight))).alias("negative_count"),
    ]


def with_shares(totals: DataFrame) -> DataFrame:
    """Add positive and negative shares from the class counts. Both are 0 without comments."""
    total_count = col("positive_count") + col("negative_count")
    return totals.withColumns(
        {
            f"{name}_share": share(f"{name}_count", total_count)
            for name in (POSITIVE, NEGATIVE)
        }
    )


def class_counts(
    scored: DataFrame, group_by: Sequence[str] = TITLE_KEY_COLUMNS
) -> DataFrame:
    """Count comments per class, using display labels. Empty texts count as unknown."""
    label = try_element_at(
        collection_literal(CLASS_LABELS, "map<string,string>"), "sentiment"
    )
    return (
        scored.groupBy(*group_by, "sentiment")
        .agg(count("*").alias("comment_count"))
        .withColumn("sentiment", coalesce(label, "sentiment"))
    )


def class_ratios(
    scored: DataFrame, group_by: Sequence[Column | str], weight: Column | int = 1
) -> DataFrame:
    """Compute positive and negative counts and shares over non-empty comments."""
    return with_shares(
        filter_non_empty_content(scored)
        .groupBy(*group_by)
        .agg(*_class_count_aggs(weight))
    )


def _binary_sentiment() -> Column:
    return (
        when(col("sentiment") == POSITIVE, POSITIVE)
        .otherwise(NEGATIVE)
        .alias("sentiment")
    )


def _top_k_by_frequency(texts: DataFrame, group_by: Sequence[str], k: int) -> DataFrame:
    return top_k(texts, [*group_by, "sentiment"], [desc("repeats"), "first_id"], k)


def top_comments(
    scored: DataFrame,
    group_by: Sequence[str] = TITLE_KEY_COLUMNS,
    k: int = TOP_COMMENTS,
) -> DataFrame:
    """Return the ``k`` most frequent exact texts per class, breaking ties by first occurrence."""
    texts = timeline.repeats(
        filter_non_empty_content(scored), [*group_by, _binary_sentiment()]
    )
    return _top_k_by_frequency(texts, group_by, k).select(
        *group_by, "sentiment", "rank", "content", col("repeats").alias("comment_count")
    )


def build_reports(
    comments: DataFrame, model: Classifier, k: int = TOP_COMMENTS
) -> DataFrame:
    """Compute counts, shares, ``top_positive`` and ``top_negative`` lists per ``SCOPE_KEY``."""
    return build_reports_from_texts(score_distinct_texts(comments, model), k=k)


def score_distinct_texts(
    comments: DataFrame, model: Classifier, cached_scores: DataFrame | None = None
) -> DataFrame:
    """Materialize each episode's distinct texts with ``repeats``, ``first_id`` and ``sentiment``.

    Sorting for inference co-locates a title's identical texts, so the earliest one also gets their
    total count as ``title_repeats``. Texts with a row in ``cached_scores`` (``title_key``,
    ``content``, ``was_positive``) skip inference; all others are flagged ``is_new``.
    """
    text_counts = timeline.repeats(
        filter_non_empty_content(comments), EPISODE_KEY_COLUMNS
    )
    text_counts = text_counts.withColumn("was_positive", lit(None).cast("boolean"))
    text_window = Window.partitionBy("content", *TITLE_KEY_COLUMNS).orderBy(
        asc_nulls_last("first_id")
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_earliest = row_number().over(text_window) == 1
    window_columns = {
        "title_repeats": when(is_earliest, F.sum("repeats").over(unbounded_window)),
        "was_positive": F.max("was_positive").over(unbounded_window),
    }
    texts = sort_by_content(
        (
            text_counts
            if cached_scores is None
            else union_by_name([text_counts, cached_scores])
        ),
        TITLE_KEY_COLUMNS,
    )
    is_new = isnull("was_positive")
    content = col("content")
    model_input = (
        texts.withColumns(window_columns)
        .dropna(subset="repeats")
        .withColumns(
            {"content": when(is_new, content), "hidden": when(~is_new, content)}
        )
    )
    is_positive = coalesce("was_positive", col("sentiment") == POSITIVE)
    output_columns = {
        "content": coalesce("hidden", content),
        "sentiment": when(is_positive, POSITIVE).otherwise(NEGATIVE),
        "is_new": is_new,
    }
    scored = model.classify(model_input, spread_by=()).withColumns(output_columns)
    return materialize(scored.drop("hidden", "was_positive"))


def build_reports_from_texts(
    texts: DataFrame, scopes: DataFrame | None = None, k: int = TOP_COMMENTS
) -> DataFrame:
    """Build the same reports as ``build_reports`` from the output of ``score_distinct_texts``.

    If given, ``scopes`` is a materialized table that restricts which reports are returned.
    """
    episode_texts = texts.withColumn("scope", col("episode").cast("string"))
    title_texts = texts.dropna(subset="title_repeats").withColumns(
        {"scope": lit(ALL_EPISODES), "repeats": col("title_repeats")}
    )
    scoped_texts = episode_texts.unionByName(title_texts)
    if scopes is None:
        return _aggregate_reports_by_scope(scoped_texts, k)
    if scopes.where(col("scope") == ALL_EPISODES).isEmpty():
        return _aggregate_reports_by_scope(episode_texts, k).join(
            scopes, list(SCOPE_KEY), "semi"
        )
    return _aggregate_reports_by_scope(
        semi_join_scopes(scoped_texts, scopes, ["first_id"]), k
    )


def _aggregate_reports_by_scope(texts: DataFrame, k: int) -> DataFrame:
    """Aggregate reports per scope using map-side partial aggregation and a single shuffle.

    Each task emits totals and at most ``k`` texts per scope and class. Sorting by a hash is enough
    to cluster a scope's texts within a partition, and is much cheaper than the sort on all keys
    that a ranking window would require.
    """
    first_id = col("first_id").cast("bigint").alias("first_id")
    entry = struct((-col("repeats")).alias("rank"), first_id, "content").alias("entry")
    partial_reports = (
        texts.dropna(subset=SCOPE_KEY)
        .select(
            F.hash(*SCOPE_KEY).alias("stretch"),
            *SCOPE_KEY,
            "sentiment",
            "repeats",
            entry,
        )
        .sortWithinPartitions("stretch")
        .mapInArrow(
            lambda batches: _top_k_texts_per_class(batches, k), _TOP_COMMENTS_SCHEMA
        )
    )

    def merge_top_texts(label: str) -> Column:
        entries = flatten(collect_list(when(col("sentiment") == label, col("leaders"))))
        return F.slice(sort_array(entries), 1, k)["content"].alias(f"top_{label}")

    final_aggs = [
        *_class_count_aggs(col("repeats")),
        *map(merge_top_texts, (POSITIVE, NEGATIVE)),
    ]
    reports = with_shares(
        partial_reports.repartition(*SCOPE_KEY).groupBy(*SCOPE_KEY).agg(*final_aggs)
    )
    top_text_columns = ("top_positive", "top_negative")
    return reports.select(*reports.drop(*top_text_columns).columns, *top_text_columns)


def _top_k_texts_per_class(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of ``repeats`` and the ``k`` smallest ``entry`` values per scope and class.

    When a scope hash (``stretch``) continues into the next batch, its top entries are carried over
    and ranked with that batch, without being double-counted.
    """
    group_keys = [*SCOPE_KEY, "sentiment"]
    carryover = []
    sort_keys = [(name, "ascending") for name in ("rank", "first_id", "content")]
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        table = pa.concat_tables(
            [pa.table(batch), *carryover], promote_options="default"
        )
        entries = table["entry"].combine_chunks()
        order = pc.sort_indices(entries, sort_keys=sort_keys, null_placement="at_start")
        ranked = table.drop_columns("entry").take(order).append_column("row", order)
        groups = ranked.group_by(["stretch", *group_keys], use_threads=False).aggregate(
            [("repeats", "sum"), ("row", "list")]
        )
        top_indexes = pc.list_slice(groups["row_list"].combine_chunks(), 0, k)
        next_row = batch[:0] if next_batch is None else next_batch[:1]
        spans_next_batch = pc.is_in(
            groups["stretch"].combine_chunks(), next_row["stretch"]
        )
        top_entries = pa.ListArray.from_arrays(
            top_indexes.offsets, entries.take(top_indexes.values), mask=spans_next_batch
        )
        sums = groups.select([*group_keys, "repeats_sum"]).rename_columns(
            [*group_keys, "repeats"]
        )
        yield from sums.append_column("leaders", top_entries).to_batches()
        carryover = [
            table.drop_columns("repeats").take(
                top_indexes.filter(spans_next_batch).flatten()
            )
        ]


def compute_playback_curve(scored: DataFrame, radius: int = 2) -> DataFrame:
    """Compute the positive share per playback minute, raw and smoothed over +/- ``radius`` minutes."""
    rolling_window = (
        Window.partitionBy(*EPISODE_KEY_COLUMNS)
        .orderBy("minute")
        .rangeBetween(-radius, radius)
    )
    positive, negative = (
        F.sum(f"{name}_count").over(rolling_window) for name in (POSITIVE, NEGATIVE)
    )
    return (
        class_ratios(
            scored, [*EPISODE_KEY_COLUMNS, clock.playback_bin().alias("minute")]
        )
        .drop("negative_share")
        .withColumn("smoothed_share", positive / (positive + negative))
    )


def word_clouds(
    scored: DataFrame,
    tokenizer: Tokenizer,
    group_by: Sequence[str] = TITLE_KEY_COLUMNS,
    k: int = words.CLOUD_SIZE,
) -> DataFrame:
    """Return the ``k`` most frequent words per class, with their counts in the other class."""
    counts = (
        words.one_per_row(tokenizer.with_words(scored), "words", *group_by, "sentiment")
        .groupBy(*group_by, "word")
        .agg(*_class_count_aggs())
    )
    class_structs = [
        struct(
            lit(label).alias("sentiment"),
            col(f"{label}_count").alias("occurrences"),
            col(f"{other_label}_count").alias("other_occurrences"),
        )
        for label, other_label in ((POSITIVE, NEGATIVE), (NEGATIVE, POSITIVE))
    ]
    per_class = counts.select(*group_by, "word", inline(array(*class_structs)))
    return words.most_frequent(
        per_class.where(col("occurrences") > 0), [*group_by, "sentiment"], k
    )


def compute_vocabulary_coverage(
    comments: DataFrame,
    model: SequenceModel,
    group_by: Sequence[str] = TITLE_KEY_COLUMNS,
) -> DataFrame:
    """Count out-of-vocabulary (OOV) characters, fully OOV comments and truncated comments."""
    lengths = comments.select(
        *group_by,
        length("content").alias("length"),
        length(translate("content", model.characters, "")).alias("unknown"),
    )
    in_vocab_length = col("length") - col("unknown")
    return lengths.groupBy(*group_by).agg(
        F.sum("length").alias("char_count"),
        F.sum("unknown").alias("unknown_count"),
        share(F.sum("unknown"), F.sum("length")).alias("unknown_share"),
        count_if((col("length") > 0) & (in_vocab_length == 0)).alias("blind_count"),
        count_if(in_vocab_length > SERVING_LENGTH).alias("truncated_count"),
    )
