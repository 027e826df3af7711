"""Find, report and mask regex match spans using built-in expressions only.

Offsets are in code points, and end offsets are exclusive. Matches are keyed by ``text_key``, so a
text shared by many documents is processed only once after the scan.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    desc,
    element_at,
    encode,
    explode,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from reelchatter.llm.columns import (
    pack_row,
    let,
    text_key,
    unpack_row_with_text,
    text_or_empty,
)
from reelchatter.operators.joins import lookup_join
from reelchatter.parallel import repartition_if_small

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


class Detector(NamedTuple):
    """A rule that finds leftmost non-overlapping matches of ``pattern``, filtered by ``accepts``.

    Matches of a ``certain`` detector are always reported. Other matches are candidates that need
    further evidence.
    """

    name: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: lit(True)
    certain: bool = True


def find_spans(
    docs: DataFrame, detectors: Sequence[Detector], context_chars: int = 0
) -> DataFrame:
    """Return one row per match and distinct text, excluding candidates inside a certain match.

    The columns are ``text_key``, ``kind``, ``order`` (the index in ``detectors``), ``certain``,
    ``start``, ``end``, ``value``, and up to ``context_chars`` characters ``before`` and ``after``
    the match.
    """
    match_arrays = [
        _find_matches(detector, order, context_chars)
        for order, detector in enumerate(detectors)
    ]
    matches = flatten(array_compact(array(*match_arrays)))
    keyed = repartition_if_small(docs.select("text")).select(
        explode(array(struct(text_key(), matches.alias("matches")))).alias("text")
    )
    distinct_matches = keyed.select("text.text_key", inline("text.matches")).distinct()

    running_window = Window.partitionBy("text_key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    end = F.sum("advance").over(
        running_window.partitionBy("text_key", "order").orderBy("number")
    )
    max_certain_end = F.max(when(col("certain"), col("end")).otherwise(0))
    return (
        distinct_matches.repartition("text_key")
        .withColumn("end", end)
        .where("accepted")
        .withColumn("start", col("end") - length("value"))
        .withColumn(
            "covered",
            max_certain_end.over(running_window.orderBy("start", desc("certain"))),
        )
        .where(col("certain") | (col("end") > col("covered")))
        .drop("number", "advance", "accepted", "covered")
    )


def _find_matches(detector: Detector, order: int, context_chars: int) -> Column:
    """Return an array of the detector's matches in a text, or null if there are none.

    ``advance`` is the number of characters from the previous match's end to this match's end.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(detector.name).alias("kind"),
                lit(order).alias("order"),
                lit(detector.certain).alias("certain"),
                index.alias("number"),
                (length(gaps[index]) + length(value)).alias("advance"),
                detector.accepts(value).alias("accepted"),
                value.alias("value"),
                substring(gaps[index], -context_chars, context_chars).alias("before"),
                substring(gaps[index + 1], 1, context_chars).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = split("text", detector.pattern)
        return when(
            size(values) > 0, let(gaps, lambda gaps: build_match_structs(values, gaps))
        )

    return let(regexp_extract_all("text", lit(detector.pattern), 0), locate_matches)


def per_text(matches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate matches by ``text_key`` into a sorted ``found`` array, plus any ``extra_aggs``."""
    sorted_spans = sort_array(
        collect_list(struct("start", "order", "end", "kind", "certain"))
    )
    return matches.groupBy("text_key").agg(sorted_spans.alias("found"), *extra_aggs)


def build_report(
    doc_keys: DataFrame, findings: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Build one report row per ``doc_id`` and ``text_key`` in ``doc_keys``.

    ``findings`` is the materialized output of ``per_text``. The report has an ``n_KIND`` count for
    each certain detector, all ``spans`` as comma-separated ``kind:start:end`` entries, the SHA-256
    of that list restricted to certain matches, and any extra counts in ``findings``.
    """
    empty_spans = array().cast(findings.schema["found"].dataType)
    all_spans = coalesce("found", empty_spans)

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(name: str) -> Column:
        return size(F.filter(all_spans, lambda span: span.kind == name)).cast("bigint")

    return lookup_join(doc_keys, findings, ["text_key"], ["doc_id"], "left").select(
        "doc_id",
        *(
            count_spans(detector.name).alias(f"n_{detector.name}")
            for detector in detectors
            if detector.certain
        ),
        sha2(format_spans(F.filter(all_spans, lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(all_spans).alias("spans"),
        *(
            zeroifnull(name).alias(name)
            for name in findings.drop("text_key", "found").columns
        ),
    )


def mask_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each matched span in ``docs`` with a ``[KIND]`` placeholder.

    ``findings`` is the materialized output of ``per_text``. Overlapping spans are merged into one
    placeholder, named after the first span.
    """
    packed = docs.select(pack_row(), "doc_id", text_key())
    joined = lookup_join(packed, findings, ["text_key"], ["doc_id"], "left")
    masked = when(col("found").isNotNull(), _mask_text(text_or_empty(), col("found")))
    return unpack_row_with_text(joined.withColumn("text", col("row.text")), masked)


def _mask_text(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    With starts and ends sorted independently, unmasked text runs from each end to the next start.
    """

    def replace_spans(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_span(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            preceding_text = slice_text(ends[index], span.start)
            return when(span.start >= ends[index], concat(preceding_text, placeholder))

        trailing_text = slice_text(element_at(ends, -1), length(text))
        return concat(array_join(transform(spans, render_span), ""), trailing_text)

    # UTF-32 is fixed-width, so slicing does not have to scan from the start of the text.
    utf32 = encode(text, "UTF-32")
    ends = array_prepend(sort_array(spans.end), 0)
    return let(utf32, lambda utf32: let(ends, lambda ends: replace_spans(utf32, ends)))
