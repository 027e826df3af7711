"""Detect personal data (PII) using known formats and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are matched by format and serve as
*seeds*. The words around a mention form its context *patterns*, such as ``reach me _``. Patterns
and identifiers form a bipartite graph that is scored iteratively: a pattern is confident if most
identifiers it extracts are trusted, and an identifier becomes trusted if confident patterns extract
it. This finds usernames and local numbers that no rule covers. Only built-in Spark expressions are
used.
"""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    forall,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from reelchatter.llm import spans
from reelchatter.llm.columns import let, text_key
from reelchatter.llm.spans import Detector
from reelchatter.operators.joins import lookup_join
from reelchatter.scratch import materialize, materialize_with_cleanup

_CONTEXT_CHARACTERS = 48
# Every detector requires one of these characters, so texts without them are filtered out early.
_IDENTIFIER_HINT_PATTERN = "[0-9@_]"
_DIGIT_GROUPS_PATTERN = r"\(?[0-9][0-9 ()-]{5,}[0-9](?![\w@]|[./-]\w)"
_IDENTIFIER_PATTERN = r"(?=[A-Za-z./-]*+[0-9@_])[\w@][\w@./-]{3,}[A-Za-z0-9]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "")
        weighted = transform(
            reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        checksum = aggregate(
            weighted, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email", r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    Detector(
        "identifier",
        rf"(?<![\w@./-])(?:{_DIGIT_GROUPS_PATTERN}|{_IDENTIFIER_PATTERN})",
        certain=False,
    ),
)


@dataclass(frozen=True)
class Options:
    """Thresholds for propagating scores from the seeds.

    A pattern's confidence is ``sum(scores) / (n + 1)`` over its ``n`` distinct identifiers. A
    confident pattern must reach ``min_confidence`` and have at least ``min_support`` trusted
    identifiers. An identifier inherits the confidence of its best pattern once confident patterns
    match ``min_coverage`` of its distinct contexts, so a single mention cannot turn a common token
    into a false positive. Propagation runs until the scores converge, or for at most ``iterations``
    rounds if set.
    """

    iterations: int | None = None
    min_support: int = 3
    min_confidence: float = 0.7
    min_coverage: float = 0.25


def scan(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Report each row's PII via ``spans.build_report``, with an ``n_discovered`` identifier count.

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows and texts
    are each reported but count as evidence only once. Empty input returns no rows, and other
    columns are ignored.
    """
    return spans.build_report(
        docs.select("doc_id", text_key()), _compute_findings(docs, options), DETECTORS
    )


def redact(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Return all documents with the spans found by ``scan`` masked. Other texts are unchanged.

    ``n_chars`` is updated for modified texts, and all other columns pass through.
    """
    return spans.mask_spans(docs, _compute_findings(docs, options))


def learn_patterns(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Return each confident ``pattern`` with its ``confidence`` and ``support``, for review."""
    return _bootstrap(_extract_mentions(docs), options)[0]


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seed and candidate mentions with their value hash (``instance``) and ``patterns``."""
    matches = spans.find_spans(
        docs.where(col("text").rlike(_IDENTIFIER_HINT_PATTERN)),
        DETECTORS,
        _CONTEXT_CHARACTERS,
    )
    value_hash = unhex(md5(lower("value")))
    mentions = matches.withColumns(
        {"instance": value_hash, "patterns": _context_patterns()}
    )
    return materialize(mentions.drop("value", "before", "after"))


def _context_patterns() -> Column:
    """Build patterns from a mention's line: ``two words _``, ``label: _`` and ``one _ one``."""

    def extract_word(column: str, pattern: str) -> Column:
        return nullif(regexp_extract(lower(column), pattern, 1), lit(""))

    separator = r"[^\p{L}\p{N}\n]"
    prev_word = extract_word("before", rf"(\p{{L}}++){separator}*+\z")
    second_prev_word = extract_word(
        "before", rf"(\p{{L}}++){separator}++\p{{L}}++{separator}*+\z"
    )
    label = extract_word("before", r"(\p{L}++) *+[:=#] *+\z")
    next_word = extract_word("after", rf"^{separator}*+(\p{{L}}++)")
    return array_compact(
        array(
            concat(second_prev_word, lit(" "), prev_word, lit(" _")),
            concat(label, lit(": _")),
            concat(prev_word, lit(" _ "), next_word),
        )
    )


def _bootstrap(mentions: DataFrame, options: Options) -> tuple[DataFrame, DataFrame]:
    """Iteratively find the confident patterns and the trusted instances with their ``score``."""
    if options.iterations is not None and options.iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {options.iterations}")
    contexts = mentions.groupBy("instance", "patterns").agg(
        F.max("certain").alias("seed")
    )
    instance_aggs = F.max("seed").alias("seed"), F.count("*").alias("contexts")
    instances = materialize(contexts.groupBy("instance").agg(*instance_aggs))
    context_hash = xxhash64("patterns").alias("context")
    pattern = explode("patterns")
    edges = materialize(
        contexts.select("instance", context_hash, pattern.alias("pattern"))
    )

    trusted = instances.where("seed").select("instance", lit(1.0).alias("score"))
    current_total = None
    # Scores have nine decimal places. Sum them as decimals so row order cannot affect convergence.
    score_sum = zeroifnull(F.sum(col("score").cast("decimal(28, 9)")))
    for _ in islice(count(), options.iterations):
        # Scores never decrease, so an unchanged sum means they have converged.
        current_total, prev_total = trusted.agg(score_sum).first()[0], current_total
        if current_total == prev_total:
            break
        patterns = materialize(_find_confident_patterns(edges, trusted, options))
        trusted = materialize(
            _find_trusted_instances(edges, patterns, instances, options)
        )
    return patterns, trusted


def _find_confident_patterns(
    edges: DataFrame, trusted: DataFrame, options: Options
) -> DataFrame:
    distinct_edges = edges.select("pattern", "instance").distinct()
    confidence = (F.sum("score") / (F.count("*") + 1)).alias("confidence")
    return (
        lookup_join(distinct_edges, trusted, ["instance"], ["pattern"], "left")
        .groupBy("pattern")
        .agg(
            F.round(confidence, 9).alias("confidence"),
            F.count("score").alias("support"),
        )
        .where(col("confidence") >= options.min_confidence)
        .where(col("support") >= options.min_support)
    )


def _find_trusted_instances(
    edges: DataFrame, patterns: DataFrame, instances: DataFrame, options: Options
) -> DataFrame:
    match_stats = (
        lookup_join(edges, patterns, ["pattern"], ["instance"])
        .groupBy("instance")
        .agg(
            F.max("confidence").alias("best"), count_distinct("context").alias("fitted")
        )
    )
    meets_coverage = col("fitted") >= options.min_coverage * col("contexts")
    score = when(col("seed"), 1.0).when(meets_coverage, col("best")).alias("score")
    return (
        instances.join(match_stats, "instance", "left")
        .select("instance", score)
        .dropna()
    )


def _compute_findings(docs: DataFrame, options: Options) -> DataFrame:
    def compute() -> DataFrame:
        mentions = _extract_mentions(docs)
        _, trusted = _bootstrap(mentions, options)
        pii_mentions = lookup_join(
            mentions, trusted, ["instance"], ["text_key"], "semi"
        )
        return spans.per_text(
            pii_mentions, count_if(~col("certain")).alias("n_discovered")
        )

    return materialize_with_cleanup(docs.sparkSession, compute)
