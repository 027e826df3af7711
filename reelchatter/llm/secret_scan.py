"""Detect credentials in documents, using ownership to distinguish leaks from published examples.

An example key from documentation appears under many unrelated owners. A leaked key appears under
one owner, possibly in many repositories. Each candidate is therefore hashed, and its distinct
repositories and owners are counted across the corpus. No plaintext secret is written to any table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count,
    count_if,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
)

from reelchatter.llm import spans
from reelchatter.llm.columns import text_key
from reelchatter.llm.spans import Detector
from reelchatter.operators.joins import lookup_join
from reelchatter.scratch import materialize, materialize_with_cleanup

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{5}|0{6}|123456"
)


def _has_mixed_case_and_digits(value: Column) -> Column:
    return (
        value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & value.rlike("[0-9][A-Za-z]++[0-9]")
    )


def _extract_secret(match: Column) -> Column:
    return regexp_replace(match, f"^{_ASSIGNMENT_PREFIX_PATTERN}", "")


DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PREFIX_PATTERN + "[A-Za-z0-9+/_.=-]+",
        lambda match: length(_extract_secret(match)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
    Detector(
        "random",
        r"(?<![\w+-])[\w+-]{24,}+=*",
        _has_mixed_case_and_digits,
        certain=False,
    ),
    Detector("login", r"(?<=://)[^\s:/@]++:[^\s/@]{8,}+(?=@)", certain=False),
)


@dataclass(frozen=True)
class Options:
    """Ownership column names and secret classification thresholds.

    A value with at least ``example_owners`` owners and ``example_repositories`` repositories is an
    example. Any other value is live if it has at least ``min_entropy`` bits per character and
    matches no placeholder pattern; otherwise it is a placeholder. Null owners count as one owner,
    and an owner's null repositories count as one repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 3.0


def scan(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Report each row's secrets via ``spans.build_report``, with ``n_live`` and ``n_example``.

    Assignments, access keys and long hex strings are always reported. Random-looking tokens and
    URL credentials are reported only if classified as live. Null or empty text has no spans, and
    long text is not truncated. Duplicate rows are each reported but count as one repository. Empty
    input returns no rows, and other columns are ignored.
    """
    doc_owners = materialize(_select_document_owners(docs, options))
    return spans.build_report(
        doc_owners, _compute_findings(docs, doc_owners, options), DETECTORS
    )


def redact(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Return the documents with every secret reported by ``scan`` masked.

    ``n_chars`` is updated when the text changes. All other columns pass through.
    """
    return spans.mask_spans(
        docs,
        _compute_findings(
            docs, materialize(_select_document_owners(docs, options)), options
        ),
    )


def summarize_ownership(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Return ``n_repositories``, ``n_owners`` and ``verdict`` per candidate SHA-256 (``secret``)."""
    return _aggregate_ownership(
        _find_candidates(docs, options),
        materialize(_select_document_owners(docs, options)),
        options,
    )


def _select_document_owners(docs: DataFrame, options: Options) -> DataFrame:
    owner = col(options.owner)
    repository = col(options.repository)
    return docs.select(
        "doc_id", text_key(), owner.alias("owner"), repository.alias("repository")
    )


def _find_candidates(docs: DataFrame, options: Options) -> DataFrame:
    matches = spans.find_spans(docs, DETECTORS).withColumn(
        "value", _extract_secret(col("value"))
    )
    value = col("value")
    looks_live = (_entropy(value) >= options.min_entropy) & ~value.rlike(
        _PLACEHOLDER_PATTERN
    )
    hashed = matches.withColumns({"secret": sha2(value, 256), "looks_live": looks_live})
    return materialize(hashed.drop("value", "before", "after"))


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _aggregate_ownership(
    candidates: DataFrame, doc_owners: DataFrame, options: Options
) -> DataFrame:
    secret_cols = ("secret", "looks_live")
    is_example = (col("n_owners") >= options.example_owners) & (
        col("n_repositories") >= options.example_repositories
    )
    verdict = when(is_example, "example").when(col("looks_live"), "live")
    text_secrets = candidates.select("text_key", *secret_cols).distinct()
    return (
        lookup_join(doc_owners, text_secrets, ["text_key"], ["doc_id"])
        .select(*secret_cols, "owner", "repository")
        .distinct()
        .groupBy(*secret_cols, "owner")
        .count()
        .groupBy(*secret_cols)
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .drop("looks_live")
    )


def _compute_findings(
    docs: DataFrame, doc_owners: DataFrame, options: Options
) -> DataFrame:
    def compute() -> DataFrame:
        candidates = _find_candidates(docs, options)
        verdicts = materialize(
            _aggregate_ownership(candidates, doc_owners, options).select(
                "secret", "verdict"
            )
        )
        classified = lookup_join(candidates, verdicts, ["secret"], ["text_key"])
        is_live = col("verdict") == "live"
        is_example = col("verdict") == "example"
        counts = count_if(is_live).alias("n_live"), count_if(is_example).alias(
            "n_example"
        )
        return spans.per_text(classified.where(col("certain") | is_live), *counts)

    return materialize_with_cleanup(docs.sparkSession, compute)
