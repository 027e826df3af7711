"""Baseline PII detection matches Python regexes; learned patterns find more. All data is synthetic."""

import re
from hashlib import sha256

from reelchatter.llm import personal_data, queries
from reelchatter.llm.personal_data import Options
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_concatenations,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows, collect_rows

BASELINE_COLUMNS = ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_baseline_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[3] == kind for span in spans) for kind in RULES)
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def test_sample_report_matches_reference(spark, data_dir, sample_texts):
    result_df = queries.personal_data_report(spark, data_dir).select(*BASELINE_COLUMNS)
    assert_rows(
        result_df, [expected_baseline_row(*row) for row in sample_texts.items()]
    )


def test_scan_matches_reference_on_random_texts(spark, as_if_large):
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
        "🎂",
        "\n",
        "٣",
        "0",
        "256",
    ]
    fragments += ["1.2", ".007", "4111", "1111 1111", "4111111111111111", "99999999999"]
    texts = random_concatenations(fragments, 6_000, 12)
    result_df = personal_data.scan(documents(spark, texts)).select(*BASELINE_COLUMNS)
    assert_rows(result_df, [expected_baseline_row(*row) for row in enumerate(texts)])


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["a" * 500_000 + "@", "7" * 500_000, "1 " * 250_000, "+1" + "(" * 500_000]
    texts += ["a@b" + ".c" * 200_000, "é 10.0.0.1," * 30_000]
    redacted = [
        row[1] for row in collect_rows(personal_data.redact(documents(spark, texts)))
    ]
    assert redacted == [*texts[:4], "[EMAIL]", "é [IP]," * 30_000]


def test_bootstraps_context_patterns_from_seeds(spark):
    texts = [f"please contact user{n}@example.com" for n in range(60)]
    texts += [f"Please contact night_owl{n}." for n in range(8)]
    texts += [f"handle: night_owl{n}" for n in range(8)] * 2 + ["handle: early_bird7"]
    texts += [f"see section a{n}.2b" for n in range(9)] + ["see section 10.0.0.1"]
    texts += ["please contact iso9001", "please contact someone"]
    texts += [
        f"we {verb} iso9001" for verb in ("meet", "follow", "cite", "like", "read")
    ]
    docs = documents(spark, texts)

    patterns = collect_rows(personal_data.learn_patterns(docs), "pattern")
    assert patterns == [("handle: _",), ("please contact _",)]
    redacted = dict(
        zip(texts, (row[1] for row in collect_rows(personal_data.redact(docs))))
    )
    assert redacted["please contact user1@example.com"] == "please contact [EMAIL]"
    assert redacted["Please contact night_owl1."] == "Please contact [IDENTIFIER]."
    assert redacted["handle: early_bird7"] == "handle: [IDENTIFIER]"
    for text in (
        "see section a1.2b",
        "please contact iso9001",
        "please contact someone",
    ):
        assert redacted[text] == text

    single_pass_df = personal_data.scan(docs, Options(iterations=1))
    detections = dict(
        zip(
            texts,
            (
                row[1:]
                for row in collect_rows(
                    single_pass_df, "doc_id", "spans", "n_discovered"
                )
            ),
        )
    )
    assert detections["handle: night_owl1"] == ("identifier:8:18", 1)
    assert detections["handle: early_bird7"] == ("", 0)


def test_confidence_propagates_through_long_pattern_chain(spark):
    # Six seeds are not enough: each label needs the identifier discovered through the previous label.
    labels = ["contact", "handle", "alias", "login", "nick"]
    texts = [f"{label}: user{n}@example.com" for label in labels for n in range(6)]
    texts += [f"{label}: night_owl{n}" for n, label in enumerate(labels)]
    texts += [f"{label}: night_owl{n}" for n, label in enumerate(labels[1:])]
    redacted = [
        row[1] for row in collect_rows(personal_data.redact(documents(spark, texts)))
    ]
    assert redacted[30:] == [f"{label}: [IDENTIFIER]" for label in labels + labels[1:]]


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark):
    texts = ["\ufeff🎂a@b.cc\ufeff+1 (555) 010-0000"]
    texts += ["4111111111111111@1.2.3.4 and 4111-1111-1111-1111"]
    redacted = [
        row[1] for row in collect_rows(personal_data.redact(documents(spark, texts)))
    ]
    assert redacted == ["\ufeff🎂[EMAIL]\ufeff[PHONE]", "[EMAIL] and [CARD]"]


def test_handles_edge_cases_and_empty_input(spark):
    result_df = personal_data.scan(edge_case_documents(spark)).select(*BASELINE_COLUMNS)
    assert_rows(
        result_df, [expected_baseline_row(*row[:2]) for row in edge_case_rows()]
    )
    unchanged_rows = [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()]
    assert_rows(personal_data.redact(edge_case_documents(spark)), unchanged_rows)
    assert_rows(personal_data.scan(documents(spark, [])), [])
