"""Secret detection matches a Python regex reference. All credentials here are synthetic."""

import re
from hashlib import sha256

from reelchatter.llm import queries, secret_scan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_concatenations,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows, collect_rows, table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
BASELINE_COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")

COPIED = "zq_7Hd2kLm9Xv4Rt8Yw1Bn5Cs3"
LEAKED = "zq_4Tg8pWe2Zx6Qa9Ku3Vm7Jd1"
FAKE_SECRET = "zq_1Ab2EXAMPLE3Cd4Ef5Gh6Ij"


def expected_baseline_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[3] == kind for span in spans) for kind in RULES)
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def test_sample_report_matches_reference(spark, data_dir, sample_texts):
    result_df = queries.secret_report(spark, data_dir).select(*BASELINE_COLUMNS)
    assert_rows(
        result_df, [expected_baseline_row(*row) for row in sample_texts.items()]
    )


def test_scan_matches_reference_on_random_and_long_texts(spark, as_if_large):
    fragments = [
        "token",
        "PASSWD",
        "api_Key",
        "to\u212aen",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "🎂",
    ]
    fragments += ["AKIA", "ABCDEFG", "0123abcd", "0123abcd", "x.y-z", "g"]
    texts = [
        *random_concatenations(fragments, 4_000, 16),
        "f" * 500_000,
        "🎂0123456789abcdef " * 20_000,
    ]
    result_df = secret_scan.scan(documents(spark, texts)).select(*BASELINE_COLUMNS)
    assert_rows(result_df, [expected_baseline_row(*row) for row in enumerate(texts)])


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [(n, f"use {COPIED} {n}", f"owner{n}", "docs") for n in range(5)]
    rows += [(10 + n, f"use {LEAKED}", "owner0", f"service{n % 6}") for n in range(12)]
    rows += [
        (30, f"use {FAKE_SECRET}", None, None),
        (31, f"token = '{COPIED}'", "owner1", "docs"),
    ]
    docs = table(
        spark, "doc_id bigint, text string, account string, project string", rows
    )
    options = secret_scan.Options(owner="account", repository="project")

    ownership = {
        COPIED: (5, 5, "example"),
        LEAKED: (6, 1, "live"),
        FAKE_SECRET: (1, 1, "placeholder"),
    }
    expected = [
        (sha256(secret.encode()).hexdigest(), *summary)
        for secret, summary in ownership.items()
    ]
    assert_rows(secret_scan.summarize_ownership(docs, options), expected)

    result_df = secret_scan.scan(docs, options).where("doc_id IN (0, 10, 30, 31)")
    assert collect_rows(result_df, "doc_id", "spans", "n_live", "n_example") == [
        (0, "", 0, 0),
        (10, "random:4:30", 1, 0),
        (30, "", 0, 0),
        (31, "assign:0:35", 0, 1),
    ]


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(
        spark, ["🎂 token=0123456789abcdef00 at db://me:k8Wq2zLp@host", "plain"]
    )
    redacted = collect_rows(secret_scan.redact(docs), "doc_id", "text", "n_chars")
    assert redacted == [(0, "🎂 [ASSIGN] at db://[LOGIN]@host", 31), (1, "plain", 5)]


def test_handles_edge_cases_and_empty_input(spark):
    result_df = secret_scan.scan(edge_case_documents(spark)).select(*BASELINE_COLUMNS)
    assert_rows(
        result_df, [expected_baseline_row(*row[:2]) for row in edge_case_rows()]
    )
    assert_rows(
        secret_scan.redact(edge_case_documents(spark)),
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()],
    )
    assert_rows(secret_scan.scan(documents(spark, [])), [])
