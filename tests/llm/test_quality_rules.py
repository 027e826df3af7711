"""Quality metrics match a pure-Python reference, and boilerplate is removed per host."""

import re
from collections import Counter

from reelchatter.llm import quality_rules, queries
from reelchatter.llm.quality_rules import QualityRules
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_concatenations,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows, physical_plan, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_baseline_row(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return doc_id, *metrics, len(words) < 10 or 100 * n_repeated_words > 20 * len(words)


def select_baseline_columns(report_df):
    return report_df.select(report_df.columns[:7])


def test_sample_report_matches_reference_and_runs_in_jvm(spark, data_dir, sample_texts):
    result_df = queries.quality_report(spark, data_dir)
    assert not any(
        name in physical_plan(result_df) for name in ("Python", "Arrow", "RDD")
    )
    assert_rows(
        select_baseline_columns(result_df),
        [expected_baseline_row(*row) for row in sample_texts.items()],
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_metrics_match_reference_on_random_texts(spark):
    fragments = [
        "a ",
        "a ",
        "b ",
        "a b a b ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\x85",
        "#|",
        "🎂",
    ]
    texts = random_concatenations(fragments, 3_000, 25)
    result_df = quality_rules.assess_documents(documents(spark, texts))
    assert_rows(
        select_baseline_columns(result_df),
        [expected_baseline_row(*row) for row in enumerate(texts)],
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "_POSITION_BITS", 62)
    texts = random_concatenations(["a ", "b ", "ab "], 300, 60)
    result_df = quality_rules.assess_documents(documents(spark, texts))
    assert_rows(
        select_baseline_columns(result_df),
        [expected_baseline_row(*row) for row in enumerate(texts)],
    )


def test_line_matching_normalizes_case_and_whitespace(spark):
    equivalent_lines = [
        "über uns",
        " ÜBER Uns ",
        "über  uns",
        "über\tuns\r",
        "\x0c über \x0b uns",
    ]
    lines = [*equivalent_lines, "überuns", "über\u00a0uns", *[" \t"] * 5]
    docs = documents(
        spark, [f"{random_text(n, 20)}\n{line}" for n, line in enumerate(lines)]
    )
    result_df = quality_rules.assess_documents(
        docs, QualityRules(max_line_documents=len(equivalent_lines) - 1)
    )
    modified_df = result_df.where("n_removed_lines > 0").select(
        "doc_id", "n_words_left"
    )
    assert_rows(modified_df, [(n, 20) for n in range(len(equivalent_lines))])


def test_removes_boilerplate_and_drops_documents_with_insufficient_content(
    spark, as_if_large
):
    menu = "\n".join(random_text(100 + n, 10) for n in range(5))
    bodies = [random_text(n, 30) for n in range(4)]
    texts = [f"{menu}\n\n{body}\n Page  {n} of 9" for n, body in enumerate(bodies)]
    texts += [f"{menu.upper()}\n{random_text(7, 9)}", f"{menu}\n{random_text(8, 12)}"]
    texts += [(f"{menu}\n{bodies[0]}", "elsewhere"), *[random_text(9, 20)] * 9]
    docs = documents(spark, texts, source=None)
    rules = QualityRules(max_line_documents=3)

    actual = collect_rows(quality_rules.assess_documents(docs, rules))
    expected = [(True, 6, 30)] * 4 + [(False, 5, 9), (False, 5, 12), (True, 0, 80)]
    assert [row[-3:] for row in actual] == expected + [(True, 0, 20)] * 9
    expected_texts = [f"\n{body}" for body in bodies] + [texts[6][0], *texts[7:]]
    cleaned_df = quality_rules.clean_documents(docs, rules).select("text", "n_chars")
    assert_rows(cleaned_df, [(text, len(text)) for text in expected_texts])


def test_boilerplate_must_exceed_count_and_percent_thresholds(spark):
    docs = documents(
        spark, [f"{random_text(n, 20)}\n{'shared' * (n < 4)}" for n in range(10)]
    )
    for max_documents, max_percent, expected_count in (
        (3, 39, 4),
        (4, 39, 0),
        (3, 40, 0),
    ):
        rules = QualityRules(
            max_line_documents=max_documents, max_line_percent=max_percent
        )
        assert (
            quality_rules.assess_documents(docs, rules)
            .where("n_removed_lines > 0")
            .count()
            == expected_count
        )


def test_line_in_eleven_documents_is_boilerplate_even_on_large_host(spark, as_if_large):
    footers = ["all rights reserved"] * 11 + ["thanks for reading"] * 10 + [""] * 1_200
    docs = documents(
        spark, [f"{random_text(n, 20)}\n{footer}" for n, footer in enumerate(footers)]
    )
    modified_df = quality_rules.assess_documents(docs).where("n_removed_lines > 0")
    assert_rows(
        modified_df.select("doc_id", "n_words_left"), [(n, 20) for n in range(11)]
    )


def test_keeps_one_near_duplicate_and_removes_host_footer(spark):
    article = "\n".join(random_text(100 + n, 20) for n in range(5))
    unique_texts = [random_text(n, 200) for n in range(12)]
    texts = [
        f"{unique_texts[0]}\n{article}",
        *unique_texts[1:],
        f"{article}\n{'again ' * 40}",
    ]
    texts += [f"{article}\n{random_text(200 + n, 3)}" for n in range(15)]
    docs = documents(spark, [f"{text}\nall rights reserved" for text in texts])
    cleaned_df = quality_rules.clean_documents(docs).select("doc_id", "text")
    assert_rows(cleaned_df, [*enumerate(unique_texts), (13, texts[13])])


def test_keeps_one_near_duplicate_intact_when_long_lines_differ(spark):
    lines = [random_text(n, 50) for n in range(3)]
    texts = [
        "\n".join(
            line + f" {random_text(10 + n, 1)}" * (i == n % 3)
            for i, line in enumerate(lines)
        )
        for n in range(30)
    ]
    intact_df = quality_rules.assess_documents(documents(spark, texts)).where(
        "kept AND n_removed_lines = 0"
    )
    assert_rows(intact_df.select("doc_id"), [(0,)])


def test_handles_edge_cases_and_empty_input(spark):
    expected = [expected_baseline_row(*row[:2]) for row in edge_case_rows()]
    assert_rows(
        select_baseline_columns(
            quality_rules.assess_documents(edge_case_documents(spark))
        ),
        expected,
    )
    passing_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row, baseline in zip(edge_case_rows(), expected)
        if not baseline[-1]
    ]
    assert_rows(quality_rules.clean_documents(edge_case_documents(spark)), passing_rows)
    assert_rows(quality_rules.assess_documents(documents(spark, [])), [])
