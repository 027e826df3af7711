"""Fuzz tests comparing the Spark parsing expressions with Python's standard library parsers."""

import json
import re
from html.parser import HTMLParser
from random import Random

from reelchatter import schemas
from reelchatter.operators import pages, segments
from reelchatter.sources import labelled_csv
from tests import brute_force
from tests.support import assert_rows, segment, table


def generate_random_strings(tokens, count, max_tokens, seed=1):
    rng = Random(seed)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_csv_parsing_matches_reference(spark):
    tokens = ["a", "🎂", " ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    bodies = [
        f"label,evaluation\n{text}"
        for text in generate_random_strings(tokens, 3_000, 14)
    ]
    files = [{"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)]
    actual = labelled_csv.parse_records(table(spark, schemas.CSV_FILES, files))
    assert_rows(actual, brute_force.parse_csv_records(files))


class HtmlElementCollector(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.scripts, self.images = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        if tag == "script":
            self.scripts.append("")
        elif tag == "img" and dict(attributes).get("src"):
            self.images.append(dict(attributes)["src"])

    def handle_data(self, data):
        if self.cdata_elem == "script":
            self.scripts[-1] += data


def test_html_parsing_matches_reference(spark):
    tokens = [
        "<script>",
        "<SCRIPT a='>'>",
        "</script>",
        "</Script >",
        "<!-- ",
        " -->",
        "<style>",
    ]
    tokens += [
        "</style>",
        '<img src="a&amp;b">',
        "<IMG data-src=x SRC=c >",
        "<img alt='src=d'>",
    ]
    tokens += ['<p title="<img src=e>">', "</p>", " 1 < 2 ", "\n"]
    tokens += [
        '<img src="&AMP;&lowbar;&#38&#x3a">',
        "<img src='&NotEqualTilde;&#150;&#9999999;'>",
    ]
    documents = [
        f"{html} --></script></style>"
        for html in generate_random_strings(tokens, 3_000, 12)
    ]
    rows = [
        {"page_id": page_id, "html": html} for page_id, html in enumerate(documents)
    ]
    actual = pages.scan_pages(
        table(spark, schemas.PAGES, rows), "", state_position=1, min_scripts=1
    )
    expected = [
        (
            page_id,
            len(page.scripts),
            page.scripts[0].strip() if page.scripts else None,
            page.images,
        )
        for page_id, page in enumerate(map(HtmlElementCollector, documents))
    ]
    assert_rows(actual, expected)


def test_json_payload_validation_matches_reference(spark):
    # Generate synthetic payloads by mutating a valid one.
    valid = (
        '{"a":[1,null],"barrage_list":[{"time_offset":10,"content":"x"},{}],"z":"\\n"}'
    )
    payloads = [
        valid[:pos] + replacement + valid[pos + num_deleted :]
        for pos in range(len(valid) + 1)
        for num_deleted in (0, 1, 2, len(valid))
        for replacement in ["", *'{}[]",:0\\ \n']
    ]
    tokens = [',"x":1', ',"complete":true', f',"payload":{valid}']
    tokens += ["}", "]", ",", valid, "null", " "]
    payloads += [
        prefix + suffix
        for prefix in ("", valid)
        for suffix in set(generate_random_strings(tokens, 2_000, 4))
    ]

    def is_readable(payload):
        try:
            entries = json.loads(payload)["barrage_list"]
        except (ValueError, KeyError, TypeError):
            return False
        return isinstance(entries, list) and all(
            isinstance(entry, dict) for entry in entries
        )

    rows = [
        segment(fetch_id, 1, 0, payload=payload)
        for fetch_id, payload in enumerate(payloads)
    ]
    parsed_df = segments.parse_segments(table(spark, schemas.SEGMENTS, rows))
    expected = enumerate(map(is_readable, payloads))
    assert_rows(parsed_df.select("fetch_id", segments.is_readable()), expected)
