"""Tests for parsing pages and segment payloads. All malformed HTML and JSON here is synthetic."""

from reelchatter import schemas
from reelchatter.operators import pages, segments
from tests.support import assert_rows, make_page, collect_rows, segment, table


def make_pages_df(spark, *rows):
    return table(spark, schemas.PAGES, rows)


def make_parsed_segments_df(spark, *rows):
    return segments.parse_segments(table(spark, schemas.SEGMENTS, rows))


def test_counts_only_real_script_elements(spark):
    non_script_html = (
        '<!-- <script>a</script> --><a title="<script>"></a><scripts></scripts>'
    )
    mixed_case_script = "<SCRIPT data-x='>'>\u00a0 if (a<b) '<script>&amp;'\n</Script >"
    scanned_df = pages.scan_pages(
        make_pages_df(
            spark,
            make_page(1, body=non_script_html, state=" \u3000state\n"),
            make_page(2, body=mixed_case_script),
            {"page_id": 3, "html": "<script>x</script>" * 13},
            {"page_id": 4, "html": None},
            make_page(5, state="a" + " " * 200_000 + "b", body="<p>" * 50_000),
        )
    )
    assert collect_rows(scanned_df, "page_id", "script_count", "state") == [
        (1, 14, "state"),
        (2, 15, "if (a<b) '<script>&amp;'"),
        (3, 13, None),
        (4, 0, None),
        (5, 14, "a" + " " * 200_000 + "b"),
    ]


def test_image_src_parsing_matches_browser_behavior(spark):
    html = """
        <img data-src="c/lazy" alt=' src="c/alt" ' src="elsewhere">
        <IMG ALT="a>b" SRC = 'c/1?a&amp;b&#38;&#x1F382;&amp;lt;&nosuch;&#0;'>
        <!-- <img src="c/old"> --><script>'<img src="c/code">'</script>
        <img hidden src=c/2 src="c/again"><img src="C/upper"><img src=""><img/src="c/2"/>
    """
    images_df = pages.extract_cover_images(
        make_pages_df(spark, {"page_id": 1, "html": html}), "c/"
    )
    assert_rows(
        images_df,
        [(1, 1, "c/1?a&b&🎂&lt;&nosuch;\ufffd"), (1, 2, "c/2"), (1, 3, "c/2")],
    )


def test_decodes_character_references_using_html5_attribute_rules(spark):
    expected_urls = {
        "https&colon;//img.example.com/cover/b": "https://img.example.com/cover/b",
        "a&AMP;b&lowbar;c&#38d&#x26": "a&b_c&d&",
        "?a&copy=1&copyright&copy &#128;": "?a&copy=1&copyright© €",
    }
    html = "".join(f'<img src="{src}">' for src in expected_urls)
    images_df = pages.extract_cover_images(
        make_pages_df(spark, {"page_id": 1, "html": html}), ""
    )
    assert [url for *_, url in collect_rows(images_df)] == list(expected_urls.values())


def test_invalid_pages_get_first_matching_reject_reason(spark):
    status_by_state = {
        " ": "no_script",
        '"title":"A","video_ids":[\n"v"]': "no_video_ids",
        '"video_ids":["v",1]': "bad_video_ids",
        '"video_ids":["v",null]': "bad_video_ids",
        '"video_ids":["v",]': "bad_video_ids",
        '"video_ids":["v]"]': "bad_video_ids",
        "\"video_ids\":['v']": "bad_video_ids",
        '"video_ids":[],"title" :"A"': "no_title",
        f'"video_ids":[],"title":"A","hotval":"{"9" * 256}"': "too_long",
        f'"video_ids":[\r],"title":"{"🎂" * 255}","cover_description":"{"x" * 999}"': "accepted",
    }
    rows = [
        make_page(page_id, state=state) for page_id, state in enumerate(status_by_state)
    ]
    parsed_df = pages.parse_pages(make_pages_df(spark, *rows))
    expected = [
        (page_id, status, *(([], "无") if status == "accepted" else (None, None)))
        for page_id, status in enumerate(status_by_state.values())
    ]
    assert (
        collect_rows(parsed_df, "page_id", "status", "video_ids", "nation") == expected
    )


def test_later_page_without_images_preserves_cover(spark):
    images_html = '<img src="c/1"><img src="c/2">'
    pages_df = make_pages_df(
        spark, make_page(1, "A/B", body=images_html), make_page(2, "A/B")
    )
    assert_rows(
        pages.covers(pages.parse_pages(pages_df, "c/")), [("A/B", 1, "c/2", "A/B.jpg")]
    )


def test_readable_payload_requires_valid_json_object_with_list_of_objects(spark):
    readable_by_payload = {
        ' {"barrage_list":[],"more":1}\n': True,
        '{"barrage_list":[{}]}': True,
        None: False,
        "": False,
        '{"barrage_list":[]': False,
        '{"barrage_list":[]}junk': False,
        '{"barrage_list":[]},"x":1': False,
        '{"barrage_list":[]},"complete":true}<html>502': False,
        'null,"payload":{"barrage_list":[{}]}': False,
        '{"barrage_list":[]}]': False,
        '[{"barrage_list":[]}]': False,
        "{'barrage_list':[]}": False,
        '{"barrage_list":null}': False,
        '{"barrage_list":{}}': False,
        '{"barrage_list":[{},null]}': False,
        '{"barrage_list":[{},7]}': False,
    }
    rows = [
        segment(fetch_id, 1, 0, payload=payload)
        for fetch_id, payload in enumerate(readable_by_payload)
    ]
    result_df = make_parsed_segments_df(spark, *rows).select(
        "fetch_id", segments.is_readable()
    )
    assert_rows(result_df, enumerate(readable_by_payload.values()))


def test_time_fields_accept_only_quoted_or_unquoted_integers(spark):
    payload = r"""{"barrage_list":[
        {"time_offset":"-005","create_time":6,"content":" \u597d\n","likes":{"a":1}},
        {"time_offset":1.0,"create_time":2147483648,"content":""},
        {"time_offset":1,"create_time":1}]}"""
    entries_df = segments.flatten(
        make_parsed_segments_df(spark, segment(1, 1, 0, payload=payload))
    )
    columns = "position", "time_offset", "create_time", "content", "reject_reason"
    assert collect_rows(entries_df, *columns) == [
        (1, -5, 6, " 好\n", None),
        (2, None, None, "", "bad_time_offset"),
        (3, 1, 1, None, "no_content"),
    ]


def test_first_empty_segment_sets_cutoff_per_crawl(spark):
    parsed_df = make_parsed_segments_df(
        spark,
        segment(1, 1, 0, "a", "b"),
        segment(2, 1, 1, payload="cut off"),
        segment(3, 1, 2, "c"),
        segment(4, 1, 3, "d"),
        segment(5, 1, 3),
        segment(6, 1, 4, "e"),
        *(
            segment(7 + offset, 2, index, "f")
            for offset, index in enumerate([-1, 9_999, 10_000])
        ),
    )
    assert collect_rows(
        segments.flag_segments_before_cutoff(parsed_df).drop("video_code")
    ) == [
        (1, 0, 2, 3, True),
        (1, 2, 1, 3, True),
        (1, 3, 0, 3, False),
        (1, 4, 1, 3, False),
        (2, -1, 1, None, False),
        (2, 9_999, 1, None, True),
        (2, 10_000, 1, None, False),
    ]


def test_fetch_plan_backfills_gaps_and_resumes_after_last_segment(spark):
    videos = ["gap", "done", "new", "new", "far"]
    episodes_df = pages.episodes(
        pages.parse_pages(make_pages_df(spark, make_page(1, videos=videos)))
    )
    parsed_df = make_parsed_segments_df(
        spark,
        segment(1, 1, 1, "a", video="gap"),
        segment(2, 1, 0, video="done"),
        segment(3, 1, 2**31 - 1, "a", video="far"),
    )
    plan = collect_rows(segments.fetch_plan(episodes_df, parsed_df, "%s/%d/%d"), "url")
    assert len(plan) == 10_003
    assert plan[-3:] == [("gap/0/30000",), ("gap/60000/90000",), ("new/0/30000",)]
    full_plan_df = segments.fetch_plan(
        episodes_df, parsed_df, lookahead=segments.MAX_SEGMENTS
    )
    assert full_plan_df.where("video_code = 'new'").count() == 10_000
