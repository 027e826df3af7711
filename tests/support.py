"""Helpers for building small test DataFrames and comparing results."""

import json
import math
import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelchatter import schemas
from reelchatter.sources.tables import table_path


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def comments(spark, *rows):
    """Create a comments DataFrame with sequential IDs from content strings or dicts of column overrides."""
    defaults = {
        "title_key": "t",
        "episode": 1,
        "time_offset": 0,
        "create_time": 0,
        "content": "x",
    }
    overrides = [row if isinstance(row, dict) else {"content": row} for row in rows]
    records = [
        {"id": comment_id, **defaults, **row}
        for comment_id, row in enumerate(overrides, start=1)
    ]
    return table(spark, schemas.COMMENTS, records)


def make_feed_row(ingest_seq, content="x", **overrides):
    defaults = {"title_key": "t", "episode": 1, "time_offset": "0", "create_time": "0"}
    return {"ingest_seq": ingest_seq, "content": content, **defaults, **overrides}


def make_page(page_id, title="Show", videos=("v1",), body="", state=None):
    """Build a synthetic rendered page with the standard 14 script elements."""
    if state is None:
        state = json.dumps(
            {"title": title, "video_ids": list(videos)}, ensure_ascii=False
        )
    html = f"{'<script></script>' * 12}{body}<script>{state}</script><script></script>"
    return {"page_id": page_id, "html": html}


def segment(fetch_id, page_id, index, *texts, video="v1", **overrides):
    """Build a synthetic segment response containing the given comments."""
    entries = [
        {"time_offset": index, "create_time": "5", "content": text} for text in texts
    ]
    keys = {
        "fetch_id": fetch_id,
        "page_id": page_id,
        "video_code": video,
        "segment_index": index,
    }
    return {**keys, "payload": json.dumps({"barrage_list": entries}), **overrides}


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        )
    )


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows, ignoring order and float rounding."""
    actual = collect_rows(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(df, duckdb_conn, sql):
    expected = duckdb_conn.sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_rows(rows):
    def sort_key(value):
        if isinstance(value, float):
            value = round(value, 6)
        return (
            value is not None,
            repr(value) if isinstance(value, (list, dict)) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
