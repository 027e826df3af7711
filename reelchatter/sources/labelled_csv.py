"""Read labelled text from CSV files with differing headers, quoting and line endings.

Spark's CSV reader applies one column order to all files in a read. Instead, each file is loaded as
a row of ``file_id``, ``file_name`` and ``body``, then parsed against its own header using column
expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    least,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    try_element_at,
    when,
)

from reelchatter.functions.columns import pushdown_barrier
from reelchatter.operators.ordering import number_rows

REQUIRED_COLUMNS = ("evaluation", "label")

# Only a leading quote starts a quoted field. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file under ``path`` as one row, numbered by name. Each must be under 2 GB."""
    files = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("body")
    )
    return number_rows(files, ["file_name"], "file_id").rows.select(
        "file_id", "file_name", "body"
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return files whose header lacks a required column, with a ``reject_reason`` naming it."""
    reasons = [
        when(col(f"{name}_at") == 0, f"no_{name}_column") for name in REQUIRED_COLUMNS
    ]
    return (
        _add_header_positions(files)
        .select("file_id", "file_name", concat_ws(",", *reasons).alias("reject_reason"))
        .where(col("reject_reason") != "")
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse ``evaluation`` and ``label`` from the records of valid files; empty fields become null.

    Only splitting into records needs the whole file. The records are then repartitioned so that
    one very large file does not skew all downstream work onto a single task.
    """
    position_cols = [f"{name}_at" for name in REQUIRED_COLUMNS]
    lines = array_remove(regexp_extract_all("body", lit(_RECORD_PATTERN), 1), "")
    return (
        _add_header_positions(files)
        .where(least(*position_cols) > 0)
        .select("file_id", *position_cols, posexplode(lines).alias("record_no", "line"))
        .where(col("record_no") > 0)
        .repartition("file_id", "record_no")
        .withColumn("fields", pushdown_barrier(_fields(col("line"))))
        .select(
            "file_id",
            "record_no",
            *(
                nullif(_unquote(try_element_at("fields", position_col)), lit("")).alias(
                    name
                )
                for name, position_col in zip(REQUIRED_COLUMNS, position_cols)
            ),
        )
    )


def _add_header_positions(files: DataFrame) -> DataFrame:
    """Add each required column's 1-based position in the header, or 0 if it is missing."""
    first_line = regexp_extract("body", rf"\A\uFEFF?+(?:\r?\n)*+{_RECORD_PATTERN}", 1)
    header = pushdown_barrier(transform(_fields(first_line), _unquote))
    return files.withColumn("header", header).withColumns(
        {
            f"{name}_at": array_position("header", name).cast("int")
            for name in REQUIRED_COLUMNS
        }
    )


def _fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    quoted_pattern = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, quoted_pattern, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
