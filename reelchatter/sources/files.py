"""Read and write small JSON documents on any Hadoop-compatible file system."""

import json
import os
import uuid
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_json_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``create_document``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON document atomically, without overwriting an existing file.

    If two writers race, one gets ``FileExistsError``. This holds on local and mounted disks and on
    HDFS. On an object store whose rename overwrites the target, both writers may succeed.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, ensure_ascii=False, indent=1).encode())
    finally:
        stream.close()
    if fs.getUri().getScheme() == "file":
        # A local rename would overwrite the target, whereas a hard link fails if it exists.
        os.link(
            *(fs.makeQualified(p).toUri().getPath() for p in (temp_path, hadoop_path))
        )
        fs.delete(temp_path, False)
    elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already; another writer got there first")


def write_json_lines(spark: SparkSession, path: str, records: Iterable[dict]) -> None:
    """Write records to a new JSON Lines file that Spark can read as a table."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    lines = (f"{json.dumps(record)}\n" for record in records)
    stream = fs.create(hadoop_path, False)
    try:
        while chunk := "".join(islice(lines, 10_000)):
            stream.write(chunk.encode())
    finally:
        stream.close()
