"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot append to several Parquet tables atomically, so each write goes to a new directory and
a small versioned manifest lists the directories that make up each table. A failed job leaves only
unreferenced directories, which are invisible to readers. Nothing is ever overwritten or deleted.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelchatter.sources import files
from reelchatter.sources.tables import Schema, empty_table

MAX_PARTS = 16


class Dataset:
    """A snapshot of the tables under ``root``, as of opening or this instance's latest commit.

    ``parts`` maps each table to its directories and their row counts. ``notes`` holds small
    metadata values that must be committed atomically with the tables, such as a job's progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._latest_version()
        self.parts: dict[str, dict[str, int]] = {}
        self.notes: dict = {}
        if self.version:
            manifest = files.read_json_document(spark, self._version_path(self.version))
            self.parts = manifest["parts"]
            self.notes = manifest["notes"]

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's part directories."""
        return [f"{self.root}/{table}/{part}" for part in self.parts.get(table, [])]

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table. A missing table reads as empty if given a schema, and raises otherwise."""
        if table not in self.parts:
            if schema is None:
                raise KeyError(f"no table {table!r} in {self.root}")
            return empty_table(self.spark, schema)
        return self.read_parts(table, self.parts[table], schema)

    def read_parts(
        self, table: str, parts: Iterable[str], schema: Schema | None
    ) -> DataFrame:
        """Read the given part directories of a table."""
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*(f"{self.root}/{table}/{part}" for part in parts)).drop(
            "part"
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Commit the block's writes as one version, unless it raises or changes nothing.

        Raises ``FileExistsError`` if a concurrent writer committed first.
        """
        commit = Commit(self)
        yield commit
        if (commit.parts, commit.notes) != (self.parts, self.notes):
            manifest = {"parts": commit.parts, "notes": commit.notes}
            files.create_document(
                self.spark, self._version_path(self.version + 1), manifest
            )
            self.version, self.parts, self.notes = (
                self.version + 1,
                commit.parts,
                commit.notes,
            )

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Commit:
    """Staged writes for the next version. Readers see the previous version until it is committed.

    Different tables may be written from different threads.
    """

    def __init__(self, dataset: Dataset):
        self.dataset = dataset
        self.parts = dict(dataset.parts)
        self.notes = dict(dataset.notes)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> int:
        """Append rows to a table, creating it if needed, and return the number appended.

        Above ``MAX_PARTS``, the smaller half of the parts is compacted into one using ``merge``.
        This limits small files from frequent appends without repeatedly rewriting most of the data.
        """
        part, row_count = self._write(table, df, partition_by)
        if not row_count and table in self.parts:
            return 0
        parts = self.parts[table] = {**self.parts.get(table, {}), part: row_count}
        if len(parts) > MAX_PARTS:
            small_parts = sorted(parts, key=parts.get)[: MAX_PARTS // 2 + 1]
            compacted_df = merge(self.dataset.read_parts(table, small_parts, df.schema))
            large_parts = [item for item in parts.items() if item[0] not in small_parts]
            self.parts[table] = dict(
                [*large_parts, self._write(table, compacted_df, partition_by)]
            )
        return row_count

    def append_missing(self, table: str, df: DataFrame, key: Sequence[str]) -> int:
        """Append one row for each key not already in the table, making the load idempotent."""
        stored = self.dataset.read(table, df.schema)
        return self.append(
            table, df.dropDuplicates(list(key)).join(stored, list(key), "anti")
        )

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace the table with ``df``, which may be derived from its current contents."""
        part, row_count = self._write(table, df, ())
        self.parts[table] = {part: row_count}
        return row_count

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> tuple[str, int]:
        part = f"part=v{self.dataset.version + 1}-{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.dataset.root}/{table}/{part}", partitionBy=list(partition_by)
        )
        return part, self.dataset.read_parts(table, [part], df.schema).count()
