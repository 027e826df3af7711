"""Aggregate tables that are updated incrementally by appending changes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from reelchatter.sources.dataset import Commit, Dataset


@dataclass(frozen=True)
class RollingTable:
    """A table of mergeable aggregates, such as sums and maxima, with one logical row per ``key``.

    Each batch appends only its own partial aggregates, which are merged on read.
    """

    name: str
    schema: str
    key: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]

    def read(self, dataset: Dataset) -> DataFrame:
        """Return the current aggregates."""
        return self.fold(dataset.read(self.name, self.schema))

    def fold(self, changes: DataFrame) -> DataFrame:
        """Aggregate changes into one row per key."""
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in self.merges.items()]
        return changes.groupBy(*self.key).agg(*agg_exprs)

    def add(self, commit: Commit, changes: DataFrame) -> None:
        """Aggregate a batch of changes and append it to the table."""
        commit.append(self.name, self.fold(changes), merge=self.fold)
