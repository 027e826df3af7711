"""Idempotently load raw comment and catalog rows into a store."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull

from reelchatter.operators import feeds
from reelchatter.parallel import run_concurrently
from reelchatter.scratch import discarding_steps
from reelchatter.sources import catalog_store, comment_store
from reelchatter.sources.dataset import Commit

REJECTED_COMMENTS = "rejected_comments"
REJECTED_TITLES = "rejected_titles"
LAST_REPORT = "last_comment_load"

_ROW_KEY = ("ingest_seq",)
_log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Feed row counts by outcome. Duplicate deliveries of a row count once."""

    added: int
    ignored: int
    rejected: int


def load_comments(commit: Commit, feed: DataFrame) -> LoadReport:
    """Append the valid rows whose natural key is new, and quarantine the invalid ones.

    The first write of a key wins. If the store changes, the report is saved in the commit notes.
    """
    conformed = feeds.conform_comments(feed)
    validation_results = conformed.select(*_ROW_KEY, "reject_reason").distinct()
    valid = feeds.select_valid_comments(conformed)
    with discarding_steps(feed.sparkSession):
        added, quarantined, (received, rejected) = run_concurrently(
            feed.sparkSession,
            lambda: comment_store.append_new_comments(commit, valid, _ROW_KEY),
            lambda: commit.append_missing(
                REJECTED_COMMENTS, feeds.filter_rejected(conformed), _ROW_KEY
            ),
            lambda: validation_results.agg(count("*"), count("reject_reason")).first(),
        )
    report = LoadReport(added, received - rejected - added, rejected)
    _log.info("comment feed: %d added, %d ignored, %d rejected", *report)
    if added or quarantined:
        commit.notes[LAST_REPORT] = report._asdict()
    return report


def load_titles(commit: Commit, feed: DataFrame) -> int:
    """Upsert valid rows into the catalog, quarantine the rest and count the titles written."""
    conformed = feeds.conform_titles(feed)
    commit.append_missing(REJECTED_TITLES, feeds.filter_rejected(conformed), _ROW_KEY)
    valid = conformed.where(isnull("reject_reason"))
    with discarding_steps(feed.sparkSession):
        return catalog_store.upsert_catalog(commit, valid, "ingest_seq")
