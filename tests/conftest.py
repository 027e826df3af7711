"""Shared fixtures. Set TEST_DATA_DIR to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import duckdb
import pytest

from reelchatter import schemas
from reelchatter.operators import joins
from reelchatter.session import build_session
from reelchatter.sources import comment_store
from reelchatter.sources.tables import table_path


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        yield connection


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-input code paths: salted joins and no broadcasts."""
    monkeypatch.setattr(joins, "MIN_SALTED_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "MAX_SALTS", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(comment_store, "MAX_BROADCAST_HASHES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
