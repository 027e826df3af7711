"""Command-line interface for running built-in plans, loads, imports, training jobs and streams."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelchatter import schemas
from reelchatter.jobs import (
    classifier_training,
    crawl_load,
    database_import,
    dump_restore,
)
from reelchatter.operators.pages import COVER_PREFIX
from reelchatter.plans import (
    catalog,
    crawls,
    episodes,
    inputs,
    loading,
    requests,
    sentiment,
    timeline,
    training,
    words,
)
from reelchatter.scratch import new_scratch_path
from reelchatter.session import build_session
from reelchatter.sources import comment_store, labelled_csv
from reelchatter.sources.database import Database
from reelchatter.sources.dataset import Dataset
from reelchatter.sources.tables import table_path
from reelchatter.streaming import ingest, progress, statistics
from reelchatter.streaming.runner import read_landing_stream

PLAN_GROUPS = (
    loading,
    crawls,
    catalog,
    requests,
    episodes,
    timeline,
    words,
    sentiment,
    training,
)

# Stream name -> (job, source tables, loaders for static inputs in the data directory).
STREAMS = {
    "comments": (ingest.ingest_comments, ["comment_feed"], []),
    "catalog": (ingest.ingest_titles, ["title_feed"], []),
    "crawls": (ingest.ingest_crawls, ["video_pages", "comment_segments"], []),
    "progress": (progress.track_crawls, ["comment_segments"], []),
    "hours": (statistics.count_hours, ["comment_feed"], []),
    "words": (statistics.count_words, ["comment_feed"], [inputs.tokenizer]),
    "sentiment": (statistics.count_sentiment, ["comment_feed"], [inputs.model]),
}


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in plans, keyed by name."""
    return {
        name: plan
        for module in PLAN_GROUPS
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in get_plans().items():
            print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")
    else:
        logging.basicConfig()
        logging.getLogger("reelchatter").setLevel(logging.INFO)
        spark = build_session()
        if getattr(options, "folders", None):
            comment_store.set_title_buckets(
                Dataset(spark, options.store), options.folders
            )
        options.action(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelchatter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made plans")

    run_parser = subparsers.add_parser(
        "run", help="run a plan on a folder of input tables"
    )
    run_parser.add_argument("plan", choices=get_plans(), metavar="PLAN")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the plan's own arguments"
    )
    run_parser.add_argument(
        "--save", help="write the result as Parquet, instead of showing its start"
    )
    run_parser.add_argument("--store", help="read comments and catalog from this store")
    run_parser.add_argument(
        "--model", help="use the sentiment model that a training job saved here"
    )
    run_parser.set_defaults(action=_run)

    load_parser = subparsers.add_parser(
        "load-crawls", help="load landed pages and segments into a store"
    )
    load_parser.add_argument("pages")
    load_parser.add_argument("segments")
    load_parser.add_argument("store")
    load_parser.add_argument("--cover-prefix", default=COVER_PREFIX)
    load_parser.add_argument(
        "--waves", type=int, default=1, help="commits to divide the comments into"
    )
    load_parser.set_defaults(action=_load_crawls)

    import_parser = subparsers.add_parser(
        "import-database", help="import one comment table per title by JDBC"
    )
    import_parser.add_argument("url")
    import_parser.add_argument("catalog_table")
    import_parser.add_argument("store")
    import_parser.add_argument(
        "--properties", help="a JSON file of connection properties, such as the user"
    )
    import_parser.set_defaults(action=_import_database)

    restore_parser = subparsers.add_parser(
        "restore-dump", help="start a store from a SQL dump"
    )
    restore_parser.add_argument("dump")
    restore_parser.add_argument("catalog_table")
    restore_parser.add_argument("store")
    restore_parser.set_defaults(action=_restore_dump)

    train_parser = subparsers.add_parser(
        "train", help="fit a classifier to a folder of CSV files"
    )
    train_parser.add_argument("csv_dir")
    train_parser.add_argument("output")
    train_parser.set_defaults(action=_train)

    stream_parser = subparsers.add_parser(
        "stream", help="follow the files that land in a folder of tables"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("store")
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "30 seconds", say'
    )
    stream_parser.set_defaults(action=_stream)

    for subparser in (load_parser, import_parser, restore_parser, stream_parser):
        subparser.add_argument(
            "--folders", type=int, help="folders for the comments of a new store"
        )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = get_plans()[options.plan]
    _, _, *params = inspect.signature(plan).parameters.values()
    param_types = {
        param.name: int if param.annotation is int else str for param in params
    }
    kwargs = {}
    for name, _, value in (setting.partition("=") for setting in options.settings):
        if name not in param_types:
            raise SystemExit(
                f"{options.plan} takes {', '.join(param_types) or 'nothing'}, not {name}"
            )
        kwargs[name] = param_types[name](value)
    if "output" in param_types and "output" not in kwargs:
        kwargs["output"] = new_scratch_path(spark, options.plan)
        print(
            f"Writing to {kwargs['output']}, a scratch folder; pass output=PATH to keep it."
        )
    result = plan(
        spark, inputs.Sources(options.data_dir, options.store, options.model), **kwargs
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _load_crawls(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = options.pages, options.segments, options.store
    print(crawl_load.load_crawls(spark, *paths, options.cover_prefix, options.waves))


def _import_database(spark: SparkSession, options: argparse.Namespace) -> None:
    properties = (
        json.loads(Path(options.properties).read_text()) if options.properties else {}
    )
    database = Database(spark, options.url, properties)
    store = database_import.import_title_tables(
        database, options.catalog_table, options.store
    )
    store.read(database_import.IMPORT_REPORT).groupBy(
        "in_catalog", "has_table"
    ).count().show()


def _restore_dump(spark: SparkSession, options: argparse.Namespace) -> None:
    store = dump_restore.restore_dump(
        spark, options.dump, options.catalog_table, options.store
    )
    print({table: sum(parts.values()) for table, parts in store.parts.items()})


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    files = labelled_csv.read_files(spark, options.csv_dir)
    classifier_training.train_from_csv(files, options.output)
    spark.read.json(f"{options.output}/accuracy").show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, tables, loaders = STREAMS[options.job]
    streams = [
        read_landing_stream(
            spark, table_path(options.data_dir, name), schemas.TABLES[name]
        )
        for name in tables
    ]
    static_inputs = [loader(spark, options.data_dir) for loader in loaders]
    job(*streams, *static_inputs, options.store, options.interval).awaitTermination()
