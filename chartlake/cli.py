"""Run a clinical lakehouse: set it up, refresh it, maintain it and query it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from chartlake.config import load_config
from chartlake.gold.views import publish_views
from chartlake.lakehouse import Lakehouse
from chartlake.plans import setup
from chartlake.plans.refresh import RefreshAttempt
from chartlake.queries import all_queries
from chartlake.schemas import API_RESPONSES_SCHEMA, LANDED_PAGES_SCHEMA, to_ddl
from chartlake.session import start_session
from chartlake.sources.extracts import Extracts
from chartlake.sources.location import Location
from chartlake.sources.page_files import read_page_files
from chartlake.streaming.ingest import start_silver
from chartlake.streaming.runner import (
    BATCH_BYTES,
    read_parquet_stream,
    read_page_stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {_get_doc_summary(query)}")


def run_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of extracts."""
    _write_or_show(all_queries()[options.name](start_session(), options.data), options)


def run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the lakehouse's tables and gold views."""
    lake = _open_lakehouse(options)
    setup.ensure_tables(lake)
    publish_views(lake)
    lake.spark.catalog.setCurrentDatabase(lake.config.schema)
    _write_or_show(lake.spark.sql(options.statement), options)


def set_up(options: argparse.Namespace) -> None:
    """Create missing folders and tables, or reset all tables."""
    lake = _open_lakehouse(options)
    if options.reset:
        setup.reset_tables(lake)
    else:
        setup.ensure_tables(lake)
    tables = setup.describe_tables(lake).select("table_name", "row_count").distinct()
    tables.orderBy("table_name").show(truncate=False)


def refresh(options: argparse.Namespace) -> None:
    """Refresh all layers. Rerunning the command resumes an interrupted run."""
    lake = _open_lakehouse(options)
    spark, responses, landed = lake.spark, None, None
    if options.responses:
        responses = spark.read.schema(to_ddl(API_RESPONSES_SCHEMA)).parquet(
            options.responses
        )
    elif options.pages:
        landed = spark.read.schema(to_ddl(LANDED_PAGES_SCHEMA)).parquet(options.pages)
    else:
        landed = read_page_files(
            spark, Location(spark, options.page_tree).qualified().path
        )
    histories = (
        Extracts(spark, options.histories).histories() if options.histories else {}
    )
    merge_stats = RefreshAttempt(
        lake, options.day, responses, landed, histories, options.run_name
    ).run()
    for resource, stats in merge_stats.items():
        print(f"{resource}: {stats}")


def stream(options: argparse.Namespace) -> None:
    """Stream pages from an input folder into bronze and silver."""
    lake = _open_lakehouse(options)
    setup.ensure_tables(lake)
    inbox = Location(lake.spark, options.inbox)
    if options.page_tree:
        landed = read_page_stream(inbox, maxBytesPerTrigger=options.batch_bytes)
    else:
        landed = read_parquet_stream(
            inbox, LANDED_PAGES_SCHEMA, maxBytesPerTrigger=options.batch_bytes
        )
    start_silver(lake, landed, options.every).awaitTermination()


def compact(options: argparse.Namespace) -> None:
    """Compact the small files written by merges and streams."""
    print(f"rewrote {setup.compact_tables(_open_lakehouse(options))} rows")


def list_leftovers(options: argparse.Namespace) -> None:
    """List orphaned data folders that no table references."""
    for folder in setup.find_orphaned_folders(_open_lakehouse(options)):
        print(folder)


def _open_lakehouse(options: argparse.Namespace) -> Lakehouse:
    config = load_config(
        options.config, **({"root": options.root} if options.root else {})
    )
    if not config.root:
        raise SystemExit(
            "chartlake: give --root, or a --config file that names a root folder"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartlake").setLevel(config.log_level)
    return Lakehouse(start_session(), config)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    lakehouse_parser = argparse.ArgumentParser(add_help=False)
    lakehouse_parser.add_argument(
        "--config", help="JSON file with settings that replace the defaults"
    )
    lakehouse_parser.add_argument(
        "--root", help="folder of the lakehouse, if the settings name none"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("setup", set_up, lakehouse_parser).add_argument(
        "--reset",
        action="store_true",
        help="empty the bronze and silver tables and the logs",
    )

    refresh_parser = add_command("refresh", refresh, lakehouse_parser)
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--responses", help="Parquet data of API responses")
    source_group.add_argument("--pages", help="Parquet data of landed pages")
    source_group.add_argument(
        "--page-tree", help="folder of <site>/raw/<type>/<day>/<page>.json files"
    )
    refresh_parser.add_argument(
        "--histories", help="folder of history extracts for a first run to take over"
    )
    refresh_parser.add_argument(
        "--run-name", help="tells apart several runs of one day"
    )
    today = datetime.now(UTC).date()
    refresh_parser.add_argument(
        "--day", type=date.fromisoformat, default=today, help="date of new versions"
    )

    stream_parser = add_command("stream", stream, lakehouse_parser)
    stream_parser.add_argument(
        "inbox", help="folder in which Parquet files of landed pages arrive"
    )
    stream_parser.add_argument(
        "--page-tree", action="store_true", help="the inbox is a tree of JSON files"
    )
    stream_parser.add_argument(
        "--every", help='keep running with this interval, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )

    add_command("compact", compact, lakehouse_parser)
    add_command("leftovers", list_leftovers, lakehouse_parser)
    add_command("sql", run_sql, lakehouse_parser, output_parser).add_argument(
        "statement"
    )
    add_command("list", list_queries)
    query_parser = add_command("query", run_query, output_parser)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data", help="folder of <table>.parquet extracts")
    return parser
