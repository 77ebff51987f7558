"""The command line: ``python -m reachbook --help``."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reachbook.catalog import MERGES, QUERIES, STORED_TABLES, STREAMS
from reachbook.errors import InputError
from reachbook.plans.delivery import write_campaign_reports
from reachbook.plans.report import Matching
from reachbook.plans.runs import run_report, process_pending_runs
from reachbook.privacy.erasure import erase_contacts
from reachbook.schemas import PLACEHOLDER_NUMBERS
from reachbook.session import build_session
from reachbook.sinks.csv_files import sink_csv
from reachbook.sinks.store import Store
from reachbook.sources.tables import (
    read_outreach,
    read_table,
    read_tables,
    stream_table,
)
from reachbook.sources.typed import read_export
from reachbook.streaming.sink import AVAILABLE_NOW_TRIGGER
from reachbook.workspace import write_table

_PATHS = {
    "voice": "the call export, as .csv or .xlsx",
    "sms": "the SMS export",
    "payment": "the payment-link export",
    "data": "the folder that holds the input tables, each as <table>.parquet",
    "store": "the folder of the stored tables that the job keeps",
    "requests": "a .csv or .xlsx file with the phone_number of each person to erase",
    "output": "where to write the CSV; an earlier report there is replaced",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reachbook").setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _report(options: Namespace) -> None:
    """Make the combined report from export files."""
    spark = build_session()
    imports = options.imports or read_export(
        spark, options.import_list, {"path": "string"}, order_column="row"
    ).selectExpr("row AS position", "path")
    inputs = (options.voice, options.sms, options.payment, imports)
    matching = Matching(
        options.match_null_keys,
        options.numeric_phones,
        options.parse_times,
        options.numeric_ids,
    )
    run_report(spark, *inputs, options.output, matching, options.single_file)


def _campaigns(options: Namespace) -> None:
    """Write a report folder for each campaign."""
    outreach = read_outreach(build_session(), options.data)
    write_campaign_reports(outreach, options.output, options.only)


def _backlog(options: Namespace) -> None:
    """Report all runs of the export_files table that the ledger does not have yet."""
    spark = build_session()
    files = read_table(spark, options.data, "export_files")
    ledger = process_pending_runs(files, options.output, Store(spark, options.store))
    ledger.groupBy("outcome").count().show()


def _merge(options: Namespace) -> None:
    """Merge one delivery of rows into stored tables."""
    spark, job = build_session(), MERGES[options.job]
    inputs = read_tables(spark, options.data, *job.tables)
    job.run(Store(spark, options.store), options.delivery, *inputs)


def _stream(options: Namespace) -> None:
    """Keep stored tables live from the Parquet files that land in the input tables' folders."""
    spark, job = build_session(), STREAMS[options.job]
    inputs = [stream_table(spark, options.data, table) for table in job.tables]
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    job.run(*inputs, Store(spark, options.store), trigger).awaitTermination()


def _erase(options: Namespace) -> None:
    """Erase contacts from stored inputs and their report. Prints the old folders to delete."""
    spark = build_session()
    requests = read_export(spark, options.requests, {"phone_number": "string"})
    for folder in erase_contacts(
        Store(spark, options.store), requests, options.placeholders
    ):
        print(folder)


def _table(options: Namespace) -> None:
    """Show or export a stored table."""
    store = Store(build_session(), options.store)
    table = STORED_TABLES[options.name]
    if not store.holds(table):
        raise InputError(f"{options.store} has no table {table.name}")
    _output_result(store.read(table), options)


def _query(options: Namespace) -> None:
    """Show or export the result of a query."""
    _output_result(QUERIES[options.name](build_session(), options.data), options)


def _queries(options: Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__}")


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.parquet:
        write_table(result, options.parquet)
    elif options.csv:
        sink_csv(result, options.csv)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("reachbook", description="Reports on outreach campaigns.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Namespace], None], *paths: str) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATHS[path]
            )
        return subparser

    report = add(_report, "voice", "sms", "payment", "output")
    imports = report.add_mutually_exclusive_group(required=True)
    imports.add_argument(
        "--imports", nargs="+", metavar="PATH", help="import summaries, in order"
    )
    imports.add_argument(
        "--import-list",
        metavar="PATH",
        help="a .csv or .xlsx file whose path column lists them",
    )
    for flag, purpose in {
        "--single-file": "write one CSV file instead of a folder of parts",
        "--match-null-keys": "let missing phones and ids match each other",
        "--numeric-phones": "match phones as numbers, so that +101 and 0101 are 101",
        "--numeric-ids": "match message ids as numbers, so that 1001.0 is 1001",
        "--parse-times": "order sent_on by the time it denotes instead of as text",
    }.items():
        report.add_argument(flag, action="store_true", help=purpose)

    campaigns = add(_campaigns, "data", "output")
    campaigns.add_argument(
        "--only", nargs="+", metavar="CAMPAIGN", help="redo just these"
    )
    add(_backlog, "data", "output", "store")

    merge = add(_merge, "data", "store")
    merge.add_argument("job", choices=MERGES)
    merge.add_argument(
        "--delivery", required=True, metavar="ID", help="an id is applied only once"
    )

    stream = add(_stream, "data", "store")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )

    add(_erase, "requests", "store").add_argument(
        "--placeholders",
        nargs="*",
        default=PLACEHOLDER_NUMBERS,
        help="numbers never to erase",
    )

    table = add(_table, "store")
    query = add(_query, "data")
    table.add_argument(
        "name", choices=STORED_TABLES, metavar="name", help=", ".join(STORED_TABLES)
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    for subparser in (table, query):
        target = subparser.add_mutually_exclusive_group()
        target.add_argument(
            "--parquet", metavar="PATH", help="write all rows as a new table"
        )
        target.add_argument("--csv", metavar="PATH", help="write all rows as CSV")
    add(_queries)
    return parser
