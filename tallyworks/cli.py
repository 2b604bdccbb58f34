"""Command-line interface. On a cluster, pass ``tallyworks/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from tallyworks.files import Folder
from tallyworks.plans import card_batch, user_sql
from tallyworks.rates.replies import read_rate_document
from tallyworks.registry import STREAM_JOBS, all_queries
from tallyworks.session import build_session
from tallyworks.sinks.tables import superseded_folders
from tallyworks.streaming import polling
from tallyworks.streaming.backfill import backfill

PREVIEW_ROWS = 10


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)

    query = add_command("query", _query)
    query.add_argument("name", choices=all_queries(), metavar="name", help="see 'list'")
    query.add_argument("tables", help="the folder with <table>.parquet")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument(
        "--store", help="the folder in which the job keeps its tables between runs"
    )

    batch = add_command("card-batch", _card_batch)
    batch.add_argument(
        "exports", help=f"the folder with the CSVs and {card_batch.RATE_DOCUMENT}"
    )
    batch.add_argument("output", help="the folder for the reports")
    batch.add_argument(
        "--rates", help="the path or URL of the rates, if they lie elsewhere"
    )
    batch.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quotes"
    )

    sql = add_command("sql", _sql)
    sql.add_argument(
        "folder", help="any folder of CSV files; each is a table named by its stem"
    )
    sql.add_argument(
        "statements", nargs="+", type=Path, help="files or folders of Spark SQL"
    )
    sql.add_argument(
        "--rates", help="the path or URL of the rates, for the table usd_rates"
    )
    sql.add_argument(
        "--output", help="the folder for the results, instead of the warehouse"
    )
    sql.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quotes"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAM_JOBS, metavar="name", help="see 'list'")
    stream.add_argument("inbox", help="the folder in which <table>/*.parquet lands")
    stream.add_argument("output", help="the folder for the job's tables and progress")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '3 seconds'"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files per input in one batch"
    )
    stream.add_argument("--rates", help="the path or URL of the rates, for card_spend")
    stream.add_argument(
        "--history", help="on the first run, a folder of tables to replay first"
    )
    stream.add_argument(
        "--history-batches", type=int, metavar="N", help="by default, by size"
    )

    poll = add_command("poll", _poll)
    poll.add_argument("inbox", help="the folder to land the replies in")
    poll.add_argument("feeds", nargs="+", help="URL patterns with {page}")
    poll.add_argument("--once", action="store_true", help="stop after one block")

    superseded = add_command("superseded", _superseded)
    superseded.add_argument("output", help="the folder with a job's tables")
    return parser


def _list(options: argparse.Namespace) -> None:
    """List the queries and the streaming jobs."""
    for title, jobs in {
        "Queries": all_queries(),
        "Streaming jobs": STREAM_JOBS,
    }.items():
        print(f"{title}:")
        for name, job in jobs.items():
            print(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a query on a directory of Parquet tables, and write or preview its result."""
    query = all_queries()[options.name]
    if options.store and not _accepts_parameter(query, "output"):
        raise SystemExit(f"{options.name} does not take --store")
    query_kwargs = {"output": options.store} if options.store else {}
    result = query(build_session(), options.tables, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(PREVIEW_ROWS)


def _card_batch(options: argparse.Namespace) -> None:
    """Build the five card reports from CSV exports, and preview each."""
    spark = build_session()
    totals = card_batch.run(
        spark,
        options.exports,
        options.output,
        rates=options.rates,
        multiline=options.multiline,
    )
    for report in card_batch.REPORTS:
        print(report)
        card_batch.preview(spark, options.output, report, PREVIEW_ROWS).show()
    totals.show(truncate=False)


def _sql(options: argparse.Namespace) -> None:
    """Run custom SQL on CSV files, card reports and other SQL results, then publish and preview."""
    spark = build_session()
    tables = user_sql.read_csv_tables(
        spark, options.folder, options.rates, multiline=options.multiline
    )
    results = user_sql.run_files(spark, tables, options.statements, options.output)
    for name, result in results.items():
        print(name)
        user_sql.preview(result, PREVIEW_ROWS).show()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on new files in its inbox, resuming from its last checkpoint."""
    job_class = STREAM_JOBS[options.name]
    if _accepts_parameter(job_class, "rates") != bool(options.rates):
        raise SystemExit("card_spend needs --rates, and no other job takes it")
    spark = build_session()
    rates = [read_rate_document(spark, options.rates)] if options.rates else []
    job = job_class(spark, options.output, *rates)
    if options.history:
        backfill(job, options.history, options.history_batches)
    job.run(options.inbox, every=options.every, max_files=options.max_files)
    job.result().show(PREVIEW_ROWS)


def _poll(options: argparse.Namespace) -> None:
    """Poll live ledger feeds into an inbox for the block_feed job."""
    responses = polling.poll(build_session(), options.feeds)
    polling.write_responses_to_inbox(
        responses, options.inbox, once=options.once
    ).awaitTermination()


def _superseded(options: argparse.Namespace) -> None:
    """List a job's superseded table directories for a retention job to remove."""
    spark = build_session()
    for table in Folder(spark, options.output).names():
        for folder in superseded_folders(spark, f"{options.output}/{table}"):
            print(folder)


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
