"""Command-line interface. See `python -m tillstream --help`."""

import argparse
import inspect
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.batch import dashboard, producer, repair
from tillstream.operators.totals import count_sales_by_brand
from tillstream.plans.registry import discover_queries
from tillstream.schemas import SALES_TOPIC
from tillstream.session import build_session
from tillstream.sources.database import (
    SETTING_PREFIX,
    DatabaseTable,
    get_configured_table,
)
from tillstream.sources.shop import read_archive, read_catalog, read_checkouts
from tillstream.sources.topics import Source, kafka_broker
from tillstream.sources.workspace import Workspace
from tillstream.streaming.archiving import Quarantine, RecordArchiver
from tillstream.streaming.boards import DashboardSnapshot, Leaderboard
from tillstream.streaming.closed_hours import FinalizedHourlyTotals
from tillstream.streaming.deduplication import DeduplicatedTotals, TotalsFromArchive
from tillstream.streaming.episodes import CustomerVisits, DuplicateChargeDetector
from tillstream.streaming.freshness import PARTITIONS, FreshnessMonitor, report_intake
from tillstream.streaming.job import StreamJob
from tillstream.streaming.running_totals import (
    CatalogRevenue,
    DistinctCustomers,
    SlidingRevenue,
)
from tillstream.streaming.sales_job import SalesJob, StagedSalesJob
from tillstream.streaming.unusual_sales import SaleAnomalyDetector

STREAM_JOBS = {
    job.name: job
    for job in (
        SalesJob,
        StagedSalesJob,
        RecordArchiver,
        Quarantine,
        DeduplicatedTotals,
        TotalsFromArchive,
        CatalogRevenue,
        SlidingRevenue,
        DistinctCustomers,
        FinalizedHourlyTotals,
        CustomerVisits,
        DuplicateChargeDetector,
        Leaderboard,
        DashboardSnapshot,
        SaleAnomalyDetector,
    )
}

# Table readers for the jobs that need a static table in addition to their topic.
SIDE_TABLES: dict[type[StreamJob], Callable[[SparkSession, str], DataFrame]] = {
    CatalogRevenue: read_catalog,
    TotalsFromArchive: read_archive,
    SaleAnomalyDetector: read_archive,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser

    workspace_parser = argparse.ArgumentParser(add_help=False)
    workspace_parser.add_argument(
        "--workspace", required=True, help="folder for tables and checkpoints"
    )
    workspace_parser.add_argument(
        "--kafka", metavar="SERVERS", help="default: topics are workspace folders"
    )
    workspace_parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )
    workspace_parser.add_argument(
        "--partitions", type=int, help="of the topic, for --monitor"
    )

    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--archive-table", help="default: the configured one, or transactions"
    )

    job_parser = argparse.ArgumentParser(add_help=False, parents=[database_parser])
    job_parser.add_argument("job", choices=STREAM_JOBS)
    job_parser.add_argument(
        "--data", help="folder of the shop's tables, for jobs that read one"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write all rows to this new folder instead of printing"
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )

    add_command("list", _list_queries)

    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the shop's tables"
    )

    produce_parser = add_command("produce", _produce_sales, workspace_parser)
    produce_parser.add_argument(
        "--data", required=True, help="folder of checkouts and catalogue"
    )
    produce_parser.add_argument(
        "--resume", action="store_true", help="skip checkouts already sent"
    )

    stream_parser = add_command("stream", _run_stream_job, job_parser, workspace_parser)
    stream_parser.add_argument(
        "--start", choices=("latest", "earliest"), default="latest"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    stream_parser.add_argument(
        "--monitor", type=float, metavar="SECONDS", help="check for stalls"
    )

    add_command("show", _show_job_output, job_parser, workspace_parser, output_parser)
    add_command("count-archive", _count_archive, database_parser, output_parser)
    add_command(
        "repair-archive",
        _repair_archive,
        database_parser,
        workspace_parser,
        output_parser,
    )

    dashboard_parser = add_command(
        "dashboard", _build_dashboard, workspace_parser, output_parser
    )
    dashboard_parser.add_argument(
        "--pick", choices=("greatest", "latest"), default="greatest"
    )
    dashboard_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="refresh until stopped"
    )
    return parser


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over the shop's tables."""
    _write_or_show(
        discover_queries()[arguments.name](build_session(), arguments.data), arguments
    )


def _produce_sales(arguments: argparse.Namespace) -> None:
    """Price the checkouts and publish them on the sales topic."""
    workspace = _build_workspace(arguments)
    topic = workspace.topic(SALES_TOPIC)
    checkouts = read_checkouts(workspace.spark, arguments.data)
    catalog = read_catalog(workspace.spark, arguments.data)
    if arguments.resume:
        producer.resume(checkouts, catalog, topic, topic)
    else:
        producer.publish(checkouts, catalog, topic)


def _run_stream_job(arguments: argparse.Namespace) -> None:
    """Run a streaming job, continuing from its checkpoints."""
    job = _build_stream_job(arguments)
    source = _get_job_source(job)
    if not arguments.monitor:
        job.start(source, arguments.start, live=not arguments.once).wait()
        return
    since = datetime.now(UTC) if arguments.start == "latest" else None
    intake_reporter = partial(
        report_intake, partitions=arguments.partitions or PARTITIONS
    )
    running_job = job.start(
        source, arguments.start, live=not arguments.once, tap=intake_reporter
    )
    monitor = FreshnessMonitor(job, source, list(running_job.queries), since=since)
    while not running_job.wait(arguments.monitor):
        monitor.check(running_job).show(truncate=False)
    monitor.check(running_job).show(truncate=False)


def _show_job_output(arguments: argparse.Namespace) -> None:
    """Show what a streaming job has written so far."""
    _write_or_show(_build_stream_job(arguments).read(), arguments)


def _count_archive(arguments: argparse.Namespace) -> None:
    """Count the database archive's rows per brand, writing nothing to it."""
    _write_or_show(
        count_sales_by_brand(_require_archive_table(arguments).read()), arguments
    )


def _repair_archive(arguments: argparse.Namespace) -> None:
    """Append the sales of the topic that the database archive lacks."""
    records = _build_workspace(arguments).topic(SALES_TOPIC).read()
    _write_or_show(
        repair.catch_up_archive(_require_archive_table(arguments), records), arguments
    )


def _build_dashboard(arguments: argparse.Namespace) -> None:
    """Build the dashboard's panels from the totals topics."""
    if arguments.every and arguments.output:
        raise SystemExit(
            "--output is written once, so it cannot be combined with --every."
        )
    topics = dashboard.totals_topics(_build_workspace(arguments).topic)
    while True:
        _write_or_show(
            dashboard.build_panels(topics, arguments.pick).orderBy("topic", "position"),
            arguments,
        )
        if not arguments.every:
            return
        time.sleep(arguments.every)


def _build_workspace(arguments: argparse.Namespace) -> Workspace:
    spark = build_session()
    options = dict(option.split("=", 1) for option in arguments.kafka_option)
    broker = kafka_broker(spark, arguments.kafka, options, arguments.partitions)
    return Workspace(spark, arguments.workspace, broker if arguments.kafka else None)


def _get_archive_table(arguments: argparse.Namespace) -> DatabaseTable | None:
    spark = build_session()
    default_table = spark.conf.get(f"{SETTING_PREFIX}table", "transactions")
    return get_configured_table(spark, arguments.archive_table or default_table)


def _require_archive_table(arguments: argparse.Namespace) -> DatabaseTable:
    table = _get_archive_table(arguments)
    if not table:
        raise SystemExit(f"Set {SETTING_PREFIX}url to the archive's database.")
    return table


def _build_stream_job(arguments: argparse.Namespace) -> StreamJob:
    job_class = STREAM_JOBS[arguments.job]
    if job_class in SIDE_TABLES and not arguments.data:
        raise SystemExit(
            f"The job {arguments.job} reads one of the shop's tables: give --data."
        )
    workspace = _build_workspace(arguments)
    if job_class in SIDE_TABLES:
        return job_class(
            workspace, SIDE_TABLES[job_class](workspace.spark, arguments.data)
        )
    if job_class in (SalesJob, StagedSalesJob, RecordArchiver):
        return job_class(workspace, _get_archive_table(arguments))
    return job_class(workspace)


def _get_job_source(job: StreamJob) -> Source:
    if isinstance(job, DashboardSnapshot):
        return dashboard.totals_topics(job.workspace.topic)
    return job.workspace.topic(SALES_TOPIC)


def _write_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        rows.write.format(arguments.format).option("header", True).save(
            arguments.output
        )
    else:
        rows.show(arguments.rows, truncate=40)
