"""The command line: one command for each job that a scheduler or an operator starts."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringvault.analytics import queries as analytics_queries
from ringvault.analytics.sessions import extend_sessions
from ringvault.functions.clock import ALL_YEARS
from ringvault.mart import queries as mart_queries
from ringvault.mart import star
from ringvault.mart.report import REPORT_YEARS
from ringvault.models import queries as model_queries
from ringvault.plans import backfill, corrections, yearly
from ringvault.plans import queries as plan_queries
from ringvault.quality import queries as quality_queries
from ringvault.quality.audit import audit
from ringvault.quality.reconciliation import reconcile
from ringvault.session import build_session
from ringvault.sources.catalog import BILLING, PAYMENT, SOURCES
from ringvault.sources.layout import SchemaMismatch
from ringvault.sources.source import Source
from ringvault.sources.staging import Delivery, Staging
from ringvault.storage.warehouse import Warehouse
from ringvault.tables import (
    CHANGE_LOGS,
    STREAMS,
    TABLES,
    register_views,
    user_tables_outside_vault,
)
from ringvault.vault import compaction, erasure
from ringvault.vault import queries as vault_queries
from ringvault.vault.intake import take_in
from ringvault.vault.landing import retained_table, landed_table
from ringvault.vault.load import UnfinishedLoad, load_vault, get_next_load_year
from ringvault.vault.model import HUB_SATELLITES
from ringvault.vault.repair import repair
from ringvault.vault.views import StoredVault

_QUERY_MODULES = (
    vault_queries,
    mart_queries,
    plan_queries,
    quality_queries,
    analytics_queries,
    model_queries,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# The queries that can read a loaded warehouse in place of the staged tables.
WAREHOUSE_QUERIES = {
    name
    for name, query in QUERIES.items()
    if query.__module__ in (mart_queries.__name__, analytics_queries.__name__)
    and query is not mart_queries.report_mart_load
}

_SOURCES = {source.name: source for source in SOURCES}
_STREAMS = {job.name: job for job in STREAMS}
_HUB_SATELLITES = {satellite.name: satellite for satellite in HUB_SATELLITES}
_FOLDERS = {
    "warehouse": "folder of the warehouse's tables",
    "staging": "folder that holds each staged table as <table>.parquet",
    "inbox": "folder in which files arrive under <staged table>/",
    "output": "new folder for the result, as Parquet",
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringvault").setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except (SchemaMismatch, UnfinishedLoad) as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 1


def _take_in(spark: SparkSession, args: Namespace) -> None:
    """Check a named delivery of files and keep it for all later loads."""
    delivery = Delivery.of_files(spark, _SOURCES[args.source], args.path)
    take_in(Warehouse(spark, args.warehouse), delivery, args.name)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load all years of all sources and publish every report year."""
    warehouse = Warehouse(spark, args.warehouse)
    backfill.backfill(
        warehouse, _get_all_staged_deliveries(spark, args), args.last_year
    )


def _run_year(spark: SparkSession, args: Namespace) -> None:
    """Load one year of all sources and publish it."""
    yearly.run_year(
        Warehouse(spark, args.warehouse),
        _get_all_staged_deliveries(spark, args),
        args.year,
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run, one after another, the delivered years that are not yet published."""
    yearly.catch_up(
        Warehouse(spark, args.warehouse),
        _get_all_staged_deliveries(spark, args),
        args.last_year,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load one source into the vault, carrying on where it stopped."""
    delivery = _get_staged_delivery(spark, args, args.table)
    load_vault(
        Warehouse(spark, args.warehouse), [delivery], args.years, rerun=args.rerun
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build report years from the vault, replacing their fact rows."""
    star.publish(Warehouse(spark, args.warehouse), args.years, args.as_of)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Load late bills or payments and rebuild the published years that they are for."""
    staged = _get_staged_delivery(spark, args)
    late = _get_staged_delivery(spark, args, args.table)
    print(
        "restated:",
        *corrections.restate(Warehouse(spark, args.warehouse), staged, late),
    )


def _replace_year(spark: SparkSession, args: Namespace) -> None:
    """Reload one year from a corrected delivery and compare the later years anew."""
    corrected = _get_staged_delivery(spark, args, args.table)
    corrections.replace_year(Warehouse(spark, args.warehouse), corrected, args.year)


def _redeliver(spark: SparkSession, args: Namespace) -> None:
    """Apply resent bills or payments as one extra load, storing only what changed."""
    resent = _get_staged_delivery(spark, args, args.table)
    corrections.apply_redelivery(
        Warehouse(spark, args.warehouse), resent, args.load_date
    )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Remove users from the vault, its layers and the tables derived from them."""
    warehouse = Warehouse(spark, args.warehouse)
    users = spark.read.parquet(args.users)
    _print_summary(
        erasure.erase_users(warehouse, users, user_tables_outside_vault(warehouse))
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Shrink a hub satellite, or the result of a paused stream, to the rows that still matter."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.history in CHANGE_LOGS:
        CHANGE_LOGS[args.history].compact(warehouse)
    else:
        compaction.compact(warehouse, _HUB_SATELLITES[args.history])


def _defragment(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a table, such as one that a stream appends to."""
    Warehouse(spark, args.warehouse).defragment(TABLES[args.table])


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Absorb arriving files; without --every, stop when those now present are done."""
    _STREAMS[args.job].start(
        Warehouse(spark, args.warehouse),
        args.inbox,
        every=args.every,
        files_per_batch=args.files_per_batch,
    ).awaitTermination()


def _sessions(spark: SparkSession, args: Namespace) -> None:
    """Extend the table of usage sessions by loaded years of traffic."""
    warehouse = Warehouse(spark, args.warehouse)
    extend_sessions(warehouse, StoredVault(warehouse), args.years)


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the year that each source loads next, and the rows of each table per year."""
    warehouse = Warehouse(spark, args.warehouse)
    for source in SOURCES:
        print(f"{source.name}: {get_next_load_year(warehouse, source)} is due")
    _print_summary(backfill.inventory(warehouse))


def _check(spark: SparkSession, args: Namespace) -> int:
    """Audit the vault and reconcile its loads; the exit status is 1 if anything is amiss."""
    warehouse = Warehouse(spark, args.warehouse)
    damaged = audit(warehouse).filter("duplicate_rows + orphan_rows > 0")
    # A satellite may hold more than was last delivered: streamed rows, or withdrawn ones.
    short = reconcile(warehouse).filter(
        "repeated_rows + unchanged_rows + stored_rows < sound_rows"
    )
    findings = damaged.collect() + short.collect()
    for finding in findings:
        print(finding.asDict())
    return 1 if findings else 0


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Mend lost and doubled rows of hubs and links, and count the mended keys."""
    _print_summary(
        repair(Warehouse(spark, args.warehouse)).groupBy("table_name").count()
    )


def _query(spark: SparkSession, args: Namespace) -> int | None:
    """Run one query, on the staged tables or on the warehouse, and save its result."""
    if args.warehouse and args.name not in WAREHOUSE_QUERIES:
        print(f"refused: {args.name} needs --staging", file=sys.stderr)
        return 1
    return QUERIES[args.name](spark, args.warehouse or args.staging).write.parquet(
        args.output
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the warehouse's tables and save its result."""
    register_views(Warehouse(spark, args.warehouse))
    spark.sql(args.statement).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ringvault", description="Load and report a telecom warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *folders: str) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        return options

    def add_load(command: Command) -> ArgumentParser:
        options = add(command, "warehouse")
        options.add_argument(
            "--staging", help=f"{_FOLDERS['staging']}, unless all was taken in"
        )
        return options

    intake = add(_take_in, "warehouse")
    intake.add_argument("source", choices=_SOURCES)
    intake.add_argument("name", help="replaces any earlier delivery of this name")
    intake.add_argument("path", help="Parquet file or folder")

    for command in (_backfill, _catch_up):
        add_load(command).add_argument(
            "--last-year",
            type=int,
            help="the last complete year, if later rows are staged too",
        )
    add_load(_run_year).add_argument("year", type=int)

    load = add_load(_load)
    load.add_argument("source", choices=_SOURCES)
    load.add_argument(
        "--years", type=_years, default=ALL_YEARS, help="such as 2016 or 2013-2016"
    )
    load.add_argument("--rerun", action="store_true", help="load finished years again")
    load.add_argument(
        "--table", help="staged table to read instead of the source's own"
    )

    publish = add(_publish, "warehouse")
    publish.add_argument(
        "--years", type=_years, default=REPORT_YEARS, help="by default all"
    )
    publish.add_argument(
        "--as-of", type=int, help="count only the loads up to this year"
    )

    restate = add(_restate, "warehouse", "staging")
    redeliver = add(_redeliver, "warehouse", "staging")
    replace_year = add(_replace_year, "warehouse", "staging")
    for correction in (restate, redeliver, replace_year):
        correction.add_argument("source", choices=(BILLING.name, PAYMENT.name))
        correction.add_argument("table", help="staged table with the later delivery")
    redeliver.add_argument(
        "load_date", type=date.fromisoformat, help="any day but 1 January"
    )
    replace_year.add_argument("year", type=int)

    add(_erase, "warehouse").add_argument(
        "users", help="Parquet table with a user_id column"
    )
    add(_compact, "warehouse").add_argument(
        "history", choices=[*_HUB_SATELLITES, *CHANGE_LOGS]
    )
    add(_defragment, "warehouse").add_argument("table", choices=TABLES, metavar="TABLE")

    stream = add(_stream, "warehouse", "inbox")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--every", help='time between batches, such as "10 minutes"')
    stream.add_argument("--files-per-batch", type=int)

    add(_sessions, "warehouse").add_argument("--years", type=_years, default=ALL_YEARS)
    add(_status, "warehouse")
    add(_check, "warehouse")
    add(_repair, "warehouse")
    query = add(_query, "output")
    query.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    origin = query.add_mutually_exclusive_group(required=True)
    for folder in ("staging", "warehouse"):
        origin.add_argument(f"--{folder}", help=_FOLDERS[folder])
    add(_sql, "warehouse", "output").add_argument("statement")
    return parser


def _years(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def _get_staged_delivery(
    spark: SparkSession, args: Namespace, table: str | None = None
) -> Delivery:
    if args.staging is None:
        return _require_ingested_delivery(
            Warehouse(spark, args.warehouse), _SOURCES[args.source]
        )
    return Staging(spark, args.staging).delivery(_SOURCES[args.source], table)


def _get_all_staged_deliveries(spark: SparkSession, args: Namespace) -> list[Delivery]:
    if args.staging is None:
        return [
            _require_ingested_delivery(Warehouse(spark, args.warehouse), source)
            for source in SOURCES
        ]
    return Staging(spark, args.staging).deliveries(*SOURCES)


def _require_ingested_delivery(warehouse: Warehouse, source: Source) -> Delivery:
    """A forgotten ``--staging`` must not finish a year without its rows."""
    if warehouse.holds(landed_table(source)) or not warehouse.holds(
        retained_table(source)
    ):
        raise UnfinishedLoad(
            f"{source.name}: pass --staging, as not all of it comes by take-in"
        )
    return Delivery.nothing(warehouse.spark, source)


def _print_summary(summary: DataFrame) -> None:
    """Print a summary that has a row per table, or per table and year."""
    print(*summary.columns, sep="\t")
    for row in sorted(summary.collect()):
        print(*row, sep="\t")
