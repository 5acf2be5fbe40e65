"""Command-line interface: ``python -m innledger <command> ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from innledger.jobs import (
    bookings,
    checkouts,
    deletes,
    dining,
    events,
    guests,
    loading,
    logins,
    migration,
    payments,
    publishing,
    rates,
    rejects,
    replay,
    sign_ins,
    statuses,
    upkeep,
)
from innledger.jobs import queries as job_queries
from innledger.jobs.desk import run_job
from innledger.models import queries as model_queries
from innledger.plans import catalog
from innledger.plans import queries as plan_queries
from innledger.plans.access import Policy
from innledger.plans.guests import VALUED_CUSTOMER_THRESHOLD
from innledger.schema import TABLES
from innledger.session import build_session
from innledger.sources.insert_scripts import write_insert_scripts
from innledger.sources.versions import Version, open_tables, read_requests
from innledger.streaming import desk, ledger, monitors
from innledger.streaming.runner import read_parquet_stream

REQUEST_JOBS = {
    job.__name__: job
    for job in (
        bookings.create_reservations,
        bookings.guard_room_assignments,
        bookings.swap_rooms,
        checkouts.check_out,
        checkouts.settle_stays,
        payments.record_payments,
        statuses.sync_room_status,
        rejects.rejected_requests,
        guests.register_guests,
        guests.upsert_guests,
        events.book_hall_events,
        events.assign_event_staff,
        logins.create_logins,
        rates.update_rates,
        deletes.delete_guests,
        deletes.delete_room_types,
        deletes.delete_staff,
    )
}

# Maps each stream name to its function and source table.
STREAMS = {
    stream.__name__: (stream, table)
    for stream, table in (
        (ledger.stream_invoice_status, "payment"),
        (ledger.stream_daily_takings, "payment"),
        (ledger.stream_dining_tabs, "order_item"),
        (desk.stream_booking_guard, "desk_request"),
        (desk.stream_record_payments, "desk_request"),
        (desk.stream_room_status, "desk_request"),
        (monitors.stream_access_denials, "desk_request"),
        (monitors.stream_search_conversion, "desk_request"),
    )
}

_OPTIONS = {
    "tables": {
        "required": True,
        "help": "a delivery folder, or the output folder of a job",
    },
    "output": {"required": True, "help": "the folder to commit to"},
    "save": {
        "help": "write the result to this new Parquet folder instead of showing its top"
    },
    "requests": {
        "help": "Parquet files of desk requests (default: the log in --tables)"
    },
    "run-id": {"help": "a run with this id commits only once"},
    "today": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the business day",
    },
    "first-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "of the occupancy report",
    },
    "last-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "of the occupancy report",
    },
    "threshold": {
        "type": Decimal,
        "default": VALUED_CUSTOMER_THRESHOLD,
        "help": "lifetime value",
    },
    "calls-per-commit": {
        "type": int,
        "help": "commit after this many calls (default: all)",
    },
    "scripts": {"required": True, "help": "the folder of INSERT scripts"},
    "script-table": {"help": "the table's name in the scripts, if that differs"},
    "renumber-lists": {
        "action": "store_true",
        "help": "if ids repeat between the four lists",
    },
    "orders": {"required": True, "help": "Parquet files of restaurant orders"},
    "lines": {"required": True, "help": "Parquet files of their lines"},
    "changes": {
        "required": True,
        "help": "Parquet files of (table_name, row_id, action, values)",
    },
    "sign-ins": {
        "required": True,
        "help": "Parquet files of (seq, staff_id, requested_at)",
    },
    "deactivations": {"required": True, "help": "Parquet files of (seq, staff_id)"},
    "feed": {
        "required": True,
        "help": "the folder in which the stream's Parquet files arrive",
    },
    "interval": {
        "help": "keep running at an interval like '1 minute' (default: catch up, stop)"
    },
}


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(plan_queries, job_queries, model_queries)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__}")
        return
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if isinstance(result, Version):
        print(f"Version {result.number} of {options.output} is committed.")
        for name, output in result.outputs.items():
            print(f"{name}: {' '.join(output.paths) or 'no rows'}")
    elif isinstance(result, DataFrame) and options.save:
        result.write.parquet(options.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="innledger")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _query, "tables", "today", "save")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--output", help="where a query that writes tables or a model puts them"
    )
    add_command("sql", _sql, "tables", "today", "save").add_argument("statement")
    add_command("load", _load, "tables", "output", "run-id")
    load_scripts_parser = add_command(
        "load-scripts", _load_scripts, "scripts", "script-table", "output", "run-id"
    )
    load_scripts_parser.add_argument("table", choices=TABLES)
    add_command("migrate", _migrate, "scripts", "output", "run-id", "renumber-lists")
    add_command("dump-scripts", _dump_scripts, "tables", "scripts").add_argument(
        "table", choices=TABLES
    )
    job_parser = add_command("job", _job, "tables", "requests", "output", "run-id")
    job_parser.add_argument("name", choices=REQUEST_JOBS)
    add_command("replay", _replay, "tables", "requests", "output", "calls-per-commit")
    add_command(
        "take-orders", _take_orders, "tables", "orders", "lines", "output", "run-id"
    )
    add_command("upkeep", _upkeep, "tables", "changes", "output", "run-id")
    add_command(
        "sign-ins", _sign_ins, "tables", "sign-ins", "deactivations", "output", "run-id"
    )
    add_command(
        "reports",
        _reports,
        "tables",
        "output",
        "first-day",
        "last-day",
        "threshold",
        "run-id",
    )
    stream_parser = add_command(
        "stream", _stream, "tables", "feed", "output", "interval"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    return parser


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries."""
    query = QUERIES[options.name]
    return query(
        spark,
        options.tables,
        **_filter_kwargs(query, today=options.today, output=options.output),
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the tables, the business views and the two stay functions."""
    hotel = open_tables(spark, options.tables)
    catalog.register_tables(hotel)
    catalog.register_views(hotel, options.today)
    catalog.register_functions(hotel)
    return spark.sql(options.statement)


def _load(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Load source tables, quarantining rows that violate the integrity rules."""
    return loading.load_database(spark, options.tables, options.output, options.run_id)


def _load_scripts(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Load a table from INSERT scripts."""
    return loading.load_insert_scripts(
        spark,
        options.scripts,
        options.table,
        options.output,
        options.script_table,
        options.run_id,
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Migrate an entire operational database from its INSERT scripts."""
    return migration.migrate_database(
        spark, options.scripts, options.output, options.run_id, options.renumber_lists
    )


def _dump_scripts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a table as INSERT scripts."""
    df = open_tables(spark, options.tables)[options.table]
    write_insert_scripts(df, TABLES[options.table], options.scripts)


def _job(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Apply front-desk requests of one kind as a batch."""
    hotel = open_tables(spark, options.tables)
    requests = _load_requests(spark, options)
    return run_job(
        REQUEST_JOBS[options.name], hotel, requests, options.output, options.run_id
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Replay front-desk requests of all kinds in order."""
    hotel = open_tables(spark, options.tables)
    requests = _load_requests(spark, options)
    return replay.replay_desk_requests(
        hotel, requests, options.output, options.calls_per_commit
    )


def _take_orders(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Ingest a batch of restaurant orders and close paid orders."""
    hotel = open_tables(spark, options.tables)
    input_dfs = map(spark.read.parquet, (options.orders, options.lines))
    return dining.ingest_dining_orders(
        hotel, *input_dfs, options.output, options.run_id
    )


def _upkeep(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Add rooms, halls and menu items, close rooms, and delete halls and menu items."""
    hotel = open_tables(spark, options.tables)
    changes_df = spark.read.parquet(options.changes)
    return upkeep.maintain_rooms_and_lists(
        hotel, changes_df, options.output, options.run_id
    )


def _sign_ins(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Record sign-in timestamps and deactivate the accounts of departing staff."""
    users_df = open_tables(spark, options.tables)["app_user"]
    request_dfs = map(spark.read.parquet, (options.sign_ins, options.deactivations))
    return sign_ins.record_sign_ins(
        users_df, *request_dfs, options.output, options.run_id
    )


def _reports(spark: SparkSession, options: argparse.Namespace) -> Version:
    """Write the ten management reports."""
    hotel = open_tables(spark, options.tables)
    date_range = (options.first_day, options.last_day)
    return publishing.report_pack(
        hotel, options.output, *date_range, options.threshold, options.run_id
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming query."""
    start_stream, table = STREAMS[options.name]
    hotel = open_tables(spark, options.tables)
    stream_df = read_parquet_stream(spark, options.feed, table)
    kwargs = _filter_kwargs(
        start_stream, hotel=hotel, feed=stream_df, policy=Policy.standard(spark)
    )
    start_stream(
        **kwargs, output=options.output, interval=options.interval
    ).awaitTermination()


def _load_requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.requests:
        return spark.read.schema(TABLES["desk_request"].struct).parquet(
            options.requests
        )
    return read_requests(spark, options.tables)


def _filter_kwargs(func: Callable, **kwargs) -> dict:
    """Return the subset of ``kwargs`` named in the signature of ``func``."""
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}
