"""Argument parser for the CLI subcommands and their options."""

from argparse import ArgumentParser
from collections.abc import Callable

from martwright.catalog import discover_all_jobs
from martwright.cli import commands
from martwright.schemas import FILE_ENTITIES
from martwright.sources.bucketed import IDS_PER_BUCKET
from martwright.sources.synthetic import SyntheticShop

# Registers a subcommand given its name, handler and shared option groups.
AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright",
        description="Load, check and model an online shop's data on Spark.",
        epilog="The exit status is 0 on success, 1 if a quality gate failed and 2 if a job could not run.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    for add_command_group in (
        _add_batch_commands,
        _add_incremental_commands,
        _add_reading_commands,
    ):
        add_command_group(add_command)
    return parser


def _warehouse(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )


def _add_database_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--jdbc-url", help="database that holds the tables customers and products"
    )
    options.add_argument(
        "--jdbc-user",
        help=f"its user; the password is read from ${commands.PASSWORD_ENV_VAR}",
    )
    options.add_argument(
        "--jdbc-connections",
        type=int,
        default=8,
        help="most connections to open at once",
    )
    options.add_argument(
        "--jdbc-property",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="other setting",
    )


def _add_source_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--data",
        help="folder of raw_<name>.parquet, for sources that are not given otherwise",
    )
    options.add_argument(
        "--csv", help="folder with one CSV subfolder per source, as `seed` writes it"
    )
    options.add_argument("--orders-csv", help="CSV file or folder of orders")
    options.add_argument("--order-items-csv", help="CSV file or folder of order items")
    options.add_argument(
        "--missing-marks",
        action="store_true",
        help="read NA, NULL and the like as null in text too",
    )
    _add_database_options(options)


def _add_output_options(options: ArgumentParser) -> None:
    options.add_argument("--output", help="new Parquet folder for the result")
    options.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def _buckets(options: ArgumentParser) -> None:
    options.add_argument(
        "--ids-per-bucket",
        type=int,
        default=IDS_PER_BUCKET,
        help="ids in one part of a new table",
    )


def _add_batch_commands(command: AddCommand) -> None:
    subparser = command(
        "refresh", commands.run_refresh, _add_source_options, _warehouse
    )
    subparser.add_argument(
        "--quarantine", action="store_true", help="set bad source rows aside first"
    )

    subparser = command("ingest", commands.run_ingest, _add_source_options, _warehouse)
    subparser.add_argument(
        "--null-text", help="store this word, such as nan, in place of missing text"
    )

    command("build", commands.run_build, _warehouse)
    command("reconcile", commands.run_reconcile, _add_source_options, _warehouse)
    command("publish", commands.run_publish, _warehouse)

    subparser = command("test", commands.run_tests, _warehouse)
    subparser.add_argument(
        "--store-failures",
        action="store_true",
        help="keep the failing records in the audit layer",
    )

    subparser = command("check", commands.run_check, _add_source_options)
    subparser.add_argument(
        "suites",
        nargs="+",
        choices=["sources", "raw", "rules", "landing", "reconciliation", "marts"],
    )
    subparser.add_argument(
        "--warehouse", help="root folder of the warehouse, for the last three suites"
    )

    subparser = command("resume", commands.run_resume, _add_source_options, _warehouse)
    subparser.add_argument(
        "--run-id", required=True, help="name of this delivery, such as its date"
    )

    subparser = command("load-files", commands.run_load_files, _warehouse)
    subparser.add_argument("table", choices=FILE_ENTITIES)
    subparser.add_argument("path", help="CSV file or folder")

    subparser = command(
        "load-drops", commands.run_load_drops, _warehouse, _add_output_options
    )
    subparser.add_argument(
        "folder",
        help="folder whose subfolders orders and order_items receive CSV files",
    )

    subparser = command("seed", commands.run_seed, _add_database_options)
    subparser.add_argument("target", help="folder for the four CSV subfolders")
    for name in ("customers", "products", "orders", "order_items", "seed"):
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=getattr(SyntheticShop, name),
        )
    subparser.add_argument(
        "--no-anomaly", action="store_true", help="leave out the one negative price"
    )
    subparser.add_argument(
        "--compact",
        action="store_true",
        help="leave out names, emails, stock and order totals",
    )


def _add_incremental_commands(command: AddCommand) -> None:
    subparser = command("merge", commands.run_merge, _warehouse, _buckets)
    subparser.add_argument("table", choices=FILE_ENTITIES)
    subparser.add_argument("updates", help="Parquet file or folder with the batch")

    subparser = command(
        "apply-changes", commands.run_apply_changes, _warehouse, _buckets
    )
    subparser.add_argument(
        "order_updates", help="Parquet file or folder with a batch of the order feed"
    )
    subparser.add_argument(
        "item_updates", help="Parquet file or folder with a batch of the item feed"
    )
    subparser.add_argument(
        "--publish",
        action="store_true",
        help="let the dashboard serve the updated marts",
    )

    subparser = command("history", commands.run_history, _warehouse)
    subparser.add_argument(
        "extracts", help="Parquet file or folder with one or more extracts"
    )

    subparser = command("stream", commands.run_stream, _warehouse, _buckets)
    subparser.add_argument("stream", choices=commands.STREAMS)
    subparser.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    subparser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    subparser.add_argument(
        "--every",
        help="keep running, and look for new files this often, such as '1 minute'",
    )

    subparser = command("compact", commands.run_compact, _warehouse)
    subparser.add_argument(
        "layer", help="such as stream_ingest_orders; its stream must not be running"
    )


def _add_reading_commands(command: AddCommand) -> None:
    subparser = command("dashboard", commands.run_dashboard, _warehouse)
    subparser.add_argument(
        "--rows", type=int, default=20, help="rows to print of each table"
    )

    subparser = command("sql", commands.run_sql, _warehouse, _add_output_options)
    subparser.add_argument("query")

    subparser = command("diff", commands.run_diff, _warehouse, _add_output_options)
    subparser.add_argument(
        "--since",
        type=int,
        metavar="VERSION",
        help="as `tables` shows it; by default the one before",
    )

    subparser = command("tables", commands.run_tables, _warehouse)
    subparser.add_argument(
        "--unused",
        action="store_true",
        help="list what may be expired once no job is running",
    )

    subparser = command(
        "run", commands.run_job, _add_output_options, _add_database_options
    )
    subparser.add_argument("job", choices=discover_all_jobs(), metavar="JOB")
    subparser.add_argument("--data", required=True, help="folder of delivered tables")
    subparser.add_argument(
        "--warehouse",
        help="where a job that stores tables keeps them; temporary by default",
    )
    subparser.add_argument(
        "--target", help="where an export job writes its files; temporary by default"
    )

    command("jobs", commands.list_jobs)
