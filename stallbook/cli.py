"""Command-line interface: one subcommand per job, plus `query` for reports, checks, models and trial runs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook import models, quality, reports, trials
from stallbook.jobs.addresses import ADDRESS_HISTORY, rebuild_address_history
from stallbook.jobs.audit import audit_mart
from stallbook.jobs.backlog import merge_fact_backlog
from stallbook.jobs.craftsmen import CRAFTSMAN_MART, rebuild_craftsman_mart
from stallbook.jobs.figures import backfill_figures, store_figures
from stallbook.jobs.load import LoadResult, load_warehouse
from stallbook.jobs.mart import (
    RefreshRules,
    RefreshStatus,
    rebuild_mart,
    refresh_mart,
    take_over_log,
)
from stallbook.jobs.naming import name_tables
from stallbook.jobs.nightly import load_and_refresh
from stallbook.jobs.repair import repair_warehouse
from stallbook.jobs.replay import replay_quarantine
from stallbook.jobs.staging import stage_export
from stallbook.plans.load import LoadRules
from stallbook.plans.report import ReportShape
from stallbook.session import build_session
from stallbook.sources import tables
from stallbook.sources.external import External, dump_table, import_table
from stallbook.sources.releases import Release, Store
from stallbook.streaming.figures import LIVE_METRICS, start_live_figures
from stallbook.streaming.loads import start_order_staging, start_warehouse_load
from stallbook.streaming.merges import (
    start_customer_merge,
    start_fact_merge,
    start_queues,
)
from stallbook.streaming.monitors import (
    DAILY_COUNTS,
    STALLED_ORDERS,
    start_stalled_orders,
    start_status_counts,
)
from stallbook.streaming.report import LIVE_REPORT
from stallbook.streaming.runner import Pace, await_streams

QUERIES = {
    name: getattr(package, name)
    for package in (reports, quality, models, trials)
    for name in package.__all__
}

_INPUT_TABLES = (
    tables.SOURCE_ORDERS,
    tables.SOURCE_CUSTOMERS,
    tables.STAGED_FACTS,
    tables.STAGED_CUSTOMERS,
    tables.LOAD_LOG,
)
_REPORT_TABLES = (tables.MART, tables.MONTHLY_METRICS, CRAFTSMAN_MART, ADDRESS_HISTORY)
_STREAMING_TABLES = (LIVE_METRICS, LIVE_REPORT, DAILY_COUNTS, STALLED_ORDERS)
_AUXILIARY_TABLES = (
    *(tables.MART_REJECTS, tables.UNLOADED_ORDERS, tables.HELD_ORDERS),
    *(
        aux_table
        for table in tables.WAREHOUSE_TABLES
        for aux_table in (table.quarantine, table.settled)
    ),
)
TABLES = {
    table.name: table
    for table in (
        *_INPUT_TABLES,
        *tables.WAREHOUSE_TABLES,
        *_REPORT_TABLES,
        *_STREAMING_TABLES,
        *_AUXILIARY_TABLES,
    )
}

# Batch and streaming jobs that take only the listed positional arguments.
_SIMPLE_JOBS = {
    "stage": (stage_export, "export staging"),
    "replay": (replay_quarantine, "warehouse"),
    "name": (name_tables, "warehouse mart database"),
    "repair": (repair_warehouse, "warehouse"),
    "audit": (audit_mart, "warehouse mart"),
    "figures": (store_figures, "warehouse figures"),
    "backfill": (backfill_figures, "warehouse figures first_month last_month"),
    "craftsmen": (rebuild_craftsman_mart, "warehouse mart"),
    "addresses": (rebuild_address_history, "queue history"),
}
_STREAMING_JOBS = {
    "stream-staging": (start_order_staging, "inbox export staging"),
    "stream-load": (start_warehouse_load, "inbox export warehouse"),
    "stream-facts": (start_fact_merge, "inbox warehouse"),
    "stream-customers": (start_customer_merge, "inbox warehouse"),
    "stream-queues": (start_queues, "fact_inbox customer_inbox warehouse"),
    "stream-figures": (start_live_figures, "inbox warehouse figures"),
    "stream-counts": (start_status_counts, "inbox warehouse counts"),
    "stream-stalled": (start_stalled_orders, "inbox list"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    result = options.run(
        SparkSession.getActiveSession() or build_session(settings=dict(options.conf)),
        options,
    )
    if isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    elif isinstance(result, Release):
        print(f"Release {result.number} is current.")
    elif result is not None:
        print(result)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stallbook",
        description="Warehouse loads and reports for a craft marketplace.",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, arg_names: str, job: Callable | None = None
    ) -> ArgumentParser:
        description = (job or handler).__doc__
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler, job=job, places=arg_names.split())
        for arg_name in arg_names.split():
            subparser.add_argument(
                arg_name,
                choices={"table": TABLES, "name": QUERIES}.get(arg_name),
                metavar=arg_name,
            )
        return subparser

    add_command("init", _init, "tables warehouse")
    _add_load_args(add_command("load", _load, "export warehouse", load_warehouse))
    _add_report_shape_args(
        _add_refresh_args(
            add_command("rebuild", _rebuild, "warehouse mart", rebuild_mart)
        )
    )
    _add_refresh_args(add_command("refresh", _refresh, "warehouse mart", refresh_mart))
    _add_refresh_args(
        _add_load_args(
            add_command("nightly", _nightly, "export warehouse mart", load_and_refresh)
        )
    )
    _add_report_shape_args(
        add_command("take-over", _take_over, "warehouse log mart", take_over_log)
    )
    add_command("backlog", _backlog, "queue warehouse", merge_fact_backlog)
    for name in ("load", "rebuild", "refresh", "nightly", "backlog"):
        subparsers.choices[name].add_argument(
            "--run-id", help="a repeated run with this id skips what it has finished"
        )

    for name, (job, arg_names) in _SIMPLE_JOBS.items():
        add_command(name, _plain_job, arg_names, job)
    for name, (start_stream, arg_names) in _STREAMING_JOBS.items():
        stream_parser = add_command(name, _stream, arg_names, start_stream)
        stream_parser.add_argument(
            "--every",
            help="keep running and look for files this often, such as '5 minutes'",
        )

    query_parser = _add_format_args(add_command("query", _query, "name tables"))
    query_parser.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="PARAMETER=VALUE"
    )
    query_parser.add_argument(
        "--output", help="write all rows here instead of showing the first"
    )
    _add_format_args(
        add_command("import", _import, "source table location", import_table)
    )
    _add_format_args(add_command("dump", _dump, "location table target", dump_table))
    add_command("obsolete", _obsolete, "location").add_argument(
        "--keep", type=int, default=7, help="releases to keep"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_load_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--batch-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    parser.add_argument(
        "--on-conflict", choices=("quarantine", "fail", "latest"), default="quarantine"
    )
    parser.add_argument(
        "--skip-null-keys",
        action="store_true",
        help="quarantine rows whose key holds a null",
    )
    parser.add_argument(
        "--stamp-changes-only",
        action="store_true",
        help="leave the stamp of unchanged rows",
    )
    parser.add_argument(
        "--by-order-id",
        action="store_true",
        help="add the source's order id to the fact key",
    )
    return parser


def _add_refresh_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--on-violation", choices=("reject", "fail"), default="reject")
    parser.add_argument(
        "--mark-from", choices=("dimensions", "all"), default="dimensions"
    )
    parser.add_argument(
        "--exact-mark",
        action="store_true",
        help="start from the last stamp, not its midnight",
    )
    parser.add_argument(
        "--idle-date",
        type=date.fromisoformat,
        help="the date to log if nothing has changed",
    )
    return parser


def _add_report_shape_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--keep-ties",
        action="store_true",
        help="one row for every tie among the favourites",
    )
    parser.add_argument(
        "--favourites-per", choices=("customer", "month"), default="customer"
    )
    return parser


def _add_format_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--format", default="parquet", help="parquet, orc, csv, json or jdbc"
    )
    parser.add_argument(
        "--option", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    return parser


def _get_paths(options: Namespace) -> list[str]:
    return [getattr(options, arg_name) for arg_name in options.places]


def _build_load_rules(options: Namespace) -> LoadRules:
    keep_null_keys = not options.skip_null_keys
    stamp_unchanged = not options.stamp_changes_only
    return LoadRules(
        options.on_conflict, keep_null_keys, stamp_unchanged, options.by_order_id
    )


def _build_refresh_rules(options: Namespace) -> RefreshRules:
    return RefreshRules(
        options.on_violation, options.mark_from, options.exact_mark, options.idle_date
    )


def _build_report_shape(options: Namespace) -> ReportShape:
    return ReportShape(options.keep_ties, options.favourites_per)


def _parse_query_arg(query: Callable, name: str, text: str) -> object:
    """Parse an optional query argument using the type of its default value."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if name not in defaults:
        raise SystemExit(
            f"{query.__name__} has no parameter {name}. It has: {', '.join(defaults) or 'none'}."
        )
    return {date: date.fromisoformat, int: int, float: float}.get(
        type(defaults[name]), str
    )(text)


def _build_external_source(options: Namespace, path: str) -> External:
    return External(options.format, path, dict(options.option))


def _init(spark: SparkSession, options: Namespace) -> Release:
    """Initialize a warehouse from the four tables at another location, without copying or modifying them."""
    return Store(spark, options.warehouse).seed(options.tables, tables.WAREHOUSE_TABLES)


def _load(spark: SparkSession, options: Namespace) -> LoadResult:
    return load_warehouse(
        spark,
        *_get_paths(options),
        options.batch_time,
        _build_load_rules(options),
        options.run_id,
    )


def _rebuild(spark: SparkSession, options: Namespace) -> RefreshStatus:
    return rebuild_mart(
        spark,
        *_get_paths(options),
        _build_report_shape(options),
        _build_refresh_rules(options),
        options.run_id,
    )


def _refresh(spark: SparkSession, options: Namespace) -> RefreshStatus:
    return refresh_mart(
        spark, *_get_paths(options), _build_refresh_rules(options), options.run_id
    )


def _nightly(spark: SparkSession, options: Namespace) -> str:
    rules = _build_load_rules(options), _build_refresh_rules(options)
    return "\n".join(
        map(
            str,
            load_and_refresh(
                spark, *_get_paths(options), options.batch_time, *rules, options.run_id
            ),
        )
    )


def _backlog(spark: SparkSession, options: Namespace) -> LoadResult:
    return merge_fact_backlog(spark, *_get_paths(options), options.run_id)


def _take_over(spark: SparkSession, options: Namespace) -> Release:
    return take_over_log(spark, *_get_paths(options), _build_report_shape(options))


def _plain_job(spark: SparkSession, options: Namespace) -> object:
    return options.job(spark, *_get_paths(options))


def _stream(spark: SparkSession, options: Namespace) -> None:
    await_streams(options.job(spark, *_get_paths(options), Pace(options.every)))


def _query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a report, check, model or trial on the tables at a location."""
    query = QUERIES[options.name]
    result_df = query(
        spark,
        options.tables,
        **{name: _parse_query_arg(query, name, text) for name, text in options.set},
    )
    return (
        _build_external_source(options, options.output).write(result_df)
        if options.output
        else result_df
    )


def _import(spark: SparkSession, options: Namespace) -> Release:
    return import_table(
        spark,
        _build_external_source(options, options.source),
        TABLES[options.table],
        options.location,
    )


def _dump(spark: SparkSession, options: Namespace) -> None:
    dump_table(
        spark,
        options.location,
        TABLES[options.table],
        _build_external_source(options, options.target),
    )


def _obsolete(spark: SparkSession, options: Namespace) -> str:
    """List directories not referenced by the latest releases. Nothing is deleted."""
    return "\n".join(Store(spark, options.location).obsolete_folders(options.keep))
