"""Command-line interface. Exits with 0 on success and 1 if a data quality check or step fails."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from adlogs.errors import DataError, StaleRunError, TableNotFoundError
from adlogs.operators.ad_days import get_valid_records
from adlogs.plans.ad_days import upsert_records
from adlogs.plans.backfill import backfill_campaign_days
from adlogs.plans.csv_load import load_csv_files
from adlogs.plans.feed_metrics import apply_delivery
from adlogs.plans.folding import count_writes_per_partition
from adlogs.plans.nightly import STEPS_AFTER_LOAD, build_nightly_steps
from adlogs.plans.quarantine import stage_with_quarantine
from adlogs.plans.runs import Step, run_steps
from adlogs.plans.staging import load_logs, replace_staging
from adlogs.quality.csv_audit import publish_audit
from adlogs.quality.dictionary import build_data_dictionary
from adlogs.quality.reconciliation import compute_layer_totals
from adlogs.queries import find_queries
from adlogs.reports.pages import load_page_data
from adlogs.session import build_session
from adlogs.sources.catalog import register_views
from adlogs.sources.csv_export import CsvExport
from adlogs.sources.inputs import staging_as_source
from adlogs.sources.warehouse import NIGHTLY_TABLES, STAGING, Warehouse

log = logging.getLogger("adlogs")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


# Optional query parameters, mapped to their parser and help text.
_QUERY_OPTIONS = {
    "every": (str, "keep a stream running at this interval, as in '5 minutes'"),
    "first_day": (date.fromisoformat, "the first day to forecast or to rebuild"),
    "last_day": (date.fromisoformat, "the last day to rebuild"),
    "built_at": (
        _parse_timestamp,
        "the moment of the feed from which a missing table is first built",
    ),
    "cut": (
        _parse_timestamp,
        "the moment that parts the feed into two deliveries; UTC unless stated",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in find_queries().items():
            print(f"{name:32}{_get_help_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.warehouse, dict(options.table))
    try:
        options.run(options, warehouse)
    except (DataError, StaleRunError, TableNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(options: Namespace, warehouse: Warehouse) -> None:
    """Run the full nightly refresh."""
    _run_steps(
        build_nightly_steps(_build_loader(options, warehouse)),
        warehouse,
        options.run_id,
    )
    if options.database:
        register_views(warehouse, NIGHTLY_TABLES, options.database)


def _load(options: Namespace, warehouse: Warehouse) -> None:
    """Clean an export and replace the staging table."""
    _build_loader(options, warehouse)(warehouse)


def _run_step(step: Step, options: Namespace, warehouse: Warehouse) -> None:
    _run_steps([step], warehouse)


def _audit_csv(options: Namespace, warehouse: Warehouse) -> None:
    """Publish each CSV file's expected load status and the lines that need repair."""
    publish_audit(CsvExport.with_line_numbers(warehouse.spark, options.csv), warehouse)


def _merge(options: Namespace, warehouse: Warehouse) -> None:
    """Upsert one feed delivery and update the feed's campaign metrics."""
    valid_df = get_valid_records(warehouse.spark.read.parquet(options.delivery))
    upsert_records(valid_df, warehouse)
    apply_delivery(valid_df, warehouse)


def _backfill(options: Namespace, warehouse: Warehouse) -> None:
    """Backfill a range of report dates in the daily campaign table."""
    valid_df = get_valid_records(warehouse.spark.read.parquet(options.feed))
    backfill_campaign_days(valid_df, warehouse, options.first_day, options.last_day)


def _query(options: Namespace, warehouse: Warehouse) -> None:
    """Run a query and publish the result under its name, unless it writes its own table."""
    query = find_queries()[options.name]
    params = inspect.signature(query).parameters
    kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    if unknown := sorted(kwargs.keys() - params.keys()):
        _build_parser().error(
            f"{options.name} does not take {', '.join(map(_to_flag, unknown))}"
        )
    if "root" in params:
        kwargs["root"] = warehouse.root
    source = options.source or staging_as_source(warehouse.table(STAGING).location)
    result_df = query(warehouse.spark, source, **kwargs)
    if "root" not in params or options.save_as:
        table = warehouse.table(options.save_as or options.name)
        log.info("published %d rows at %s", table.replace(result_df), table.location)
        result_df = table.read()
    result_df.show()


def _describe(options: Namespace, warehouse: Warehouse) -> None:
    """Print a table's columns with their types and descriptions."""
    for field in warehouse.read(options.name).schema:
        description = field.metadata.get("comment", "")
        print(f"{field.name:28}{field.dataType.simpleString():16}{description}")


def _report(options: Namespace, warehouse: Warehouse) -> None:
    """Publish the campaign report pages from the published models."""
    warehouse.table("report_pages").replace(load_page_data(warehouse))


def _document(options: Namespace, warehouse: Warehouse) -> None:
    """Publish the data dictionary of the nightly tables."""
    tables = {name: warehouse.read(name) for name in NIGHTLY_TABLES}
    warehouse.table("data_dictionary").replace(
        build_data_dictionary(warehouse.spark, tables)
    )


def _reconcile(options: Namespace, warehouse: Warehouse) -> None:
    """Print the totals of the nightly tables, which should match after a completed run."""
    compute_layer_totals(warehouse).show(truncate=False)


def _compact(options: Namespace, warehouse: Warehouse) -> None:
    """Compact a stopped stream's unpartitioned table; partitioned tables compact automatically."""
    table = warehouse.table(options.name)
    if list(count_writes_per_partition(table)) == [None]:
        table.replace(table.read(), table.position())


def _register_views(options: Namespace, warehouse: Warehouse) -> None:
    """Register tables as Spark catalog views, giving SQL clients stable names."""
    register_views(warehouse, options.names, options.database)


def _list_unused_dirs(options: Namespace, warehouse: Warehouse) -> None:
    """Print a table's unused directories, which a retention job may remove."""
    for directory in warehouse.table(options.name).unused_folders():
        print(directory)


def _run_steps(
    steps: Sequence[Step], warehouse: Warehouse, run_id: str | None = None
) -> None:
    run = run_steps(warehouse, steps, run_id)
    if not run.succeeded:
        raise DataError(f"run {run.run_id} stopped; later tables are as they were")


def _build_loader(
    options: Namespace, warehouse: Warehouse
) -> Callable[[Warehouse], object]:
    stage = stage_with_quarantine if options.salvage else replace_staging
    if options.logs:
        return partial(
            load_logs, warehouse.spark.read.parquet(options.logs), stage=stage
        )
    option_names = ("multiline", "all_or_nothing", "allow_empty", "min_rows")
    csv_options = {name: getattr(options, name) for name in option_names}
    return partial(load_csv_files, options.csv, stage=stage, **csv_options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adlogs", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the queries.")

    def add_command(
        name: str, handler: Callable, help_text: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text or _get_help_summary(handler)
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_parse_named_location,
            metavar="NAME=LOCATION",
            help="keep one table somewhere else",
        )
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--run-id", help="names the run; give the same id again to resume it"
    )
    refresh.add_argument(
        "--database", help="after a good run, expose the tables as views in it"
    )
    for load in (refresh, add_command("load-staging", _load)):
        source_group = load.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--csv", help="a CSV file, a folder of them or a glob"
        )
        source_group.add_argument("--logs", help="a typed export in Parquet")
        load.add_argument(
            "--salvage", action="store_true", help="set failing rows aside"
        )
        load.add_argument(
            "--all-or-nothing", action="store_true", help="stop at a damaged file"
        )
        load.add_argument(
            "--allow-empty", action="store_true", help="go on if no file loads"
        )
        load.add_argument(
            "--min-rows", type=int, default=0, help="stop at fewer CSV rows"
        )
        load.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
    for step in STEPS_AFTER_LOAD:
        add_command(
            step.name.replace("_", "-"),
            partial(_run_step, step),
            _get_help_summary(step.action),
        )

    add_command("audit-csv", _audit_csv).add_argument("--csv", required=True)
    add_command("merge", _merge).add_argument("--delivery", required=True)
    backfill = add_command("backfill", _backfill)
    backfill.add_argument("--feed", required=True)
    backfill.add_argument("--first-day", required=True, type=date.fromisoformat)
    backfill.add_argument("--last-day", required=True, type=date.fromisoformat)
    query = add_command("query", _query)
    query.add_argument("name", choices=find_queries(), metavar="name")
    query.add_argument(
        "--source", help="the folder of inputs; by default the staging table"
    )
    query.add_argument(
        "--save-as", metavar="TABLE", help="publish the result under this name"
    )
    for name, (parse, help_text) in _QUERY_OPTIONS.items():
        query.add_argument(_to_flag(name), type=parse, help=help_text)
    add_command("describe", _describe).add_argument("name")
    add_command("report", _report)
    add_command("document", _document)
    add_command("reconcile", _reconcile)
    add_command("compact", _compact).add_argument("name")
    expose = add_command("expose", _register_views)
    expose.add_argument("names", nargs="+", metavar="name")
    expose.add_argument("--database", required=True)
    add_command("unused", _list_unused_dirs).add_argument("name")
    return parser


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not location:
        raise argparse.ArgumentTypeError("expected NAME=LOCATION")
    return name, location


def _get_help_summary(func: Callable) -> str:
    return (
        inspect.getdoc(func).splitlines()[0].replace("``", "").replace("%", " percent")
    )
