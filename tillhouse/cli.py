"""Load, check and query the sales warehouse.

Each command is one Spark application, and can be run again after a failure.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import QUERIES
from tillhouse.incremental import (
    backfill,
    fact_load,
    merges,
    updates,
    usa_changes,
    withdrawals,
)
from tillhouse.operators.differences import keyed_differences
from tillhouse.plans.marts import MART_KEYS
from tillhouse.plans.sales_data import StoredSalesData, open_sales
from tillhouse.quality import gate
from tillhouse.refresh import stages, verification
from tillhouse.runtime import build_session, checkpoint_dataframe
from tillhouse.sources import feeds, views
from tillhouse.sources.source_files import SourceFiles, export_feeds, read_later_input
from tillhouse.sources.warehouse import CURATED, LOAD_TIME_COLUMN, STAGING, Warehouse
from tillhouse.streaming.inputs import (
    DEFAULT_FILES_PER_BATCH,
    read_file_path_stream,
    read_parquet_stream,
    lines_of_files,
)
from tillhouse.streaming.jobs import STREAMING_JOBS
from tillhouse.streaming.loads import ingest_uk_files
from tillhouse.streaming.sinks import StreamRunner

logger = logging.getLogger(__name__)

_LATER_INPUTS = {table.name: table for table in feeds.LATER_INPUTS}
_STREAMING_JOBS = {job.name: job for job in STREAMING_JOBS}
_DATA_HELP = "a refreshed warehouse, or a folder with one <table>.parquet per input"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return given.run(given) or 0


def setup(given: Namespace) -> None:
    """Create the layers and the empty staging tables, where they are missing."""
    stages.setup(_open_warehouse(given))


def load_raw(given: Namespace) -> None:
    """Load the source files into staging, and type them into the raw layer."""
    stages.load_raw(
        SourceFiles(given.source), _open_warehouse(given), _build_refresh_options(given)
    )


def load_transformed(given: Namespace) -> None:
    """Rebuild the fact from the raw layer."""
    stages.load_transformed(_open_warehouse(given), _build_refresh_options(given))


def load_curated(given: Namespace) -> None:
    """Rebuild the five marts from the fact."""
    stages.load_curated(_open_warehouse(given), _build_refresh_options(given))


def load_lines(given: Namespace) -> None:
    """Store the detailed order lines, which reports and models then read instead of staging."""
    stages.load_order_lines(_open_warehouse(given))


def refresh(given: Namespace) -> int:
    """Rebuild every table from the source files."""
    try:
        stages.full_refresh(
            SourceFiles(given.source),
            _open_warehouse(given),
            _build_refresh_options(given),
            given.publish,
        )
    except stages.StageFailed as failure:
        logger.error("%s: %s", failure, failure.__cause__)
        return 1
    return 0


def verify(given: Namespace) -> int:
    """Check counts and sales from layer to layer; the exit status is 1 if a check fails."""
    return _report_checks(
        verification.verify_warehouse(_open_warehouse(given)), "layer", "table_name"
    )


def check(given: Namespace) -> int:
    """Check the order lines against the quality rules; the exit status is 1 if a rule fails."""
    return _report_checks(
        gate.check_rules(StoredSalesData(_open_warehouse(given)).lines()),
        "feed",
        "rule",
    )


def diff(given: Namespace) -> None:
    """Show the rows of a mart that its last load changed, for review before they are published."""
    table = _open_warehouse(given).table(CURATED, given.mart)
    current = table.version()
    earlier = table.version(given.since or max(current.number - 1, 1))
    before, after = (
        table.read(version).drop(LOAD_TIME_COLUMN) for version in (earlier, current)
    )
    _write_or_show(keyed_differences(before, after, MART_KEYS[given.mart]), given)


def export(given: Namespace) -> None:
    """Write the five feeds, with all that has been loaded into them, as a new source folder for a refresh."""
    spark = _create_session(given)
    export_feeds(spark, open_sales(spark, given.data).current, given.source)


def stage(given: Namespace) -> None:
    """Put delivered CSV files, the USA change log or exchange rates in staging, replacing the last ones."""
    warehouse = _open_warehouse(given)
    table = _LATER_INPUTS[given.table]
    warehouse.store(
        STAGING, table.name, read_later_input(warehouse.spark, table, given.path)
    )


def update(given: Namespace) -> None:
    """Apply the staged deliveries and USA change log to every layer, without rebuilding any."""
    warehouse = _open_warehouse(given)
    changes = _read_staged_inputs(warehouse, [feeds.USA_ORDER_CHANGES]).get(
        feeds.USA_ORDER_CHANGES
    )
    updates.refresh_incrementally(
        warehouse, _read_staged_inputs(warehouse, feeds.DELIVERIES), changes
    )


def load_deliveries(given: Namespace) -> None:
    """Add the staged deliveries to the raw layer and the fact, and update the marts."""
    warehouse = _open_warehouse(given)
    lines = _read_staged_inputs(warehouse, feeds.DELIVERIES)
    logger.info(
        "added %d rows to the fact", fact_load.load_deliveries(lines, warehouse).count()
    )
    updates.update_derived_tables(warehouse)


def withdraw(given: Namespace) -> None:
    """Take delivered files back out of the raw layer and the fact, and update the marts."""
    warehouse = _open_warehouse(given)
    files = (
        withdrawals.find_damaged_files(warehouse)
        if given.damaged
        else withdrawals.find_files_like(given.like, warehouse)
    )
    logger.info(
        "removed %d rows from the fact",
        withdrawals.withdraw_files(files, warehouse).count(),
    )
    updates.update_derived_tables(warehouse)


def apply_changes(given: Namespace) -> None:
    """Apply the staged USA change log to the raw layer and the fact, and update the marts."""
    warehouse = _open_warehouse(given)
    usa_changes.merge_changes(
        StoredSalesData(warehouse).table(feeds.USA_ORDER_CHANGES), warehouse
    )
    logger.info(
        "rewrote %d months of the fact",
        backfill.backfill_months(warehouse).filter("rewritten").count(),
    )
    updates.update_derived_tables(warehouse)


def stream(given: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in one folder per input."""
    warehouse = _open_warehouse(given)
    job = _STREAMING_JOBS[given.job]
    streams = {
        table: read_parquet_stream(
            warehouse.spark, table, f"{given.inbox}/{table.name}", given.files_per_batch
        )
        for table in job.streams
    }
    at_rest = open_sales(warehouse.spark, given.at_rest or given.warehouse)
    job.start(streams, at_rest, StreamRunner(warehouse, given.every)).awaitTermination()


def stream_csv(given: Namespace) -> None:
    """Load the UK CSV files that arrive in a folder into the raw layer, setting bad records aside."""
    warehouse = _open_warehouse(given)
    names = read_file_path_stream(warehouse.spark, given.inbox, given.files_per_batch)
    ingest_uk_files(
        names, StreamRunner(warehouse, given.every), lines_of_files
    ).awaitTermination()


def compact(given: Namespace) -> None:
    """Rewrite tables that lie in many pieces, and print the folders that are no longer needed."""
    for table in _open_warehouse(given).tables():
        merges.compact(table)
        for folder in table.unused_folders(given.keep_versions):
            print(folder)


def publish(given: Namespace) -> None:
    """Give every table a SQL name, such as raw.india_orders, that follows its later loads."""
    warehouse = _open_warehouse(given)
    names = (
        views.publish_snapshot(warehouse, given.snapshot)
        if given.snapshot
        else views.publish_tables(warehouse)
    )
    logger.info("published %s", ", ".join(names))


def sql(given: Namespace) -> None:
    """Run a SQL statement in which tables are named like curated_sales_by_country."""
    warehouse = _open_warehouse(given)
    views.register_session_views(warehouse)
    _write_or_show(warehouse.spark.sql(given.statement), given)


def query(given: Namespace) -> None:
    """Run a named report, audit, model or trial run."""
    _write_or_show(QUERIES[given.name](_create_session(given), given.data), given)


def queries(given: Namespace) -> None:
    """List the names that the query command takes, or say what one query does and why."""
    if given.name:
        print(inspect.getdoc(QUERIES[given.name]))
        return
    for name, function in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(function).splitlines()[0]}")


def _create_session(given: Namespace) -> SparkSession:
    return build_session(dict(setting.split("=", 1) for setting in given.conf))


def _open_warehouse(given: Namespace) -> Warehouse:
    return Warehouse(_create_session(given), given.warehouse)


def _read_staged_inputs(
    warehouse: Warehouse, inputs: Sequence[feeds.InputTable]
) -> dict[feeds.InputTable, DataFrame]:
    tables = {staged: warehouse.table(STAGING, staged.name) for staged in inputs}
    return {staged: table.rows() for staged, table in tables.items() if table.exists()}


def _build_refresh_options(given: Namespace) -> stages.RefreshOptions:
    return stages.RefreshOptions(
        money_scale=given.money_scale,
        merge_repeats=not given.keep_repeats,
        fact_by_month=given.by_month,
        unknown_sales_first=not given.unknown_sales_last,
    )


def _report_checks(checks: DataFrame, *order: str) -> int:
    checks = checkpoint_dataframe(checks)
    checks.orderBy(*order).show(checks.count(), truncate=False)
    return 0 if checks.filter("NOT passed").isEmpty() else 1


def _write_or_show(rows: DataFrame, given: Namespace) -> None:
    if given.output:
        rows.write.parquet(given.output)
    else:
        rows.show(given.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], int | None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    source, warehouse, options, output, pace = _build_parent_parsers()
    command(setup, warehouse)
    refreshing = command(refresh, source, warehouse, options)
    refreshing.add_argument(
        "--publish",
        action="store_true",
        help="then make every table readable as layer.table",
    )
    command(load_raw, source, warehouse, options)
    command(load_transformed, warehouse, options)
    command(load_curated, warehouse, options)
    command(load_lines, warehouse)
    command(verify, warehouse)
    command(check, warehouse)
    comparing = command(diff, warehouse, output)
    comparing.add_argument("mart", choices=MART_KEYS)
    comparing.add_argument(
        "--since",
        type=int,
        metavar="VERSION",
        help="compare with this version, not the last",
    )
    publishing = command(publish, warehouse)
    publishing.add_argument(
        "--snapshot",
        metavar="SCHEMA",
        help="instead show the marts, fixed as they are, in SCHEMA",
    )

    staging = command(stage, warehouse)
    staging.add_argument("table", choices=_LATER_INPUTS)
    staging.add_argument("path", help="a file, or a folder of files")
    command(update, warehouse)
    command(load_deliveries, warehouse)
    command(apply_changes, warehouse)
    files = command(withdraw, warehouse).add_mutually_exclusive_group(required=True)
    files.add_argument(
        "--like",
        metavar="PATTERN",
        help="the files whose path matches this SQL LIKE pattern",
    )
    files.add_argument(
        "--damaged", action="store_true", help="the files with a record in quarantine"
    )

    streaming = command(stream, warehouse, pace)
    streaming.add_argument("job", choices=_STREAMING_JOBS)
    streaming.add_argument(
        "inbox",
        help="a folder with a subfolder for each streamed input, such as uk_orders",
    )
    streaming.add_argument(
        "--at-rest",
        metavar="DATA",
        help="where the other inputs lie, if not in the warehouse",
    )
    command(stream_csv, warehouse, pace).add_argument(
        "inbox", help="the folder in which the files arrive"
    )

    command(compact, warehouse).add_argument("--keep-versions", type=int, default=2)
    exporting = command(export)
    exporting.add_argument("data", help=_DATA_HELP)
    exporting.add_argument("source", help="the source folder to create")

    command(sql, warehouse, output).add_argument("statement")
    named = command(query, output)
    named.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    named.add_argument("data", help=_DATA_HELP)
    command(queries).add_argument("name", nargs="?", choices=QUERIES, metavar="name")
    return parser


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    source, warehouse, options, output, pace = groups = [
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    ]
    source.add_argument(
        "source", help="the folder in which the regions put their files"
    )
    warehouse.add_argument("warehouse", help="the path or URI of the warehouse")
    options.add_argument(
        "--money-scale",
        type=int,
        default=0,
        help="decimals kept in raw amounts (default: none)",
    )
    options.add_argument(
        "--keep-repeats",
        action="store_true",
        help="don't merge equal lines in the fact",
    )
    options.add_argument(
        "--by-month", action="store_true", help="store the fact in monthly folders"
    )
    options.add_argument(
        "--unknown-sales-last",
        action="store_true",
        help="rank products with null sales last",
    )
    output.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )
    pace.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so",
    )
    pace.add_argument("--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH)
    return groups
