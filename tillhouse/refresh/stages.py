"""Refresh stages. They exchange data through stored tables, so each can be run and rerun independently."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.incremental.months import (
    MONTH_COLUMNS,
    ensure_partitioned_by_month,
    with_month,
)
from tillhouse.plans import marts, raw
from tillhouse.plans.fact import FACT_TABLE, global_sales_order
from tillhouse.plans.order_lines import LINES_TABLE
from tillhouse.plans.sales_data import INCREMENTAL_TABLES, StoredSalesData
from tillhouse.runtime import checkpoint_dataframe, run_concurrently, temporary_scratch
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.source_files import SourceFiles, accepted_rows, rejected_rows
from tillhouse.sources.views import publish_tables
from tillhouse.sources.warehouse import (
    CURATED,
    RAW,
    STAGING,
    TRANSFORMED,
    Table,
    Warehouse,
    with_load_time,
)

logger = logging.getLogger(__name__)

# Metadata keys that record a table's source versions and build options for incremental jobs.
FACT_VERSION = "fact_version"
USA_VERSION = "usa_version"
DEDUPLICATED = "merges_repeats"
NULL_SALES_FIRST = "unknown_sales_first"


@dataclass(frozen=True)
class RefreshOptions:
    """Options that control the output of a refresh. The defaults reproduce the published figures.

    ``money_scale``: decimal scale of amounts, up to 6. At scale 0, six items at 2.55 total 18.
    ``merge_repeats``: whether to deduplicate lines that match on all fact table columns.
    ``fact_by_month``: whether to partition the fact table by month on load instead of on its first update.
    ``unknown_sales_first``: whether products with null sales rank first instead of last.
    """

    money_scale: int = 0
    merge_repeats: bool = True
    fact_by_month: bool = False
    unknown_sales_first: bool = True

    def __post_init__(self):
        if not 0 <= self.money_scale <= 6:
            raise ValueError("money_scale must be between 0 and 6")


class StageFailed(RuntimeError):
    """Raised when a refresh fails in ``stage``. Later stages are skipped, and all tables remain readable."""

    def __init__(self, stage: str):
        super().__init__(f"the refresh failed in stage {stage}")
        self.stage = stage


def setup(warehouse: Warehouse) -> None:
    """Create the four layers and five empty staging tables if they do not exist."""
    warehouse.create_layers()
    for feed in FEEDS:
        warehouse.table(STAGING, feed.name).create_if_absent(feed.schema)


def load_staging(
    source: SourceFiles, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Overwrite the staging tables from the source files and truncate the incremental tables they supersede.

    A tolerant feed's invalid records go to its ``rejects_table``, with read, loaded and rejected counts in ``notes``.
    """
    spark, observed_feeds = warehouse.spark, {}

    def read_feed(feed: Feed) -> DataFrame:
        if not feed.tolerant:
            return source.read(spark, feed)
        records, observation = observed_feeds[feed] = (
            source.records(spark, feed),
            Observation(),
        )
        read, rejected = F.count("*"), F.count("fault")
        metrics = (
            read.alias("read"),
            (read - rejected).alias("loaded"),
            rejected.alias("rejected"),
        )
        return accepted_rows(records.observe(observation, *metrics), feed)

    setup(warehouse)
    with temporary_scratch(spark):
        warehouse.store_together(
            STAGING, {feed.name: partial(read_feed, feed) for feed in feeds}
        )
        for feed, (records, observation) in observed_feeds.items():
            rejected_df = rejected_rows(
                records if observation.get["rejected"] else records.limit(0)
            )
            rejects_table(warehouse, feed).replace(rejected_df, notes=observation.get)
            logger.info("records of %s: %s", feed.name, observation.get)
    for table in (warehouse.table(STAGING, name) for name in INCREMENTAL_TABLES):
        if table.exists():
            table.replace(table.read(paths=()))


def rejects_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of source records rejected by a tolerant feed's latest load."""
    return warehouse.table(STAGING, f"{feed.name}_rejects")


def load_raw(
    source: SourceFiles,
    warehouse: Warehouse,
    options: RefreshOptions = RefreshOptions(),
) -> None:
    """Load the source files into staging and cast them into the five raw tables.

    Writing every row and column forces all strict casts to be evaluated. If any fails, all five raw
    tables keep their previous version.
    """
    load_staging(source, warehouse)
    read_staging = StoredSalesData(warehouse).table
    builders = {
        table.name: partial(table.typed, read_staging(table.feed), options.money_scale)
        for table in raw.RAW_TABLES
    }
    warehouse.store_together(RAW, builders)


def load_transformed(
    warehouse: Warehouse, options: RefreshOptions = RefreshOptions()
) -> None:
    """Overwrite the fact table with the conformed rows of the four stored raw order tables."""
    metadata = {
        USA_VERSION: warehouse.table(RAW, raw.USA_SALES.name).version().number,
        DEDUPLICATED: options.merge_repeats,
    }
    fact_table = warehouse.table(TRANSFORMED, FACT_TABLE)
    with temporary_scratch(warehouse.spark):
        df = with_load_time(
            global_sales_order(
                StoredSalesData(warehouse).raw_orders(),
                options.merge_repeats,
                stored=True,
            )
        )
        if options.fact_by_month:
            fact_table.replace(with_month(df), MONTH_COLUMNS, metadata)
        else:
            fact_table.replace(df, notes=metadata)


def get_deduplicated_fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table, partitioning it by month if needed, for update jobs that require unique rows."""
    fact_table = warehouse.table(TRANSFORMED, FACT_TABLE)
    if not fact_table.version().notes.get(DEDUPLICATED, True):
        raise ValueError(
            "a fact that keeps repeated lines can only be rebuilt, not updated"
        )
    return ensure_partitioned_by_month(fact_table)


def load_curated(
    warehouse: Warehouse, options: RefreshOptions = RefreshOptions()
) -> None:
    """Rebuild the five marts from the stored fact table and raw targets, using two fact table scans."""
    fact_table = warehouse.table(TRANSFORMED, FACT_TABLE)
    version = fact_table.version()
    fact_df = fact_table.read(version)
    targets_df = StoredSalesData(warehouse).targets()
    preaggregated_df, top_products_df = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_dataframe(marts.preaggregate_fact(fact_df)),
        lambda: marts.top_products_by_revenue(fact_df, options.unknown_sales_first),
    )
    builders = {
        "sales_by_country": partial(marts.sales_by_country, preaggregated_df),
        "category_performance": partial(marts.category_performance, preaggregated_df),
        "monthly_sales_trend": partial(marts.monthly_sales_trend, preaggregated_df),
        "india_sales_vs_target": partial(
            marts.india_sales_vs_target, preaggregated_df, targets_df
        ),
        "top_products_by_revenue": lambda: top_products_df,
    }
    metadata = {
        FACT_VERSION: version.number,
        NULL_SALES_FIRST: options.unknown_sales_first,
    }
    warehouse.store_together(CURATED, builders, metadata)


def load_order_lines(warehouse: Warehouse) -> None:
    """Materialize detailed order lines, partitioned by month, so reports and models don't each reparse staging."""
    sales = StoredSalesData(warehouse)
    source_versions = sales.staging_versions()
    df = with_load_time(with_month(sales.derive_lines()))
    warehouse.table(TRANSFORMED, LINES_TABLE).replace(
        df, MONTH_COLUMNS, source_versions
    )


def full_refresh(
    source: SourceFiles,
    warehouse: Warehouse,
    options: RefreshOptions = RefreshOptions(),
    publish: bool = False,
) -> None:
    """Rebuild all sixteen tables from the source files, or raise ``StageFailed``. ``publish`` exposes them to SQL."""
    with _stage("setup"):
        setup(warehouse)
    with _stage("load_raw"):
        load_raw(source, warehouse, options)
    with _stage("load_transformed"):
        load_transformed(warehouse, options)
    with _stage("load_curated"):
        load_curated(warehouse, options)
    if publish:
        with _stage("publish"):
            publish_tables(warehouse)


@contextmanager
def _stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StageFailed(name) from error
    logger.info("%s finished in %.1f s", name, time.monotonic() - start_time)
