"""Data sources for queries: a directory of feed tables or a refreshed warehouse."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.plans import order_lines
from tillhouse.plans.fact import FACT_TABLE, RawOrders, global_sales_order
from tillhouse.plans.raw import INDIA_SALES_TARGETS, USA_SALES, RawTable
from tillhouse.runtime import enable_skew_join_optimization
from tillhouse.sources import feeds
from tillhouse.sources.warehouse import RAW, STAGING, TRANSFORMED, Warehouse

# Staging tables for incremental data since the last refresh: each feed's new rows and the latest change per USA line.
ARRIVAL_TABLES = {feed: f"{feed.name}_arrivals" for feed in feeds.FEEDS}
CORRECTIONS_TABLE = "usa_orders_corrections"
INCREMENTAL_TABLES = (*ARRIVAL_TABLES.values(), CORRECTIONS_TABLE)


def build_order_lines(
    read_feed: Callable[[feeds.Feed], DataFrame],
    regions: Iterable[str] = order_lines.REGIONS,
) -> DataFrame:
    """Build the detailed order lines from the feeds of the given regions."""
    builders = {
        "india": lambda: order_lines.india_lines(
            read_feed(feeds.INDIA_ORDERS), read_feed(feeds.INDIA_ORDER_DETAILS)
        ),
        "usa": lambda: order_lines.usa_lines(read_feed(feeds.USA_ORDERS)),
        "uk": lambda: order_lines.uk_lines(read_feed(feeds.UK_ORDERS)),
    }
    return union_all(builders[region]() for region in regions)


def corrected(usa_orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the unparsed USA feed. Expects at most one change per ``row_id``."""
    unchanged = usa_orders.join(latest_changes, "row_id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter("NOT is_deleted").select(*feeds.USA_ORDERS.columns)
    )


class SalesData:
    """Sales data in a directory with one ``<table>.parquet`` per input. Downstream layers are derived on demand."""

    def __init__(self, spark: SparkSession, location: str):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, table: feeds.InputTable) -> DataFrame:
        """Read an input table without transforming it."""
        return self.spark.read.schema(table.schema).parquet(self.path_of(table))

    def path_of(self, table: feeds.InputTable) -> str:
        """Return the path to an input table's Parquet file or directory."""
        return f"{self.location}/{table.name}.parquet"

    def deliveries(self) -> dict[feeds.Delivery, DataFrame]:
        """Return the lines of the CSV files delivered for each feed."""
        return {delivery: self.table(delivery) for delivery in feeds.DELIVERIES}

    def raw(self, table: RawTable) -> DataFrame:
        """Return the rows of a raw table."""
        return table.typed(self.table(table.feed))

    def raw_orders(self) -> RawOrders:
        """Return the four raw tables used to build the fact table."""
        return RawOrders.read(self.raw).checked()

    def targets(self) -> DataFrame:
        """Return the raw India sales targets."""
        return self.raw(INDIA_SALES_TARGETS)

    def fact(self) -> DataFrame:
        """Return the order-line fact table."""
        return global_sales_order(self.raw_orders())

    def lines(self, *regions: str) -> DataFrame:
        """Return the detailed order lines for ``regions`` (all by default). Other regions' feeds are not read."""
        return self.derive_lines(*regions)

    def current(self, feed: feeds.Feed) -> DataFrame:
        """Return the current state of a feed, including any incremental loads."""
        return self.table(feed)

    def derive_lines(self, *regions: str) -> DataFrame:
        """Return the same result as ``lines``, but always recomputed from the feeds."""
        return build_order_lines(self.current, regions or order_lines.REGIONS)

    def retail_lines(self) -> DataFrame:
        """Return the order lines for regions with product and customer data."""
        return self.lines(*order_lines.RETAIL_REGIONS)


class StoredSalesData(SalesData):
    """Sales data in a refreshed warehouse. Materialized layers are read instead of recomputed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.location)
        self.warehouse = warehouse

    def table(self, table: feeds.InputTable) -> DataFrame:
        return self.warehouse.table(STAGING, table.name).rows()

    def path_of(self, table: feeds.InputTable) -> str:
        return self.warehouse.table(STAGING, table.name).only_folder()

    def current(self, feed: feeds.Feed) -> DataFrame:
        df = self.table(feed)
        if (arrivals := self.warehouse.table(STAGING, ARRIVAL_TABLES[feed])).exists():
            df = df.union(arrivals.read().select(*feed.columns))
        if (
            feed is feeds.USA_ORDERS
            and (
                corrections := self.warehouse.table(STAGING, CORRECTIONS_TABLE)
            ).exists()
        ):
            df = corrected(df, corrections.read())
        return df

    def raw(self, table: RawTable) -> DataFrame:
        return self.warehouse.table(RAW, table.name).read().select(*table.columns)

    def raw_orders(self) -> RawOrders:
        return RawOrders.read(self.raw)

    def fact(self) -> DataFrame:
        return self.warehouse.table(TRANSFORMED, FACT_TABLE).rows()

    def lines(self, *regions: str) -> DataFrame:
        """Read the materialized order lines, or recompute them if missing or stale after a reload, append or correction."""
        lines_table = self.warehouse.table(TRANSFORMED, order_lines.LINES_TABLE)
        if (
            not lines_table.exists()
            or lines_table.version().notes != self.staging_versions()
        ):
            return self.derive_lines(*regions)
        return lines_table.rows().filter(
            F.col("feed").isin(*(regions or order_lines.REGIONS))
        )

    def money_scale(self) -> int:
        """Return the decimal scale of amounts in the raw layer, or 0 if it has not been loaded."""
        usa_table = self.warehouse.table(RAW, USA_SALES.name)
        return (
            usa_table.read(paths=()).schema["sales"].dataType.scale
            if usa_table.exists()
            else 0
        )

    def staging_versions(self) -> dict[str, int]:
        """Return the versions of the staging tables upstream of the order lines."""
        tables = (
            self.warehouse.table(STAGING, name)
            for name in (*(feed.name for feed in feeds.FEEDS), *INCREMENTAL_TABLES)
        )
        return {
            table.name: table.version().number for table in tables if table.exists()
        }


def open_sales(spark: SparkSession, location: str) -> SalesData:
    """Open the sales data at ``location``, detecting whether it is a warehouse or a directory of feed tables."""
    warehouse = Warehouse(spark, str(location))
    is_warehouse = warehouse.table(STAGING, feeds.UK_ORDERS.name).exists()
    return (
        StoredSalesData(warehouse)
        if is_warehouse
        else SalesData(spark, warehouse.location)
    )
