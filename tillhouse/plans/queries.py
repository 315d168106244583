"""Standalone queries for each pipeline step from feed to mart, over the sales data at ``data_dir``.

Steps that produce a table write it to a scratch warehouse and return the persisted data.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import fact, marts, raw
from tillhouse.plans.order_lines import LINES_TABLE
from tillhouse.plans.sales_data import open_sales
from tillhouse.sources.warehouse import CURATED, RAW, TRANSFORMED, Warehouse


def _load_raw_table(
    spark: SparkSession, data_dir: str, table: raw.RawTable
) -> DataFrame:
    return Warehouse.scratch(spark).store(
        RAW, table.name, open_sales(spark, data_dir).raw(table)
    )


def raw_india_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load India order headers, parsing day-first dates strictly.

    An unparseable date fails the load, because the order's sales could not be attributed to a month.
    """
    return _load_raw_table(spark, data_dir, raw.INDIA_ORDERS)


def raw_india_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load India order lines, parsing numeric columns strictly.

    India is measured against targets, so an invalid amount fails the load instead of silently understating actuals.
    """
    return _load_raw_table(spark, data_dir, raw.INDIA_ORDER_DETAILS)


def raw_india_sales_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load India's monthly targets, parsing amounts strictly.

    The month label remains a string here and is parsed by the target mart.
    """
    return _load_raw_table(spark, data_dir, raw.INDIA_SALES_TARGETS)


def raw_usa_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load USA order lines, converting unparseable numbers to null.

    The feed is known to contain currency symbols and spreadsheet errors, which must not fail a refresh.
    """
    return _load_raw_table(spark, data_dir, raw.USA_SALES)


def raw_uk_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load UK invoice lines, converting unparseable numbers to null and parsing timestamps strictly.

    An invalid number affects one line's amount, whereas an invalid timestamp suggests the whole file is misformatted.
    """
    return _load_raw_table(spark, data_dir, raw.UK_SALES)


def india_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join India order lines to their headers to add the order date and location.

    Headers and lines arrive in separate files, and an unmatched line cannot be attributed to a month or location.
    """
    orders = open_sales(spark, data_dir).raw_orders()
    return fact.join_india_order_lines(
        orders.india_headers.select(*fact.HEADER_COLUMNS), orders.india_details
    )


def conform_india(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return India order lines in the fact schema, before deduplication.

    Compare with the fact table to see this region's contribution.
    """
    return fact.conform_india(india_order_lines(spark, data_dir))


def conform_usa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USA order lines in the fact schema, before deduplication.

    Compare with the fact table to see this region's contribution.
    """
    return fact.conform_usa(open_sales(spark, data_dir).raw(raw.USA_SALES))


def conform_uk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UK order lines in the fact schema, before deduplication.

    Compare with the fact table to see this region's contribution.
    """
    return fact.conform_uk(open_sales(spark, data_dir).raw(raw.UK_SALES))


def global_sales_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated order lines of all three regions without persisting them.

    This is the fact table from which every mart is aggregated.
    """
    return open_sales(spark, data_dir).fact()


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with the standardized country names used by the marts.

    The feeds spell some countries inconsistently, which would split them into separate groups in reports.
    """
    return marts.standardize_country(open_sales(spark, data_dir).fact())


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that count towards India's targets.

    The filter is a case-sensitive match on country, regardless of feed: UK exports to ``India`` do not match ``INDIA``.
    """
    return marts.filter_country(open_sales(spark, data_dir).fact())


def target_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return India's targets with calendar columns and each month's order count and trading days.

    Month labels such as ``Apr-22`` are parsed into a year and month for joining to sales. A target whose month
    has no orders is either in the future or mislabelled.
    """
    sales = open_sales(spark, data_dir)
    return marts.with_trading_activity(
        marts.target_calendar(sales.targets()), sales.raw(raw.INDIA_ORDERS)
    )


def india_monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate India's sales by month and category.

    This is the grain at which the targets are set.
    """
    return marts.india_monthly_actuals(open_sales(spark, data_dir).fact())


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals by country and product.

    This is the product mart without the rank column, so it needs no sort.
    """
    return marts.product_sales(open_sales(spark, data_dir).fact())


def order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of all order lines, retaining decimal amounts, source feed and customer.

    Price, basket and loyalty analyses use it because the fact table is rounded, deduplicated and has no customer ID.
    """
    return Warehouse.scratch(spark).store(
        TRANSFORMED, LINES_TABLE, open_sales(spark, data_dir).lines()
    )


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of sales, quantity and profit by country.

    It gives a geographic overview of sales. Amounts stay in each feed's own currency.
    """
    mart = marts.sales_by_country(open_sales(spark, data_dir).fact())
    return Warehouse.scratch(spark).store(CURATED, "sales_by_country", mart)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of totals and profit margin by country and category.

    It shows which categories are profitable in each market.
    """
    mart = marts.category_performance(open_sales(spark, data_dir).fact())
    return Warehouse.scratch(spark).store(CURATED, "category_performance", mart)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of totals by calendar month and country.

    Dashboards use it to chart growth and seasonality without scanning the fact table.
    """
    mart = marts.monthly_sales_trend(open_sales(spark, data_dir).fact())
    return Warehouse.scratch(spark).store(CURATED, "monthly_sales_trend", mart)


def india_sales_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart comparing India's monthly sales per category with targets.

    It shows which categories missed or beat their target, and by how much.
    """
    sales = open_sales(spark, data_dir)
    mart = marts.india_sales_vs_target(sales.fact(), sales.targets())
    return Warehouse.scratch(spark).store(CURATED, "india_sales_vs_target", mart)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that ranks all products by revenue within each country.

    Every product is kept so that dashboards can apply their own top-N limit.
    """
    mart = marts.top_products_by_revenue(open_sales(spark, data_dir).fact())
    return Warehouse.scratch(spark).store(CURATED, "top_products_by_revenue", mart)
