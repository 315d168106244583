"""Report entry points for the sales data at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.plans.sales_data import open_sales
from tillhouse.reports import (
    currencies,
    customers,
    demand,
    disclosure,
    fulfilment,
    loyalty,
    movers,
    rankings,
    returns,
    rollups,
    targets,
    trends,
)
from tillhouse.sources.feeds import EXCHANGE_RATES, USA_ORDER_CHANGES, USA_ORDERS


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by city, state and country, with subtotals and a grand total.

    Dashboards can drill down from global to city level using this one small table.
    """
    return rollups.rollup_by_geography(open_sales(spark, data_dir).fact())


def category_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and exact order counts for every combination of country, category and year.

    Distinct order counts are not additive across groups, so each filter combination is precomputed.
    """
    return rollups.category_year_cube(open_sales(spark, data_dir).fact())


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month growth, year-on-year growth and year-to-date sales per country.

    The monthly mart omits months without sales, so its previous row is not always the previous month.
    """
    return trends.compute_monthly_growth(open_sales(spark, data_dir).fact())


def india_fiscal_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare India's cumulative sales with cumulative targets for each fiscal year.

    Year-to-date figures show whether the year is on plan despite a missed monthly target.
    """
    sales = open_sales(spark, data_dir)
    return targets.compute_fiscal_target_attainment(sales.fact(), sales.targets())


def sales_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and profit per country in USD for comparison across regions.

    The marts leave INR, USD and GBP amounts unconverted, even when a country has multiple currencies.
    """
    sales = open_sales(spark, data_dir)
    return currencies.sales_in_usd(sales.lines(), sales.table(EXCHANGE_RATES))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-on-year sales change into price, volume, new and lost product effects.

    Price-driven growth calls for different decisions than growth from a wider product range.
    """
    return trends.compute_price_volume_bridge(
        open_sales(spark, data_dir).retail_lines()
    )


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and month, with their previous month's rank.

    Highlights rising and new products that an all-time ranking would miss.
    """
    return rankings.rank_monthly_top_products(open_sales(spark, data_dir).fact())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each country's products as A, B or C by cumulative share of sales.

    Class A identifies the few products for which stockouts must be avoided.
    """
    return rankings.assign_abc_classes(open_sales(spark, data_dir).fact())


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean basket size, mean order value and exact order-value percentiles per feed and country.

    Bulk orders skew the mean well above typical customer spend.
    """
    return rankings.compute_order_value_distribution(
        open_sales(spark, data_dir).lines()
    )


def usa_discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit margin per USA sub-category and discount level.

    Shows the discount at which a sub-category becomes unprofitable.
    """
    return fulfilment.compute_discount_profitability(
        open_sales(spark, data_dir).lines("usa")
    )


def usa_shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days from order to shipment per USA region and ship mode.

    The tail of the distribution matters more than the mean for delivery commitments.
    """
    return fulfilment.compute_shipping_times(
        open_sales(spark, data_dir).table(USA_ORDERS)
    )


def usa_open_line_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of unshipped USA order lines per region and day.

    Backlog reveals delays earlier than shipping times, which only cover shipped lines.
    """
    return fulfilment.compute_open_line_backlog(
        open_sales(spark, data_dir).table(USA_ORDERS)
    )


def uk_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each UK return to its most likely original purchase.

    Returns do not reference the original invoice, so the time to return is otherwise unknown.
    """
    return returns.match_returns(open_sales(spark, data_dir).lines("uk"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score USA and UK customers from 1 to 5 on recency, frequency and monetary value (RFM).

    The scores identify customers for loyalty and win-back campaigns.
    """
    return customers.compute_rfm_scores(open_sales(spark, data_dir).retail_lines())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend over time for each monthly acquisition cohort.

    Sales growth from new customers can mask churn in earlier cohorts.
    """
    return customers.compute_cohort_retention(
        open_sales(spark, data_dir).retail_lines()
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing 28-day sales and exact active customer counts per feed.

    A four-week window smooths out day-of-week seasonality to show the trend.
    """
    return customers.compute_rolling_active_customers(
        open_sales(spark, data_dir).retail_lines()
    )


def constant_currency_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's annual growth in USD at actual and constant exchange rates.

    Separates a region's performance from currency effects.
    """
    sales = open_sales(spark, data_dir)
    return currencies.constant_currency_growth(
        sales.lines(), sales.table(EXCHANGE_RATES)
    )


def customer_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each quarter's sales change by new, returning, growing, shrinking and lapsed customers.

    Flat sales can mask heavy churn that is only just offset by new customers.
    """
    return loyalty.compute_revenue_movements(open_sales(spark, data_dir).retail_lines())


def customer_repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative repurchase probability by days since purchase.

    Helps determine when to send a reminder to an inactive customer.
    """
    return loyalty.compute_repurchase_curve(open_sales(spark, data_dir).retail_lines())


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each feed's annual sales among its largest customers.

    Quantifies the revenue at risk from losing a single reseller.
    """
    return loyalty.compute_customer_concentration(
        open_sales(spark, data_dir).retail_lines()
    )


def product_demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's weekly demand as smooth, erratic, intermittent or lumpy.

    Standard forecasting and replenishment rules are only suitable for smooth demand.
    """
    return demand.classify_demand_patterns(open_sales(spark, data_dir).retail_lines())


def uk_promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temporary price cuts on UK products and compute their first-week uplift in units and sales.

    A promotion can increase units sold while reducing revenue.
    """
    return demand.compute_promotion_uplift(open_sales(spark, data_dir).lines("uk"))


def uk_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UK customers whose cumulative returns of a product ever exceeded their cumulative purchases.

    Excess returns suggest refund abuse or sales missing from the feed.
    """
    return returns.find_excess_returns(open_sales(spark, data_dir).lines("uk"))


def india_state_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate India's monthly targets to states by historical sales and compute each state's variance.

    Targets are set at country level, so the target mart cannot attribute a shortfall to a state.
    """
    sales = open_sales(spark, data_dir)
    return targets.allocate_to_states(sales.fact(), sales.targets())


def top_sales_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten outperforming and underperforming segments relative to each feed's growth.

    Attributes sales changes to locations, categories, products or customers without a manual drill-down.
    """
    return movers.find_top_movers(open_sales(spark, data_dir).lines())


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's monthly price index and sales at constant prices.

    Separates volume growth from price changes.
    """
    return trends.price_index(open_sales(spark, data_dir).retail_lines())


def publishable_place_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales by location, rolling up locations with fewer than five customers into larger ones.

    Sales for a small location could otherwise disclose an individual customer's spend.
    """
    return disclosure.compute_publishable_sales(
        open_sales(spark, data_dir).retail_lines()
    )
