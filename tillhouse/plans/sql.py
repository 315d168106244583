"""DuckDB SQL definitions of the raw tables, fact table, order lines and marts."""

from tillhouse.functions.sql import (
    day_first_date,
    grouped_number,
    month_first_time,
    number,
    query,
)

STANDARD_COUNTRY = """
    CASE country WHEN 'USA' THEN 'United States' WHEN 'EIRE' THEN 'Ireland' WHEN 'Unspecified' THEN 'Unknown'
                 WHEN 'European Community' THEN 'Europe' ELSE country END"""
TOTALS = "sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity, sum(profit) AS total_profit"
# Use integer arithmetic, because DuckDB divides decimals as doubles.
PROFIT_MARGIN = """
    if(coalesce(total_sales, 0) = 0, 0,
       (sign(total_profit) * sign(total_sales)
        * ((abs(total_profit)::HUGEINT * 2000000 + abs(total_sales)::HUGEINT) // (2 * abs(total_sales)::HUGEINT))
       )::DECIMAL(30,0) * 0.000001)::DECIMAL(38,6)"""

TYPED_HEADER = f"order_id, {day_first_date('order_date')} AS order_date, customer_name, state, city"
TYPED_DETAIL = f"""
    order_id, {grouped_number("amount")} AS amount, {grouped_number("profit")} AS profit,
    {number("quantity")} AS quantity, category, sub_category"""
TYPED_TARGET = f"order_month, category, {grouped_number('target')} AS target_amount"
TYPED_USA = f"""
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, country, city, state, postal_code, region,
    product_id, category, sub_category, product_name,
    {grouped_number("sales")} AS sales, {grouped_number("quantity")} AS quantity,
    {grouped_number("discount")} AS discount, {grouped_number("profit")} AS profit"""
TYPED_UK = f"""
    invoice_no AS order_id, stock_code AS product_id, description AS product_description,
    {number("quantity")} AS quantity, {month_first_time("invoice_date")} AS order_date,
    {grouped_number("unit_price")} AS unit_price, customer_id, country"""

RAW_CTES = {
    "raw_headers": f"SELECT {TYPED_HEADER} FROM india_orders",
    "raw_details": f"SELECT {TYPED_DETAIL} FROM india_order_details",
    "raw_targets": f"SELECT {TYPED_TARGET} FROM india_sales_targets",
    "raw_usa": f"SELECT {TYPED_USA} FROM usa_orders",
    "raw_uk": f"SELECT {TYPED_UK} FROM uk_orders",
}


def conformed(
    headers: str = "raw_headers",
    details: str = "raw_details",
    usa: str = "raw_usa",
    uk: str = "raw_uk",
) -> str:
    """Build SQL that conforms the raw tables to the fact schema, keeping duplicates and adding a ``feed`` column."""
    return f"""
        SELECT 'india' AS feed, order_id, order_date::TIMESTAMP AS order_date, 'INDIA' AS country, state, city,
               category, sub_category, NULL AS product_id, NULL AS product_name,
               quantity, amount AS sales_amount, profit
        FROM {headers} JOIN {details} USING (order_id)
        UNION ALL
        SELECT 'usa', order_id, order_date, country, state, city, category, sub_category, product_id, product_name,
               quantity, sales, profit
        FROM {usa}
        UNION ALL
        SELECT 'uk', order_id, order_date, country, NULL, NULL, NULL, NULL, product_id, product_description,
               quantity, quantity * unit_price, NULL
        FROM {uk}"""


def reporting(fact_table: str) -> str:
    return f"""
        SELECT * REPLACE ({STANDARD_COUNTRY} AS country),
               year(order_date)::INT AS year, month(order_date)::INT AS month
        FROM {fact_table}"""


def category_totals(reporting_table: str) -> str:
    return f"""
        SELECT *, {PROFIT_MARGIN} AS profit_margin
        FROM (SELECT country, category, {TOTALS} FROM {reporting_table} GROUP BY ALL)"""


def product_ranking(reporting_table: str) -> str:
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY country ORDER BY total_sales DESC NULLS FIRST, product_id NULLS LAST, product_name NULLS LAST
        )::INT AS product_rank
        FROM (SELECT country, product_id, product_name, {TOTALS} FROM {reporting_table} GROUP BY ALL)"""


def product_join_condition(left: str, right: str) -> str:
    join_keys = ("country", "product_id", "product_name")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


FACT_CTES = RAW_CTES | {
    "conformed": conformed(),
    "fact": "SELECT DISTINCT * EXCLUDE (feed) FROM conformed",
    "reporting": reporting("fact"),
}

TARGET_CTES = RAW_CTES | {
    "targets": """
        SELECT *, strptime(trim(order_month)[:4] || if(trim(order_month)[5:] >= '70', '19', '20')
                           || trim(order_month)[5:], '%b-%Y')::DATE AS target_date,
               year(target_date)::INT AS year, month(target_date)::INT AS month
        FROM raw_targets""",
}

MART_CTES = (
    FACT_CTES
    | TARGET_CTES
    | {
        "sales_by_country": f"SELECT country, {TOTALS} FROM reporting GROUP BY ALL",
        "category_performance": category_totals("reporting"),
        "monthly_sales_trend": f"SELECT year, month, country, {TOTALS} FROM reporting GROUP BY ALL",
        "actuals": """
        SELECT year, month, category, sum(sales_amount) AS actual_sales, count(*) AS fact_rows
        FROM reporting WHERE country = 'INDIA' GROUP BY ALL""",
        "india_sales_vs_target": """
        SELECT year, month, category, actual_sales, target_amount, actual_sales - target_amount AS variance
        FROM actuals LEFT JOIN targets USING (year, month, category)""",
        "actuals_beside_targets": """
        SELECT year, month, category, coalesce(fact_rows, 0) AS fact_rows, count(target_date) AS target_rows,
               actual_sales, min(target_amount) AS min_target, max(target_amount) AS max_target
        FROM actuals FULL JOIN targets USING (year, month, category)
        WHERE month IS NOT NULL AND category IS NOT NULL GROUP BY ALL""",
        "product_sales": f"SELECT country, product_id, product_name, {TOTALS} FROM reporting GROUP BY ALL",
        "top_products_by_revenue": product_ranking("reporting"),
    }
)

_QUANTITY = f"TRY_CAST({grouped_number('quantity')} AS BIGINT)"
UK_EXACT_AMOUNT = (
    f"TRY_CAST({_QUANTITY} * {grouped_number('unit_price', 18, 4)} AS DECIMAL(18,4))"
)

LINE_CTES = {
    "first_headers": f"""
        SELECT * FROM (SELECT {TYPED_HEADER} FROM india_orders)
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY order_date NULLS LAST, state NULLS LAST, city NULLS LAST) = 1""",
    "lines": f"""
        SELECT 'india' AS feed, order_id, order_date::TIMESTAMP AS order_date, NULL AS customer_id,
               'INDIA' AS country, state, city, category, sub_category, NULL AS product_id, NULL AS product_name,
               {_QUANTITY} AS quantity, NULL::DECIMAL(18,4) AS unit_price, NULL::DECIMAL(18,4) AS discount,
               {grouped_number("amount", 18, 4)} AS sales_amount, {grouped_number("profit", 18, 4)} AS profit
        FROM india_order_details JOIN first_headers USING (order_id)
        UNION ALL
        SELECT 'usa', order_id, order_date, customer_id, {STANDARD_COUNTRY}, state, city, category, sub_category,
               product_id, product_name, {_QUANTITY}, NULL, {grouped_number("discount", 18, 4)},
               {grouped_number("sales", 18, 4)}, {grouped_number("profit", 18, 4)}
        FROM usa_orders
        UNION ALL
        SELECT 'uk', invoice_no, {month_first_time("invoice_date")}, customer_id, {STANDARD_COUNTRY},
               NULL, NULL, NULL, NULL, stock_code, description, {_QUANTITY},
               {grouped_number("unit_price", 18, 4)}, NULL, {UK_EXACT_AMOUNT}, NULL
        FROM uk_orders""",
    "sales": "SELECT * FROM lines WHERE quantity > 0 AND sales_amount > 0",
    "purchases": """
        SELECT *, order_date::DATE AS day FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL""",
}

RAW_INDIA_ORDERS_SQL = RAW_CTES["raw_headers"]
RAW_INDIA_ORDER_DETAILS_SQL = RAW_CTES["raw_details"]
RAW_INDIA_SALES_TARGETS_SQL = RAW_CTES["raw_targets"]
RAW_USA_SALES_SQL = RAW_CTES["raw_usa"]
RAW_UK_SALES_SQL = RAW_CTES["raw_uk"]

INDIA_ORDER_LINES_SQL = query(
    RAW_CTES,
    "SELECT * EXCLUDE (customer_name) FROM raw_headers JOIN raw_details USING (order_id)",
)
CONFORM_INDIA_SQL = query(
    FACT_CTES, "SELECT * EXCLUDE (feed) FROM conformed WHERE feed = 'india'"
)
CONFORM_USA_SQL = query(
    FACT_CTES, "SELECT * EXCLUDE (feed) FROM conformed WHERE feed = 'usa'"
)
CONFORM_UK_SQL = query(
    FACT_CTES, "SELECT * EXCLUDE (feed) FROM conformed WHERE feed = 'uk'"
)
GLOBAL_SALES_ORDER_SQL = query(FACT_CTES, "SELECT * FROM fact")
STANDARDIZE_COUNTRY_SQL = query(
    FACT_CTES, "SELECT * EXCLUDE (year, month) FROM reporting"
)
FILTER_COUNTRY_SQL = query(FACT_CTES, "SELECT * FROM fact WHERE country = 'INDIA'")
ORDER_LINE_DETAIL_SQL = query(LINE_CTES, "SELECT * FROM lines")

TARGET_CALENDAR_SQL = query(
    TARGET_CTES | {"activity": """
            SELECT date_trunc('month', order_date)::DATE AS target_date,
                   count(DISTINCT order_id) AS orders, count(DISTINCT order_date)::INT AS days
            FROM raw_headers GROUP BY 1"""},
    """
    SELECT year, month, order_month, category, target_amount, target_date,
           coalesce(orders, 0) AS order_count, coalesce(days, 0) AS trading_days
    FROM targets LEFT JOIN activity USING (target_date)""",
)
INDIA_MONTHLY_ACTUALS_SQL = query(MART_CTES, "SELECT * FROM actuals")
PRODUCT_SALES_SQL = query(MART_CTES, "SELECT * FROM product_sales")
SALES_BY_COUNTRY_SQL = query(MART_CTES, "SELECT * FROM sales_by_country")
CATEGORY_PERFORMANCE_SQL = query(MART_CTES, "SELECT * FROM category_performance")
MONTHLY_SALES_TREND_SQL = query(MART_CTES, "SELECT * FROM monthly_sales_trend")
INDIA_SALES_VS_TARGET_SQL = query(MART_CTES, "SELECT * FROM india_sales_vs_target")
TOP_PRODUCTS_BY_REVENUE_SQL = query(MART_CTES, "SELECT * FROM top_products_by_revenue")
