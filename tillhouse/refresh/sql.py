"""DuckDB SQL equivalents of the tables and reports produced by the refresh stages."""

from tillhouse.functions.sql import grouped_number, number, query
from tillhouse.incremental.sql import CORRECTED_USA_ORDERS
from tillhouse.plans import sql as layers

_CTES = layers.MART_CTES | {
    "stored (layer, table_name, row_count, amount_total)": """
        SELECT 'staging', 'india_orders', count(*), NULL::DECIMAL(38,0) FROM india_orders
        UNION ALL SELECT 'staging', 'india_order_details', count(*), NULL FROM india_order_details
        UNION ALL SELECT 'staging', 'india_sales_targets', count(*), NULL FROM india_sales_targets
        UNION ALL SELECT 'staging', 'usa_orders', count(*), NULL FROM usa_orders
        UNION ALL SELECT 'staging', 'uk_orders', count(*), NULL FROM uk_orders
        UNION ALL SELECT 'raw', 'india_orders', count(*), NULL FROM raw_headers
        UNION ALL SELECT 'raw', 'india_order_details', count(*), sum(amount) FROM raw_details
        UNION ALL SELECT 'raw', 'india_sales_targets', count(*), sum(target_amount) FROM raw_targets
        UNION ALL SELECT 'raw', 'usa_sales_order', count(*), sum(sales) FROM raw_usa
        UNION ALL SELECT 'raw', 'uk_sales_order', count(*), sum(unit_price) FROM raw_uk
        UNION ALL SELECT 'transformed', 'global_sales_order', count(*), sum(sales_amount) FROM fact
        UNION ALL SELECT 'curated', 'sales_by_country', count(*), sum(total_sales) FROM sales_by_country
        UNION ALL SELECT 'curated', 'category_performance', count(*), sum(total_sales) FROM category_performance
        UNION ALL SELECT 'curated', 'monthly_sales_trend', count(*), sum(total_sales) FROM monthly_sales_trend
        UNION ALL SELECT 'curated', 'india_sales_vs_target', count(*), sum(actual_sales) FROM india_sales_vs_target
        UNION ALL SELECT 'curated', 'top_products_by_revenue', count(*), sum(total_sales) FROM product_sales""",
}

FULL_REFRESH_SQL = query(_CTES, "SELECT * FROM stored")
LOAD_RAW_SQL = query(_CTES, "SELECT * FROM stored WHERE layer IN ('staging', 'raw')")
LAYER_ROW_COUNTS_SQL = query(_CTES, "SELECT layer, table_name, row_count FROM stored")
STAGING_REFRESH_SQL = query(
    _CTES, "SELECT layer, table_name, row_count FROM stored WHERE layer = 'staging'"
)
LOAD_TRANSFORMED_SQL = layers.GLOBAL_SALES_ORDER_SQL
TABLE_SCAN_SQL = layers.RAW_INDIA_ORDER_DETAILS_SQL

_CORRECTED_CTES = {
    "raw_usa": f"SELECT {layers.TYPED_USA} FROM ({CORRECTED_USA_ORDERS})"
}
PUBLISH_WAREHOUSE_SQL = f"""
    SELECT layer || '.' || table_name AS qualified_name, earlier.row_count AS rows_before,
           earlier.amount_total AS amount_before, later.row_count AS rows_after, later.amount_total AS amount_after
    FROM ({FULL_REFRESH_SQL}) earlier
    JOIN ({query(_CTES | _CORRECTED_CTES, "FROM stored")}) later USING (layer, table_name)"""

TABLE_OVERWRITE_SQL = f"""
    SELECT order_id, {grouped_number("amount", 38, 2)} AS amount, {grouped_number("profit", 38, 2)} AS profit,
           {number("quantity")} AS quantity, category, sub_category
    FROM india_order_details"""

LOAD_CURATED_SQL = query(
    layers.MART_CTES,
    """
    SELECT mart, country, count(*) AS row_count, sum(total_sales) AS total_sales,
           sum(total_quantity) AS total_quantity, sum(total_profit) AS total_profit
    FROM (
        SELECT 'sales_by_country' AS mart, * FROM sales_by_country
        UNION ALL BY NAME SELECT 'category_performance' AS mart, * FROM category_performance
        UNION ALL BY NAME SELECT 'monthly_sales_trend' AS mart, * FROM monthly_sales_trend
        UNION ALL BY NAME SELECT 'top_products_by_revenue' AS mart, * FROM top_products_by_revenue
        UNION ALL BY NAME SELECT 'india_sales_vs_target' AS mart, 'INDIA' AS country, actual_sales AS total_sales
                          FROM india_sales_vs_target
    ) GROUP BY mart, country""",
)

VERIFY_WAREHOUSE_SQL = query(
    _CTES
    | {
        "figures": """
            SELECT layer, table_name,
                   coalesce(CASE table_name
                       WHEN 'india_orders' THEN (SELECT count(*) FROM india_orders)
                       WHEN 'india_order_details' THEN (SELECT count(*) FROM india_order_details)
                       WHEN 'india_sales_targets' THEN (SELECT count(*) FROM india_sales_targets)
                       WHEN 'usa_sales_order' THEN (SELECT count(*) FROM usa_orders)
                       WHEN 'uk_sales_order' THEN (SELECT count(*) FROM uk_orders)
                       WHEN 'global_sales_order' THEN (SELECT count(*) FROM fact)
                       WHEN 'india_sales_vs_target' THEN (SELECT sum(sales_amount) FROM fact WHERE country = 'INDIA')
                       ELSE (SELECT sum(sales_amount) FROM fact)
                   END, 0)::DECIMAL(38,0) AS expected,
                   if(layer = 'curated', coalesce(amount_total, 0), row_count)::DECIMAL(38,0) AS actual
            FROM stored WHERE layer != 'staging'""",
    },
    "SELECT *, expected = actual AS passed FROM figures",
)
