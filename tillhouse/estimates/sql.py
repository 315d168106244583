"""DuckDB reference SQL for the exact results used to validate the estimates."""

from tillhouse.functions.sql import query
from tillhouse.plans.sql import LINE_CTES

# Candidates are counted exactly, so this query has no approximation error.
APPROX_FREQUENT_PRODUCTS_SQL = query(
    LINE_CTES,
    """
    SELECT feed, product_id, count(*) AS estimated_lines, sum(count(*)) OVER (PARTITION BY feed)::BIGINT AS feed_lines
    FROM lines WHERE product_id IS NOT NULL GROUP BY feed, product_id QUALIFY estimated_lines * 500 >= feed_lines""",
)

EXACT_DISTINCT_CUSTOMERS_SQL = query(
    LINE_CTES,
    """
    SELECT feed, period, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
           count(DISTINCT order_id) AS order_count
    FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
          FROM lines WHERE feed != 'india' AND order_date IS NOT NULL)
    GROUP BY feed, period""",
)
