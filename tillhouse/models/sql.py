"""DuckDB SQL for the closed-form price elasticity model and for model evaluation."""

from tillhouse.functions.sql import query
from tillhouse.plans.sql import LINE_CTES

UK_PRICE_ELASTICITY_SQL = query(
    LINE_CTES,
    """
    SELECT product_id, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
           regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
           regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
           if(count(DISTINCT quantity) > 1, corr(ln(quantity), ln(unit_price)) ** 2, NULL) AS r_squared
    FROM lines WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY product_id HAVING line_count >= 30 AND price_count >= 3""",
)

# Ground truth for evaluating the forecast and the recommendations.
MONTHLY_SALES_SQL = query(
    LINE_CTES,
    """
    SELECT feed, country, date_trunc('month', order_date)::DATE AS month, sum(sales_amount)::DOUBLE AS sales
    FROM lines WHERE order_date IS NOT NULL GROUP BY ALL""",
)
UK_PURCHASES_SQL = query(
    LINE_CTES,
    """
    SELECT DISTINCT customer_id, product_id, day < '2025-01-01' AS is_history
    FROM purchases WHERE feed = 'uk' AND product_id IS NOT NULL""",
)

# Each customer's spend in the six months before October 2024, used as a naive baseline for the next six.
RECENT_SPENDING_SQL = query(
    LINE_CTES,
    """
    SELECT feed, customer_id, sum(sales_amount)::DOUBLE AS sales FROM purchases
    WHERE day BETWEEN DATE '2024-04-01' AND DATE '2024-09-30' GROUP BY ALL""",
)
