"""DuckDB reference SQL for the dimension tables."""

from tillhouse.functions.sql import query
from tillhouse.plans.sql import LINE_CTES

PRODUCT_STEPS = LINE_CTES | {
    "product_lines": """
        SELECT feed, product_id, nullif(trim(product_name, ' '), '') AS name, category, order_date::DATE AS day,
               count(name) OVER (PARTITION BY feed, product_id, name) AS name_lines,
               count(category) OVER (PARTITION BY feed, product_id, category) AS category_lines
        FROM lines WHERE product_id IS NOT NULL""",
    "products": """
        SELECT feed, product_id, first(name ORDER BY name_lines DESC, name) AS product_name,
               count(DISTINCT name) AS name_count, first(category ORDER BY category_lines DESC, category) AS category,
               min(day) AS first_seen, max(day) AS last_seen, count(*) AS line_count
        FROM product_lines GROUP BY feed, product_id""",
}

PRODUCT_DIMENSION_SQL = query(PRODUCT_STEPS, "SELECT * FROM products")

PRICE_STEPS = LINE_CTES | {
    "priced": """
        SELECT product_id, order_date::DATE AS day, unit_price, quantity FROM lines
        WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0""",
    "daily": """
        SELECT product_id, day, unit_price FROM priced GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, unit_price) = 1""",
    "islands": """
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
                - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY day) AS island
        FROM daily""",
    "periods": """
        SELECT product_id, min(day) AS valid_from,
               lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
               unit_price, count(*) AS selling_days
        FROM islands GROUP BY product_id, unit_price, island""",
}

UK_PRICE_HISTORY_SQL = query(PRICE_STEPS, "SELECT * FROM periods")

# Surrogate keys are arbitrary, so this returns every column of the member totals except the key.
STAR_MEMBER_TOTALS_SQL = query(
    LINE_CTES,
    """
    SELECT dimension, key_1, key_2, key_3, count(*) AS line_count, sum(sales_amount) AS total_sales
    FROM (SELECT 'product', feed, product_id, NULL, sales_amount FROM lines
          UNION ALL SELECT 'customer', feed, customer_id, NULL, sales_amount FROM lines
          UNION ALL SELECT 'place', country, state, city, sales_amount FROM lines
    ) members (dimension, key_1, key_2, key_3, sales_amount)
    GROUP BY ALL""",
)
