"""Brute-force DuckDB SQL equivalents of the product relationship queries."""

from tillhouse.dimensions.sql import PRODUCT_STEPS
from tillhouse.functions.sql import query
from tillhouse.plans.sql import LINE_CTES

_BASKET_CTES = LINE_CTES | {
    "items": """
        SELECT *, count(*) OVER (PARTITION BY feed, product_id) AS orders,
               count(DISTINCT order_id) OVER (PARTITION BY feed) AS baskets
        FROM (SELECT DISTINCT feed, order_id, product_id FROM sales
              WHERE order_id IS NOT NULL AND product_id IS NOT NULL)""",
}

PRODUCT_PAIR_AFFINITY_SQL = query(
    _BASKET_CTES,
    """
    SELECT feed, a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           pair_orders / a.orders AS confidence_a, pair_orders / b.orders AS confidence_b,
           pair_orders * a.baskets / (a.orders * b.orders) AS lift
    FROM items a JOIN items b USING (feed, order_id) WHERE a.product_id < b.product_id
    GROUP BY feed, a.product_id, b.product_id, a.orders, b.orders, a.baskets HAVING pair_orders >= 5""",
)

FREQUENT_PRODUCT_SETS_SQL = query(
    _BASKET_CTES
    | {
        "held": """
            SELECT feed, order_id, [product_id] AS product_ids, baskets FROM items
            UNION ALL
            SELECT feed, order_id, list_append(product_ids, product_id), items.baskets
            FROM held JOIN items USING (feed, order_id) WHERE product_id > product_ids[-1]
            QUALIFY count(*) OVER (PARTITION BY feed, product_ids, product_id) * 200
                    >= greatest(2000, items.baskets)""",
    },
    """
    SELECT feed, product_ids, len(product_ids)::INT AS set_size, count(*) AS order_count, count(*) / baskets AS support
    FROM held WHERE len(product_ids) > 1 GROUP BY feed, product_ids, baskets""",
)

PRODUCT_IDENTITY_GROUPS_SQL = query(
    LINE_CTES
    | {
        "named": """
            SELECT product_id, nullif(lower(trim(product_name, ' ')), '') AS name, sum(sales_amount) AS amount
            FROM sales WHERE feed = 'uk' AND product_id IS NOT NULL GROUP BY 1, 2""",
        "links": "SELECT DISTINCT a.product_id AS one, b.product_id AS other FROM named a JOIN named b USING (name)",
        "reached": """
            SELECT product_id, product_id AS one FROM named
            UNION SELECT product_id, other FROM reached JOIN links USING (one)""",
        "members": """
            SELECT * FROM (SELECT product_id, min(one) AS group_id FROM reached GROUP BY 1)
            JOIN (SELECT product_id, sum(amount) AS amount FROM named GROUP BY 1) USING (product_id)""",
    },
    """
    SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           sum(amount) OVER (PARTITION BY group_id) AS group_sales
    FROM members""",
)

CROSS_FEED_PRODUCT_MATCHING_SQL = query(
    PRODUCT_STEPS
    | {
        "words": r"""
            SELECT *, count(*) OVER (PARTITION BY feed, product_id) AS size
            FROM (SELECT DISTINCT feed, product_id, product_name,
                         unnest(regexp_extract_all(lower(product_name), '[\p{L}\p{Nd}]+')) AS word
                  FROM products)""",
    },
    """
    SELECT usa.product_id AS usa_product_id, uk.product_id AS uk_product_id,
           usa.product_name AS usa_name, uk.product_name AS uk_name,
           count(*) / (usa.size + uk.size - count(*)) AS similarity
    FROM words usa JOIN words uk USING (word) WHERE usa.feed = 'usa' AND uk.feed = 'uk'
    GROUP BY 1, 2, 3, 4, usa.size, uk.size HAVING count(*) * 10 >= (usa.size + uk.size - count(*)) * 7""",
)
