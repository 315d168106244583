"""DuckDB reference queries that compute the results of the incremental jobs as full rebuilds."""

from tillhouse.deliveries.sql import RECORD_STEPS
from tillhouse.functions.sql import grouped_number, number, query
from tillhouse.plans.sql import (
    LINE_CTES,
    MART_CTES,
    TOTALS,
    TYPED_DETAIL,
    TYPED_HEADER,
    TYPED_USA,
    category_totals,
    conformed,
    product_ranking,
    reporting,
    product_join_condition,
)
from tillhouse.sources.feeds import (
    INDIA_ORDER_DETAILS,
    INDIA_ORDERS,
    UK_ORDERS,
    USA_ORDERS,
)

_HAS_READABLE_NUMBERS = f"""
    (amount IS NULL) = ({grouped_number("amount")} IS NULL)
    AND (profit IS NULL) = ({grouped_number("profit")} IS NULL)
    AND (quantity IS NULL) = ({number("quantity")} IS NULL)"""

_DELIVERED_STEPS = (
    MART_CTES
    | RECORD_STEPS
    | {
        "all_headers": f"FROM raw_headers UNION ALL SELECT {TYPED_HEADER} FROM loaded_headers",
        "all_details": f"""
        FROM raw_details UNION ALL SELECT {TYPED_DETAIL} FROM loaded_details WHERE {_HAS_READABLE_NUMBERS}""",
        "all_uk": "FROM raw_uk UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM typed_uk",
        "new_fact": f"SELECT DISTINCT * EXCLUDE (feed) FROM ({conformed('all_headers', 'all_details', uk='all_uk')})",
        "added": "FROM new_fact EXCEPT FROM fact",
    }
)

LATEST_CHANGES = """
    SELECT * FROM usa_order_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1"""

_CORRECTED_STEPS = MART_CTES | {
    "merged_usa": f"""
        FROM raw_usa ANTI JOIN usa_order_changes USING (row_id)
        UNION ALL SELECT {TYPED_USA} FROM ({LATEST_CHANGES}) WHERE NOT is_deleted""",
    "new_fact": f"SELECT DISTINCT * EXCLUDE (feed) FROM ({conformed(usa='merged_usa')})",
    "new_reporting": reporting("new_fact"),
}

CORRECTED_USA_ORDERS = f"""
    FROM main.usa_orders ANTI JOIN usa_order_changes USING (row_id)
    UNION ALL SELECT {", ".join(USA_ORDERS.columns)} FROM ({LATEST_CHANGES}) WHERE NOT is_deleted"""

_ACCEPTED = {
    INDIA_ORDERS: "loaded_headers",
    INDIA_ORDER_DETAILS: f"loaded_details WHERE {_HAS_READABLE_NUMBERS}",
    UK_ORDERS: "timed_uk_records WHERE fault IS NULL",
}
# These CTEs shadow the feed tables, so downstream CTEs read the feeds with deliveries and corrections applied.
_UPDATED_FEEDS = RECORD_STEPS | {
    **{
        feed.name: f"FROM (FROM main.{feed.name} UNION ALL SELECT {', '.join(feed.columns)} FROM {accepted})"
        for feed, accepted in _ACCEPTED.items()
    },
    "usa_orders": f"FROM ({CORRECTED_USA_ORDERS})",
}
_ROWS_AS_TEXT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {country} AS country, {sales}::DECIMAL(38,4) AS sales, t::VARCHAR AS line"
    f" FROM {cte} t"
    for name, cte, country, sales in (
        ("global_sales_order", "fact", "country", "sales_amount"),
        ("order_line_detail", "lines", "country", "sales_amount"),
        ("india_sales_vs_target", "india_sales_vs_target", "'INDIA'", "actual_sales"),
        *(
            (mart, mart, "country", "total_sales")
            for mart in (
                "sales_by_country",
                "category_performance",
                "monthly_sales_trend",
                "top_products_by_revenue",
            )
        ),
    )
)

INCREMENTAL_REFRESH_SQL = f"""
    SELECT table_name, country, sum(after)::BIGINT AS row_count, sum(greatest(after - before, 0))::BIGINT AS rows_added,
           sum(greatest(before - after, 0))::BIGINT AS rows_removed, sum(sales) AS total_sales
    FROM (SELECT table_name, country, count(*) FILTER (NOT is_after) AS before, count(*) FILTER (is_after) AS after,
                 sum(sales) FILTER (is_after) AS sales
          FROM (SELECT *, false AS is_after FROM ({query(MART_CTES | LINE_CTES, _ROWS_AS_TEXT)})
                UNION ALL SELECT *, true FROM ({query(_UPDATED_FEEDS | MART_CTES | LINE_CTES, _ROWS_AS_TEXT)}))
          GROUP BY table_name, country, line)
    GROUP BY table_name, country"""

FACT_INCREMENTAL_LOAD_SQL = query(_DELIVERED_STEPS, "SELECT * FROM added")

MONTHLY_TREND_RESTATEMENT_SQL = query(
    _DELIVERED_STEPS
    | {
        "additions": f"SELECT year, month, country, count(*) AS added_rows FROM ({reporting('added')}) GROUP BY ALL",
        "restated": f"SELECT year, month, country, {TOTALS} FROM ({reporting('new_fact')}) GROUP BY ALL",
    },
    """
    SELECT a.year, a.month, a.country, old.existed IS NULL AS is_new, added_rows, old.total_sales AS previous_sales,
           restated.total_sales, restated.total_quantity, restated.total_profit
    FROM additions a
    JOIN restated ON a.year * 100 + a.month IS NOT DISTINCT FROM restated.year * 100 + restated.month
                 AND a.country IS NOT DISTINCT FROM restated.country
    LEFT JOIN (SELECT *, true AS existed FROM monthly_sales_trend) old
           ON a.year * 100 + a.month IS NOT DISTINCT FROM old.year * 100 + old.month
          AND a.country IS NOT DISTINCT FROM old.country""",
)

PRODUCT_RANKING_MAINTENANCE_SQL = query(
    _DELIVERED_STEPS | {"new_reporting": reporting("new_fact")},
    f"""
    SELECT rebuilt.*, old.product_rank AS previous_rank
    FROM ({product_ranking("new_reporting")}) rebuilt
    LEFT JOIN top_products_by_revenue old ON {product_join_condition("rebuilt", "old")}""",
)

DAMAGED_FILE_WITHDRAWAL_SQL = query(
    _DELIVERED_STEPS
    | {
        "sound_details": f"""
            FROM raw_details UNION ALL SELECT {TYPED_DETAIL} FROM loaded_details
            WHERE file_name NOT IN (SELECT file_name FROM loaded_details WHERE NOT ({_HAS_READABLE_NUMBERS}))""",
        "sound_uk": """
            FROM raw_uk UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM typed_uk
            WHERE file_name NOT IN (SELECT file_name FROM timed_uk_records WHERE fault IS NOT NULL)""",
    },
    f"FROM new_fact EXCEPT SELECT * EXCLUDE (feed) FROM ({conformed('all_headers', 'sound_details', uk='sound_uk')})",
)

USA_CHANGES_MERGE_SQL = query(_CORRECTED_STEPS, "SELECT * FROM merged_usa")

FACT_MONTH_BACKFILL_SQL = query(
    _CORRECTED_STEPS,
    """
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
           count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'after') AS rows_after,
           count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'removed') AS rows_removed,
           rows_added + rows_removed > 0 AS rewritten
    FROM (SELECT 'before' AS kind, * FROM fact
          UNION ALL SELECT 'after', * FROM new_fact
          UNION ALL SELECT 'added', * FROM (FROM new_fact EXCEPT FROM fact)
          UNION ALL SELECT 'removed', * FROM (FROM fact EXCEPT FROM new_fact))
    GROUP BY 1, 2""",
)

CATEGORY_PERFORMANCE_MAINTENANCE_SQL = query(
    _CORRECTED_STEPS,
    f"""
    SELECT rebuilt.*, old.total_sales AS previous_sales, old.profit_margin AS previous_margin
    FROM ({category_totals("new_reporting")}) rebuilt
    LEFT JOIN category_performance old
           ON rebuilt.country IS NOT DISTINCT FROM old.country
          AND rebuilt.category IS NOT DISTINCT FROM old.category""",
)

_LINE_VALUES = """
    order_id, order_date, ship_date, ship_mode, customer_id, country, city, state, postal_code, region,
    product_id, category, sub_category, product_name, sales, quantity, discount, profit"""

USA_LINE_HISTORY_SQL = query(
    {
        "changes": f"""
            SELECT DISTINCT *, if(is_deleted, NULL, struct_pack({_LINE_VALUES})) AS line FROM usa_order_changes""",
        "effective": """
            SELECT * FROM changes WINDOW in_order AS (PARTITION BY row_id ORDER BY changed_at, change_id)
            QUALIFY row_number() OVER in_order = 1 OR line IS DISTINCT FROM lag(line) OVER in_order""",
    },
    f"""
    SELECT row_id, (count(*) FILTER (NOT is_deleted) OVER in_order)::INT AS version_no, change_id,
           changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
           {_LINE_VALUES}
    FROM effective WINDOW in_order AS (PARTITION BY row_id ORDER BY changed_at, change_id)
    QUALIFY NOT is_deleted""",
)

USA_MONTHLY_RESTATEMENTS_SQL = query(
    {
        "days": "SELECT DISTINCT changed_at::DATE AS change_day FROM usa_order_changes",
        "cut_offs": """
            SELECT change_day, unnest([change_day, change_day - 1]) AS last_day, unnest([1, -1]) AS sign FROM days""",
        "latest": """
            SELECT * FROM cut_offs JOIN usa_order_changes ON changed_at::DATE <= last_day
            QUALIFY row_number() OVER (PARTITION BY change_day, sign, row_id
                                       ORDER BY changed_at DESC, change_id DESC) = 1""",
        "as_it_stood": f"""
            SELECT change_day, sign, order_date, coalesce({grouped_number("sales", 18, 4)}, 0) AS amount
            FROM (SELECT * FROM (FROM cut_offs, usa_orders) ANTI JOIN latest USING (change_day, sign, row_id)
                  UNION ALL BY NAME SELECT * FROM latest WHERE NOT is_deleted)""",
    },
    """
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, change_day,
           sum(sign)::BIGINT AS line_change, sum(if(sign > 0, amount, -amount)) AS sales_change,
           count(*) FILTER (sign > 0) AS line_count, sum(if(sign > 0, amount, 0)) AS total_sales
    FROM as_it_stood GROUP BY 1, 2, 3 HAVING line_change != 0 OR sales_change != 0""",
)
