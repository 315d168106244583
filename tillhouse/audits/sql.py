"""DuckDB SQL equivalents of the audit queries."""

from pyspark.sql.types import StringType

from tillhouse.audits.conflicts import DEPENDENCIES
from tillhouse.deliveries.sql import RECORD_STEPS
from tillhouse.functions.sql import grouped_number, number, query, serial_number
from tillhouse.plans.sql import (
    FACT_CTES,
    LINE_CTES,
    MART_CTES,
    TYPED_DETAIL,
    TYPED_UK,
    TYPED_USA,
    UK_EXACT_AMOUNT,
    conformed,
    product_ranking,
    reporting,
    product_join_condition,
)
from tillhouse.sources.feeds import DELIVERIES, FEEDS

FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count,
           count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
           count(*) FILTER (regexp_matches(value, '^ | $') AND regexp_matches(value, '[^ ]')) AS padded_count,
           count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
           first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_count
    FROM (SELECT {column.name} AS value, count(value) OVER (PARTITION BY value) AS copies FROM {feed.name})"""
    for feed in FEEDS
    for column in feed.schema
    if column.dataType == StringType()
)

LENIENT_CONVERSION_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS source_text, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL AND {parse_number(column)} IS NULL GROUP BY {column}"""
    for table, column, parse_number in [
        *(
            ("usa_orders", column, grouped_number)
            for column in ("sales", "quantity", "discount", "profit")
        ),
        ("uk_orders", "quantity", number),
        ("uk_orders", "unit_price", grouped_number),
    ]
)

INDIA_JOIN_AUDIT_SQL = query(
    {
        "ids": "SELECT order_id FROM india_orders UNION SELECT order_id FROM india_order_details",
        "counts": """
            SELECT order_id,
                   (SELECT count(*) FROM india_orders h
                    WHERE h.order_id IS NOT DISTINCT FROM ids.order_id) AS header_rows,
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM india_orders) h
                    WHERE h.order_id IS NOT DISTINCT FROM ids.order_id) AS distinct_headers,
                   (SELECT count(*) FROM india_order_details d
                    WHERE d.order_id IS NOT DISTINCT FROM ids.order_id) AS line_rows
            FROM ids""",
    },
    """
    SELECT order_id,
           CASE WHEN order_id IS NULL THEN 'null_id' WHEN header_rows = 0 THEN 'no_header'
                WHEN line_rows = 0 THEN 'no_lines' WHEN distinct_headers > 1 THEN 'conflicting_headers'
                WHEN header_rows > 1 THEN 'repeated_header' END AS problem,
           header_rows, distinct_headers, line_rows, if(order_id IS NULL, 0, header_rows * line_rows) AS joined_rows
    FROM counts WHERE problem IS NOT NULL""",
)

SALES_RECONCILIATION_SQL = query(
    FACT_CTES
    | {
        "amounts (feed, step, amount)": f"""
            SELECT 'india', 1, {grouped_number("amount", 18, 4)}::DECIMAL(38,4) FROM india_order_details
            UNION ALL SELECT 'usa', 1, {grouped_number("sales", 18, 4)} FROM usa_orders
            UNION ALL SELECT 'uk', 1, {UK_EXACT_AMOUNT} FROM uk_orders
            UNION ALL SELECT 'india', 2, amount::DECIMAL(38,4) FROM raw_details
            UNION ALL SELECT 'usa', 2, sales::DECIMAL(38,4) FROM raw_usa
            UNION ALL SELECT 'uk', 2, (quantity * unit_price)::DECIMAL(38,4) FROM raw_uk
            UNION ALL SELECT feed, 3, sales_amount::DECIMAL(38,4) FROM conformed
            UNION ALL SELECT feed, 4, sales_amount::DECIMAL(38,4) FROM (SELECT DISTINCT * FROM conformed)""",
        "stages": """
            SELECT feed, step, count(amounts.step) AS row_count, coalesce(sum(amount), 0) AS total_sales
            FROM (SELECT feed, unnest([1, 2, 3, 4]) AS step FROM unnest(['india', 'usa', 'uk']) feeds (feed))
            LEFT JOIN amounts USING (feed, step) GROUP BY feed, step""",
    },
    """
    SELECT feed, ['source', 'typed', 'joined', 'merged'][step] AS stage, row_count, total_sales,
           row_count - lag(row_count) OVER in_order AS row_change,
           total_sales - lag(total_sales) OVER in_order AS sales_change
    FROM stages WINDOW in_order AS (PARTITION BY feed ORDER BY step)""",
)

MERGED_LINES_AUDIT_SQL = query(
    FACT_CTES,
    """
    SELECT *, (sales_amount * (copies - 1))::DECIMAL(38,0) AS removed_sales
    FROM (SELECT * EXCLUDE (feed), count(*) AS copies FROM conformed GROUP BY ALL) WHERE copies > 1""",
)

TARGET_COVERAGE_AUDIT_SQL = query(
    MART_CTES,
    """
    SELECT year, month, category,
           CASE WHEN target_rows = 0 THEN 'no_target' WHEN fact_rows = 0 THEN 'no_sales'
                WHEN target_rows > 1 THEN 'repeated_target' WHEN min_target IS NULL THEN 'null_target' END AS problem,
           fact_rows, target_rows, actual_sales, min_target, max_target
    FROM actuals_beside_targets WHERE problem IS NOT NULL""",
)

UK_PRICE_OUTLIERS_SQL = query(
    LINE_CTES
    | {
        "priced": "SELECT * FROM lines WHERE product_id IS NOT NULL AND unit_price > 0",
        "medians": """
            SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
            FROM priced GROUP BY product_id HAVING count(*) >= 10""",
    },
    """
    SELECT order_id, order_date, product_id, quantity, unit_price, median_price,
           if(unit_price > median_price, 'high', 'low') AS direction
    FROM priced JOIN medians USING (product_id)
    WHERE unit_price > 10 * median_price::DECIMAL(38,4) OR 10 * unit_price::DECIMAL(38,4) < median_price""",
)

DAILY_VOLUME_ANOMALIES_SQL = query(
    LINE_CTES
    | {
        "counts": "SELECT feed, order_date::DATE AS order_day, count(*) AS n FROM lines GROUP BY ALL",
        "calendar": """
            SELECT feed, unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
            FROM counts GROUP BY feed""",
        "days": """
            SELECT feed, order_day, coalesce(n, 0) AS line_count
            FROM calendar LEFT JOIN counts USING (feed, order_day)""",
        "compared": """
            SELECT *, (SELECT avg(line_count) FROM days earlier
                       WHERE earlier.feed = days.feed AND days.order_day - earlier.order_day IN (7, 14, 21, 28)
                       HAVING count(*) = 4) AS baseline
            FROM days""",
    },
    """
    SELECT *, CASE WHEN baseline IS NULL THEN NULL WHEN line_count > 2 * baseline THEN 'spike'
                   WHEN line_count < baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
    FROM compared""",
)

DELIVERY_DRIFT_AUDIT_SQL = query(
    RECORD_STEPS
    | {
        "cells": " UNION ALL ".join(
            f"""
            SELECT '{delivery.feed.name}' AS table_name, '{column}' AS column_name, value, is_new
            FROM (SELECT {column} AS value, false AS is_new FROM {delivery.feed.name}
                  UNION ALL SELECT {column}, true FROM {records_cte} WHERE fault IS NULL OR fault = 'date')"""
            for delivery, records_cte in zip(
                DELIVERIES, ("header_records", "detail_records", "uk_records")
            )
            for column in delivery.feed.columns
        ),
        "described": r"""
            SELECT *,
                   regexp_replace(regexp_replace(value, '\pL(?:[\pL ]*\pL)?', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
                   bool_and(is_new) OVER (PARTITION BY table_name, column_name, value) AS is_unseen,
                   count(*) FILTER (NOT is_new) OVER (PARTITION BY table_name, column_name) AS known_rows,
                   count(*) FILTER (is_new) OVER (PARTITION BY table_name, column_name) AS delivered_rows
            FROM cells""",
        "shapes": """
            SELECT table_name, column_name, known_rows, delivered_rows, shape,
                   count(*) FILTER (NOT is_new) AS known, count(*) FILTER (is_new) AS delivered,
                   count(value) FILTER (is_unseen) AS unseen
            FROM described GROUP BY ALL""",
    },
    """
    SELECT table_name, column_name, known_rows, delivered_rows,
           sum(if(shape IS NULL, known, 0)) / nullif(known_rows, 0) AS known_null_share,
           sum(if(shape IS NULL, delivered, 0)) / nullif(delivered_rows, 0) AS delivered_null_share,
           sum(unseen) / nullif(delivered_rows, 0) AS unseen_share,
           sum(abs(known / nullif(known_rows, 0) - delivered / nullif(delivered_rows, 0))) / 2 AS shape_distance,
           first(shape ORDER BY delivered DESC, shape) FILTER (known = 0 AND shape IS NOT NULL) AS new_shape
    FROM shapes GROUP BY table_name, column_name, known_rows, delivered_rows""",
)

USA_ROW_ID_AUDIT_SQL = query(
    {
        "numbered": "SELECT row_id, struct_pack(*COLUMNS(* EXCLUDE (row_id))) AS line FROM usa_orders",
        "ids": """
            SELECT row_id, count(*) AS row_count, count(DISTINCT line) AS distinct_lines,
                   greatest(max(line_ids) - 1, 0) AS other_ids
            FROM (SELECT *, count(DISTINCT row_id) OVER (PARTITION BY line) AS line_ids FROM numbered)
            GROUP BY row_id""",
    },
    """
    SELECT row_id,
           CASE WHEN row_id IS NULL THEN 'null_id' WHEN distinct_lines > 1 THEN 'shared_id'
                WHEN other_ids > 0 THEN 'several_ids' WHEN row_count > 1 THEN 'repeated_row' END AS problem,
           row_count, distinct_lines, other_ids,
           coalesce(row_id IN (SELECT row_id FROM usa_order_changes), false) AS is_changed
    FROM ids WHERE problem IS NOT NULL""",
)

ORDER_NUMBER_GAPS_SQL = query(
    LINE_CTES | {"numbers": f"""
            SELECT feed, {serial_number("order_id")} AS number, min(order_date)::DATE AS day
            FROM (SELECT feed, order_id, order_date FROM lines WHERE feed != 'india'
                  UNION ALL SELECT 'india', order_id, order_date FROM first_headers)
            GROUP BY 1, 2 HAVING number IS NOT NULL"""},
    """
    SELECT feed, number + 1 AS first_missing, lead(number) OVER in_sequence - 1 AS last_missing,
           last_missing - number AS missing_orders, day AS day_before, lead(day) OVER in_sequence AS day_after
    FROM numbers WINDOW in_sequence AS (PARTITION BY feed ORDER BY number) QUALIFY missing_orders > 0""",
)

ATTRIBUTE_CONFLICT_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS table_name, '{key}' AS key_column, '{value}' AS value_column, key_value,
           count(DISTINCT value) AS value_count, first(value ORDER BY copies DESC, value) AS usual_value,
           count(*) AS row_count, count(*) - max(copies) AS conflicting_rows
    FROM (SELECT {key} AS key_value, {value}::VARCHAR AS value, count(*) OVER (PARTITION BY {key}, {value}) AS copies
          FROM {feed.name} WHERE {key} IS NOT NULL AND {value} IS NOT NULL)
    GROUP BY key_value HAVING value_count > 1"""
    for feed, column_pairs in DEPENDENCIES.items()
    for key, value in column_pairs
)


def _with_cents(table: str, typed_columns: str, *amount_columns: str) -> str:
    exact_columns = ", ".join(
        f"{grouped_number(f'{table}.{name}', scale=2)} AS exact_{name}"
        for name in amount_columns
    )
    replacements = ", ".join(f"exact_{name} AS {name}" for name in amount_columns)
    return f"SELECT * REPLACE ({replacements}) FROM (SELECT {typed_columns}, {exact_columns} FROM {table})"


PRODUCT_ROUNDING_IMPACT_SQL = query(
    MART_CTES
    | {
        "exact_details": _with_cents(
            "india_order_details", TYPED_DETAIL, "amount", "profit"
        ),
        "exact_usa": _with_cents("usa_orders", TYPED_USA, "sales", "profit"),
        "exact_uk": _with_cents("uk_orders", TYPED_UK, "unit_price"),
        "exact_fact": f"""
            SELECT DISTINCT * EXCLUDE (feed)
            FROM ({conformed("raw_headers", "exact_details", "exact_usa", "exact_uk")})""",
        "exact_reporting": reporting("exact_fact"),
    },
    f"""
    SELECT exact.country, exact.product_id, exact.product_name,
           rounded.total_sales::DECIMAL(38,2) AS total_sales_before, exact.total_sales AS total_sales_after,
           rounded.product_rank AS product_rank_before, exact.product_rank AS product_rank_after
    FROM top_products_by_revenue rounded
    JOIN ({product_ranking("exact_reporting")}) exact ON {product_join_condition("rounded", "exact")}
    WHERE total_sales_before IS DISTINCT FROM total_sales_after OR product_rank_before != product_rank_after""",
)
