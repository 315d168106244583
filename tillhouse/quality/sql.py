"""DuckDB SQL equivalents of the quality gate and repair queries."""

from tillhouse.functions.sql import (
    grouped_number,
    month_first_time,
    number,
    query,
    serial_number,
)
from tillhouse.plans.sql import LINE_CTES, STANDARD_COUNTRY, UK_EXACT_AMOUNT
from tillhouse.quality.gate import RULES
from tillhouse.quality.repairs import NUMBER_WORDS

QUALITY_GATE_SQL = query(
    LINE_CTES
    | {
        "months": " UNION ALL ".join(
            f"""
            SELECT feed, '{rule.name}' AS rule, {rule.tolerated_percent} AS tolerated_percent,
                   date_trunc('month', order_date)::DATE AS month, count(*) AS checked,
                   count(*) FILTER ({rule.breach}) AS breaches, min(order_id) FILTER ({rule.breach}) AS example
            FROM lines WHERE feed IN {list(rule.regions)} GROUP BY ALL"""
            for rule in RULES
        )
    },
    """
    SELECT feed, rule, tolerated_percent, sum(checked)::BIGINT AS line_count, sum(breaches)::BIGINT AS breach_count,
           count(month) FILTER (
               breaches * 100 > checked * tolerated_percent
               AND (tolerated_percent = 0
                    OR breaches * ln(greatest(breaches, 1) * 100 / (checked * greatest(tolerated_percent, 1)))
                       + (checked - breaches)
                         * ln(greatest(checked - breaches, 1) * 100 / (checked * (100 - tolerated_percent))) > ln(1000))
           ) AS failed_months,
           first(month ORDER BY breaches / checked DESC, month)
               FILTER (breaches > 0 AND month IS NOT NULL) AS worst_month,
           min(example) AS example_order_id,
           failed_months = 0 AND breach_count * 100 <= line_count * tolerated_percent AS passed
    FROM months GROUP BY feed, rule, tolerated_percent""",
)


def _repaired_number(column: str, precision: int = 18, scale: int = 4) -> str:
    """Build a SQL expression that parses a formatted or spelled-out number. Plain numbers yield null."""
    stripped = f"regexp_replace(lower({column}), '[$£€₹, ]|(?:pcs|units?) *$', '', 'g')"
    numeric_text = (
        rf"regexp_replace(regexp_replace({stripped}, '^\((.*)\)$', '-\1'), '%$', 'e-2')"
    )
    parsed = f"coalesce({number(numeric_text, precision, scale)}, list_position({NUMBER_WORDS}, {stripped})::TINYINT)"
    return f"if(regexp_matches({column}, '[^0-9.,eE+ -]'), {parsed}, NULL)"


def _parse_or_repair(column: str, precision: int = 18, scale: int = 4) -> str:
    return f"coalesce({grouped_number(column, precision, scale)}, {_repaired_number(column, precision, scale)})"


def _repair_labels(*columns: str) -> str:
    labels = ", ".join(
        f"if({_repaired_number(column)} IS NULL, NULL, '{column}')"
        for column in columns
    )
    return f"[label FOR label IN [{labels}] IF label IS NOT NULL]"


REPAIRED_ORDER_LINES_SQL = query(
    {
        "uk": f"""
            SELECT *, {month_first_time("invoice_date")} AS order_date, year(order_date) AS year,
                   TRY_CAST({_parse_or_repair("quantity", 38, 0)} AS BIGINT) AS units, {_parse_or_repair("unit_price")} AS price,
                   {UK_EXACT_AMOUNT} AS sales_as_sent, {_repair_labels("quantity", "unit_price")} AS mended
            FROM uk_orders""",
        "usual": """
            SELECT stock_code, year, price AS usual_price FROM uk WHERE price > 0 GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (PARTITION BY stock_code, year ORDER BY count(*) DESC, price) = 1""",
        "repriced": """
            SELECT *, CASE WHEN price IS NULL AND usual_price IS NOT NULL THEN ['missing_price']
                           WHEN price BETWEEN usual_price::DECIMAL(30,4) * 50 AND usual_price::DECIMAL(30,4) * 200
                           THEN ['slipped_point'] ELSE [] END AS repair,
                   if(repair = ['slipped_point'], (price::DECIMAL(30,4) * 0.01)::DECIMAL(18,4),
                      coalesce(price, usual_price)) AS new_price
            FROM uk LEFT JOIN usual USING (stock_code, year)""",
    },
    f"""
    SELECT 'usa' AS feed, order_id, order_date::TIMESTAMP AS order_date, customer_id, {STANDARD_COUNTRY} AS country,
           state, city, category, sub_category, product_id, product_name,
           TRY_CAST({_parse_or_repair("quantity", 38, 0)} AS BIGINT) AS quantity, NULL::DECIMAL(18,4) AS unit_price,
           {_parse_or_repair("discount")} AS discount, {_parse_or_repair("sales")} AS sales_amount, {_parse_or_repair("profit")} AS profit,
           {grouped_number("sales", 18, 4)} AS sales_as_sent,
           {_repair_labels("sales", "quantity", "discount", "profit")} AS repairs
    FROM usa_orders
    UNION ALL
    SELECT 'uk', invoice_no, order_date, customer_id, {STANDARD_COUNTRY}, NULL, NULL, NULL, NULL, stock_code,
           description, units, new_price, NULL, TRY_CAST(units * new_price AS DECIMAL(18,4)), NULL,
           sales_as_sent, mended || repair
    FROM repriced""",
)

INDIA_ORPHAN_RECOVERY_SQL = query(
    LINE_CTES
    | {
        "numbered": f"SELECT *, {serial_number('order_id')} AS number FROM first_headers",
        "orphans": f"""
            SELECT order_id, count(*) AS line_count, sum({grouped_number("amount", 18, 4)}) AS total_sales,
                   {serial_number("order_id")} AS number
            FROM india_order_details ANTI JOIN india_orders USING (order_id)
            WHERE order_id IS NOT NULL GROUP BY order_id""",
        "dated": "SELECT number, max(order_id) AS neighbour FROM numbered WHERE order_date IS NOT NULL GROUP BY number",
        "matched": """
            SELECT orphans.*, neighbour,
                   (SELECT min(order_id) FROM numbered
                    WHERE upper(trim(numbered.order_id, ' ')) = upper(trim(orphans.order_id, ' '))) AS twin
            FROM orphans ASOF LEFT JOIN dated ON orphans.number >= dated.number""",
    },
    """
    SELECT matched.order_id, line_count, total_sales,
           CASE WHEN twin IS NOT NULL THEN 'spelling' WHEN neighbour IS NOT NULL THEN 'number'
                ELSE 'nothing' END AS matched_by,
           numbered.order_id AS header_id, order_date,
           if(twin IS NULL, NULL, state) AS state, if(twin IS NULL, NULL, city) AS city
    FROM matched LEFT JOIN numbered ON numbered.order_id = coalesce(twin, neighbour)""",
)
