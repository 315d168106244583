"""DuckDB batch queries that compute the expected output of each streaming job from the full input."""

from tillhouse.deliveries.sql import RECORD_STEPS
from tillhouse.functions.sql import query
from tillhouse.incremental.sql import LATEST_CHANGES
from tillhouse.plans import sql as layers

STREAM_UK_FILE_INGEST_SQL = query(RECORD_STEPS, "SELECT * FROM typed_uk")
STREAM_FACT_LOAD_SQL = layers.GLOBAL_SALES_ORDER_SQL
STREAM_MONTHLY_SALES_TREND_SQL = layers.MONTHLY_SALES_TREND_SQL
STREAM_USA_CHANGES_UPSERT_SQL = f"SELECT {layers.TYPED_USA}, change_id, changed_at, is_deleted FROM ({LATEST_CHANGES})"

STREAM_INDIA_TARGET_PROGRESS_SQL = query(
    layers.TARGET_CTES
    | layers.LINE_CTES
    | {
        "goals": """
            SELECT year, month, category, max(target_amount) AS target_amount FROM targets
            WHERE month IS NOT NULL AND category IS NOT NULL AND target_amount IS NOT NULL GROUP BY 1, 2, 3""",
        "running": """
            SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, category, order_date, sales_amount,
                   sum(coalesce(sales_amount, 0))
                       OVER (PARTITION BY year, month, category ORDER BY order_date) AS so_far
            FROM lines WHERE feed = 'india'""",
    },
    """
    SELECT goals.*, coalesce(sum(sales_amount), 0) AS actual_sales,
           min(order_date::DATE) FILTER (so_far >= target_amount::DECIMAL(38,4)) AS reached_on
    FROM goals LEFT JOIN running USING (year, month, category) GROUP BY 1, 2, 3, 4""",
)

STREAM_UK_HOURLY_SALES_SQL = query(
    layers.LINE_CTES,
    """
    SELECT date_trunc('hour', order_date) AS hour_start, country, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(sales_amount) FILTER (sales_amount > 0), 0) AS gross_sales,
           coalesce(sum(sales_amount) FILTER (sales_amount < 0), 0) AS returned_sales
    FROM lines WHERE feed = 'uk' AND order_date IS NOT NULL GROUP BY 1, 2""",
)

STREAM_UK_CUSTOMER_SESSIONS_SQL = query(
    layers.LINE_CTES
    | {
        "gaps": """
            SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
            FROM lines WHERE feed = 'uk' AND customer_id IS NOT NULL AND order_date IS NOT NULL""",
        "numbered": """
            SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY customer_id ORDER BY order_date) AS session_no
            FROM gaps""",
    },
    """
    SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, sum(sales_amount) AS total_sales
    FROM numbered GROUP BY customer_id, session_no""",
)
