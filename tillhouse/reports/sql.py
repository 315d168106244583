"""DuckDB SQL versions of the reports, written for clarity rather than scalability."""

from tillhouse.dimensions.sql import PRICE_STEPS
from tillhouse.functions.sql import grouped_number, query
from tillhouse.incremental.sql import LATEST_CHANGES
from tillhouse.plans.sql import FACT_CTES, LINE_CTES, MART_CTES, TOTALS
from tillhouse.reports.movers import BREAKDOWNS

GEOGRAPHY_ROLLUP_SQL = query(
    FACT_CTES,
    f"""
    SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
                ELSE 'all' END AS geo_level,
           country, state, city, count(*) AS line_count, {TOTALS}
    FROM reporting GROUP BY ROLLUP (country, state, city) HAVING count(*) > 0""",
)

CATEGORY_YEAR_CUBE_SQL = query(
    FACT_CTES,
    f"""
    SELECT grouping(country, category, year)::INT AS rolled_up, country, category, year,
           count(DISTINCT order_id) AS order_count, {TOTALS}
    FROM reporting GROUP BY CUBE (country, category, year) HAVING count(*) > 0""",
)

MONTHLY_SALES_GROWTH_SQL = query(
    MART_CTES
    | {
        "calendar": """
            SELECT country, unnest(generate_series(min(year * 12 + month - 1), max(year * 12 + month - 1))) AS serial
            FROM monthly_sales_trend GROUP BY country""",
        "months": """
            SELECT calendar.country, (serial // 12)::INT AS year, (serial % 12 + 1)::INT AS month,
                   coalesce(total_sales, 0) AS total_sales
            FROM calendar LEFT JOIN monthly_sales_trend trend
              ON calendar.country IS NOT DISTINCT FROM trend.country AND serial = trend.year * 12 + trend.month - 1""",
    },
    """
    SELECT *, lag(total_sales) OVER by_month AS prior_month_sales,
           lag(total_sales, 12) OVER by_month AS prior_year_sales,
           (total_sales - prior_month_sales)::DOUBLE / nullif(abs(prior_month_sales), 0) AS month_growth,
           (total_sales - prior_year_sales)::DOUBLE / nullif(abs(prior_year_sales), 0) AS year_growth,
           sum(total_sales) OVER (PARTITION BY country, year ORDER BY month) AS year_to_date
    FROM months WINDOW by_month AS (PARTITION BY country ORDER BY year, month)""",
)

INDIA_FISCAL_TARGET_ATTAINMENT_SQL = query(
    MART_CTES,
    """
    SELECT *, sum(actual_sales) OVER so_far AS actual_to_date, sum(target_amount) OVER so_far AS target_to_date,
           actual_to_date::DOUBLE / nullif(target_to_date, 0) AS attainment
    FROM (SELECT category, year, month, year - (month < 4)::INT AS fiscal_year,
                 coalesce(actual_sales, 0) AS actual_sales, coalesce(max_target, 0) AS target_amount
          FROM actuals_beside_targets)
    WINDOW so_far AS (PARTITION BY category, fiscal_year ORDER BY year, month)""",
)

_EXCHANGE_RATE_STEPS = LINE_CTES | {
    "rated": """
        SELECT *, if(feed = 'usa', 1, (
            SELECT arg_max(usd_per_unit, rate_date) FROM exchange_rates
            WHERE currency = if(feed = 'uk', 'GBP', 'INR') AND rate_date <= day AND usd_per_unit IS NOT NULL
        ))::DECIMAL(20,6) AS rate
        FROM (SELECT *, order_date::DATE AS day FROM lines)""",
}

SALES_IN_USD_SQL = query(
    _EXCHANGE_RATE_STEPS,
    """
    SELECT year(day)::INT AS year, month(day)::INT AS month, country, count(*) AS line_count,
           count(*) - count(rate) AS unconverted_lines,
           round(sum(sales_amount * rate), 2) AS sales_usd, round(sum(profit * rate), 2) AS profit_usd
    FROM rated GROUP BY 1, 2, 3""",
)

PRICE_VOLUME_BRIDGE_SQL = query(
    LINE_CTES
    | {
        "this_year": """
            SELECT feed, product_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
                   sum(sales_amount) AS s1, sum(quantity)::DECIMAL(38,0) AS q1
            FROM sales WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3, 4""",
        "last_year": "SELECT feed, product_id, year + 1 AS year, month, s1 AS s0, q1 AS q0 FROM this_year",
    },
    """
    SELECT feed, year, month, sum(s0) AS prior_sales, sum(s1) AS current_sales,
           coalesce(sum(((q1 - q0) * s0)::DOUBLE / q0), 0) AS volume_effect,
           coalesce(sum((s1 * q0 - s0 * q1)::DOUBLE / q0), 0) AS price_effect,
           coalesce(sum(s1) FILTER (s0 IS NULL), 0) AS new_sales, coalesce(sum(s0) FILTER (s1 IS NULL), 0) AS lost_sales
    FROM this_year FULL JOIN last_year USING (feed, product_id, year, month)
    GROUP BY 1, 2, 3 HAVING count(s0) > 0 AND count(s1) > 0""",
)

MONTHLY_TOP_PRODUCTS_SQL = query(
    FACT_CTES
    | {
        "ranked": """
            SELECT country, year, month,
                   row_number() OVER (PARTITION BY country, year, month
                                      ORDER BY sum(sales_amount) DESC, product_id)::INT AS product_rank,
                   product_id, sum(sales_amount) AS total_sales
            FROM reporting WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND sales_amount IS NOT NULL
            GROUP BY country, year, month, product_id""",
    },
    """
    SELECT ranked.*, earlier.product_rank AS previous_rank
    FROM ranked LEFT JOIN ranked earlier
      ON ranked.country IS NOT DISTINCT FROM earlier.country AND ranked.product_id = earlier.product_id
     AND ranked.year * 12 + ranked.month = earlier.year * 12 + earlier.month + 1
    WHERE ranked.product_rank <= 10""",
)

PRODUCT_ABC_CLASSES_SQL = query(
    FACT_CTES
    | {
        "products": """
            SELECT country, product_id, sum(sales_amount) AS total_sales,
                   sum(total_sales) OVER (PARTITION BY country ORDER BY total_sales DESC, product_id) AS so_far,
                   sum(total_sales) OVER (PARTITION BY country) AS overall
            FROM reporting WHERE product_id IS NOT NULL GROUP BY country, product_id HAVING total_sales > 0""",
    },
    """
    SELECT country, product_id, total_sales, so_far::DOUBLE / overall AS cumulative_share,
           CASE WHEN (so_far - total_sales) * 100 < overall * 80 THEN 'A'
                WHEN (so_far - total_sales) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM products""",
)

ORDER_VALUE_DISTRIBUTION_SQL = query(
    LINE_CTES,
    """
    SELECT feed, country, count(*) AS order_count, avg(size) AS mean_lines, avg(value)::DOUBLE AS mean_value,
           list_sort(list(value))[(order_count * 50 + 99) // 100] AS p50,
           list_sort(list(value))[(order_count * 90 + 99) // 100] AS p90,
           list_sort(list(value))[(order_count * 99 + 99) // 100] AS p99, max(value) AS max_value
    FROM (SELECT feed, country, order_id, count(*) AS size, sum(sales_amount) AS value
          FROM lines WHERE order_id IS NOT NULL AND sales_amount IS NOT NULL GROUP BY ALL)
    GROUP BY feed, country""",
)

USA_DISCOUNT_PROFITABILITY_SQL = query(
    LINE_CTES,
    """
    SELECT category, sub_category, discount, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
           sum(sales_amount) AS total_sales, sum(profit) AS total_profit,
           if(total_sales = 0, 0, total_profit::DOUBLE / total_sales) AS profit_margin
    FROM lines WHERE feed = 'usa' AND sales_amount IS NOT NULL AND profit IS NOT NULL GROUP BY 1, 2, 3""",
)

USA_SHIPPING_TIMES_SQL = """
    SELECT region, ship_mode, count(*) - count(ship_date) AS unshipped_lines,
           count(ship_date) - count(delay) AS invalid_lines, count(delay) AS shipped_lines, avg(delay) AS mean_days,
           list_sort(list(delay))[(shipped_lines * 50 + 99) // 100] AS median_days,
           list_sort(list(delay))[(shipped_lines * 95 + 99) // 100] AS p95_days, max(delay) AS max_days
    FROM (SELECT *, if(order_date <= ship_date, (ship_date - order_date)::INT, NULL) AS delay FROM usa_orders)
    GROUP BY region, ship_mode"""

USA_OPEN_LINE_BACKLOG_SQL = query(
    {
        "spans": "SELECT * FROM usa_orders WHERE order_date <= coalesce(ship_date, order_date)",
        "calendar": """
            SELECT region, unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                                   FROM spans))::DATE AS backlog_day
            FROM (SELECT DISTINCT region FROM spans)""",
    },
    """
    SELECT calendar.region, backlog_day, count(*) FILTER (order_date = backlog_day) AS ordered_lines,
           count(*) FILTER (ship_date = backlog_day) AS shipped_lines, count(order_date) - shipped_lines AS open_lines
    FROM calendar LEFT JOIN spans
      ON calendar.region IS NOT DISTINCT FROM spans.region
     AND backlog_day BETWEEN order_date AND coalesce(ship_date, DATE '9999-12-31')
    GROUP BY 1, 2""",
)

UK_RETURN_MATCHING_SQL = query(
    LINE_CTES
    | {
        "returns": "SELECT *, row_number() OVER () AS serial FROM lines WHERE feed = 'uk' AND quantity < 0"
    },
    """
    SELECT r.order_id, r.customer_id, r.product_id, r.order_date, r.quantity,
           sale.order_id AS sale_order_id, sale.order_date AS sale_date, sale.quantity AS sale_quantity,
           (r.order_date::DATE - sale.order_date::DATE)::INT AS days_to_return
    FROM returns r LEFT JOIN (FROM lines WHERE feed = 'uk' AND quantity > 0) sale
      ON r.customer_id = sale.customer_id AND r.product_id = sale.product_id AND sale.order_date <= r.order_date
    QUALIFY row_number() OVER (
        PARTITION BY serial ORDER BY sale.order_date DESC, sale.quantity DESC, sale.order_id DESC NULLS LAST) = 1""",
)

CUSTOMER_RFM_SCORES_SQL = query(
    LINE_CTES
    | {
        "customers": """
            SELECT feed, customer_id, (max(max(day)) OVER (PARTITION BY feed) - max(day))::INT AS recency_days,
                   count(DISTINCT order_id) AS frequency, sum(sales_amount) AS monetary,
                   count(*) OVER (PARTITION BY feed) AS n
            FROM purchases GROUP BY feed, customer_id""",
    },
    """
    SELECT * EXCLUDE (n),
           (1 + 5 * (rank() OVER (PARTITION BY feed ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
           (1 + 5 * (rank() OVER (PARTITION BY feed ORDER BY frequency) - 1) // n)::INT AS f_score,
           (1 + 5 * (rank() OVER (PARTITION BY feed ORDER BY monetary) - 1) // n)::INT AS m_score
    FROM customers""",
)

CUSTOMER_COHORT_RETENTION_SQL = query(
    LINE_CTES
    | {
        "placed": """
            SELECT *, date_trunc('month', min(day) OVER (PARTITION BY feed, customer_id))::DATE AS cohort_month,
                   date_diff('month', cohort_month, day) AS months_since,
                   date_diff('month', cohort_month, max(day) OVER (PARTITION BY feed)) AS months_followed
            FROM purchases""",
        "grid": """
            SELECT feed, cohort_month, unnest(generate_series(0, months_followed))::INT AS months_since,
                   count(DISTINCT customer_id) AS cohort_size
            FROM placed GROUP BY feed, cohort_month, months_followed""",
    },
    """
    SELECT grid.*, count(DISTINCT customer_id) AS active_customers, coalesce(sum(sales_amount), 0) AS total_sales,
           active_customers / cohort_size AS retention
    FROM grid LEFT JOIN placed USING (feed, cohort_month, months_since) GROUP BY 1, 2, 3, 4""",
)

ROLLING_ACTIVE_CUSTOMERS_SQL = query(
    LINE_CTES
    | {
        "calendar": """
            SELECT feed, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS order_day
            FROM purchases GROUP BY feed""",
        "counted": """
            SELECT feed, customer_id, day, sum(sales_amount) AS amount, day + unnest(range(28))::INT AS order_day
            FROM purchases GROUP BY feed, customer_id, day""",
    },
    """
    SELECT feed, order_day, count(DISTINCT customer_id) FILTER (day = order_day) AS day_customers,
           coalesce(sum(amount) FILTER (day = order_day), 0) AS day_sales,
           count(DISTINCT customer_id) AS customers_28d, coalesce(sum(amount), 0) AS sales_28d
    FROM calendar LEFT JOIN counted USING (feed, order_day) GROUP BY feed, order_day""",
)

CONSTANT_CURRENCY_GROWTH_SQL = query(
    _EXCHANGE_RATE_STEPS
    | {
        "months": """
            SELECT feed, year(day)::INT AS year, month(day)::INT AS month,
                   sum(sales_amount) AS local_sales, round(sum(sales_amount * rate), 2) AS sales_usd
            FROM rated WHERE rate IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3""",
        "earlier": """
            SELECT feed, year + 1 AS year, month, local_sales AS prior_local_sales, sales_usd AS prior_sales_usd
            FROM months WHERE local_sales > 0""",
    },
    """
    SELECT *, sales_usd::DOUBLE / nullif(prior_sales_usd, 0) - 1 AS reported_growth,
           local_sales::DOUBLE / prior_local_sales - 1 AS constant_currency_growth,
           sales_usd - prior_sales_usd * (local_sales::DOUBLE / prior_local_sales) AS currency_effect
    FROM months JOIN earlier USING (feed, year, month)""",
)

CUSTOMER_REVENUE_MOVEMENTS_SQL = query(
    LINE_CTES
    | {
        "quarters": """
            SELECT feed, customer_id, date_trunc('quarter', day)::DATE AS quarter_start, sum(sales_amount) AS sales,
                   quarter_start = min(quarter_start) OVER (PARTITION BY feed, customer_id) AS is_first
            FROM purchases GROUP BY 1, 2, 3""",
        "earlier": """
            SELECT feed, customer_id, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, sales AS sales_before
            FROM quarters QUALIFY quarters.quarter_start < max(quarters.quarter_start) OVER (PARTITION BY feed)""",
    },
    """
    SELECT feed, quarter_start,
           CASE WHEN sales IS NULL THEN 'lapsed' WHEN is_first THEN 'new' WHEN sales_before IS NULL THEN 'returning'
                WHEN sales > sales_before THEN 'grown' WHEN sales < sales_before THEN 'shrunk' ELSE 'steady'
           END AS movement,
           count(*) AS customers, sum(coalesce(sales, 0) - coalesce(sales_before, 0)) AS sales_change
    FROM quarters FULL JOIN earlier USING (feed, customer_id, quarter_start) GROUP BY 1, 2, 3""",
)

CUSTOMER_REPURCHASE_CURVE_SQL = query(
    LINE_CTES
    | {
        "waits": """
            SELECT feed, lead(day) OVER (PARTITION BY feed, customer_id ORDER BY day) - day AS gap,
                   coalesce(gap, max(day) OVER (PARTITION BY feed) - day) AS watched
            FROM (SELECT DISTINCT feed, customer_id, day FROM purchases)""",
        "steps": """
            SELECT feed, days::INT AS days, count(*) AS waiting, count(*) FILTER (gap = days) AS repurchases
            FROM (SELECT DISTINCT feed, gap AS days FROM waits) JOIN waits USING (feed)
            WHERE watched >= days GROUP BY 1, 2""",
    },
    """
    SELECT *, 1 - product(1 - repurchases / waiting) OVER (PARTITION BY feed ORDER BY days) AS repurchased_share
    FROM steps""",
)

CUSTOMER_CONCENTRATION_SQL = query(
    LINE_CTES
    | {
        "customers": """
            SELECT feed, year(day)::INT AS year, customer_id, sum(sales_amount) AS sales
            FROM purchases GROUP BY 1, 2, 3""",
        "placed": """
            SELECT *, sum(sales) OVER (PARTITION BY feed, year) AS overall, sales::DOUBLE / overall AS share,
                   sum(sales) OVER (PARTITION BY feed, year ORDER BY sales, customer_id) AS so_far
            FROM customers""",
    },
    """
    SELECT feed, year, count(*) AS customers, sum(sales) AS total_sales,
           count(*) FILTER (so_far > overall - so_far) AS customers_for_half,
           max(share) AS largest_share, sum(share * share) AS herfindahl,
           1 - avg(2 * so_far::DOUBLE / overall - share) AS gini
    FROM placed GROUP BY feed, year""",
)

PRODUCT_DEMAND_PATTERNS_SQL = query(
    LINE_CTES
    | {
        "weeks": """
            SELECT feed, product_id, date_trunc('week', order_date)::DATE AS week, sum(quantity) AS units
            FROM sales WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3""",
    },
    """
    SELECT feed, product_id, count(*) AS selling_weeks, sum(units)::DECIMAL(38,0) AS total_units,
           (max(week) - min(week)) / nullif(7 * (selling_weeks - 1), 0) AS mean_interval,
           selling_weeks * sum(units::DOUBLE * units) / (total_units::DOUBLE * total_units) - 1 AS size_variation,
           CASE WHEN selling_weeks = 1 THEN 'single'
                WHEN mean_interval < 1.32 THEN if(size_variation < 0.49, 'smooth', 'erratic')
                ELSE if(size_variation < 0.49, 'intermittent', 'lumpy') END AS pattern
    FROM weeks GROUP BY feed, product_id""",
)

UK_PROMOTION_UPLIFT_SQL = query(
    PRICE_STEPS
    | {
        "cuts": """
            SELECT cut.product_id, cut.valid_from, cut.valid_to, earlier.unit_price AS regular_price,
                   cut.unit_price AS promotion_price,
                   cut.unit_price < greatest(earlier.unit_price, later.unit_price)::DECIMAL(30,4) * 0.2 AS is_suspect,
                   (SELECT max(day) FROM daily WHERE product_id = cut.product_id AND day < cut.valid_from) AS last_seen
            FROM periods cut
            JOIN periods earlier ON earlier.product_id = cut.product_id AND earlier.valid_to = cut.valid_from
            JOIN periods later ON later.product_id = cut.product_id AND later.valid_from = cut.valid_to
            WHERE cut.unit_price <= least(earlier.unit_price, later.unit_price)::DECIMAL(30,4) * 0.9""",
        "measured": """
            SELECT cuts.*, coalesce(sum(quantity) FILTER (day - valid_from BETWEEN 1 AND 7), 0)::DECIMAL(38,0) AS units,
                   coalesce(sum(quantity) FILTER (last_seen - day BETWEEN 1 AND 56), 0) / 56 AS regular_daily_units,
                   last_seen - min(day) >= 56 AND max(day) - valid_from >= 7
                   AND count(DISTINCT day) * 56 >= 10 * (max(day) - min(day) + 1) AS has_evidence
            FROM cuts JOIN priced USING (product_id) GROUP BY 1, 2, 3, 4, 5, 6, 7""",
    },
    """
    SELECT * EXCLUDE (last_seen, has_evidence),
           if(has_evidence, units::DOUBLE / 7 / nullif(regular_daily_units, 0) - 1, NULL) AS unit_uplift,
           if(has_evidence, units::DOUBLE * promotion_price - regular_daily_units * 7 * regular_price, NULL)
               AS extra_sales
    FROM measured""",
)

UK_EXCESS_RETURNS_SQL = query(
    LINE_CTES
    | {
        "moves": """
            SELECT customer_id, product_id, order_date::DATE AS day, quantity::HUGEINT AS units,
                   sum(units) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS balance
            FROM lines
            WHERE feed = 'uk' AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
              AND quantity != 0""",
    },
    """
    SELECT customer_id, product_id, sum(greatest(units, 0))::DECIMAL(38,0) AS bought_units,
           sum(greatest(-units, 0))::DECIMAL(38,0) AS returned_units, -min(balance)::DECIMAL(38,0) AS excess_units,
           min(day) FILTER (balance < 0) AS first_excess_day
    FROM moves GROUP BY customer_id, product_id HAVING excess_units > 0""",
)

INDIA_STATE_TARGETS_SQL = query(
    MART_CTES
    | {
        "goals": """
            SELECT year, month, category, target_date, max(target_amount)::HUGEINT AS goal
            FROM targets WHERE target_amount IS NOT NULL AND month IS NOT NULL AND category IS NOT NULL GROUP BY ALL""",
        "states": """
            SELECT year, month, goals.category, state, goal,
                   greatest(sum(sales_amount) FILTER (order_date < target_date), 0) AS prior_sales,
                   coalesce(sum(sales_amount) FILTER (order_date >= target_date), 0) AS actual_sales
            FROM goals LEFT JOIN (FROM fact WHERE country = 'INDIA') fact
                 ON fact.category = goals.category AND date_diff('month', order_date, target_date) BETWEEN 0 AND 12
            GROUP BY ALL""",
        "running": """
            SELECT *, goal * (sum(prior_sales) OVER (plan ORDER BY state NULLS FIRST))::HUGEINT
                      // nullif(sum(prior_sales) OVER plan, 0)::HUGEINT AS allotted
            FROM states WINDOW plan AS (PARTITION BY year, month, category)""",
    },
    """
    SELECT year, month, category, state, prior_sales,
           (allotted - lag(allotted, 1, 0) OVER (PARTITION BY year, month, category ORDER BY state NULLS FIRST)
           )::BIGINT AS state_target,
           actual_sales, actual_sales - state_target AS variance
    FROM running""",
)

TOP_SALES_MOVERS_SQL = query(
    LINE_CTES
    | {
        "aged": """
            SELECT *, date_diff('month', order_date, max(order_date) OVER (PARTITION BY feed)) AS age,
                   if(age < 12, 0, sales_amount) AS earlier, if(age < 12, sales_amount, 0) AS later
            FROM lines QUALIFY age < 24 AND sales_amount IS NOT NULL""",
        "segments": " UNION ALL ".join(
            f"""
            SELECT feed, '{" / ".join(columns)}' AS breakdown, {" || ' / ' || ".join(columns)} AS segment,
                   sum(earlier) AS prior_sales, sum(later) AS current_sales
            FROM aged GROUP BY ALL HAVING segment IS NOT NULL"""
            for columns in BREAKDOWNS
        ),
        "factors": "SELECT feed, sum(later) / sum(earlier) AS factor FROM aged GROUP BY feed HAVING sum(earlier) > 0",
        "excesses": """
            SELECT segments.*, current_sales - prior_sales * factor AS excess_sales
            FROM segments JOIN factors USING (feed) WHERE abs(excess_sales) >= 1""",
    },
    """
    SELECT feed, if(excess_sales > 0, 'ahead', 'behind') AS direction,
           row_number() OVER (PARTITION BY feed, direction ORDER BY abs(excess_sales) DESC, breakdown, segment
           )::INT AS mover_rank,
           breakdown, segment, prior_sales, current_sales, excess_sales
    FROM excesses QUALIFY mover_rank <= 10""",
)

MONTHLY_PRICE_INDEX_SQL = query(
    LINE_CTES
    | {
        "paid": """
            SELECT *, sales_amount::DOUBLE / quantity AS paid FROM sales
            WHERE product_id IS NOT NULL AND order_date IS NOT NULL""",
        "usual": """
            SELECT feed, product_id, paid AS usual FROM paid GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (PARTITION BY feed, product_id ORDER BY count(*) DESC, paid) = 1""",
        "sold": """
            SELECT feed, product_id, date_trunc('month', order_date)::DATE AS month_start,
                   sum(if(paid BETWEEN usual * 50 AND usual * 200, round(total * 0.01, 4), total)) AS amount,
                   amount / sum(units) AS price
            FROM (SELECT feed, product_id, date_trunc('month', order_date) AS order_date, paid,
                         sum(sales_amount) AS total, sum(quantity) AS units
                  FROM paid GROUP BY ALL) JOIN usual USING (feed, product_id)
            GROUP BY 1, 2, 3""",
        "links": """
            SELECT later.feed, later.product_id, later.month_start,
                   ln(later.price / earlier.price) / 2 * (later.amount / sum(later.amount) OVER matched
                                                          + earlier.amount / sum(earlier.amount) OVER matched) AS link
            FROM sold later JOIN sold earlier USING (feed, product_id)
            WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
            WINDOW matched AS (PARTITION BY later.feed, later.month_start)""",
    },
    """
    SELECT feed, month_start, count(link) AS matched_products, sum(amount) AS total_sales,
           100 * exp(sum(coalesce(sum(link), 0)) OVER (PARTITION BY feed ORDER BY month_start)) AS price_index,
           total_sales * 100 / price_index AS real_sales
    FROM sold LEFT JOIN links USING (feed, product_id, month_start) GROUP BY feed, month_start""",
)

USA_ORDER_MILESTONES_SQL = query(
    {"corrected": f"""
            FROM usa_orders ANTI JOIN usa_order_changes USING (row_id)
            UNION ALL BY NAME FROM ({LATEST_CHANGES}) WHERE NOT is_deleted"""},
    f"""
    SELECT order_id, min(order_date) AS ordered_on, min(ship_date) AS first_shipped_on,
           if(count(ship_date) = count(*), max(ship_date), NULL) AS completed_on,
           count(DISTINCT ship_date) AS shipments, count(*) AS line_count, count(*) - count(ship_date) AS open_lines,
           coalesce(sum({grouped_number("sales", 18, 4)}) FILTER (ship_date IS NULL), 0) AS open_sales,
           CASE open_lines WHEN 0 THEN 'complete' WHEN line_count THEN 'open' ELSE 'partly_shipped' END AS status,
           (completed_on - ordered_on)::INT AS days_to_complete
    FROM corrected WHERE order_id IS NOT NULL GROUP BY order_id""",
)


def _assign_place_level_sql(level: str, source_cte: str, place_columns: str) -> str:
    """Build SQL that assigns ``level`` to unassigned sales in places with at least five unassigned customers."""
    return f"""
        SELECT * REPLACE (coalesce(place_level, if({level} IS NOT NULL AND count(DISTINCT customer_id) OVER (
            PARTITION BY feed, quarter_start, place_level, {place_columns}) >= 5, '{level}', NULL)) AS place_level)
        FROM {source_cte}"""


PUBLISHABLE_PLACE_SALES_SQL = query(
    LINE_CTES
    | {
        "unassigned": """
            SELECT *, date_trunc('quarter', day)::DATE AS quarter_start, NULL::VARCHAR AS place_level FROM purchases""",
        "by_city": _assign_place_level_sql(
            "city", "unassigned", "country, state, city"
        ),
        "by_state": _assign_place_level_sql("state", "by_city", "country, state"),
        "by_country": _assign_place_level_sql("country", "by_state", "country"),
    },
    """
    SELECT feed, quarter_start, if(place_level IS NULL, NULL, country) AS country,
           if(place_level IN ('city', 'state'), state, NULL) AS state, if(place_level = 'city', city, NULL) AS city,
           coalesce(place_level, 'elsewhere') AS place_level,
           if(count(DISTINCT customer_id) >= 5, count(DISTINCT customer_id), NULL) AS customers,
           if(customers IS NULL, NULL, sum(sales_amount)) AS total_sales
    FROM by_country GROUP BY 1, 2, 3, 4, 5, 6""",
)
