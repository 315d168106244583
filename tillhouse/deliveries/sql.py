"""DuckDB reference SQL for validating and loading delivered files."""

from tillhouse.functions.sql import day_first_date, month_first_time, query
from tillhouse.plans.sql import TYPED_HEADER, TYPED_UK
from tillhouse.sources.feeds import (
    INDIA_DETAILS_CSV,
    INDIA_ORDERS_CSV,
    UK_ORDERS_CSV,
    Delivery,
)

_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_RECORD = r"regexp_replace(line_text, '\r$', '')"


def _parsed_records_sql(
    delivery: Delivery, invalid_date_condition: str = "false"
) -> str:
    fields = ", ".join(
        f"fields[{index}] AS {name}"
        for index, name in enumerate(delivery.feed.columns, start=1)
    )
    return rf"""
        SELECT * EXCLUDE (record, field_count), CASE
            WHEN contains(record, chr(65533)) THEN 'encoding'
            WHEN NOT regexp_full_match(record, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN 'quoting'
            WHEN field_count != {len(delivery.feed.columns)} THEN 'field_count'
            WHEN {invalid_date_condition} THEN 'date'
        END AS fault
        FROM (
            SELECT * EXCLUDE (fields), len(fields) AS field_count, {fields}
            FROM (
                SELECT '{delivery.name}' AS source_table, *, {_RECORD} AS record,
                       [CASE WHEN token[1] = '"' THEN replace(token[2:-2], '""', '"')
                             WHEN token NOT IN ('', '\N') THEN token END
                        FOR token IN regexp_extract_all(record || ',', '({_FIELD}),', 1)] AS fields
                FROM {delivery.name} WHERE line_no > 1))"""


RECORD_STEPS = {
    "header_records": _parsed_records_sql(
        INDIA_ORDERS_CSV,
        f"order_date IS NOT NULL AND {day_first_date('order_date')} IS NULL",
    ),
    "detail_records": _parsed_records_sql(INDIA_DETAILS_CSV),
    "uk_records": _parsed_records_sql(UK_ORDERS_CSV),
    "timed_uk_records": _parsed_records_sql(
        UK_ORDERS_CSV,
        f"invoice_date IS NOT NULL AND {month_first_time('invoice_date')} IS NULL",
    ),
    "loaded_headers": "SELECT * FROM header_records QUALIFY count(fault) OVER (PARTITION BY file_name) = 0",
    "loaded_details": "SELECT * FROM detail_records QUALIFY count(fault) OVER (PARTITION BY file_name) = 0",
    "loaded_uk": "SELECT * FROM uk_records WHERE fault IS NULL",
    "typed_uk": f"SELECT file_name, line_no, {TYPED_UK} FROM timed_uk_records WHERE fault IS NULL",
    "delivered_lines": """
        SELECT 'india_orders_csv' AS source_table, * FROM india_orders_csv
        UNION ALL SELECT 'india_details_csv', * FROM india_details_csv
        UNION ALL SELECT 'uk_orders_csv', * FROM uk_orders_csv""",
}

CSV_LOAD_TOLERANT_SQL = query(
    RECORD_STEPS, "SELECT * EXCLUDE (source_table, line_text, fault) FROM loaded_uk"
)
CSV_LOAD_STRICT_SQL = query(
    RECORD_STEPS,
    "SELECT * EXCLUDE (source_table, line_text, fault) FROM loaded_details",
)
CSV_LOAD_DATED_SQL = query(
    RECORD_STEPS, f"SELECT file_name, line_no, {TYPED_HEADER} FROM loaded_headers"
)
UK_DELIVERY_QUARANTINE_SQL = query(
    RECORD_STEPS,
    "SELECT file_name, line_no, line_text, fault AS reason FROM timed_uk_records WHERE fault IS NOT NULL",
)

CSV_LOAD_REPORT_SQL = query(
    RECORD_STEPS
    | {
        "judged": "FROM header_records UNION ALL BY NAME FROM detail_records UNION ALL BY NAME FROM uk_records",
        "loaded": "FROM loaded_headers UNION ALL BY NAME FROM loaded_details UNION ALL BY NAME FROM loaded_uk",
    },
    """
    SELECT source_table, file_name, count(judged.line_text) AS records, count(judged.fault) AS bad_records,
           count(loaded.line_text) AS rows_loaded,
           min(line_no) FILTER (judged.fault IS NOT NULL) AS first_bad_line,
           arg_min(judged.fault, line_no) AS first_error,
           CASE WHEN bad_records = 0 THEN 'loaded' WHEN rows_loaded > 0 THEN 'partial' ELSE 'failed' END AS status
    FROM delivered_lines
    LEFT JOIN judged USING (source_table, file_name, line_no)
    LEFT JOIN loaded USING (source_table, file_name, line_no)
    GROUP BY source_table, file_name""",
)

RESENT_FILE_DETECTION_SQL = query(
    RECORD_STEPS,
    f"""
    SELECT source_table, file_name, min(file_name) OVER (PARTITION BY source_table, content) AS original_file,
           len(content) AS records
    FROM (SELECT source_table, file_name, list_sort(list({_RECORD})) AS content
          FROM delivered_lines WHERE line_no > 1 GROUP BY ALL)
    QUALIFY file_name > original_file""",
)


def _new_records_sql(delivery: Delivery, source_cte: str, order_date_expr: str) -> str:
    columns = ", ".join(delivery.feed.columns)
    return f"""
        SELECT '{delivery.name}' AS source_table, {order_date_expr}::DATE AS order_day,
               min(TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^/]*$', 1) AS DATE))
                   AS delivered_on
        FROM (SELECT {columns}, file_name FROM {source_cte} WHERE fault IS NULL
              UNION ALL SELECT *, NULL FROM {delivery.feed.name})
        GROUP BY {columns} HAVING count(file_name) = count(*)"""


DELIVERY_LATENESS_SQL = query(
    RECORD_STEPS
    | {
        "new_headers": _new_records_sql(
            INDIA_ORDERS_CSV, "loaded_headers", day_first_date("order_date")
        ),
        "new_uk": _new_records_sql(
            UK_ORDERS_CSV, "timed_uk_records", month_first_time("invoice_date")
        ),
        "months": """
            SELECT source_table, date_diff('month', order_day, delivered_on)::INT AS months_late,
                   count(*) AS new_records, max(delivered_on - order_day)::INT AS max_days_late
            FROM (FROM new_headers UNION ALL FROM new_uk) GROUP BY 1, 2""",
    },
    """
    SELECT *, if(months_late IS NULL, NULL,
                 sum(new_records) OVER (PARTITION BY source_table ORDER BY months_late NULLS LAST)
                 / sum(new_records) FILTER (months_late IS NOT NULL) OVER (PARTITION BY source_table)
              ) AS cumulative_share
    FROM months""",
)
