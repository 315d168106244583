"""Helpers for the DuckDB reference SQL that defines each query's expected result independently of Spark.

The statements are defined in each package's ``sql`` module and refer to the input tables by name.
"""


def query(ctes: dict[str, str], select: str) -> str:
    """Build a statement that prefixes ``select`` with the given common table expressions."""
    cte_sql = ",\n".join(f"{name} AS ({text})" for name, text in ctes.items())
    return f"WITH RECURSIVE {cte_sql}\n{select}"


def number(text: str, precision: int = 38, scale: int = 0) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST(trim({text}) AS DECIMAL({precision},{scale})), NULL)"


def grouped_number(text: str, precision: int = 38, scale: int = 0) -> str:
    return number(f"replace({text}, ',', '')", precision, scale)


def day_first_date(text: str) -> str:
    pattern = " *[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} *"
    return f"if(regexp_full_match({text}, '{pattern}'), try_strptime(trim({text}), '%d-%m-%Y')::DATE, NULL)"


def month_first_time(text: str) -> str:
    pattern = " *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2} *"
    return f"if(regexp_full_match({text}, '{pattern}'), try_strptime(trim({text}), '%m/%d/%Y %H:%M'), NULL)"


def serial_number(identifier: str) -> str:
    return f"TRY_CAST(regexp_extract({identifier}, '(?:^|[^0-9])([0-9]{{1,18}}) *$', 1) AS BIGINT)"
