"""SQL equivalents of the jobs that clean and summarise store reports."""

from statloom.plans import shared_sql as sql
from statloom.plans.shared_sql import FINITE_SALES

_MEASURES = ("sales_amount", "customer_count", "day_of_week", "is_open", "promo")
_FLAGS = ("state_holiday", "school_holiday")
_NUMERIC_COLUMNS = ("store_id", *_MEASURES)
_TEXT_COLUMNS = ("sale_date", *_FLAGS)

_REPORTS_NAN_AS_NULL = """(
    SELECT * REPLACE (if(isnan(sales_amount), NULL, sales_amount) AS sales_amount) FROM store_days
)"""

_STORE_SALES = f"""(
    SELECT store_id, {sql.finite("sales_amount")} AS x FROM store_days WHERE store_id IS NOT NULL
)"""

DROP_INCOMPLETE_ROWS = f"""
    SELECT * EXCLUDE (received_at) FROM {_REPORTS_NAN_AS_NULL} WHERE COLUMNS(*) IS NOT NULL
"""

FILL_MISSING_NUMBERS = f"""
    SELECT * EXCLUDE (received_at)
        REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in _NUMERIC_COLUMNS)})
    FROM {_REPORTS_NAN_AS_NULL}
"""

PREVIEW_LARGEST_SALES = f"""
    SELECT (row_number() OVER (ORDER BY sales_amount DESC, row_id))::INTEGER AS place,
        row_id, store_id, sale_date, sales_amount
    FROM {FINITE_SALES} QUALIFY place <= 5
"""

DESCRIBE_COLUMNS = " UNION ALL BY NAME ".join(
    [
        f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean,
            stddev_samp(x) AS stddev_samp, var_samp(x) AS var_samp, min(x) AS min_value,
            max(x) AS max_value
        FROM (SELECT {sql.finite(name)} AS x FROM store_days)"""
        for name in _NUMERIC_COLUMNS
    ]
    + [f"""SELECT '{name}' AS column_name, count({name}) AS n, min({name}) AS min_text,
            max({name}) AS max_text
        FROM store_days""" for name in _TEXT_COLUMNS]
)

COLUMN_DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count({name}) AS n,
        count(DISTINCT {name}) AS distinct_count
    FROM {_REPORTS_NAN_AS_NULL}"""
    for name in ("row_id", "received_at", *_NUMERIC_COLUMNS, *_TEXT_COLUMNS)
)

STORE_SUMMARY_STATISTICS = f"""
    SELECT store_id, count(x) AS n, count(DISTINCT x) AS distinct_count, min(x) AS min_value,
        max(x) AS max_value, sum(x) AS total, avg(x) AS mean, stddev_samp(x) AS stddev_samp,
        stddev_pop(x) AS stddev_pop, var_samp(x) AS var_samp, var_pop(x) AS var_pop
    FROM {_STORE_SALES} GROUP BY store_id
"""

STORE_CUSTOM_AGGREGATES = f"""
    SELECT store_id, count(x) AS n, avg(x) AS mean, sqrt(avg(x * x)) AS quadratic_mean,
        avg((x < 8000)::INTEGER) AS share_below
    FROM {_STORE_SALES} GROUP BY store_id
"""

SALES_VALUE_COUNTS = f"SELECT sales_amount, count(*) AS frequency FROM {_REPORTS_NAN_AS_NULL} GROUP BY ALL"

COUNT_OF_SALES_VALUES = """
    SELECT asked, count(sales_amount) AS frequency
    FROM (VALUES ('934.0'), ('934'), ('0'), ('-0.001'), ('abc')) AS questions (asked)
    LEFT JOIN store_days ON sales_amount = TRY_CAST(asked AS DOUBLE)
    GROUP BY asked
"""

TOP_SALES_VALUES = f"""
    SELECT (row_number() OVER (ORDER BY frequency DESC, sales_amount))::INTEGER AS place, *
    FROM ({SALES_VALUE_COUNTS}) WHERE sales_amount IS NOT NULL QUALIFY place <= 5
"""

STORE_CUSTOMER_MODE = """
    WITH most_frequent AS (
        SELECT store_id, customer_count, count(*) AS frequency FROM store_days
        WHERE is_open = 1 AND store_id IS NOT NULL AND customer_count IS NOT NULL
        GROUP BY store_id, customer_count
        QUALIFY count(*) = max(count(*)) OVER (PARTITION BY store_id)
    )
    SELECT store_id, min(customer_count) AS mode_value, frequency, count(*) AS tied_values
    FROM most_frequent GROUP BY ALL
"""

_ITEMS = " UNION ALL BY NAME ".join(
    [
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS number_value FROM {_REPORTS_NAN_AS_NULL}"
        for c in _MEASURES
    ]
    + [
        f"SELECT '{c}' AS column_name, {c} AS text_value FROM store_days"
        for c in _FLAGS
    ]
)

FREQUENT_ITEMS = f"""
    WITH counted AS (
        SELECT column_name, number_value, text_value, count(*) AS frequency,
            sum(count(*)) OVER (PARTITION BY column_name) AS n
        FROM ({_ITEMS}) WHERE number_value IS NOT NULL OR text_value IS NOT NULL
        GROUP BY column_name, number_value, text_value
    )
    SELECT column_name,
        (row_number() OVER (
            PARTITION BY column_name ORDER BY frequency DESC, number_value, text_value
        ))::INTEGER AS place,
        number_value, text_value, frequency, frequency / n AS share
    FROM counted WHERE frequency * 100 > n * 40
"""
