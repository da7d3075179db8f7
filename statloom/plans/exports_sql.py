"""Reference SQL queries for the store export jobs."""

from statloom.plans import shared_sql as sql
from statloom.plans.shared_sql import FINITE_SALES

_SPLIT_LINES = r"""(
    SELECT *,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = arg_min(line_text, line_no) OVER (PARTITION BY file_name) THEN 'header'
            ELSE 'data'
        END AS kind,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,])*)', 1)
        ] AS fields
    FROM store_export_lines
)"""

_PARSED_LINES = f"""(
    SELECT *,
        {sql.integer("fields[1]", "BIGINT")} AS store_id,
        fields[3] AS sale_date,
        {sql.decimal("fields[4]")} AS sales_amount,
        {sql.integer("fields[5]")} AS customer_count
    FROM {_SPLIT_LINES}
)"""

DATA_LINES = f"(SELECT * FROM {_PARSED_LINES} WHERE kind = 'data')"

VALID_LINES = f"""(
    SELECT * FROM {_PARSED_LINES} WHERE store_id IS NOT NULL AND sales_amount IS NOT NULL
)"""

STORE_SALES_INGEST = f"""
    SELECT sale_date, store_id, {sql.integer("fields[2]")} AS day_of_week, customer_count,
        {sql.integer("fields[7]")} AS promo, {sql.integer("fields[6]")} AS is_open,
        fields[8] AS state_holiday, fields[9] AS school_holiday, sales_amount,
        fields[5] AS customer_text
    FROM {DATA_LINES}
"""

EXPORT_LINE_AUDIT = f"""
    SELECT file_name, count(*) AS total_lines,
        count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'header') AS header_lines,
        count(*) FILTER (kind = 'data') AS data_lines,
        count(*) FILTER (kind = 'data' AND len(fields) < 9) AS short_lines,
        count(*) FILTER (kind = 'data' AND len(fields) > 9) AS long_lines,
        count(*) FILTER (kind = 'data' AND fields[4] IS NULL) AS missing_sales,
        count(fields[4]) FILTER (kind = 'data' AND sales_amount IS NULL) AS bad_sales,
        data_lines - count(DISTINCT line_text) FILTER (kind = 'data') AS repeated_lines
    FROM {_PARSED_LINES} GROUP BY file_name
"""

_FIELD_TYPES = {
    "store_id": "bigint",
    "day_of_week": "int",
    "sale_date": "date",
    "sales_amount": "double",
    "customer_count": "int",
    "is_open": "int",
    "promo": "int",
    "state_holiday": "string",
    "school_holiday": "string",
}

_CAST_EXPRESSIONS = {
    "bigint": sql.integer("field", "BIGINT"),
    "int": sql.integer("field"),
    "date": sql.iso_date("field"),
    "double": sql.decimal("field"),
    "string": "field",
}

EXPORT_FIELD_AUDIT = f"WITH lines AS {DATA_LINES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, '{data_type}' AS data_type,
        count({_CAST_EXPRESSIONS[data_type]}) AS readable, count(field) - readable AS unreadable,
        count(*) - count(field) AS missing
    FROM (SELECT fields[{position}] AS field FROM lines)"""
    for position, (name, data_type) in enumerate(_FIELD_TYPES.items(), start=1)
)

_SALES_VALUES = f"""(
    SELECT 'sales' AS column_name, sales_amount AS x FROM {DATA_LINES} WHERE x IS NOT NULL
)"""

STORE_SALES_HISTOGRAM = (
    f"SELECT * EXCLUDE (column_name) FROM {sql.histograms(_SALES_VALUES, 10)}"
)

STORE_SALES_ENRICHMENT = f"""
    SELECT file_name, line_no, sales_amount,
        count(*) OVER (PARTITION BY sales_amount) AS sales_count,
        if(sales_amount IS NULL, NULL, sales_count / count(sales_amount) OVER ()) AS sales_pmf,
        (sales_amount - avg(sales_amount) OVER ())
            / {sql.deviation("sales_amount", "OVER ()")} AS z,
        {sql.scaled("sales_amount", "OVER ()")} AS sales_scaled
    FROM {DATA_LINES}
"""

SCALE_EXPORTS_WITH_SAVED_MODEL = f"""
    WITH centred AS (
        SELECT *, sales_amount - (SELECT avg(sales_amount) FROM {FINITE_SALES}) AS gap
        FROM {DATA_LINES}
    )
    SELECT file_name, line_no, sales_amount,
        coalesce(gap / (SELECT {sql.deviation("sales_amount")} FROM {FINITE_SALES}), 0 * gap)
            AS sales_z
    FROM centred
"""

_COMBINED_SALES = f"""(
    SELECT store_id, sales_amount AS x, sales_amount AS exported FROM {VALID_LINES}
    UNION ALL BY NAME
    SELECT store_id, sales_amount AS x, sales_amount AS reported FROM {FINITE_SALES}
    WHERE store_id IS NOT NULL
)"""

MERGE_STORE_MOMENTS = f"""
    SELECT store_id, count(*) AS n, count(exported) AS new_values, avg(x) AS mean,
        var_samp(x) AS var_samp, sqrt(avg(x * x)) AS quadratic_mean, min(x) AS min_value,
        max(x) AS max_value
    FROM {_COMBINED_SALES} GROUP BY store_id
"""

EXPORT_SHIFT_EFFECT_SIZE = f"""
    SELECT store_id, {sql.effect_size("exported", "reported")} FROM {_COMBINED_SALES} GROUP BY store_id
"""
