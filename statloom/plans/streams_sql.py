"""Batch SQL equivalents of the streaming jobs' final results, computed over the full tables."""

from statloom.plans import shared_sql as sql
from statloom.plans.exports_sql import VALID_LINES
from statloom.plans.income_sql import unpivot_by_gender
from statloom.plans.quotes_sql import LATEST_QUOTES, INDEX_PRICES
from statloom.plans.sales_distribution_sql import STORE_FENCES
from statloom.plans.shared_sql import FINITE_SALES

STREAM_EXPORT_INGEST = f"""
    SELECT file_name, line_no, store_id, sale_date, sales_amount, customer_count FROM {VALID_LINES}
"""

STREAM_OUTLIER_ALERTS = f"""
    SELECT file_name, line_no, store_id, sales_amount, lower_fence, upper_fence
    FROM {VALID_LINES} JOIN {STORE_FENCES} USING (store_id)
    WHERE sales_amount NOT BETWEEN lower_fence AND upper_fence
"""

STREAM_STORE_MOMENTS = f"""
    SELECT store_id, count(*) AS n, avg(sales_amount) AS mean, var_samp(sales_amount) AS var_samp,
        sqrt(avg(sales_amount * sales_amount)) AS quadratic_mean, min(sales_amount) AS min_value,
        max(sales_amount) AS max_value
    FROM {FINITE_SALES} WHERE store_id IS NOT NULL GROUP BY store_id
"""

STREAM_DAILY_CDF = f"""
    SELECT sale_date, count(*) AS n, avg(sales_amount) AS mean,
        avg((sales_amount < 8000)::INTEGER) AS share_below,
        count(*) FILTER (epoch_us(received_at) >= epoch_us(sale_date + 2)) AS late_rows
    FROM (SELECT * REPLACE ({sql.iso_date("sale_date")} AS sale_date) FROM {FINITE_SALES})
    WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

STREAM_CUSTOMER_PMF = """
    SELECT customer_count, count(*) AS frequency, count(*) / sum(count(*)) OVER () AS pmf,
        row_number() OVER (ORDER BY count(*) DESC, customer_count) = 1 AS is_mode
    FROM store_days WHERE customer_count IS NOT NULL GROUP BY customer_count
"""

_AGE_CELLS = unpivot_by_gender("""
    SELECT *, tax_year AS t, age_band AS r FROM income_counts
    WHERE tax_year IS NOT NULL AND age_band IS NOT NULL
""")

STREAM_INDEPENDENCE_TESTS = f"""
    SELECT t AS tax_year, total, statistic, dof, p_value, reject_h0
    FROM {sql.independence_tests(f"(SELECT DISTINCT t FROM {_AGE_CELLS})", _AGE_CELLS)}
"""

STREAM_INDEX_CORRELATION = f"""
    SELECT symbol, count(index_price + share_price) AS n,
        {sql.pearson("index_price", "share_price")} AS pearson,
        covar_samp(index_price, share_price) AS covar_samp
    FROM {LATEST_QUOTES} LEFT JOIN {INDEX_PRICES} USING (quote_date) GROUP BY symbol
"""
