"""SQL equivalents of the exact sales distribution jobs."""

from statloom.plans import shared_sql as sql
from statloom.plans.shared_sql import FINITE_SALES

SALES_EXACT_PERCENTILES = f"""
    WITH sorted AS (
        SELECT sales_amount, row_number() OVER (ORDER BY sales_amount) AS place FROM {FINITE_SALES}
    ), wanted AS (
        SELECT pct, greatest((pct * (SELECT count(*) FROM sorted) + 99) // 100, 1) AS place
        FROM range(101) AS percents (pct)
    )
    SELECT pct::INTEGER AS pct, sales_amount FROM wanted JOIN sorted USING (place)
"""

SALES_ECDF = f"""
    SELECT sales_amount, count(*) AS frequency,
        (sum(count(*)) OVER (ORDER BY sales_amount))::BIGINT AS cumulative_count,
        count(*) / sum(count(*)) OVER () AS pmf,
        cumulative_count / sum(count(*)) OVER () AS ecdf
    FROM {FINITE_SALES} GROUP BY sales_amount
"""

PROMO_ECDF_COMPARISON = f"""
    SELECT sales_amount,
        sum(regular) OVER (ORDER BY sales_amount) / nullif(sum(regular) OVER (), 0) AS ecdf_regular,
        sum(promoted) OVER (ORDER BY sales_amount) / nullif(sum(promoted) OVER (), 0) AS ecdf_promo
    FROM (
        SELECT sales_amount, sum(1 - promo) AS regular, sum(promo) AS promoted
        FROM {FINITE_SALES} WHERE promo IN (0, 1) GROUP BY sales_amount
    )
"""

SALES_AVERAGE_RANKS = f"""
    SELECT row_id, {sql.mean_rank(sql.finite("sales_amount"))} AS average_rank FROM store_days
"""

QUANTILE_FENCE_OUTLIERS = f"""
    SELECT row_id, sales_amount, lower_fence, upper_fence
    FROM {FINITE_SALES}
    JOIN (SELECT {sql.fences("sales_amount", "0.1", "0.9")} FROM {FINITE_SALES})
        ON sales_amount NOT BETWEEN lower_fence AND upper_fence
"""

STORE_FENCES = (
    f"(SELECT store_id, {sql.fences('sales_amount')} FROM {FINITE_SALES} GROUP BY ALL)"
)

STORE_BOX_PLOTS = f"""
    SELECT store_id, count(*) AS n, quantile_disc(sales_amount, 0.25) AS q1,
        quantile_disc(sales_amount, 0.5) AS q2, quantile_disc(sales_amount, 0.75) AS q3,
        min(sales_amount) FILTER (sales_amount >= lower_fence) AS whisker_low,
        max(sales_amount) FILTER (sales_amount <= upper_fence) AS whisker_high,
        count(*) FILTER (sales_amount < lower_fence) AS low_outliers,
        count(*) FILTER (sales_amount > upper_fence) AS high_outliers
    FROM {FINITE_SALES} JOIN {STORE_FENCES} USING (store_id) GROUP BY store_id
"""

REPEATED_IQR_TRIMMING = f"""
    WITH RECURSIVE remaining AS (
        SELECT 1 AS round_no, sales_amount AS x FROM {FINITE_SALES}
        UNION ALL
        SELECT round_no + 1, x
        FROM remaining
        JOIN (
            SELECT round_no, {sql.fences("x")} FROM remaining GROUP BY round_no
            HAVING min(x) < lower_fence OR max(x) > upper_fence
        ) USING (round_no)
        WHERE x BETWEEN lower_fence AND upper_fence
    )
    SELECT round_no, count(*) AS n, avg(x) AS mean, quantile_disc(x, 0.25) AS q1,
        quantile_disc(x, 0.75) AS q3,
        coalesce(count(*) - lead(count(*)) OVER (ORDER BY round_no), 0) AS removed
    FROM remaining GROUP BY round_no
"""

REPEATED_ZSCORE_TRIMMING = f"""
    WITH RECURSIVE remaining AS (
        SELECT store_id, 0 AS rounds, sales_amount AS x FROM {FINITE_SALES}
        WHERE store_id IS NOT NULL
        UNION ALL
        SELECT store_id, rounds + 1, x
        FROM remaining
        JOIN (
            SELECT store_id, avg(x) AS centre, 3 * {sql.deviation("x")} AS reach
            FROM remaining GROUP BY store_id
            HAVING greatest(max(x) - centre, centre - min(x)) > reach
        ) USING (store_id)
        WHERE abs(x - centre) <= reach
    )
    SELECT store_id, rounds, count(*) AS kept,
        max(count(*)) OVER (PARTITION BY store_id) - count(*) AS removed, avg(x) AS mean,
        stddev_samp(x) AS stddev_samp
    FROM remaining GROUP BY store_id, rounds
    QUALIFY rounds = max(rounds) OVER (PARTITION BY store_id)
"""
