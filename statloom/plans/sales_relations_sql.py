"""SQL equivalents of the correlation, hypothesis test and effect size jobs for store reports."""

from itertools import combinations, combinations_with_replacement

from statloom.plans import shared_sql as sql
from statloom.plans.shared_sql import FINITE_SALES

_MEASURES = ("customer_count", "day_of_week", "is_open", "promo", "sales_amount")
_COVARIATES = ["day_of_week", "is_open", "promo", "state_holiday", "school_holiday"]

MEASURE_CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(x + y) AS n,
        {sql.pearson("x", "y")} AS pearson, covar_samp(x, y) AS covar_samp,
        covar_pop(x, y) AS covar_pop
    FROM (SELECT {sql.finite(a)} AS x, {sql.finite(b)} AS y FROM store_days)"""
    for a, b in combinations_with_replacement(_MEASURES, 2)
)

MEASURE_RANK_CORRELATIONS = f"""
    WITH ranked AS (
        SELECT {", ".join(f"{sql.mean_rank(name)} AS {name}" for name in _MEASURES)}
        FROM {FINITE_SALES} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _MEASURES)}
    )
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, {sql.pearson(a, b)} AS spearman
    FROM ranked"""
    for a, b in combinations(_MEASURES, 2)
)

STORE_SALES_CUSTOMER_DEPENDENCE = f"""
    WITH pairs AS (
        SELECT store_id, sales_amount AS x, customer_count AS y,
            {sql.mean_rank("sales_amount", "store_id")} AS rank_x,
            {sql.mean_rank("customer_count", "store_id")} AS rank_y
        FROM {FINITE_SALES} WHERE customer_count IS NOT NULL
    )
    SELECT store_id, count(x) AS n, {sql.pearson("x", "y")} AS pearson,
        {sql.pearson("rank_x", "rank_y")} AS spearman, covar_samp(x, y) AS covar_samp
    FROM (SELECT DISTINCT store_id FROM store_days WHERE store_id IS NOT NULL)
    LEFT JOIN pairs USING (store_id) GROUP BY store_id
"""

_HOLIDAY_OBSERVATIONS = """(
    SELECT 0 AS t, store_id AS r, school_holiday AS c, 1 AS observed FROM store_days
    WHERE store_id IS NOT NULL AND school_holiday IS NOT NULL
)"""

STORE_HOLIDAY_INDEPENDENCE = f"""
    SELECT total, statistic, dof, p_value, reject_h0, min_observed, min_expected
    FROM {sql.independence_tests("(SELECT 0 AS t)", _HOLIDAY_OBSERVATIONS)}
"""

PROMO_SALES_BANDS = f"""
    SELECT *, (sum(observed) OVER (PARTITION BY band))::BIGINT AS row_total,
        (sum(observed) OVER (PARTITION BY promo))::BIGINT AS column_total,
        (sum(observed) OVER ())::BIGINT AS total, row_total * column_total / total AS expected
    FROM (
        SELECT len([
            edge FOR edge IN [0, 2000, 4000, 6000, 8000, 12000, 20000] IF edge <= sales_amount
        ])::INTEGER AS band, promo, count(*) AS observed
        FROM {FINITE_SALES} WHERE promo IN (0, 1) GROUP BY ALL
    )
"""

_COVARIATE_OBSERVATIONS = f"""(
    UNPIVOT (
        SELECT {sql.equal_width_bucket("sales_amount")} AS r, 1 AS observed, COLUMNS({_COVARIATES})::VARCHAR
        FROM {FINITE_SALES}
    ) ON {", ".join(_COVARIATES)} INTO NAME t VALUE c
)"""

COVARIATE_SCREENING = f"""
    SELECT t AS covariate, total AS n, statistic, dof, p_value, reject_h0 AS significant,
        p_value <= 0.1 AS retained
    FROM {sql.independence_tests(f"(SELECT unnest({_COVARIATES}) AS t)", _COVARIATE_OBSERVATIONS)}
"""

PROMO_EFFECT_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {sql.effect_size("x", "y")},
        {sql.cohens_d("x", "y", ddof=1)} AS cohens_d_dof
    FROM (
        SELECT if(promo = 1, {sql.finite(name)}, NULL) AS x,
            if(promo = 0, {sql.finite(name)}, NULL) AS y
        FROM store_days
    )""" for name in ("sales_amount", "customer_count")
)

STORE_PROMO_EFFECTS = f"""
    WITH open_days AS (
        SELECT * FROM {FINITE_SALES} WHERE is_open = 1 AND promo IN (0, 1)
    ), sides AS (
        SELECT store_id, sales_amount BETWEEN lower_fence AND upper_fence AS kept,
            if(kept AND promo = 1, sales_amount, NULL) AS x,
            if(kept AND promo = 0, sales_amount, NULL) AS y
        FROM open_days
        JOIN (SELECT store_id, {sql.fences("sales_amount")} FROM open_days GROUP BY ALL)
            USING (store_id)
    )
    SELECT store_id, count(*) FILTER (NOT kept) AS removed, {sql.effect_size("x", "y")}
    FROM sides GROUP BY store_id
"""
