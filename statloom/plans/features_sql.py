"""Reference SQL queries for the feature engineering jobs."""

from statloom.plans import shared_sql as sql
from statloom.plans.shared_sql import FINITE_SALES

ASSEMBLE_FEATURE_VECTORS = """
    SELECT row_id, CASE
        WHEN isfinite(sales_amount + customer_count + day_of_week + is_open + promo)
        THEN [sales_amount, customer_count, day_of_week, is_open, promo]
    END AS features
    FROM store_days
"""

STORE_ZSCORES = f"""
    SELECT row_id, store_id,
        (x - avg(x) OVER own_store) / {sql.deviation("x", "OVER own_store")} AS z
    FROM (SELECT *, if(store_id IS NULL, NULL, {sql.finite("sales_amount")}) AS x FROM store_days)
    WINDOW own_store AS (PARTITION BY store_id)
"""

STANDARD_SCALE_FEATURES = f"""
    SELECT row_id, sales_z, customer_z, promo_z
    FROM store_days
    LEFT JOIN (
        SELECT row_id, {sql.scaled("sales_amount", "OVER ()")} AS sales_z,
            {sql.scaled("customer_count", "OVER ()")} AS customer_z,
            {sql.scaled("promo", "OVER ()")} AS promo_z
        FROM {FINITE_SALES} WHERE customer_count IS NOT NULL AND promo IS NOT NULL
    ) USING (row_id)
"""

STANDARD_SCALE_WIDE_VECTORS = f"""
    WITH elements AS (
        SELECT vec_id, generate_subscripts(embedding, 1) AS slot, unnest(embedding) AS x
        FROM embeddings
    ), scores AS (
        SELECT vec_id, slot, {sql.scaled(sql.finite("x"), "OVER (PARTITION BY slot)")} AS z
        FROM elements
    )
    SELECT vec_id, if(len(embedding) = 0, [], vector) AS scaled
    FROM embeddings
    LEFT JOIN (SELECT vec_id, list(z ORDER BY slot) AS vector FROM scores GROUP BY vec_id)
        USING (vec_id)
"""
