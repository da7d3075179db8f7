"""Reference SQL queries for the measurement jobs that do not use random sampling."""

from statloom.plans import shared_sql as sql

SERIES_EFFECT_SIZES = f"""
    SELECT series_id, {sql.effect_size("x", "y")}, {sql.cohens_d("x", "y", ddof=1)} AS cohens_d_dof
    FROM (
        SELECT series_id, {sql.decimal("value_b")} AS x, {sql.decimal("value_a")} AS y
        FROM skewed_samples
    )
    WHERE series_id IS NOT NULL AND coalesce(x, y) IS NOT NULL GROUP BY series_id
"""
