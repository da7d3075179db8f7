"""Reference SQL queries for the income jobs."""

from statloom.plans import shared_sql as sql

_INCOMES = f"""(
    SELECT * FROM (SELECT * REPLACE ({sql.decimal("income")} AS income) FROM income_counts)
    WHERE income IS NOT NULL
)"""


def unpivot_by_gender(query: str) -> str:
    """Build a subquery that unpivots the gender counts into gender ``c`` and count ``observed``."""
    return f"""(
        SELECT *, unnest(['male', 'female']) AS c,
            unnest([greatest(male_count, 0), greatest(female_count, 0)]) AS observed
        FROM ({query})
    )"""


_CELLS = unpivot_by_gender(
    f"SELECT *, 0 AS t, {sql.equal_width_bucket('income')} AS r FROM {_INCOMES}"
)

_AREA_CELLS = unpivot_by_gender(
    f"SELECT *, area_id AS t, {sql.equal_width_bucket('income', 'area_id')} AS r FROM {_INCOMES}"
)

INCOME_GENDER_INDEPENDENCE = f"""
    SELECT total, statistic, dof, p_value, reject_h0, min_observed,
        coalesce(min_observed >= 5, false) AS applicable
    FROM {sql.independence_tests("(SELECT 0 AS t)", _CELLS)}
"""

INCOME_CONTINGENCY_TABLE = f"""
    SELECT *, (sum(observed) OVER (PARTITION BY bucket))::BIGINT AS row_total,
        (sum(observed) OVER (PARTITION BY gender))::BIGINT AS column_total,
        (sum(observed) OVER ())::BIGINT AS total,
        row_total::DOUBLE * column_total / nullif(total, 0) AS expected, observed >= 5 AS enough
    FROM (
        SELECT r AS bucket, c AS gender, sum(observed)::BIGINT AS observed
        FROM {_CELLS} GROUP BY ALL
    )
"""

AREA_INDEPENDENCE_TESTS = f"""
    SELECT t AS area_id, total, statistic, dof, p_value, reject_h0, min_observed
    FROM {sql.independence_tests(f"(SELECT DISTINCT t FROM {_AREA_CELLS})", _AREA_CELLS)}
"""

INCOME_SPLITS_BY_YEAR = f"""
    WITH years AS (
        SELECT tax_year, min(income) AS low, max(income) AS high
        FROM {_INCOMES} WHERE tax_year IS NOT NULL GROUP BY tax_year
    )
    SELECT tax_year, edge_no::INTEGER AS edge_no,
        if(edge_no = 6, high, low + edge_no * ((high - low) / 6)) AS edge
    FROM (SELECT *, unnest(range(if(low < high, 7, 2))) AS edge_no FROM years)
"""

INCOME_ROWS_SORTED_BY_BUCKET = f"""
    SELECT row_number() OVER (
        ORDER BY bucket, income, area_id, male_count NULLS FIRST, female_count NULLS FIRST
    ) AS row_no, bucket, income, area_id, male_count, female_count
    FROM (SELECT *, {sql.equal_width_bucket("income")} AS bucket FROM {_INCOMES})
"""

INCOME_COUNT_TOTALS = """
    SELECT area_id, tax_year, coalesce(sum(male_count), 0)::BIGINT AS male_total,
        coalesce(sum(female_count), 0)::BIGINT AS female_total
    FROM income_counts GROUP BY ALL
"""

INCOME_QUARTILES_BY_GENDER = f"""
    WITH persons AS (
        SELECT tax_year, c AS gender, income,
            sum(observed) OVER (PARTITION BY tax_year, c ORDER BY income) AS reached,
            (sum(observed) OVER (PARTITION BY tax_year, c))::BIGINT AS persons
        FROM {unpivot_by_gender(_INCOMES)} WHERE tax_year IS NOT NULL AND observed > 0
    )
    SELECT tax_year, gender, persons, min(income) FILTER (4 * reached >= persons) AS q1,
        min(income) FILTER (2 * reached >= persons) AS q2,
        min(income) FILTER (4 * reached >= 3 * persons) AS q3
    FROM persons GROUP BY tax_year, gender, persons
"""
