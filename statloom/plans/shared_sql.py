"""SQL fragments shared by the queries of several jobs."""

DECIMAL_PATTERN = r"' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"

# Reports with a finite sales amount.
FINITE_SALES = "(SELECT * FROM store_days WHERE isfinite(sales_amount))"


def finite(expr: str) -> str:
    """Build SQL that casts a value to a double, or NULL if it is not finite."""
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END)"


def decimal(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, or NULL if invalid or not finite."""
    parsed = finite(f"TRY_CAST({expr} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN {parsed} END)"


def integer(expr: str, data_type: str = "INTEGER") -> str:
    """Build SQL that parses a string as an integer, or NULL if invalid or out of range."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {is_integer} THEN TRY_CAST({expr} AS {data_type}) END)"


def iso_date(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date, or NULL if invalid."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"(CASE WHEN {is_iso} THEN TRY_CAST({expr} AS DATE) END)"


def pearson(x: str, y: str) -> str:
    """Build SQL for Pearson correlation over complete pairs, or NULL if either input is constant."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {pair_filter} < max({col}) {pair_filter}" for col in (x, y)
    )
    return f"(CASE WHEN {has_variance} THEN corr({x}, {y}) END)"


def deviation(expr: str, window: str = "") -> str:
    """Build SQL for the sample standard deviation, or NULL for constant values."""
    has_variance = f"min({expr}) {window} < max({expr}) {window}"
    return f"(CASE WHEN {has_variance} THEN stddev_samp({expr}) {window} END)"


def scaled(expr: str, window: str) -> str:
    """Build SQL for the z-score over a window, or 0 for constant values."""
    return f"coalesce(({expr} - avg({expr}) {window}) / {deviation(expr, window)}, 0 * {expr})"


def mean_rank(expr: str, partition_by: str = "NULL") -> str:
    """Build SQL that ranks values within a partition, assigning ties their average rank."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {expr} NULLS LAST)"
    return f"(CASE WHEN {expr} IS NOT NULL THEN (rank() {window} + count(*) {window}) / 2 END)"


def fences(expr: str, lower_prob: str = "0.25", upper_prob: str = "0.75") -> str:
    """Build SQL for the outlier bounds lower_fence and upper_fence from two exact quantiles."""
    a, b = (
        f"quantile_disc({expr}::DOUBLE, {prob})" for prob in (lower_prob, upper_prob)
    )
    return f"{a} - 1.5 * ({b} - {a}) AS lower_fence, {b} + 1.5 * ({b} - {a}) AS upper_fence"


def cohens_d(x: str, y: str, ddof: int = 0) -> str:
    """Build SQL for Cohen's d of two columns, each NULL for rows outside its sample."""
    weights = [f"(count({col}) - {ddof})" for col in (x, y)]
    weighted_var_sum = f"{weights[0]} * var_samp({x}) + {weights[1]} * var_samp({y})"
    has_variance = " OR ".join(f"min({col}) < max({col})" for col in (x, y))
    d = f"(avg({x}) - avg({y})) / sqrt(({weighted_var_sum}) / ({weights[0]} + {weights[1]}))"
    return f"(CASE WHEN {has_variance} THEN {d} END)"


def effect_size(x: str, y: str) -> str:
    """Build SQL for the counts, means and Cohen's d of two samples."""
    return f"""count({x}) AS n1, count({y}) AS n2, avg({x}) AS mean1,
        avg({y}) AS mean2, {cohens_d(x, y)} AS cohens_d"""


def histograms(relation: str, buckets: int) -> str:
    """Build SQL for equal-width histograms of a (column_name, x) relation with finite x."""
    return f"""(
        WITH ranges AS (
            SELECT column_name, min(x) AS low, max(x) AS high,
                if(min(x) < max(x), {buckets - 1}, 0) AS top
            FROM {relation} GROUP BY ALL
        ), counted AS (
            SELECT column_name, count(*) AS frequency,
                if(top = 0, 0, least(floor((x - low) / (high - low) * {buckets}), top)) AS bucket
            FROM {relation} JOIN ranges USING (column_name) GROUP BY ALL
        )
        SELECT column_name, bucket::INTEGER AS bucket,
            low + bucket * (high - low) / {buckets} AS start_point,
            if(bucket = top, high, low + (bucket + 1) * (high - low) / {buckets}) AS end_point,
            coalesce(frequency, 0) AS frequency
        FROM (SELECT *, unnest(range(top + 1)) AS bucket FROM ranges)
        LEFT JOIN counted USING (column_name, bucket)
    )"""


def equal_width_bucket(expr: str, partition_by: str = "NULL") -> str:
    """Build SQL that bins a value into six equal-width buckets over its partition's range."""
    low, high = (
        f"{agg}({expr}) OVER (PARTITION BY {partition_by})" for agg in ("min", "max")
    )
    indicators = (
        f"({expr} >= {low} + {i} * (({high} - {low}) / 6))::INTEGER"
        for i in range(1, 6)
    )
    return f"if({low} = {high}, 0, {' + '.join(indicators)})"


def independence_tests(table_ids: str, cell_counts: str) -> str:
    """Build SQL for a chi-squared test of independence on each contingency table ``t``.

    ``cell_counts`` has the columns (t, r, c, observed). Missing cells are counted as zero.
    """
    return f"""(
        WITH filled AS (
            SELECT t, r, c, sum(observed) AS o FROM {cell_counts} GROUP BY ALL HAVING sum(observed) > 0
        ), grid AS (
            SELECT t, r, c, coalesce(o, 0) AS o, row_total::DOUBLE * column_total / total AS e
            FROM (SELECT t, r, sum(o) AS row_total FROM filled GROUP BY ALL)
            JOIN (SELECT t, c, sum(o) AS column_total FROM filled GROUP BY ALL) USING (t)
            JOIN (SELECT t, sum(o) AS total FROM filled GROUP BY ALL) USING (t)
            LEFT JOIN filled USING (t, r, c)
        ), tested AS (
            SELECT t, coalesce(sum(o), 0)::BIGINT AS total,
                greatest(count(DISTINCT r) - 1, 0) * greatest(count(DISTINCT c) - 1, 0) AS dof,
                if(dof = 0, 0, sum((o - e) * (o - e) / e)) AS statistic,
                min(o)::BIGINT AS min_observed, min(e) AS min_expected
            FROM {table_ids} LEFT JOIN grid USING (t) GROUP BY t
        ), tails AS (
            SELECT *, CASE
                WHEN dof = 0 OR statistic = 0 THEN 1
                WHEN statistic > dof + 12 * sqrt(dof) + 60 THEN 0
                ELSE 1 - list_sum([
                    exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
                    FOR k IN range((20 * sqrt(dof))::BIGINT + 200)
                ])
            END AS tail
            FROM tested
        )
        SELECT * EXCLUDE (tail), if(tail < 1e-12, 0, tail) AS p_value, tail < 0.05 AS reject_h0
        FROM tails
    )"""
