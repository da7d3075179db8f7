"""SQL equivalents of the stock quote jobs."""

from statloom.plans import shared_sql as sql

_NUMERIC_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "adj_close",
)

LATEST_QUOTES = f"""(
    SELECT *, {sql.finite("adj_close")} AS share_price FROM stock_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY fetched_at DESC) = 1
)"""

INDEX_PRICES = (
    f"(SELECT quote_date, {sql.finite('adj_close')} AS index_price FROM index_quotes)"
)

QUOTE_FILES_LOAD = f"""
    WITH lines AS (
        SELECT symbol, unnest(regexp_split_to_array(csv_text, '\\r?\\n')[2:]) AS line
        FROM quote_files
    )
    SELECT symbol, {sql.iso_date("fields[1]")} AS quote_date,
        {sql.decimal("fields[2]")} AS open_price, {sql.decimal("fields[3]")} AS high_price,
        {sql.decimal("fields[4]")} AS low_price, {sql.decimal("fields[5]")} AS close_price,
        {sql.integer("fields[6]", "BIGINT")} AS volume, {sql.decimal("fields[7]")} AS adj_close
    FROM (SELECT symbol, split(line, ',') AS fields FROM lines WHERE trim(line, ' ') <> '')
"""


def _index_prices_per_symbol(symbols_table: str) -> str:
    return f"""(
        SELECT symbol, unnest((SELECT list(day) FROM {INDEX_PRICES} AS day), recursive := true)
        FROM (SELECT DISTINCT symbol FROM {symbols_table})
    )"""


STOCK_DEPENDENCE_REPORT = f"""
    WITH pairs AS (
        SELECT symbol, index_price AS x, adj_close AS y, coalesce(x, 0) AS x0, coalesce(y, 0) AS y0,
            {sql.mean_rank("(x + 0 * y)", "symbol")} AS rank_x,
            {sql.mean_rank("(y + 0 * x)", "symbol")} AS rank_y
        FROM {_index_prices_per_symbol("quote_files")} LEFT JOIN ({QUOTE_FILES_LOAD}) USING (symbol, quote_date)
    )
    SELECT symbol, count(x0) AS aligned_rows, count(x + y) AS complete_rows,
        {sql.pearson("x", "y")} AS pearson, {sql.pearson("rank_x", "rank_y")} AS spearman,
        covar_samp(x, y) AS covar_samp, covar_pop(x, y) AS covar_pop,
        {sql.pearson("x0", "y0")} AS pearson_zero, covar_samp(x0, y0) AS covar_zero
    FROM quote_files LEFT JOIN pairs USING (symbol) GROUP BY symbol
"""

ALIGN_PRICE_SERIES = f"""
    SELECT symbol, quote_date, index_price, share_price
    FROM {_index_prices_per_symbol("stock_quotes")} LEFT JOIN {LATEST_QUOTES} USING (symbol, quote_date)
"""

NUMERIC_MATRIX_ROWS = f"""
    SELECT {", ".join(f"if(NOT isnan({name}), {name}::DOUBLE, 0) AS {name}" for name in _NUMERIC_COLUMNS)}
    FROM stock_quotes
"""

_QUOTE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM stock_quotes WHERE isfinite(x)"
    for name in _NUMERIC_COLUMNS
)

QUOTE_COLUMN_HISTOGRAMS = f"SELECT * FROM {sql.histograms(f'({_QUOTE_VALUES})', 5)}"

VOLUME_OUTLIER_DAYS = f"""
    SELECT symbol, quote_date, volume, lower_fence, upper_fence
    FROM {LATEST_QUOTES}
    JOIN (SELECT symbol, {sql.fences("volume")} FROM {LATEST_QUOTES} GROUP BY ALL) USING (symbol)
    WHERE volume NOT BETWEEN lower_fence AND upper_fence
"""

CDF_AT_ROW_LIMIT = f"""
    SELECT symbol, count(x < y) AS n, avg((x < y)::INTEGER) AS share_below,
        avg((x <= y)::INTEGER) AS share_at_or_below
    FROM (
        SELECT symbol, {sql.finite("close_price")} AS x, {sql.finite("open_price")} AS y
        FROM {LATEST_QUOTES}
    )
    GROUP BY symbol
"""

_COMMON_DAYS = f"""(
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.share_price AS x, b.share_price AS y
    FROM {LATEST_QUOTES} AS a JOIN {LATEST_QUOTES} AS b USING (quote_date)
    WHERE a.symbol <> b.symbol AND x IS NOT NULL AND y IS NOT NULL
)"""

WATCHLIST_CORRELATIONS = f"""
    WITH members AS (
        SELECT DISTINCT * FROM watchlists WHERE symbol IN (SELECT symbol FROM stock_quotes)
    ), pairs AS (
        SELECT watchlist_id, a.symbol AS symbol_a, b.symbol AS symbol_b
        FROM members AS a JOIN members AS b USING (watchlist_id) WHERE a.symbol < b.symbol
    ), days AS (
        SELECT *, {sql.mean_rank("x", "watchlist_id, symbol_a, symbol_b")} AS rank_x,
            {sql.mean_rank("y", "watchlist_id, symbol_a, symbol_b")} AS rank_y
        FROM pairs LEFT JOIN {_COMMON_DAYS} USING (symbol_a, symbol_b)
    )
    SELECT watchlist_id, symbol_a, symbol_b, count(x) AS n, {sql.pearson("x", "y")} AS pearson,
        {sql.pearson("rank_x", "rank_y")} AS spearman
    FROM days GROUP BY ALL
"""

MOST_CORRELATED_SYMBOLS = f"""
    WITH pairs AS (
        SELECT symbol_a AS symbol, symbol_b AS partner, count(*) AS n,
            {sql.pearson("x", "y")} AS pearson
        FROM {_COMMON_DAYS} GROUP BY ALL
    )
    SELECT symbol,
        (row_number() OVER (PARTITION BY symbol ORDER BY round(pearson, 9) DESC, partner))::INTEGER
            AS place,
        partner, n, pearson
    FROM pairs WHERE n >= 30 AND pearson IS NOT NULL QUALIFY place <= 5
"""
