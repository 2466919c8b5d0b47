"""DuckDB reference SQL for the data quality checks on stored records."""

from insiderlens.queries.common_sql import FIRST_LOADS, QUOTABLE
from insiderlens.schemas import RECORD_SCHEMA

RECORD_QUALITY = f"""
SELECT loaded_at::DATE AS load_day, count(*) AS row_count, count(DISTINCT url) AS filings,
    count(*) FILTER (date IS NULL) AS no_date,
    count(*) FILTER (date < loaded_at::DATE) AS late,
    count(*) FILTER (({QUOTABLE}) IS NOT TRUE) AS bad_symbol,
    count(*) FILTER (NOT traded) AS placeholder,
    count(*) FILTER (traded AND (acquired_or_disposed IN ('A', 'D')) IS NOT TRUE) AS bad_code,
    count(*) FILTER (traded AND transaction_share_price IS NULL) AS no_price,
    count(*) FILTER (coalesce(average_volume, 0) = 0) AS not_enriched,
    count(*) FILTER (loaded_at > first_load) AS reloaded
FROM (
    SELECT *, common_stock_or_derivative IS DISTINCT FROM '' AS traded,
        min(loaded_at) OVER (PARTITION BY url) AS first_load
    FROM trade_records
)
GROUP BY ALL
"""

HOLDINGS_BREAKS = """
SELECT id, url, lag(id) OVER entries AS previous_id,
    (lag(shares_owned_following_transaction) OVER entries + CASE acquired_or_disposed
        WHEN 'A' THEN number_of_shares WHEN 'D' THEN -number_of_shares
    END)::DECIMAL(21,4) AS expected_owned,
    shares_owned_following_transaction AS reported_owned
FROM trade_records WHERE common_stock_or_derivative IS NOT NULL
WINDOW entries AS (PARTITION BY url, loaded_at, common_stock_or_derivative ORDER BY id)
QUALIFY expected_owned <> reported_owned
"""

REFILED_TRANSACTIONS = f"""
SELECT url, first_value(url) OVER (PARTITION BY entries ORDER BY first_id) AS original_url,
    row_count
FROM (
    SELECT url, min(id) AS first_id, count(*) AS row_count,
        list(struct_pack(
            symbol, common_stock_or_derivative, acquired_or_disposed, number_of_shares,
            transaction_share_price, shares_owned_following_transaction
        ) ORDER BY id) AS entries
    FROM {FIRST_LOADS} GROUP BY url HAVING count(number_of_shares) > 0
)
QUALIFY url <> original_url
"""

PRICE_OUTLIERS = """
WITH trades AS (
    SELECT id, symbol, date, transaction_share_price AS price, strftime(date, '%Y-%m') AS period
    FROM trade_records
    WHERE date IS NOT NULL AND symbol <> '' AND transaction_share_price > 0
        AND common_stock_or_derivative = 'Non_Derivative_Transaction'
), medians AS (
    SELECT symbol, period, (prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5 AS middle
    FROM (
        SELECT symbol, period, list(price ORDER BY price) AS prices, count(*) AS n
        FROM trades GROUP BY ALL
    )
    WHERE n >= 5
)
SELECT id, symbol, date, price AS transaction_share_price, middle::VARCHAR::DOUBLE AS median_price
FROM trades JOIN medians USING (symbol, period)
WHERE price > 10 * middle OR 10 * price < middle
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"max(if(r.id IS NOT NULL AND s.{name} IS DISTINCT FROM r.{name}, '{name}', NULL))"
    for name in sorted(RECORD_SCHEMA.names)
)

SCREENED_DRIFT = f"""
SELECT s.id, count(*) AS copies, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns,
    CASE WHEN count(r.id) = 0 THEN 'gone' WHEN changed_columns <> '' THEN 'changed'
        WHEN copies > 1 THEN 'repeated' ELSE 'same' END AS status
FROM screened_records s LEFT JOIN trade_records r ON s.id = r.id
GROUP BY s.id
"""
