"""DuckDB reference SQL for the returns and ownership queries."""

INSIDER_TRACK_RECORD = """
WITH closes AS (
    SELECT upper(symbol) AS ticker, day, arg_max(close, seq) AS close
    FROM daily_prices WHERE symbol <> '' AND close > 0 GROUP BY ALL
), trades AS (
    SELECT *, lead(day, 20) OVER stock AS exit_day, lead(close, 20) OVER stock AS exit_close
    FROM closes WINDOW stock AS (PARTITION BY ticker ORDER BY day)
), purchases AS (
    SELECT DISTINCT owner_id, upper(symbol) AS symbol, date
    FROM trade_records JOIN trade_details USING (id)
    WHERE date IS NOT NULL AND symbol <> '' AND acquired_or_disposed = 'A' AND owner_id IS NOT NULL
        AND common_stock_or_derivative = 'Non_Derivative_Transaction'
        AND transaction_share_price > 0
), buys AS (
    SELECT p.*, exit_day, exit_close::DOUBLE / close::DOUBLE - 1 AS buy_return,
        exit_close > close AS won
    FROM purchases p ASOF LEFT JOIN trades t ON p.symbol = t.ticker AND p.date < t.day
)
SELECT b.owner_id, b.symbol, b.date, b.exit_day, b.buy_return, count(p.exit_day) AS prior_buys,
    count(*) FILTER (p.won) AS prior_wins, avg(p.buy_return) AS prior_return
FROM buys b LEFT JOIN buys p ON p.owner_id = b.owner_id AND p.exit_day < b.date
GROUP BY ALL
"""

INSIDER_OWNERSHIP = """
WITH closes AS (
    SELECT upper(symbol) AS symbol, day, arg_max_null(shares_outstanding, seq) AS outstanding
    FROM daily_prices WHERE symbol <> '' AND close > 0 GROUP BY 1, 2
), reports AS (
    SELECT id, owner_id, upper(symbol) AS symbol, date, shares_owned_following_transaction AS owned,
        CASE WHEN trade_date <= date THEN trade_date ELSE date END AS trade_day
    FROM trade_records JOIN trade_details USING (id)
    WHERE symbol <> '' AND owned >= 0 AND owner_id IS NOT NULL
        AND common_stock_or_derivative IN ('Non_Derivative_Transaction', 'Non_Derivative_Holding')
), holdings AS (
    SELECT c.*, owned FROM closes c LEFT JOIN reports r ON r.symbol = c.symbol AND r.date <= c.day
    QUALIFY row_number() OVER (
        PARTITION BY c.symbol, day, owner_id ORDER BY trade_day DESC, id DESC
    ) = 1
)
SELECT symbol, day, count(*) FILTER (owned > 0) AS holders,
    coalesce(sum(owned), 0) AS insider_shares,
    CASE WHEN outstanding > 0 THEN insider_shares::VARCHAR::DOUBLE / outstanding END AS ownership
FROM holdings GROUP BY symbol, day, outstanding
"""
