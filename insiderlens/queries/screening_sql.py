"""DuckDB reference SQL for the screening queries."""

from insiderlens.queries.common_sql import (
    CANDIDATE,
    RECORD_COLUMNS,
    ENRICHED,
    FIRST_LOADS,
    LIQUID,
    SUMMARY_KEY,
    UNSEEN,
    VALID_QUOTES,
    admitted,
    cluster_statistics_sql,
)

SCREEN_CLUSTERS = f"""
SELECT {RECORD_COLUMNS}, id NOT IN (SELECT id FROM screened_records) AS appended FROM {admitted(UNSEEN)}
"""

APPEND_CLUSTER_SUMMARY = f"""
SELECT {SUMMARY_KEY} FROM {admitted(UNSEEN)} WHERE common_stock_or_derivative IS NOT NULL
EXCEPT SELECT {SUMMARY_KEY} FROM screened_summary
"""

REBUILD_SCREEN = f"SELECT {RECORD_COLUMNS} FROM {admitted('trade_records')}"

APPLY_THRESHOLDS = REBUILD_SCREEN

REPAIR_SUMMARY = f"""
SELECT {SUMMARY_KEY}, coalesce(r.n, 0) AS screened_rows, coalesce(s.n, 0) AS summary_rows,
    CASE WHEN s.n IS NULL THEN 'missing' WHEN r.n IS NULL THEN 'orphan'
        WHEN s.n > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (
    SELECT {SUMMARY_KEY}, count(*) AS n FROM screened_records
    WHERE common_stock_or_derivative IS NOT NULL GROUP BY ALL
) r
FULL JOIN (SELECT {SUMMARY_KEY}, count(*) AS n FROM screened_summary GROUP BY ALL) s
USING ({SUMMARY_KEY})
"""

FILTER_ENRICHED = f"SELECT {RECORD_COLUMNS} FROM trade_records WHERE {ENRICHED}"

DROP_NULL_CODE = (
    f"SELECT {RECORD_COLUMNS} FROM trade_records WHERE acquired_or_disposed IS NOT NULL"
)

UNSEEN_ROWS = f"SELECT * FROM {UNSEEN}"

CODE_COUNTS = f"""
SELECT date, symbol, acquired_or_disposed, count(*) AS n
FROM trade_records WHERE {CANDIDATE} GROUP BY ALL
"""

CLUSTER_STATISTICS = f"""
SELECT id, date, symbol, acquired_or_disposed, match_count, ratio FROM {cluster_statistics_sql("trade_records")}
"""

MATCH_COUNT = f"SELECT * EXCLUDE (ratio) FROM ({CLUSTER_STATISTICS})"

ACQUISITION_RATIO = f"SELECT DISTINCT date, symbol, ratio FROM ({CLUSTER_STATISTICS})"

SUMMARY_KEYS = f"""
SELECT DISTINCT {SUMMARY_KEY} FROM screened_records WHERE common_stock_or_derivative IS NOT NULL
"""

# Trade value (shares * price) as an integer in units of 1e-8 dollars, to avoid rounding.
_SCALED_TRADE_VALUE = """
(number_of_shares::DECIMAL(30,4) * 10000)::HUGEINT
* (transaction_share_price::DECIMAL(30,4) * 10000)::HUGEINT
"""

SUMMARY_TOTALS = f"""
SELECT {SUMMARY_KEY}, count(*) AS row_count,
    coalesce(sum(number_of_shares), 0) AS total_shares,
    (coalesce(sum({_SCALED_TRADE_VALUE}), 0) || 'e-8')::DOUBLE AS total_value
FROM screened_records WHERE common_stock_or_derivative IS NOT NULL GROUP BY ALL
"""

SCREEN_FUNNEL = f"""
SELECT loaded_at::DATE AS load_day,
    CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
        WHEN coalesce(average_volume, 0) = 0 THEN 'not_enriched'
        WHEN unseen IS NULL THEN 'already_screened'
        WHEN acquired_or_disposed IS NULL THEN 'no_code'
        WHEN date IS NULL THEN 'no_date'
        WHEN average_volume <= 90000 THEN 'low_volume'
        WHEN coalesce(market_cap, 0) <= 250000000 THEN 'low_cap'
        WHEN ratio <= 0.8 THEN 'low_ratio'
        WHEN match_count < 2 THEN 'lone_code'
        ELSE 'admitted' END AS outcome,
    count(*) AS row_count
FROM trade_records
LEFT JOIN (SELECT id, true AS unseen FROM {UNSEEN}) USING (id)
LEFT JOIN (SELECT id, ratio, match_count FROM {cluster_statistics_sql(UNSEEN)}) USING (id)
GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT *, unnest([2, 3, 5]) AS min_count FROM (
        SELECT *, unnest([60, 80, 90]) AS min_ratio_pct FROM (
            SELECT *, unnest([50000000, 250000000, 1000000000])::BIGINT AS min_cap FROM (
                SELECT unnest([45000, 90000, 180000])::BIGINT AS min_volume
            )
        )
    )
)
SELECT min_volume, min_cap, min_ratio_pct, min_count, count(id) AS admitted_rows,
    count(DISTINCT date::VARCHAR || symbol) AS clusters, count(DISTINCT symbol) AS symbols
FROM grid LEFT JOIN {cluster_statistics_sql("trade_records")}
    ON average_volume > min_volume AND market_cap > min_cap
    AND ratio > min_ratio_pct / 100 AND match_count >= min_count
GROUP BY ALL
"""

DUPLICATE_DRIVEN_CLUSTERS = f"""
SELECT date, symbol, count(*) FILTER (every_load) AS rows_all,
    count(*) FILTER (NOT every_load) AS rows_first,
    CASE WHEN rows_first = 0 THEN 'false_cluster' WHEN rows_all = 0 THEN 'hidden_cluster'
        ELSE 'resized' END AS effect
FROM (
    SELECT date, symbol, true AS every_load FROM {admitted("trade_records")}
    UNION ALL SELECT date, symbol, false FROM {admitted(FIRST_LOADS)}
)
GROUP BY date, symbol HAVING rows_all <> rows_first
"""

_RECORDS_WITH_AS_OF_QUOTE = f"""(
    SELECT id, date, symbol, acquired_or_disposed, seq, q.market_cap, q.average_volume
    FROM trade_records r JOIN {VALID_QUOTES} q
        ON upper(r.symbol) = q.ticker AND q.quoted_at::DATE <= r.date AND q.average_volume <> 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY quoted_at DESC, seq DESC) = 1
)"""

SCREEN_POINT_IN_TIME = f"""
SELECT id, date, symbol, seq AS quote_seq, market_cap, average_volume
FROM {admitted(_RECORDS_WITH_AS_OF_QUOTE)}
"""

CLUSTER_FOLLOW_THROUGH = f"""
WITH clusters AS (
    SELECT date, symbol, upper(symbol) AS ticker, count(*) AS admitted_rows
    FROM {admitted("trade_records")} WHERE date + 30 <= DATE '2024-01-30' GROUP BY ALL
), caps AS (
    SELECT date, ticker,
        last(market_cap ORDER BY quoted_at, seq) FILTER (quoted_at::DATE <= date) AS cap_before,
        last(market_cap ORDER BY quoted_at, seq) FILTER (quoted_at::DATE > date) AS cap_after,
        cap_after::DOUBLE / cap_before - 1 AS growth
    FROM (SELECT DISTINCT date FROM clusters)
    JOIN {VALID_QUOTES} ON average_volume <> 0 AND quoted_at::DATE <= date + 30
    GROUP BY date, ticker HAVING cap_before > 0
), peers AS (
    SELECT date, avg(growth) AS peer_growth
    FROM caps ANTI JOIN clusters USING (date, ticker) GROUP BY date
)
SELECT date, symbol, admitted_rows, cap_before, cap_after, growth, peer_growth
FROM clusters JOIN caps USING (date, ticker) LEFT JOIN peers USING (date)
"""

OPEN_MARKET_CLUSTERS = f"""
SELECT date, symbol, count(DISTINCT url) AS filings, sum(number_of_shares) AS shares_bought,
    sum(number_of_shares)::VARCHAR::DOUBLE / max(average_volume) AS volume_share
FROM {admitted(FIRST_LOADS)}
WHERE acquired_or_disposed = 'A' AND common_stock_or_derivative = 'Non_Derivative_Transaction'
    AND transaction_share_price > 0 AND number_of_shares > 0
GROUP BY date, symbol HAVING filings >= 2
"""

ROLLING_CLUSTERS = f"""
SELECT DISTINCT symbol, date,
    count(*) FILTER (acquired_or_disposed = 'A') OVER week AS acquired_rows,
    count(*) FILTER (acquired_or_disposed = 'D') OVER week AS disposed_rows,
    (count(DISTINCT date) FILTER (acquired_or_disposed = 'A') OVER week)::INT AS acquiring_days
FROM trade_records WHERE {CANDIDATE} AND {LIQUID}
WINDOW week AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
QUALIFY acquired_or_disposed = 'A' AND acquiring_days >= 2 AND acquired_rows > 4 * disposed_rows
"""

CLUSTER_EPISODES = f"""
WITH days AS (
    SELECT symbol, date, count(*) AS n, date - lag(date) OVER history AS gap
    FROM {admitted("trade_records")} GROUP BY symbol, date
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
), opened AS (
    SELECT *, max(if(gap <= 14, NULL, date)) OVER (PARTITION BY symbol ORDER BY date) AS first_date
    FROM days
)
SELECT symbol, first_date, max(date) AS last_date, count(*)::INT AS cluster_days,
    sum(n)::BIGINT AS admitted_rows
FROM opened GROUP BY ALL
"""

TOP_CLUSTERS_PER_DAY = f"""
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY money DESC, symbol))::INT AS place,
    symbol, admitted_rows, filings, (money || 'e-8')::DOUBLE AS acquired_value
FROM (
    SELECT date, symbol, count(*) AS admitted_rows, count(DISTINCT url) AS filings,
        coalesce(sum({_SCALED_TRADE_VALUE}) FILTER (acquired_or_disposed = 'A'), 0) AS money
    FROM {admitted("trade_records")} GROUP BY ALL
)
QUALIFY place <= 10
"""

SYMBOL_SHARE_FLOW = """
SELECT *, sum(acquired_shares - disposed_shares) OVER history AS running_net
FROM (
    SELECT symbol, date,
        coalesce(sum(number_of_shares) FILTER (acquired_or_disposed = 'A'), 0) AS acquired_shares,
        coalesce(sum(number_of_shares) FILTER (acquired_or_disposed = 'D'), 0) AS disposed_shares
    FROM trade_records
    WHERE date IS NOT NULL AND number_of_shares IS NOT NULL AND symbol <> ''
        AND acquired_or_disposed IN ('A', 'D')
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY symbol ORDER BY date)
"""
