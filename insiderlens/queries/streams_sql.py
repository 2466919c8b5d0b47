"""DuckDB reference SQL for streaming queries whose final result is expressible in one statement."""

from insiderlens.queries.common_sql import (
    CANDIDATE,
    QUEUE_ENTRIES,
    VALID_QUOTES,
    WINNING_QUOTES,
)

STREAM_CODE_COUNTS = f"""
SELECT date, symbol, acquired_or_disposed, count(*) AS n, max(id) AS last_id
FROM trade_records WHERE {CANDIDATE} GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
SELECT ticker AS symbol, seq, quoted_at, market_cap, average_volume
FROM {VALID_QUOTES} WHERE average_volume <> 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quoted_at DESC, seq DESC) = 1
"""

STREAM_FILING_QUEUE = f"SELECT date, url FROM {QUEUE_ENTRIES}"

STREAM_DEDUPE_QUEUE = f"SELECT DISTINCT date, url FROM {QUEUE_ENTRIES} WHERE on_time"

STREAM_FETCH_DELAY = f"""
SELECT q.url, queued_at,
    (epoch_us(min(fetched_at)) - epoch_us(queued_at)) // 1000000 AS delay_seconds,
    min(fetched_at) IS NULL AS overdue
FROM (SELECT url, min(appended_at) AS queued_at FROM {QUEUE_ENTRIES} GROUP BY url) q
LEFT JOIN filing_captures c
    ON q.url = c.url AND fetched_at BETWEEN queued_at AND queued_at + INTERVAL 60 MINUTES
GROUP BY q.url, queued_at
"""

STREAM_ENRICH_RECORDS = f"""
SELECT id, q.market_cap, q.average_volume, seq AS quote_seq
FROM trade_records r JOIN {WINNING_QUOTES} q ON upper(r.symbol) = q.ticker
WHERE r.average_volume = 0
"""
