"""DuckDB reference SQL for the enrichment queries that do not parse pages."""

from insiderlens.queries.common_sql import (
    RECORD_COLUMNS,
    PENDING,
    QUOTABLE,
    RECENT,
    VALID_QUOTES,
    WINNING_QUOTES,
    strip_sql,
)

_REQUEST_PROJECTION = (
    "DISTINCT symbol, 'https://quotes.example/stocks/' || symbol AS url"
)

FILTER_PENDING = f"SELECT {RECORD_COLUMNS} FROM trade_records WHERE {PENDING}"

FILTER_RECENT = f"SELECT {RECORD_COLUMNS} FROM trade_records WHERE {RECENT}"

NEWEST_PENDING = f"{FILTER_PENDING} ORDER BY id DESC LIMIT 140"

DISTINCT_SYMBOLS = f"SELECT DISTINCT symbol FROM trade_records WHERE {PENDING}"

PREFIX_URL = (
    f"SELECT {_REQUEST_PROJECTION} FROM trade_records WHERE {PENDING} AND {RECENT}"
)

WRITE_URL_LIST = f"SELECT DISTINCT {strip_sql('url')} AS url FROM ({PREFIX_URL})"

QUOTE_REQUESTS = f"SELECT {_REQUEST_PROJECTION} FROM ({NEWEST_PENDING}) WHERE {RECENT}"

PENDING_COUNT = f"""
SELECT count(*) AS pending_rows, count(*) FILTER ({RECENT}) AS recent_rows,
    count(DISTINCT symbol) FILTER ({RECENT}) AS recent_symbols
FROM trade_records WHERE {PENDING}
"""

ENRICH_RECORDS = f"""
SELECT id, symbol, coalesce(q.market_cap, r.market_cap) AS market_cap,
    coalesce(q.average_volume, r.average_volume) AS average_volume,
    CASE WHEN r.average_volume IS DISTINCT FROM 0 THEN 'kept' WHEN q.seq IS NULL THEN 'unmatched'
        WHEN q.average_volume = 0 THEN 'cap_only' ELSE 'enriched' END AS outcome
FROM trade_records r
LEFT JOIN {WINNING_QUOTES} q ON if(r.average_volume = 0, upper(r.symbol), NULL) = q.ticker
"""

ENRICHMENT_BACKLOG = f"""
SELECT symbol,
    CASE WHEN NOT ({QUOTABLE}) THEN 'unusable' WHEN bool_or(recent AND newest) THEN 'requested'
        WHEN bool_or(recent) THEN 'starved' ELSE 'too_old' END AS status,
    count(*) AS waiting_rows, min(date) AS oldest_date
FROM (
    SELECT upper(coalesce(symbol, '')) AS symbol, date, {RECENT} AS recent,
        id IN (SELECT id FROM ({NEWEST_PENDING})) AS newest
    FROM trade_records WHERE average_volume = 0
)
GROUP BY symbol
"""

REPAIR_SYMBOLS = f"""
WITH compound AS (
    SELECT symbol, count(*) AS waiting_rows, regexp_split_to_array(symbol, '[.,/:]') AS parts
    FROM trade_records WHERE average_volume = 0 AND regexp_matches(symbol, '[.,/:]')
    GROUP BY symbol
), pieces AS (
    SELECT symbol, waiting_rows, generate_subscripts(parts, 1) AS place,
        upper({strip_sql("unnest(parts)")}) AS piece
    FROM compound
)
SELECT symbol, waiting_rows, arg_min(known, place) AS suggestion,
    count(DISTINCT known)::INT AS known_pieces
FROM pieces
LEFT JOIN (SELECT DISTINCT upper(symbol) AS known FROM provider_quotes WHERE symbol <> '')
    ON piece = known
GROUP BY ALL
"""

QUOTE_HISTORY = f"""
WITH settled AS (
    FROM {VALID_QUOTES} WHERE average_volume <> 0
    QUALIFY seq = max(seq) OVER (PARTITION BY ticker, quoted_at)
), changes AS (
    FROM settled
    QUALIFY [market_cap, average_volume] IS DISTINCT FROM
        lag([market_cap, average_volume]) OVER (PARTITION BY ticker ORDER BY quoted_at)
)
SELECT ticker AS symbol, quoted_at AS valid_from,
    lead(quoted_at) OVER (PARTITION BY ticker ORDER BY quoted_at) AS valid_to,
    market_cap, average_volume
FROM changes
"""
