"""DuckDB reference SQL for the queries that import and export stored records."""

from insiderlens.queries.common_sql import RECORD_COLUMNS, ENRICHED

SKIP_CONFLICTING_BATCHES = """
SELECT url, loaded_at, count(*) AS offered_rows,
    if(loaded_at = min(loaded_at) OVER (PARTITION BY url), count(*), 0) AS inserted_rows
FROM trade_records GROUP BY url, loaded_at
"""

APPEND_TABLE = f"SELECT {RECORD_COLUMNS} FROM trade_records"

READ_TABLE = "SELECT id, date, symbol FROM trade_records WHERE average_volume = 0"

ORDER_BY_ARRIVAL = f"""
SELECT {RECORD_COLUMNS}, row_number() OVER (ORDER BY id) AS arrival_rank
FROM trade_records WHERE {ENRICHED}
"""

DATABASE_APPEND_AND_SCAN = (
    f"SELECT {RECORD_COLUMNS} FROM trade_records WHERE {ENRICHED}"
)
