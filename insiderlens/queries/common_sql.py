"""SQL fragments shared by the DuckDB queries. Each input table is a view of the same name."""

from insiderlens.schemas import RECORD_SCHEMA

RECORD_COLUMNS = ", ".join(RECORD_SCHEMA.names)
SUMMARY_KEY = "date, symbol, common_stock_or_derivative, acquired_or_disposed"

ENRICHED = "average_volume <> 0 AND symbol <> ''"
CANDIDATE = f"{ENRICHED} AND date IS NOT NULL AND acquired_or_disposed IS NOT NULL"
LIQUID = "average_volume > 90000 AND market_cap > 250000000"
QUOTABLE = "upper(symbol) NOT IN ('', 'NONE') AND NOT regexp_matches(symbol, '[.,/:]')"
PENDING = f"average_volume = 0 AND {QUOTABLE}"
RECENT = "(date IS NULL OR date >= DATE '2024-01-29')"


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from `expr`."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def cluster_statistics_sql(records: str) -> str:
    """Return a subquery that selects the candidates in `records` with `match_count` and `ratio`."""
    return f"""(
        SELECT *, CASE WHEN d = 0 THEN 1 ELSE
            (steps + (2 * rest > a + d OR (2 * rest = a + d AND steps % 2 = 1))::INT) / 100000
        END AS ratio
        FROM (
            SELECT *, a * 100000 // nullif(a + d, 0) AS steps, a * 100000 % nullif(a + d, 0) AS rest
            FROM (
                SELECT *,
                    count(*) OVER (PARTITION BY date, symbol, acquired_or_disposed) AS match_count,
                    count(*) FILTER (acquired_or_disposed = 'A') OVER stock_day AS a,
                    count(*) FILTER (acquired_or_disposed = 'D') OVER stock_day AS d
                FROM {records} WHERE {CANDIDATE}
                WINDOW stock_day AS (PARTITION BY date, symbol)
            )
        )
    )"""


def admitted(records: str) -> str:
    """Return a subquery that selects the rows that pass when `records` is screened as one batch."""
    return f"(FROM {cluster_statistics_sql(records)} WHERE ratio > 0.8 AND match_count >= 2 AND {LIQUID})"


UNSEEN = f"(SELECT {RECORD_COLUMNS} FROM trade_records EXCEPT SELECT {RECORD_COLUMNS} FROM screened_records)"

FIRST_LOADS = (
    "(FROM trade_records QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY url))"
)

QUEUE_FIELDS = (
    f"(SELECT *, string_split({strip_sql('line')}, '|') AS fields FROM queue_lines)"
)

QUEUE_ENTRIES = f"""(
    SELECT line_no, appended_at, fields[1] AS date, fields[2] AS url,
        fields[1] = strftime(appended_at, '%Y-%m-%d') AS on_time
    FROM {QUEUE_FIELDS} WHERE len(fields) = 2
)"""

VALID_QUOTES = """(
    SELECT DISTINCT seq, upper(symbol) AS ticker, quoted_at, market_cap, average_volume
    FROM provider_quotes
    WHERE symbol <> '' AND market_cap IS NOT NULL AND average_volume IS NOT NULL
)"""

WINNING_QUOTES = f"""(
    FROM {VALID_QUOTES}
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY average_volume = 0, if(average_volume = 0, -seq, seq)
    ) = 1
)"""
