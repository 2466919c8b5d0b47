"""DuckDB reference SQL for the filing queue queries."""

from insiderlens.queries.common_sql import QUEUE_ENTRIES, QUEUE_FIELDS, strip_sql

READ_URL_LIST = (
    f"SELECT DISTINCT {strip_sql('line')} AS url FROM feed_lines WHERE url <> ''"
)

STRIP_TEXT = f"SELECT line_no, {strip_sql('line')} AS line FROM queue_lines"

APPEND_FILING_QUEUE = f"SELECT date || '|' || url AS line FROM {QUEUE_ENTRIES}"

READ_FILING_QUEUE = f"""
SELECT line_no, len(fields) = 2 AS valid, len(fields)::INT AS field_count,
    if(len(fields) = 2, fields[1], NULL) AS date, if(len(fields) = 2, fields[2], NULL) AS url
FROM {QUEUE_FIELDS}
"""

FILTER_PROCESSING_DATE = (
    f"SELECT line_no, date, url FROM {QUEUE_ENTRIES} WHERE date = '2024-01-30'"
)

DEDUPE_KEEP_FIRST = f"""
SELECT date, url, min(line_no) AS first_line_no, count(*) AS copies,
    row_number() OVER (ORDER BY min(line_no)) - 1 AS queue_pos
FROM {QUEUE_ENTRIES} GROUP BY date, url
"""

ATTACH_PAGES = f"""
SELECT url, capture_id, attempt, html
FROM (SELECT DISTINCT url FROM {QUEUE_ENTRIES}) LEFT JOIN filing_captures USING (url)
"""

REQUEUE_MISSED_FILINGS = f"""
SELECT url, arg_min(date, line_no) AS date,
    CASE WHEN NOT bool_or(on_time) THEN 'off_date'
        WHEN url NOT IN (SELECT url FROM filing_captures) THEN 'not_fetched'
        ELSE 'not_loaded' END AS reason
FROM {QUEUE_ENTRIES}
WHERE url <> '' AND url NOT IN (SELECT url FROM trade_records)
GROUP BY url
"""

QUEUE_COVERAGE = f"""
SELECT date, count(*) AS line_count, count(DISTINCT url) AS urls,
    count(DISTINCT url) FILTER (url IN (SELECT url FROM filing_captures)) AS fetched,
    count(DISTINCT url) FILTER (url IN (SELECT url FROM trade_records)) AS stored,
    count(DISTINCT url) FILTER (url IN (SELECT url FROM screened_records)) AS screened
FROM {QUEUE_ENTRIES} GROUP BY date
"""
