"""Parse captured filing pages into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from insiderlens.functions.dates import to_iso_date
from insiderlens.functions.numbers import to_amount
from insiderlens.functions.text import concat_matches
from insiderlens.operators import pages
from insiderlens.operators.alignment import ALIGNMENTS, FIELDS
from insiderlens.operators.labels import resolve_labels, normalize_labels
from insiderlens.operators.ordered import GroupOrdering
from insiderlens.schemas import CODE, LONG, OWNED, PRICE, SECTION, SHARES
from insiderlens.settings import DEFAULTS, IngestSettings


def filter_within_attempt_limit(
    captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Return (url, capture_id, attempt, html) for the captures within the attempt limit."""
    within_limit = captures.where(col("attempt") <= layout.max_attempts)
    return within_limit.select("url", "capture_id", "attempt", "html")


def with_ready_flag(
    captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Replace `html` with `ready`: whether the page loaded enough to contain its date element."""
    return pages.read_pages(captures, ready=pages.presence_extraction(layout.published))


def first_ready_capture(
    captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Return (url, capture_id, attempt, ready) per filing: first ready capture, else the last."""
    attempts = with_ready_flag(filter_within_attempt_limit(captures, layout), layout)
    return pages.select_first_ready(attempts, ["url"], col("ready"))


def extract_label_rows(
    captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Extract the label rows of every capture as (capture_id, pos, label, value)."""
    parsed = pages.read_pages(
        captures.select("capture_id", "html"),
        rows=pages.label_rows_extraction(layout.row, layout.cell),
    )
    exploded = parsed.select("capture_id", posexplode("rows").alias("pos", "row"))
    return exploded.select("capture_id", "pos", "row.*")


def explode_label_rows(filing_pages: DataFrame) -> DataFrame:
    """Explode the `rows` array into (pos, label, value) rows, given one page per filing.

    A filing's rows come from a single array, so they fit in one task and need no further shuffle.
    A page without rows gets one placeholder row so that it stays in the result.
    """
    other_columns = [name for name in filing_pages.columns if name != "rows"]
    placeholder = struct(
        lit("").alias("label"), lit(None).cast("string").alias("value")
    )
    page_rows = when(size("rows") > 0, col("rows")).otherwise(array(placeholder))
    exploded = filing_pages.select(
        *other_columns, posexplode(page_rows).alias("pos", "row")
    )
    return exploded.select(*other_columns, "pos", "row.*")


def parse_filings(
    captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Replace `html` with a `ready` flag and a `page` struct of the `date` and label `rows`."""
    parsed = pages.read_pages(
        captures,
        published=pages.texts_extraction(layout.published),
        rows=pages.label_rows_extraction(layout.row, layout.cell),
    )
    published_date = to_iso_date(concat_matches(col("published")))
    page = struct(published_date.alias("date"), "rows")
    columns = {"ready": size("published") > 0, "page": page}
    return parsed.withColumns(columns).drop("published", "rows")


def extract_transactions(
    filing_pages: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Extract raw transactions from the label `rows` of one page per `url`; keep other columns."""
    ordering = GroupOrdering(filing_pages.drop("rows").columns, "pos")
    label_rows = normalize_labels(explode_label_rows(filing_pages), layout.labels)
    return ALIGNMENTS[layout.alignment](resolve_labels(label_rows, ordering), ordering)


def read_filing_transactions(
    wanted: DataFrame, captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Return the transactions, as strings, for the distinct (url, first_line_no) in `wanted`.

    Only captures of the requested filings are parsed, once each. Every requested filing produces at
    least one row; `problem` is `no_capture`, an alignment error, or null.
    """
    transactions = extract_transactions(
        select_filing_pages(wanted, captures, layout), layout
    )
    problem = when(col("uncaptured"), "no_capture").otherwise(col("problem"))
    return transactions.withColumn("problem", problem).drop("uncaptured")


def assign_ids(transactions: DataFrame, after_id: int, order_col: str) -> DataFrame:
    """Assign increasing ids above `after_id`, ordered by `order_col`, then filing and position.

    The sort key is unique, so a retried task assigns the same ids. Ids are not consecutive.
    """
    sorted_df = transactions.orderBy(order_col, "url", "txn_pos")
    return sorted_df.withColumn("id", monotonically_increasing_id() + lit(after_id + 1))


def project_records(transactions: DataFrame) -> DataFrame:
    """Rename and cast aligned string columns to the records schema, with market data set to 0."""
    typed_columns = {
        SHARES: to_amount(col("shares")),
        CODE: col("code"),
        PRICE: to_amount(col("price")),
        OWNED: to_amount(col("owned")),
        SECTION: col("section"),
        "market_cap": lit(0).cast(LONG),
        "average_volume": lit(0).cast(LONG),
    }
    return transactions.withColumns(typed_columns).drop(*FIELDS)


def select_filing_pages(
    wanted: DataFrame, captures: DataFrame, layout: IngestSettings
) -> DataFrame:
    """Return the best page's `date` and label `rows` per requested filing, or flag `uncaptured`."""
    candidates = pages.prefilter_captures(
        wanted, filter_within_attempt_limit(captures, layout)
    )
    parsed = parse_filings(candidates, layout)
    sort_key = pages.attempt_sort_key(col("ready"))
    attempts = parsed.select("url", sort_key.alias("preference"), "page")
    # One aggregation selects the page and finds its queue position, which is null if not requested.
    return (
        attempts.unionByName(
            wanted.select("url", "first_line_no"), allowMissingColumns=True
        )
        .groupBy("url")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            min_by("page", "preference").alias("page"),
        )
        .where(isnotnull("first_line_no"))
        .select("url", "first_line_no", isnull("page").alias("uncaptured"), "page.*")
    )
