"""Column names and schemas of every table that the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(20, 4)
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
TOTAL = DecimalType(38, 4)

SHARES = "number_of_shares"
CODE = "acquired_or_disposed"
PRICE = "transaction_share_price"
OWNED = "shares_owned_following_transaction"
SECTION = "common_stock_or_derivative"

STOCK_DAY_KEY = ["date", "symbol"]

# The filing section for trades in the stock itself, as opposed to derivatives and holdings.
STOCK_SECTION = "Non_Derivative_Transaction"


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One insider transaction. `date` is the filing's publication date, `id` is the arrival order,
# and an `average_volume` of 0 means the record has not been enriched with market data yet.
RECORD_SCHEMA = schema(
    id=LONG,
    date=DATE,
    symbol=TEXT,
    number_of_shares=AMOUNT,
    acquired_or_disposed=TEXT,
    transaction_share_price=AMOUNT,
    shares_owned_following_transaction=AMOUNT,
    url=TEXT,
    common_stock_or_derivative=TEXT,
    market_cap=LONG,
    average_volume=LONG,
)

# Stored tables add lineage columns, which are null for rows from external sources.
STORED_RECORD_SCHEMA = schema(
    RECORD_SCHEMA,
    loaded_at=TIME,
    txn_pos=INT,
    quote_checked_at=TIME,
    quote_source=TEXT,
    quote_seq=LONG,
)
SCREENED_RECORD_SCHEMA = schema(RECORD_SCHEMA, run_label=TEXT)

SUMMARY_SCHEMA = schema(
    date=DATE, symbol=TEXT, common_stock_or_derivative=TEXT, acquired_or_disposed=TEXT
)
REJECT_SCHEMA = schema(url=TEXT, stage=TEXT, reason=TEXT)
PAGE_QUOTE_SCHEMA = schema(
    capture_id=LONG, symbol=TEXT, market_cap=LONG, average_volume=LONG
)

INPUT_SCHEMAS = {
    "feed_lines": schema(line_no=LONG, line=TEXT),
    "listing_captures": schema(
        capture_id=LONG, url=TEXT, polled_at=TIME, attempt=INT, html=TEXT
    ),
    "queue_lines": schema(line_no=LONG, appended_at=TIME, line=TEXT),
    "filing_captures": schema(
        capture_id=LONG, url=TEXT, attempt=INT, fetched_at=TIME, html=TEXT
    ),
    "label_rows": schema(url=TEXT, pos=INT, label=TEXT, value=TEXT),
    "trade_records": schema(RECORD_SCHEMA, loaded_at=TIME),
    "screened_records": RECORD_SCHEMA,
    "screened_summary": SUMMARY_SCHEMA,
    "quote_captures": schema(capture_id=LONG, url=TEXT, fetched_at=TIME, html=TEXT),
    "provider_quotes": schema(
        seq=LONG, symbol=TEXT, quoted_at=TIME, market_cap=LONG, average_volume=LONG
    ),
    "field_specs": schema(
        field_name=TEXT,
        page_kind=TEXT,
        kind=TEXT,
        tag=TEXT,
        att_key=TEXT,
        att_val=TEXT,
        pattern=TEXT,
        href=TEXT,
        value=TEXT,
        as_list=BOOLEAN,
        delimiter=TEXT,
        indexes=ArrayType(INT),
        join_char=TEXT,
        remove_chars=ArrayType(TEXT),
        remove_string=TEXT,
        date_format=TEXT,
    ),
    "trade_details": schema(id=LONG, owner_id=LONG, trade_date=DATE),
    "daily_prices": schema(
        seq=LONG, symbol=TEXT, day=DATE, close=AMOUNT, shares_outstanding=LONG
    ),
    "market_holidays": schema(holiday_id=LONG, day=DATE, name=TEXT),
    "pages": schema(page_id=LONG, url=TEXT, html=TEXT),
}
