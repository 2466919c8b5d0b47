"""Queries that extract elements, tables and user-defined fields from captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from insiderlens.functions import dates, numbers, text
from insiderlens.operators import fields, filings, grids, listings, pages
from insiderlens.plans import extract
from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.settings import DEFAULTS, FieldSpec, Selector
from insiderlens.sources.inputs import InputTables

QUOTE_SELECTORS = {
    "name": DEFAULTS.quotes.fallback_symbol,
    "figures": DEFAULTS.quotes.cap_in_thousands.selector,
    "volume": DEFAULTS.quotes.volume.selector,
}
TEXT_SELECTORS = {
    "paragraph": Selector("p", pattern="tion[.,]"),
    "advert": Selector("div", "class", "ad", pattern="the|der"),
}
LINK_SELECTORS = {"link": Selector("a", href="^/[A-Z]")}
WEB_PAGE_FIELDS = (
    FieldSpec("menu", selector=Selector("a")),
    FieldSpec(
        "title_words",
        selector=Selector("h1"),
        delimiter=" ",
        indexes=(0, -1, 9),
        join_char="-",
    ),
    FieldSpec(
        "headline",
        selector=Selector("h1"),
        remove_chars=("%", "#", r"\*", r"\$"),
        remove_string="&{2,}",
    ),
)


def select_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of the name, figures and volume elements from every quote page."""
    captures = InputTables(spark, data_dir).read("quote_captures")
    return pages.select_elements(captures, "capture_id", QUOTE_SELECTORS)


def select_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the web page paragraphs and adverts whose only text node matches a pattern."""
    return pages.select_elements(
        InputTables(spark, data_dir).read("pages"), "page_id", TEXT_SELECTORS
    )


def select_by_href(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of the web page links whose `href` matches a pattern."""
    links = pages.select_elements(
        InputTables(spark, data_dir).read("pages"), "page_id", LINK_SELECTORS
    )
    return links.drop("selector")


def clean_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the menu and heading of every web page, and apply the field-cleaning rules."""
    web_pages = InputTables(spark, data_dir).read("pages")
    return fields.extract_fields(web_pages, WEB_PAGE_FIELDS, ["page_id"])


def extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table cells of every listing page, with their headers."""
    return listings.extract_table(InputTables(spark, data_dir).read("listing_captures"))


def extract_table_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every listing table as a grid, pairing each value with all headers that span it."""
    return grids.extract_table_grid(
        InputTables(spark, data_dir).read("listing_captures")
    )


def extract_row_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link in every listing cell, paired with the row that contains it."""
    return listings.extract_row_links(
        InputTables(spark, data_dir).read("listing_captures")
    )


def first_ready_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's first fully loaded capture, falling back to its last capture."""
    return filings.first_ready_capture(
        InputTables(spark, data_dir).read("filing_captures")
    )


def extract_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label-value rows from every captured filing page."""
    return filings.extract_label_rows(
        InputTables(spark, data_dir).read("filing_captures")
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each user-defined field from each quote page."""
    inputs = InputTables(spark, data_dir)
    return extract.extract_quote_fields(create_trial_warehouse(inputs), inputs).rows


def extract_filing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each user-defined field from each filing, including fields looked up by label."""
    inputs = InputTables(spark, data_dir)
    return extract.extract_filing_fields(create_trial_warehouse(inputs), inputs).rows


def concat_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the text of each quote page's name elements, one per line."""
    return _extract_quote_text(spark, data_dir, QUOTE_SELECTORS["name"])


def split_pick_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the market cap currency and amount from each quote page's figures element."""
    figures = _extract_quote_text(spark, data_dir, QUOTE_SELECTORS["figures"])
    return figures.withColumn(
        "text", text.split_pick_join(col("text"), " ", (4, 5), " ")
    )


def remove_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip thousands separators and then decimals from the volume on every quote page."""
    volumes = _extract_quote_text(spark, data_dir, QUOTE_SELECTORS["volume"])
    return volumes.withColumn(
        "text", text.remove_patterns(col("text"), (",", r"\s"), r"\.\d*")
    )


def scale_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote page's market cap, both as displayed in thousands and scaled to dollars."""
    captures = InputTables(spark, data_dir).read("quote_captures")
    spec = DEFAULTS.quotes.cap_in_thousands
    market_caps = fields.extract_fields(captures, [spec], ["capture_id"])
    return market_caps.withColumn(
        "market_cap", numbers.scale_market_cap(col(spec.name))
    )


def date_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date cells of every listing page, with and without the time suffix."""
    cells = extract_table(spark, data_dir).where(
        col("header") == DEFAULTS.discovery.date_header
    )
    return cells.drop("header").withColumn("date", dates.strip_time_suffix(col("cell")))


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every distinct signature and queue date using its source's inferred day/month order."""
    inputs = InputTables(spark, data_dir)
    tables = map(inputs.read, ("label_rows", "queue_lines"))
    parsed = extract.infer_written_dates(create_trial_warehouse(inputs), *tables).rows
    return parsed.select("source", "value", "status", col("date").alias("iso_date"))


def _extract_quote_text(
    spark: SparkSession, data_dir: str, selector: Selector
) -> DataFrame:
    captures = (
        InputTables(spark, data_dir).read("quote_captures").select("capture_id", "html")
    )
    parsed = pages.read_pages(captures, texts=pages.texts_extraction(selector))
    return parsed.select("capture_id", text.concat_matches(col("texts")).alias("text"))
