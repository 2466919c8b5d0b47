"""Extract HTML elements from captured pages and select among their fetch attempts."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bitwise_not,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, DataType

from insiderlens.functions import markup
from insiderlens.functions.text import concat_matches, strip_text, with_regex_flags
from insiderlens.operators.joins import join_salted
from insiderlens.operators.membership import (
    filter_with_file_pruning,
    bloom_might_contain,
)
from insiderlens.schemas import TEXT, schema
from insiderlens.session import can_broadcast
from insiderlens.settings import Selector

# Pickle the HTML parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Maximum pages per output batch, which bounds the number of Python objects a task holds in memory.
_PAGES_PER_BATCH = 500

# Parsing one page costs about as much as joining this many ordinary rows.
_ROWS_PER_PAGE = 100


@dataclass(frozen=True)
class Extraction:
    """A value to extract from each page: `read` runs in Python, `finish` post-processes in Spark."""

    read: Callable[[markup.Page], object]
    kind: DataType
    finish: Callable[[Column], Column] = lambda column: column


def read_pages(pages: DataFrame, **extractions: Extraction) -> DataFrame:
    """Replace the `html` column with one column per extraction, parsing each page only once.

    Spark cannot push filters or projections down through this step, so apply both beforehand.
    """
    passthrough_schema = pages.drop("html").schema
    passthrough_cols = passthrough_schema.names
    output_cols = [*passthrough_schema.names, *extractions]
    readers = [extraction.read for extraction in extractions.values()]
    arrow_types = [
        to_arrow_type(extraction.kind) for extraction in extractions.values()
    ]

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tag_cache = markup.TagCache()
        results = [[] for _ in readers]
        for html in batch.column("html").to_pylist():
            page = markup.Page(html, tag_cache)
            for reader, values in zip(readers, results):
                values.append(reader(page))
        extracted_arrays = map(pa.array, results, arrow_types)
        return pa.record_batch(
            [*map(batch.column, passthrough_cols), *extracted_arrays], names=output_cols
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                yield parse_batch(batch.slice(start, _PAGES_PER_BATCH))

    data_types = {name: extraction.kind for name, extraction in extractions.items()}
    postprocess_exprs = {
        name: extraction.finish(col(name)) for name, extraction in extractions.items()
    }
    return pages.mapInArrow(
        parse_partition, schema(passthrough_schema, **data_types)
    ).withColumns(postprocess_exprs)


def texts_extraction(selector: Selector) -> Extraction:
    """Extract the stripped text of each matching element as an array, in page order."""
    if selector.href:
        return _link_texts_extraction(selector)

    def filter_and_strip(texts: Column) -> Column:
        if selector.pattern:
            texts = F.filter(
                texts, lambda text: text.rlike(with_regex_flags(selector.pattern))
            )
        return transform(texts, strip_text)

    reader = markup.sole_strings if selector.pattern else markup.element_texts
    target = markup.target(selector.tag, selector.attribute, selector.value)
    return Extraction(partial(reader, wanted=target), ArrayType(TEXT), filter_and_strip)


def presence_extraction(selector: Selector) -> Extraction:
    """Check whether the page contains a matching element, even an empty one."""
    return Extraction(
        partial(markup.Page.has, wanted=_to_markup_target(selector)), BooleanType()
    )


def label_rows_extraction(row: Selector, cell: Selector) -> Extraction:
    """Extract each row's first two cells as an array of (label, value). A missing value is null."""

    def strip_pair(pair: Column) -> Column:
        return struct(
            *[strip_text(pair[field]).alias(field) for field in ("label", "value")]
        )

    reader = partial(
        markup.label_pairs, row=_to_markup_target(row), cell=_to_markup_target(cell)
    )
    data_type = ArrayType(schema(label=TEXT, value=TEXT))
    return Extraction(reader, data_type, lambda pairs: transform(pairs, strip_pair))


def table_extraction(selector: Selector) -> Extraction:
    """Extract the first matching table as (header, rows), or null if the page has none.

    `header` holds the cell texts of the first row. `rows` holds the remaining rows that have a `td`,
    each as an array of (text, href). `href` is set only for `td` cells, from the cell's first link.
    """

    def is_data_row(row: Column, index: Column) -> Column:
        return (index > 0) & array_contains(row["tag"], "td")

    def parse_cell(cell: Column) -> Column:
        href = when(cell["tag"] == "td", cell["href"])
        return struct(strip_text(cell["text"]).alias("text"), href.alias("href"))

    def split_header_and_rows(rows: Column) -> Column:
        header = transform(get(rows, 0)["text"], strip_text)
        data_rows = transform(
            F.filter(rows, is_data_row), lambda row: transform(row, parse_cell)
        )
        return when(
            rows.isNotNull(), struct(header.alias("header"), data_rows.alias("rows"))
        )

    reader = partial(markup.table_rows, wanted=_to_markup_target(selector))
    data_type = ArrayType(ArrayType(schema(tag=TEXT, text=TEXT, href=TEXT)))
    return Extraction(reader, data_type, split_header_and_rows)


def spanning_rows_extraction(selector: Selector) -> Extraction:
    """Extract the (in_head, cells) rows of the first matching table, with spans as raw strings."""
    cell_schema = schema(tag=TEXT, text=TEXT, colspan=TEXT, rowspan=TEXT)
    data_type = ArrayType(schema(in_head=BooleanType(), cells=ArrayType(cell_schema)))
    return Extraction(
        partial(markup.own_rows, wanted=_to_markup_target(selector)), data_type
    )


def outline_extraction() -> Extraction:
    """Extract every selector (tag, attribute, value) found on the page, with its concatenated `text`."""

    def concat_texts(entry: Column) -> Column:
        return entry.withField(
            "text", concat_matches(transform(entry["text"], strip_text))
        )

    data_type = ArrayType(
        schema(tag=TEXT, attribute=TEXT, value=TEXT, text=ArrayType(TEXT))
    )
    return Extraction(
        markup.texts_by_target,
        data_type,
        lambda entries: transform(entries, concat_texts),
    )


def select_elements(
    pages: DataFrame, key: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Return one (key, selector, pos, text) row per element matched by each named selector."""
    extractions = {
        f"texts_{index}": texts_extraction(selector)
        for index, selector in enumerate(selectors.values())
    }
    texts_by_selector = map_from_arrays(lit(list(selectors)), array(*extractions))
    return (
        read_pages(pages.select(key, "html"), **extractions)
        .select(key, explode(texts_by_selector).alias("selector", "texts"))
        .select(key, "selector", posexplode("texts").alias("pos", "text"))
    )


def attach_pages(urls: DataFrame, captures: DataFrame) -> DataFrame:
    """Return all captures of the distinct URLs in the `url` column of `urls`."""
    weighted_counts_df = captures.groupBy("url").agg(
        (count("*") * _ROWS_PER_PAGE).alias("n")
    )
    return join_salted(
        captures,
        urls.select("url"),
        ["url"],
        "left_semi",
        row_id="capture_id",
        counts=weighted_counts_df,
    )


def prefilter_captures(
    wanted: DataFrame, captures: DataFrame, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Keep captures whose `keys` are in `wanted`, plus a few false positives, without shuffling pages.

    No HTML is read from files that contain none of those captures. If the keys are small enough
    to broadcast, the filter is exact.
    """
    keys_df = wanted.select(*keys)
    if can_broadcast(keys_df):
        return filter_with_file_pruning(
            captures, lambda df: df.join(keys_df, [*keys], "left_semi")
        )
    might_match = bloom_might_contain(struct(*keys), keys_df.select(struct(*keys)))
    return filter_with_file_pruning(captures, lambda df: df.where(might_match))


def read_requested_pages(
    urls: DataFrame, captures: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `parse_fn(attach_pages(urls, captures))`, parsing first to avoid shuffling HTML."""
    parsed_df = parse_fn(prefilter_captures(urls, captures))
    if can_broadcast(urls.select("url")):
        return parsed_df
    counts_df = captures.groupBy("url").agg(count("*").alias("n"))
    return join_salted(
        parsed_df,
        urls.select("url"),
        ["url"],
        "left_semi",
        row_id="capture_id",
        counts=counts_df,
    )


def attempt_sort_key(is_ready: Column) -> Column:
    """Return a sort key that is lowest for the first ready capture, or the last if none is ready."""

    def sort_field(name: str) -> Column:
        # Bitwise negation reverses the order of integers and cannot overflow.
        return when(is_ready, col(name)).otherwise(bitwise_not(name)).alias(name)

    return struct(
        (~is_ready).alias("failed"), sort_field("attempt"), sort_field("capture_id")
    )


def select_first_ready(
    parsed_df: DataFrame, keys: Sequence[str], is_ready: Column
) -> DataFrame:
    """Return the first ready capture for each key, or the last capture if none is ready.

    Uses an aggregation instead of a window, so many retries of one page are reduced before the shuffle.
    """
    value_cols = [name for name in parsed_df.columns if name not in keys]
    best_capture = min_by(struct(*value_cols), attempt_sort_key(is_ready))
    return (
        parsed_df.groupBy(*keys)
        .agg(best_capture.alias("chosen"))
        .select(*keys, "chosen.*")
    )


def _link_texts_extraction(selector: Selector) -> Extraction:
    def filter_and_strip(links: Column) -> Column:
        matching_links = F.filter(
            links, lambda link: link["href"].rlike(with_regex_flags(selector.href))
        )
        return transform(matching_links["text"], strip_text)

    reader = partial(markup.links, wanted=markup.target(selector.tag))
    return Extraction(reader, ArrayType(schema(text=TEXT, href=TEXT)), filter_and_strip)


def _to_markup_target(selector: Selector) -> markup.Target:
    if selector.pattern or selector.href:
        raise ValueError(
            f"page structure is selected by tag and attribute only, not {selector}"
        )
    return markup.target(selector.tag, selector.attribute, selector.value)
