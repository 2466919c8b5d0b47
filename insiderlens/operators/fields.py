"""Extract user-defined fields from pages according to their field specs.

Field names are arbitrary user input, so fields are computed under positional names (`field_0`,
`field_1`, ...) and renamed only in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
)

from insiderlens.functions import text
from insiderlens.functions.dates import reformat_date
from insiderlens.operators import pages
from insiderlens.operators.field_specs import (
    FILING_FIELD_KINDS,
    PAGE_FIELD_KINDS,
    validate_specs,
)
from insiderlens.operators.filings import (
    filter_within_attempt_limit,
    explode_label_rows,
)
from insiderlens.operators.labels import lookup_label, resolve_labels
from insiderlens.operators.ordered import GroupOrdering
from insiderlens.settings import DEFAULTS, FieldSpec, IngestSettings

# Aliases for characters that are hard to enter in a settings table.
DELIMITER_ALIASES = {"space": " ", "newline": "\n"}
JOINER_ALIASES = {"space": " "}


def clean_field_value(texts: Column, spec: FieldSpec) -> Column:
    """Concatenate the selected elements' texts and apply the spec's cleanup rules."""
    value = text.concat_matches(texts)
    if spec.delimiter:
        delimiter = DELIMITER_ALIASES.get(spec.delimiter, spec.delimiter)
        joiner = JOINER_ALIASES.get(spec.join_char, spec.join_char)
        value = text.split_pick_join(value, delimiter, spec.indexes, joiner)
    value = text.remove_patterns(value, spec.remove_chars, spec.remove_string)
    value = text.strip_non_ascii(value)
    if spec.date_format:
        value = coalesce(reformat_date(value, spec.date_format), lit(""))
    return value


def extract_fields(
    captures: DataFrame, specs: Sequence[FieldSpec], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per page: `keep_columns`, then one column per spec, in order."""
    validate_specs(captures.sparkSession, specs, PAGE_FIELD_KINDS)
    projected = captures.select(*dict.fromkeys([*keep_columns, "url"]), "html")
    parsed = pages.read_pages(projected, **_build_extractions(specs))
    field_columns = [
        _build_field_column(index, spec) for index, spec in enumerate(specs)
    ]
    return parsed.select(*keep_columns, *field_columns).toDF(
        *_unique_column_names(keep_columns, specs)
    )


def extract_filing_fields(
    captures: DataFrame,
    specs: Sequence[FieldSpec],
    layout: IngestSettings = DEFAULTS.ingest,
) -> DataFrame:
    """Return one row per filing: `url`, then one column per spec, from its first ready capture.

    A lookup with `as_list` set produces an array of (section, value) structs.
    """
    validate_specs(captures.sparkSession, specs, FILING_FIELD_KINDS)
    page_columns, lookup_columns = [], []
    for index, spec in enumerate(specs):
        if spec.kind == "lookup":
            lookup_columns.append(
                lookup_label(spec.value, spec.as_list).alias(f"field_{index}")
            )
        else:
            page_columns.append(_build_field_column(index, spec))

    parsed = pages.read_pages(
        filter_within_attempt_limit(captures, layout),
        ready=pages.presence_extraction(layout.published),
        rows=pages.label_rows_extraction(layout.row, layout.cell),
        **_build_extractions(specs),
    )
    selected_pages = pages.select_first_ready(parsed, ["url"], col("ready"))
    # Attach the page-level values to the first label row to avoid joining them back later.
    label_rows = explode_label_rows(
        selected_pages.select("url", "rows", struct(*page_columns).alias("page"))
    )
    label_rows = label_rows.withColumn("page", when(col("pos") == 0, col("page")))
    lookup_labels = [spec.value for spec in specs if spec.kind == "lookup"]
    filings = (
        resolve_labels(label_rows, GroupOrdering(["url"], "pos"))
        .where(isnotnull("page") | col("resolved").isin(lookup_labels))
        .groupBy("url")
        .agg(first("page", ignorenulls=True).alias("page"), *lookup_columns)
        .select("*", "page.*")
    )
    return filings.select("url", *_positional_field_names(specs)).toDF(
        *_unique_column_names(["url"], specs)
    )


def unpivot_fields(
    fields: DataFrame, key: str, specs: Sequence[FieldSpec]
) -> DataFrame:
    """Unpivot extracted fields to (key, field_name, item_pos, section, value)."""

    def to_item_array(column: str, spec: FieldSpec) -> Column:
        if spec.kind == "lookup" and spec.as_list:
            return col(column)
        null_section = lit(None).cast("string").alias("section")
        return array(struct(null_section, col(column).alias("value")))

    columns = _positional_field_names(specs)
    field_names = lit([spec.name for spec in specs]).cast("array<string>")
    item_arrays = array(*map(to_item_array, columns, specs))
    typed_arrays = item_arrays.cast(
        "array<array<struct<section: string, value: string>>>"
    )
    return (
        fields.toDF(key, *columns)
        .select(
            key,
            explode(map_from_arrays(field_names, typed_arrays)).alias(
                "field_name", "items"
            ),
        )
        .select(key, "field_name", posexplode("items").alias("item_pos", "item"))
        .select(key, "field_name", "item_pos", "item.*")
    )


def _build_extractions(specs: Sequence[FieldSpec]) -> dict[str, pages.Extraction]:
    return {
        f"texts_{index}": pages.texts_extraction(spec.selector)
        for index, spec in enumerate(specs)
        if spec.kind == "html"
    }


def _build_field_column(index: int, spec: FieldSpec) -> Column:
    if spec.kind == "html":
        value = clean_field_value(col(f"texts_{index}"), spec)
    elif spec.kind == "url":
        value = col("url")
    else:
        value = lit(spec.value)
    return value.alias(f"field_{index}")


def _positional_field_names(specs: Sequence[FieldSpec]) -> list[str]:
    return [f"field_{index}" for index in range(len(specs))]


def _unique_column_names(
    keep_columns: Sequence[str], specs: Sequence[FieldSpec]
) -> list[str]:
    """Return output column names, appending underscores on collision. Spark names ignore case."""
    names = list(keep_columns)
    for spec in specs:
        name = spec.name or "_"
        while name.lower() in map(str.lower, names):
            name += "_"
        names.append(name)
    return names
