"""Resolve a filing's label/value rows, whose meaning depends on the preceding rows.

The functions take (pos, label, value) rows and a `GroupOrdering` whose keys identify the filing.
"""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    struct,
    when,
)

from insiderlens.functions.text import collect_ordered
from insiderlens.operators.ordered import (
    GroupTransform,
    GroupOrdering,
    forward_fill_measure,
    apply_per_group,
    preceding_sum_measure,
)
from insiderlens.settings import RecordLabels

# Labels as they appear on the filing pages.
SYMBOL_LABEL, SHARES_LABEL, PRICE_LABEL, CODE_LABEL, OWNED_LABEL = astuple(
    RecordLabels()
)
PERIOD_LABEL = "Period Of Report"
OWNER_LABEL = "Owner Id"
ROLE_LABEL = "Owner Role"
TRANSACTION_HEADINGS = ("Non Derivative Transaction", "Derivative Transaction")
HOLDING_HEADINGS = ("Non Derivative Holding", "Derivative Holding")
TRADE_DATE_LABEL = "Transaction Date"
OWNED_VALUE_LABEL = "Value Owned Following Transaction"
VALUE_LABEL = "Value"
FOOTNOTE_REF_LABEL = "Footnote Id"
FOOTNOTE_REF_ID_LABEL = "@attributes Id"
FOOTNOTE_LABEL = "Footnote"
SIGNATURE_DATE_LABEL = "Signature Date"


def normalize_labels(df: DataFrame, source_labels: RecordLabels) -> DataFrame:
    """Map `source_labels` to their canonical names, prefixing any other label that would collide."""
    canonical_labels = astuple(RecordLabels())
    label_map = {label: f"Former {label}" for label in canonical_labels} | dict(
        zip(astuple(source_labels), canonical_labels)
    )
    rename_exprs = [
        when(col("label") == old, new) for old, new in label_map.items() if old != new
    ]
    return df.withColumn("label", coalesce(*rename_exprs, "label"))


def forward_fill_section(label_rows: DataFrame) -> DataFrame:
    """Return deduplicated (url, pos, section) rows with the latest heading at or before each row."""

    def fill_section(df: DataFrame, filings: GroupOrdering) -> DataFrame:
        filled_df = filings.scan(
            df.distinct(), section=forward_fill_measure(_section_heading())
        )
        return filled_df.select(
            "url", "pos", coalesce(_section_heading(), "section").alias("section")
        )

    return apply_per_group(
        label_rows.select("url", "pos", "label"), ["url"], "pos", fill_section
    )


def resolve_labels(df: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Add `section` (the latest heading) and `resolved` (the label that a value belongs to).

    A `Value` row inherits the preceding label. A footnote id directly after a share count resolves
    to the price label, and a holding reported as a monetary value resolves to the holding label.
    Footnote marker rows do not affect other rows, and their value is set to null.

    Also adds `leading`, which is true up to and including a filing's first label, so it is true
    for at least one row per filing.
    """
    label = col("label")
    heading = _section_heading()
    explicit_label = when(~label.isin(VALUE_LABEL, FOOTNOTE_REF_LABEL), label)
    effective_label = (
        when(
            (label == FOOTNOTE_REF_ID_LABEL) & (col("_label_before") == SHARES_LABEL),
            PRICE_LABEL,
        )
        .when(label == OWNED_VALUE_LABEL, OWNED_LABEL)
        .otherwise(explicit_label)
    )
    # No label is ever remapped to the share count label, so two passes resolve every row.
    context_df = filings.scan(
        df,
        section=forward_fill_measure(heading),
        _label_before=forward_fill_measure(explicit_label),
    )
    filled_df = filings.scan(context_df, resolved=forward_fill_measure(effective_label))
    output_columns = {
        "value": when(label != FOOTNOTE_REF_LABEL, col("value")),
        "section": coalesce(heading, "section"),
        "resolved": coalesce(
            effective_label, when(label == FOOTNOTE_REF_LABEL, label), "resolved"
        ),
        "leading": isnull("_label_before"),
    }
    return filled_df.withColumns(output_columns).drop("_label_before")


def apply_per_filing(label_rows: DataFrame, transform: GroupTransform) -> DataFrame:
    """Deduplicate and resolve the label rows of each filing (`url`), then apply `transform`."""

    def resolve_and_transform(df: DataFrame, filings: GroupOrdering) -> DataFrame:
        return transform(resolve_labels(df.distinct(), filings), filings)

    return apply_per_group(label_rows, ["url"], "pos", resolve_and_transform)


def without_marks(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Return the resolved rows, excluding footnote marker rows."""
    filtered_df = resolved.where(col("label") != FOOTNOTE_REF_LABEL)
    return filtered_df.select(
        *filings.keys, "pos", "label", "value", "section", "resolved"
    )


def value_for_label(label: str) -> Column:
    """Return a row's value if it resolves to `label`, otherwise null."""
    return when(col("resolved") == label, col("value"))


def tag_with_section(value: Column) -> Column:
    """Pair `value` with its row's section in a (section, value) struct; null if `value` is null."""
    return when(value.isNotNull(), struct("section", value.alias("value")))


def tagged_shares(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Return each filing's share counts as (item_pos, section, value), numbered in page order."""
    tagged_df = resolved.withColumn(
        "item", tag_with_section(value_for_label(SHARES_LABEL))
    )
    numbered_df = filings.scan(
        tagged_df.where(isnotnull("item")), item_pos=preceding_sum_measure(lit(1))
    )
    return numbered_df.select(*filings.keys, col("item_pos").cast("int"), "item.*")


def lookup_label(label: str, as_list: bool = False) -> Column:
    """Aggregate the values of `label` over a filing's resolved rows, in page order.

    Returns an array of (section, value) if `as_list` is true, otherwise a `|`-delimited string.
    """
    if as_list:
        return collect_ordered("pos", tag_with_section(value_for_label(label)))
    return array_join(collect_ordered("pos", value_for_label(label)), "|")


def collect_label_values(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Return one row per filing and resolved label, with its values in page order."""
    non_null_df = resolved.where(isnotnull("value") & isnotnull("resolved"))
    label = col("resolved").alias("label")
    grouped_df = non_null_df.groupBy(*filings.keys, label).agg(
        collect_ordered("pos", col("value")).alias("label_values")
    )
    return grouped_df.withColumns(
        {"joined": array_join("label_values", "|"), "value_count": size("label_values")}
    )


def _section_heading() -> Column:
    is_heading = col("label").isin(*TRANSACTION_HEADINGS, *HOLDING_HEADINGS)
    return when(is_heading, replace("label", lit(" "), lit("_")))
