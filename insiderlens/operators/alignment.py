"""Align resolved label rows into one row per transaction.

Both methods return the filing keys and (txn_pos, symbol, section, shares, price, code, owned,
problem), with all extracted values as strings. A filing without transactions produces one
placeholder row, so that it is stored and never fetched again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    instr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    substr,
    substring_index,
    when,
)

from insiderlens.functions.text import full_match
from insiderlens.operators import labels
from insiderlens.operators.joins import join_lookup
from insiderlens.operators.labels import lookup_label, value_for_label
from insiderlens.operators.ordered import (
    GroupOrdering,
    group_aggregate_measure,
    preceding_sum_measure,
)
from insiderlens.operators.rejects import as_rejects

FIELD_LABELS = {
    "shares": labels.SHARES_LABEL,
    "price": labels.PRICE_LABEL,
    "code": labels.CODE_LABEL,
    "owned": labels.OWNED_LABEL,
}
FIELDS = ("section", *FIELD_LABELS)
TRANSACTION_SECTIONS = [
    heading.replace(" ", "_") for heading in labels.TRANSACTION_HEADINGS
]


def align_by_position(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Pair the n-th share count of a filing with its n-th price, code and holding.

    Extra values are dropped. If a filing cannot be aligned, all its rows have a `problem`:
    `orphan_value` (a value before any label), `no_section` (shares before any heading) or
    `short_list` (fewer prices, codes or holdings than share counts).
    """
    field_conditions = {field: col("field") == field for field in FIELD_LABELS}
    with_counts = filings.scan(
        _field_rows(resolved),
        **{
            f"_{field}_seen": preceding_sum_measure(cond.cast("int"))
            for field, cond in field_conditions.items()
        },
    )
    positions = [
        when(cond, col(f"_{field}_seen")) for field, cond in field_conditions.items()
    ]
    slots = _group_by_transaction(
        with_counts, filings, transaction=coalesce(*positions)
    )

    has_shares = isnotnull("shares")
    is_incomplete = isnull("price") | isnull("code") | isnull("owned")
    validated = filings.scan(
        slots,
        symbol=group_aggregate_measure(F.max, col("symbol")),
        orphan_value=group_aggregate_measure(F.max, col("orphan_value")),
        no_section=group_aggregate_measure(F.max, has_shares & isnull("section")),
        short_list=group_aggregate_measure(F.max, has_shares & is_incomplete),
    )
    problems = [
        when(col(name), name) for name in ("orphan_value", "no_section", "short_list")
    ]
    return _slots_to_transactions(validated, filings, problem=coalesce(*problems))


def align_by_block(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Pair each share count with the last price, code and holding before the next share count.

    Footnotes and holdings cannot shift values onto another transaction, and `problem` is always
    null. Values missing from a transaction are null.
    """
    in_transaction = isnotnull("field") & col("section").isin(TRANSACTION_SECTIONS)
    block_start = when(in_transaction & (col("field") == "shares"), 1).otherwise(0)
    with_counts = filings.scan(
        _field_rows(resolved), _opened=preceding_sum_measure(block_start)
    )
    block_id = col("_opened") + block_start - 1
    slots = _group_by_transaction(
        with_counts,
        filings,
        transaction=when(in_transaction & (block_id >= 0), block_id),
    )
    with_symbol = filings.scan(
        slots, symbol=group_aggregate_measure(F.max, col("symbol"))
    )
    return _slots_to_transactions(
        with_symbol, filings, problem=lit(None).cast("string")
    )


ALIGNMENTS = {"position": align_by_position, "block": align_by_block}


def accepted_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transactions of filings that have no `problem`."""
    return transactions.where(isnull("problem")).drop("problem")


def rejected_filings(transactions: DataFrame) -> DataFrame:
    """Return one reject row per filing that has a `problem`."""
    failed = transactions.where(isnotnull("problem") & (col("txn_pos") == 0))
    stage = when(col("problem") == "no_capture", "fetch").otherwise("parse")
    return as_rejects(failed, stage, col("problem"))


def alignment_differences(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Compare position alignment to block alignment per filing: `rejected`, `shifted` or `same`."""
    join_keys = [*filings.keys, "txn_pos"]
    by_position, by_block = (
        accepted_transactions(align(resolved, filings)).select(
            *join_keys, struct(*FIELDS).alias(name)
        )
        for name, align in ALIGNMENTS.items()
    )
    is_different = ~col("position").eqNullSafe(col("block"))
    counts = (
        by_position.join(by_block, join_keys, "full")
        .groupBy(*filings.keys)
        .agg(
            count("position").cast("int").alias("position_rows"),
            count("block").cast("int").alias("block_rows"),
            count_if(is_different).cast("int").alias("differing_rows"),
        )
    )
    verdict = (
        when(col("position_rows") == 0, "rejected")
        .when(col("differing_rows") > 0, "shifted")
        .otherwise("same")
    )
    return counts.withColumn("verdict", verdict)


def footnote_prices(transactions: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Return the transactions whose price is only a footnote reference, with the footnote text."""
    value = col("value")
    footnotes = (
        label_rows.where((col("label") == labels.FOOTNOTE_LABEL) & value.contains(" "))
        .groupBy("url", substring_index(value, " ", 1).alias("footnote_id"))
        .agg(min_by(substr(value, instr(value, " ") + 1), "pos").alias("footnote"))
    )
    footnote_refs = transactions.where(full_match(col("price"), "F[0-9]+")).select(
        "url", "txn_pos", "symbol", "shares", col("price").alias("footnote_id")
    )
    return join_lookup(footnote_refs, footnotes, ["url", "footnote_id"], "left")


def _field_rows(resolved: DataFrame) -> DataFrame:
    """Filter to the rows needed for alignment and add the `field` each value maps to, if any.

    Leading rows are kept because they hold any orphan value and keep the filing in the result.
    """
    field_cases = [
        when(isnotnull(value_for_label(label)), field)
        for field, label in FIELD_LABELS.items()
    ]
    is_required = (
        isnotnull("field") | (col("resolved") == labels.SYMBOL_LABEL) | col("leading")
    )
    return (
        resolved.withColumn("field", coalesce(*field_cases))
        .where(is_required)
        .drop("label", "leading")
    )


def _group_by_transaction(
    df: DataFrame, filings: GroupOrdering, transaction: Column
) -> DataFrame:
    """Aggregate to one row (slot) per transaction index. Slot 0 also holds filing-level values."""

    def last_value(column: str, field: str) -> Column:
        is_match = isnotnull("_transaction") & (col("field") == field)
        return max_by(column, when(is_match, col("pos")))

    slot = coalesce("_transaction", lit(0)).cast("int")
    return (
        df.withColumn("_transaction", transaction)
        .groupBy(*filings.keys, slot.alias("txn_pos"))
        .agg(
            F.min("pos").alias("pos"),
            lookup_label(labels.SYMBOL_LABEL).alias("symbol"),
            F.max(isnull("resolved")).alias("orphan_value"),
            last_value("section", "shares").alias("section"),
            *[last_value("value", field).alias(field) for field in FIELD_LABELS],
        )
    )


def _slots_to_transactions(
    slots: DataFrame, filings: GroupOrdering, problem: Column
) -> DataFrame:
    """Drop slots without shares, keeping slot 0 as a blank placeholder if the filing has none."""
    has_shares = isnotnull("shares")
    return slots.where(has_shares | (col("txn_pos") == 0)).select(
        *filings.keys,
        "txn_pos",
        "symbol",
        *[when(has_shares, col(field)).otherwise("").alias(field) for field in FIELDS],
        problem.alias("problem"),
    )
