"""Parse date columns whose formats are not known in advance.

Each value is tokenized into runs of digits and of letters, with any separators. Only the day/month
order can remain ambiguous, as in 3/4/2024. It is resolved by majority vote among values with the
same source and separators: 13/4/2024 is only valid day first, so it votes for that order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from insiderlens.functions.text import full_match
from insiderlens.operators.joins import join_salted

MONTHS = (
    "january february march april may june july august september october november december"
).split()

_PART_PATTERN = "[0-9]+|[A-Za-z]+"

# One-letter code for each kind of part in a shape: year, number, month name, compact date.
_PART_KIND_PATTERNS = {
    "y": "[0-9]{4}",
    "n": "[0-9]{1,2}",
    "m": f"(?i:{'|'.join(f'{name[:3]}|{name}' for name in MONTHS)})",
    "c": "[0-9]{8}",
}

# Shapes with an ambiguous day/month order. Two numbers after a year are always month, then day.
_AMBIGUOUS_SHAPES = ("nny", "nyn")

_DATE_ORDERS = ("month_first", "day_first")
_VOTE_KEYS = ["source", "separators"]


def infer_dates(df: DataFrame) -> DataFrame:
    """Return the parse `status` and `date` for each distinct, non-null (source, value).

    A value must have a year (1000 or later), a day, and a month as a number or English name, in any
    order, or else be eight digits (yyyymmdd). It is `parsed` if it yields exactly one valid date,
    `ambiguous` if it yields two, and otherwise `invalid`. The majority order applies to every
    value, even one that is only valid in the other order.

    Also returns the value's format as `form`, its `vote` and the chosen `order` (`either` if tied).
    """
    candidates = _with_candidate_dates(
        df.where(isnotnull("value")).select("source", "value").distinct()
    )
    vote_counts = [count_if(col("vote") == order) for order in _DATE_ORDERS]
    majority = _majority_order(*vote_counts)
    majority_orders = (
        candidates.where(isnotnull("vote"))
        .groupBy(*_VOTE_KEYS)
        .agg(majority.alias("order"))
    )

    def date_if_order_allowed(order: str) -> Column:
        return when(coalesce("order", lit(order)) == order, col(order))

    dates = array_distinct(
        array_compact(array(*map(date_if_order_allowed, _DATE_ORDERS)))
    )
    return join_salted(
        candidates, majority_orders, _VOTE_KEYS, "left", row_id="value"
    ).select(
        "source",
        "value",
        get(lit(["invalid", "parsed", "ambiguous"]), size(dates)).alias("status"),
        when(size(dates) == 1, get(dates, 0)).alias("date"),
        "form",
        "vote",
        when(col("is_open"), coalesce("order", lit("either"))).alias("order"),
    )


def date_forms(inferred: DataFrame) -> DataFrame:
    """Summarize `infer_dates` output per source and format: chosen order, value counts and votes.

    Values with no recognized date format are counted under a null `form`.
    """
    vote_counts = [
        count_if(col("vote") == order).alias(f"{order}_votes") for order in _DATE_ORDERS
    ]
    parsed_count = count_if(col("status") == "parsed")
    by_format = inferred.groupBy("source", "form", "order")
    return by_format.agg(
        count("*").alias("values"), parsed_count.alias("parsed"), *vote_counts
    )


def _with_candidate_dates(df: DataFrame) -> DataFrame:
    """Add a date for each of `_DATE_ORDERS`. They differ only for ambiguous shapes (`is_open`)."""
    parts, shape = col("parts"), col("shape")

    def classify_part(part: Column) -> Column:
        kinds = [
            when(full_match(part, pattern), kind)
            for kind, pattern in _PART_KIND_PATTERNS.items()
        ]
        return coalesce(*kinds, lit("?"))

    def get_part(kind: str, index: int = 0) -> Column:
        return get(F.filter(parts, lambda _, i: get("kinds", i) == kind), index)

    year = get_part("y")
    first = get_part("n")
    second = get_part("n", 1)
    compact = get_part("c")
    month_abbrs = lit([name[:3] for name in MONTHS])
    month = array_position(month_abbrs, lower(get_part("m")).substr(1, 3)).cast(
        "string"
    )
    sorted_shape = array_join(sort_array("kinds"), "")
    unambiguous_date = (
        when(
            shape == "c",
            _try_make_date(
                compact.substr(1, 4), compact.substr(5, 2), compact.substr(7, 2)
            ),
        )
        .when(shape == "ynn", _try_make_date(year, first, second))
        .when(sorted_shape == "mny", _try_make_date(year, month, first))
    )
    is_ambiguous = shape.isin(*_AMBIGUOUS_SHAPES)
    vote = _majority_order(*map(isnotnull, _DATE_ORDERS))
    dates = _try_make_date(year, first, second), _try_make_date(year, second, first)
    format_parts = zip_with(
        "kinds", "separators", lambda kind, sep: concat_ws("", kind, sep)
    )
    return (
        df.withColumn("parts", regexp_extract_all("value", lit(_PART_PATTERN), 0))
        .withColumn("kinds", transform(parts, classify_part))
        .withColumn("shape", array_join("kinds", ""))
        .withColumn("separators", F.slice(split("value", _PART_PATTERN), 2, 2))
        .withColumns(
            {
                o: when(is_ambiguous, date).otherwise(unambiguous_date)
                for o, date in zip(_DATE_ORDERS, dates)
            }
        )
        .withColumn(
            "form",
            when(sorted_shape.isin("c", "nny", "mny"), array_join(format_parts, "")),
        )
        .withColumns({"is_open": is_ambiguous, "vote": vote})
    )


def _majority_order(month_first: Column, day_first: Column) -> Column:
    """Return the name of the date order with the greater value, or null for a tie."""
    return when(month_first > day_first, _DATE_ORDERS[0]).when(
        month_first < day_first, _DATE_ORDERS[1]
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    date_str = concat(year, lit("-"), month, lit("-"), day)
    return when(~year.startswith("0"), date_str.try_cast("date"))
