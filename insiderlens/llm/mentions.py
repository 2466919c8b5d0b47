"""Detect identifier mentions in text, covering both known formats and generic candidates.

Only built-in Spark expressions are used. The regexes use possessive quantifiers and are anchored to
the start of a run of their leading characters. This does not change the matches, but keeps matching
time linear and stack depth constant on very long runs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    forall,
    get,
    inline_outer,
    isnotnull,
    left,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from insiderlens.llm.columns import named

# The `kind` value for mentions with no known format.
CANDIDATE = "candidate"

# Matches a token containing a digit or an at sign. Digit groups separated by a space or bracket
# count as one token.
IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9._%+@-])[+(]?(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9]++"
    r"(?:(?:[._%+@-]++|(?<=[0-9])[ ()/:]{1,2}(?=[0-9]))[A-Za-z0-9]++)*+"
)

# Maximum number of context characters captured on each side of a mention.
_CONTEXT_CHARS = 48


class IdentifierFormat(NamedTuple):
    """The regex for one kind of identifier, and the validator that its matches must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


IDENTIFIER_FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": IdentifierFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": IdentifierFormat(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": IdentifierFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def sanitize_text(text_column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. Spans refer to this text."""
    return make_valid_utf8(coalesce(named(text_column).cast("string"), lit("")))


def find_mentions(
    docs: DataFrame, candidate_pattern: str, id_column: str, text_column: str
) -> DataFrame:
    """Return one row (row, id, text_hash, kind, place, value, skipped, before, after) per match.

    Each pattern is applied independently, left to right and without overlap. `skipped` is the number
    of characters since the pattern's previous match. A text with no matches yields one row with a
    null `kind`. Materialise the result before using `row`, which is non-deterministic.
    """
    text = col("text")

    def extract_matches(kind: str, pattern: str) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return transform(
                regexp_extract_all(text, lit(pattern), 0),
                lambda value, index: struct(
                    lit(kind).alias("kind"),
                    index.alias("place"),
                    value.alias("value"),
                    F.length(get(gaps, index)).alias("skipped"),
                    right(get(gaps, index), lit(_CONTEXT_CHARS)).alias("before"),
                    left(get(gaps, index + 1), lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        # Bind the split result to a lambda argument so it is evaluated once, not once per match.
        matches = flatten(transform(array(split(text, pattern)), build_match_structs))
        return when(text.rlike(pattern), matches).otherwise(array())

    known_matches = concat(
        *[
            extract_matches(kind, fmt.pattern)
            for kind, fmt in IDENTIFIER_FORMATS.items()
        ]
    )
    known_matches = when(text.rlike("[0-9@]"), known_matches).otherwise(array())
    texts_df = docs.select(
        monotonically_increasing_id().alias("row"),
        named(id_column).alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    return texts_df.withColumn("text_hash", xxhash64(text)).select(
        "row",
        "id",
        "text_hash",
        inline_outer(
            concat(known_matches, extract_matches(CANDIDATE, candidate_pattern))
        ),
    )


def resolve_mention_spans(matches_df: DataFrame, min_chars: int) -> DataFrame:
    """Return (row, kind, start, end, value, before, after), with code point offsets and `end` exclusive.

    Drops matches that fail their format's validator, and candidates that are shorter than
    `min_chars` or overlap a valid known-format match. Each window partition holds the matches of
    only one text.
    """
    pattern_window = Window.partitionBy("row", "kind").orderBy("place")
    length = F.length("value")
    is_known = col("kind") != CANDIDATE
    is_valid = length >= min_chars
    for kind, fmt in IDENTIFIER_FORMATS.items():
        is_valid = when(col("kind") == kind, fmt.is_valid(col("value"))).otherwise(
            is_valid
        )

    doc_window = Window.partitionBy("row")
    prev_end = F.max(when(is_known, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_known, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (prev_end > col("start")) | (next_start < col("end"))
    return (
        matches_df.where(isnotnull("kind"))
        .repartition("row")
        .withColumn(
            "end", F.sum(col("skipped") + length).over(pattern_window).cast("int")
        )
        .withColumn("start", col("end") - length)
        .where(is_valid)
        .withColumn("overlaps", coalesce(overlaps, lit(False)))
        .where(is_known | ~col("overlaps"))
        .select("row", "kind", "start", "end", "value", "before", "after")
    )
