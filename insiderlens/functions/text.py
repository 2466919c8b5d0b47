"""Text cleaning helpers built from native column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collect_list,
    concat,
    lit,
    ltrim,
    regexp_replace,
    sort_array,
    split_part,
    struct,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether `pattern` matches all of `text`. Unlike `$`, allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def with_regex_flags(pattern: str) -> str:
    """Enable Unicode character classes and `\\n`-only line endings for a configured regex."""
    return f"(?Ud){pattern}"


def concat_matches(texts: Column) -> Column:
    """Join strings with newlines. Leading empty strings are dropped; others leave blank lines."""
    return ltrim(array_join(texts, "\n"), lit("\n"))


def split_pick_join(
    text: Column, delimiter: str, indexes: Sequence[int | None], joiner: str = ""
) -> Column:
    """Split on a literal and concatenate the stripped parts at `indexes`, each after a `joiner`.

    Indexes are 0-based, and negative ones count from the end. Missing parts are empty strings.
    """
    parts = [lit("")]
    for index in indexes:
        parts.append(lit(joiner))
        if index is not None:
            part_num = index + 1 if index >= 0 else index
            parts.append(strip_text(split_part(text, lit(delimiter), lit(part_num))))
    return concat(*parts)


def build_alternation(patterns: Sequence[str]) -> str:
    """Join the stripped patterns with `|`, dropping blank ones, which would shadow the rest."""
    return "|".join(filter(None, (pattern.strip(WHITE_SPACE) for pattern in patterns)))


def remove_patterns(
    text: Column, patterns: Sequence[str], final_pattern: str = ""
) -> Column:
    """Remove matches of any of `patterns`, then matches of `final_pattern`."""
    for pattern in filter(None, (build_alternation(patterns), final_pattern)):
        text = regexp_replace(text, with_regex_flags(pattern), "")
    return text


def strip_non_ascii(text: Column) -> Column:
    """Remove every character above U+007F."""
    return regexp_replace(text, r"[^\x00-\x7F]", "")


def prefix_url(prefix: str, path: Column | str) -> Column:
    """Build a URL by plain concatenation, without resolving or escaping."""
    return concat(lit(prefix), path)


def collect_ordered(sort_key: Column | str, value: Column) -> Column:
    """Collect the non-null values of a group into an array sorted by `sort_key`."""
    entry = when(value.isNotNull(), struct(sort_key, value.alias("item")))
    return sort_array(collect_list(entry))["item"]
