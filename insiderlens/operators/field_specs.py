"""Read and validate the settings table of user-defined field specs."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, current_date, date_format

from insiderlens.functions.text import build_alternation, with_regex_flags
from insiderlens.session import get_java_class
from insiderlens.settings import FieldSpec, Selector

PAGE_FIELD_KINDS = ("url", "fixed", "html")
FILING_FIELD_KINDS = (*PAGE_FIELD_KINDS, "lookup")


def specs_from_table(field_specs: DataFrame, page_kind: str) -> list[FieldSpec]:
    """Return the specs for `page_kind`, sorted by name. Each row defines one output column."""
    rows = field_specs.where(col("page_kind") == page_kind).collect()
    return sorted(map(_spec_from_row, rows), key=lambda spec: spec.name)


def find_spec_errors(
    spark: SparkSession, specs: Sequence[FieldSpec], allowed_kinds: Sequence[str]
) -> dict[str, str]:
    """Map each invalid spec's name to `unknown_kind`, `invalid_expression` or `invalid_format`."""
    errors = {}
    for spec in specs:
        if spec.kind not in allowed_kinds:
            errors[spec.name] = "unknown_kind"
        elif not all(
            _is_valid_regex(spark, pattern) for pattern in _get_regex_patterns(spec)
        ):
            errors[spec.name] = "invalid_expression"
        elif spec.date_format and not _is_valid_date_format(spark, spec.date_format):
            errors[spec.name] = "invalid_format"
    return errors


def validate_specs(
    spark: SparkSession, specs: Sequence[FieldSpec], allowed_kinds: Sequence[str]
) -> None:
    """Raise `ValueError` if any spec is invalid, to fail fast before any page is read."""
    if errors := find_spec_errors(spark, specs, allowed_kinds):
        raise ValueError(f"unusable field specs: {errors}")


def _spec_from_row(row: Row) -> FieldSpec:
    selector_args = [
        row[name] or "" for name in ("tag", "att_key", "att_val", "pattern", "href")
    ]
    return FieldSpec(
        name=row.field_name,
        kind=row.kind or "html",
        selector=Selector(*selector_args),
        value=row.value or "",
        as_list=bool(row.as_list),
        delimiter=row.delimiter or "",
        indexes=tuple(row.indexes or ()),
        join_char=row.join_char or "",
        remove_chars=tuple(filter(None, row.remove_chars or ())),
        remove_string=row.remove_string or "",
        date_format=row.date_format or "",
    )


def _get_regex_patterns(spec: FieldSpec) -> list[str]:
    if spec.kind != "html":
        return []
    selector_patterns = [spec.selector.pattern, spec.selector.href]
    cleanup_patterns = [build_alternation(spec.remove_chars), spec.remove_string]
    return list(filter(None, selector_patterns + cleanup_patterns))


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Validate with Java's regex engine, which will run the pattern; Python's syntax differs."""
    try:
        get_java_class(spark, "java.util.regex.Pattern").compile(
            with_regex_flags(pattern)
        )
    except (IllegalArgumentException, Py4JJavaError):
        return False
    return True


def _is_valid_date_format(spark: SparkSession, pattern: str) -> bool:
    try:
        spark.range(1).select(date_format(current_date(), pattern)).first()
    except (PySparkException, Py4JJavaError):
        return False
    return True
