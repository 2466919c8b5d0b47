"""Learn extraction rules for quote pages, so that new layouts need no hand-written selectors.

A rule selects elements by tag and attribute and extracts one piece of their text. Candidate rules
from all training pages are scored against two noisy labels, called hints: the requested symbol and
the provider's latest quote for it. Rules are chosen greedily per field: the best rule first, then
the best on the pages still uncovered, and so on. This supports several layouts at the same time.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    split,
    struct,
    substr,
    try_divide,
    when,
)

from insiderlens.functions import text
from insiderlens.functions.numbers import scale_market_cap, to_integer
from insiderlens.functions.symbols import ticker
from insiderlens.operators import pages, quotes
from insiderlens.operators.fields import DELIMITER_ALIASES, extract_fields
from insiderlens.operators.joins import join_salted
from insiderlens.scratch import keep_table, scratch_tables
from insiderlens.settings import FieldSpec, Selector

# Delimiters a rule may split text on, and patterns it removes from the extracted piece.
_CANDIDATE_DELIMITERS = ("space", "newline", "(", ":")
_NOISE_PATTERNS = ("[(),$]",)

_RULE_COLUMNS = ["tag", "attribute", "value", "delimiter", "index"]


def _parse_symbol(piece: Column) -> Column:
    return when(text.full_match(piece, "[A-Za-z0-9][A-Za-z0-9.-]*"), piece)


# Per-field parsers for a cleaned piece of text. Each returns null if the text is not a valid value.
FIELD_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "symbol": _parse_symbol,
    "market_cap": scale_market_cap,
    "average_volume": to_integer,
}


@dataclass(frozen=True)
class InductionConfig:
    """Thresholds for rule induction.

    A numeric value agrees with its hint if the relative error is within `tolerance`. A rule's
    `support` is the number of URLs on which it agrees, with each URL's weight split evenly across
    its captures. Its `precision` is the weighted fraction of its extracted values that agree. A
    tag-only selector can easily match the wrong element in a new layout, so its support is scaled
    by `bare_tag_weight`. The top `finalists` rules per field are considered for the final rule set.
    """

    tolerance: float = 0.1
    min_support: float = 3.0
    min_precision: float = 0.3
    bare_tag_weight: float = 0.9
    finalists: int = 12

    def agrees(self, field: str, value: Column) -> Column:
        """Return whether a value agrees with its row's `hint`, or null if either is missing."""
        hint = col(f"hint.{field}")
        if field == "symbol":
            return ticker(value) == hint
        return F.abs(try_divide(value, hint) - 1) <= self.tolerance


def build_url_hints(captures: DataFrame, feed: DataFrame, url_prefix: str) -> DataFrame:
    """Return one row per captured `url`, with a `hint` for each field and a per-capture `weight`."""
    requested_symbol = when(
        col("url").startswith(url_prefix), substr("url", lit(len(url_prefix) + 1))
    )
    latest = quotes.latest_quotes(quotes.valid_provider_quotes(feed))
    # Decimal sums are order-independent, so equally good rules tie exactly.
    weight = (1 / count("*")).cast("decimal(16,15)").alias("weight")
    hint = struct(col("ticker").alias("symbol"), *quotes.QUOTE_METRICS).alias("hint")
    urls = (
        captures.groupBy("url")
        .agg(weight)
        .withColumn("ticker", ticker(requested_symbol))
    )
    return urls.dropna().join(latest, "ticker", "left").select("url", "weight", hint)


def learn_rules(
    captures: DataFrame, hints: DataFrame, config: InductionConfig = InductionConfig()
) -> tuple[list[FieldSpec], DataFrame]:
    """Return the rules in priority order, each named after its field, and the top candidates."""
    top_candidates = keep_table(_score_rules(captures, hints, config))
    specs = [
        _to_field_spec(row) for row in top_candidates.orderBy("field", "rank").collect()
    ]
    if not specs:
        return [], top_candidates

    extracted = join_salted(
        _apply_rules(captures, specs), hints, ["url"], row_id="capture_id"
    )
    with scratch_tables(captures.sparkSession) as materialize:
        extracted = materialize(extracted)
        rules = [
            rule
            for field in FIELD_PARSERS
            for rule in _select_covering_rules(extracted, specs, field, config)
        ]
    return rules, top_candidates


def extract_with_rules(captures: DataFrame, rules: Sequence[FieldSpec]) -> DataFrame:
    """Return (capture_id, url) and each field in `FIELD_PARSERS`, from its first matching rule."""

    def coalesce_rules(field: str) -> Column:
        rule_cols = [
            col(f"rule_{i}") for i, rule in enumerate(rules) if rule.name == field
        ]
        return coalesce(*rule_cols, FIELD_PARSERS[field](lit(""))).alias(field)

    return _apply_rules(captures, rules).select(
        "capture_id", "url", *map(coalesce_rules, FIELD_PARSERS)
    )


def compute_agreement_rates(
    extracted: DataFrame, hints: DataFrame, config: InductionConfig = InductionConfig()
) -> dict:
    """Return each field's agreement rate over the URLs that have both a value and a hint."""
    rates = []
    for field in FIELD_PARSERS:
        support, coverage = _votes(config.agrees(field, col(field)))
        rates.append(try_divide(support, coverage).alias(field))
    return (
        join_salted(extracted, hints, ["url"], row_id="capture_id")
        .agg(*rates)
        .first()
        .asDict()
    )


def rules_to_json(rules: Sequence[FieldSpec]) -> str:
    """Serialize rules as human-readable, editable JSON field specs."""
    return json.dumps([asdict(rule) for rule in rules], indent=2)


def rules_from_json(json_str: str) -> list[FieldSpec]:
    """Deserialize rules written by `rules_to_json`."""

    def parse_value(name: str, value: object) -> object:
        if name == "selector":
            return Selector(**value)
        return tuple(value) if isinstance(value, list) else value

    return [
        FieldSpec(**{k: parse_value(k, v) for k, v in rule.items()})
        for rule in json.loads(json_str)
    ]


def _pieces(selected: DataFrame) -> DataFrame:
    """Explode each selector's `text` into one row per `piece`, with its `delimiter` and `indexes`."""

    def split_on(delimiter: str) -> Column:
        pattern = re.escape(DELIMITER_ALIASES.get(delimiter, delimiter))
        pieces = split("text", pattern) if delimiter else array("text")
        return struct(lit(delimiter).alias("delimiter"), pieces.alias("pieces"))

    cleaned = text.strip_non_ascii(
        text.remove_patterns(text.strip_text("piece"), _NOISE_PATTERNS)
    )
    is_unsplit = col("delimiter") == ""
    passthrough_cols = selected.drop("text").columns
    indexes = array_compact(
        array("place", when(~is_unsplit, col("place") - col("count")))
    )
    return (
        selected.select(
            *passthrough_cols,
            inline(array(*map(split_on, ("", *_CANDIDATE_DELIMITERS)))),
        )
        .withColumn("count", size("pieces"))
        .where(is_unsplit | (col("count") > 1))
        .select(
            *passthrough_cols,
            "delimiter",
            "count",
            posexplode("pieces").alias("place", "piece"),
        )
        .select(
            *passthrough_cols,
            "delimiter",
            indexes.alias("indexes"),
            cleaned.alias("piece"),
        )
    )


def _score_rules(
    captures: DataFrame, hints: DataFrame, config: InductionConfig
) -> DataFrame:
    """Score all candidate rules and return the top ones as (field, rule, support, precision, rank)."""
    outlines = pages.read_pages(
        captures.select("capture_id", "url", "html"), all=pages.outline_extraction()
    )
    with_hints = join_salted(outlines, hints, ["url"], row_id="capture_id")
    pieces = _pieces(with_hints.select("weight", "hint", inline_outer("all")))

    def check_agreement(field: str) -> Column:
        agrees = config.agrees(field, FIELD_PARSERS[field](col("piece")))
        return struct(lit(field).alias("field"), agrees.alias("agrees"))

    support, coverage = _votes(col("agrees"))
    selector_weight = when(col("attribute") == "", config.bare_tag_weight).otherwise(
        1.0
    )
    tiebreakers = [col("delimiter") != "", col("index") < 0, *_RULE_COLUMNS]
    score_order = [-selector_weight * col("support"), -col("precision")]
    rank_window = Window.partitionBy("field").orderBy(*score_order, *tiebreakers)
    return (
        pieces.select("*", inline(array(*map(check_agreement, FIELD_PARSERS))))
        .where(isnotnull("agrees"))
        .withColumn("index", explode("indexes"))
        .groupBy("field", *_RULE_COLUMNS)
        .agg(support.alias("support"), try_divide(support, coverage).alias("precision"))
        .where(col("support") >= config.min_support)
        .where(col("precision") >= config.min_precision)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= config.finalists)
    )


def _select_covering_rules(
    extracted: DataFrame,
    specs: Sequence[FieldSpec],
    field: str,
    config: InductionConfig,
) -> list[FieldSpec]:
    """Greedily select a field's rules, each the best on the pages that earlier rules do not cover."""
    remaining = {
        f"rule_{i}": spec for i, spec in enumerate(specs) if spec.name == field
    }
    selected = []
    while remaining:
        votes = [array(*_votes(config.agrees(field, col(name)))) for name in remaining]
        scores = {
            name: support
            * (1 if remaining[name].selector.attribute else config.bare_tag_weight)
            for name, (support, coverage) in zip(
                remaining, extracted.agg(*votes).first()
            )
            if support >= max(config.min_support, config.min_precision * coverage)
        }
        if not scores:
            break
        best = max(scores, key=scores.get)
        selected.append(remaining.pop(best))
        extracted = extracted.where(isnull(best))
    return selected


def _votes(agrees: Column) -> list[Column]:
    """Return aggregates for the total weight of rows where `agrees` is true, and where it is non-null."""
    weights = [
        F.sum(when(condition, col("weight")))
        for condition in (agrees, agrees.isNotNull())
    ]
    return [coalesce(weight.cast("double"), lit(0.0)) for weight in weights]


def _to_field_spec(rule: Row) -> FieldSpec:
    return FieldSpec(
        rule.field,
        selector=Selector(rule.tag, rule.attribute, rule.value),
        delimiter=rule.delimiter,
        indexes=(rule["index"],) if rule.delimiter else (),
        remove_chars=_NOISE_PATTERNS,
    )


def _apply_rules(captures: DataFrame, rules: Sequence[FieldSpec]) -> DataFrame:
    """Return (capture_id, url) and each rule's parsed value as `rule_0`, `rule_1` and so on."""
    rules_by_col = {f"rule_{i}": rule for i, rule in enumerate(rules)}
    specs = [replace(rule, name=name) for name, rule in rules_by_col.items()]
    values = [
        FIELD_PARSERS[rule.name](col(name)).alias(name)
        for name, rule in rules_by_col.items()
    ]
    key_cols = ["capture_id", "url"]
    return extract_fields(captures, specs, key_cols).select(*key_cols, *values)
