"""Deployment settings, their defaults and a TOML loader."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any


@dataclass(frozen=True)
class Selector:
    """Selects HTML elements by `tag` and optional filters. Empty fields are ignored.

    `attribute` must equal `value`; for `class`, either a single token or all tokens in order match.
    `pattern` is searched for in the element's only text node. `href` is searched for in its link
    URL and, when set, is the only filter applied besides the tag.
    """

    tag: str = ""
    attribute: str = ""
    value: str = ""
    pattern: str = ""
    href: str = ""


@dataclass(frozen=True)
class FieldSpec:
    """Specifies how to extract one output column from a page.

    Kinds: `url` is the page URL, `fixed` is the constant `value`, `lookup` is the values of the
    filing label named by `value`, and `html` is the cleaned text of the selected elements.
    Cleaning splits on `delimiter` and keeps the parts at `indexes`, removes `remove_chars`,
    `remove_string` and non-ASCII characters, and reformats dates to `date_format`.
    """

    name: str
    kind: str = "html"
    selector: Selector = Selector()
    value: str = ""
    as_list: bool = False
    delimiter: str = ""
    indexes: tuple[int | None, ...] = ()
    join_char: str = ""
    remove_chars: tuple[str, ...] = ()
    remove_string: str = ""
    date_format: str = ""


@dataclass(frozen=True)
class DiscoverySettings:
    """Layout of the listing pages, and the maximum number of load attempts considered per poll."""

    table: Selector = Selector("table", "class", "table")
    date_header: str = "Date"
    base_url: str = "https://filings.example"
    max_attempts: int = 15


@dataclass(frozen=True)
class RecordLabels:
    """The labels that identify each record field on a filing page."""

    symbol: str = "Issuer Trading Symbol"
    shares: str = "Transaction Shares"
    price: str = "Transaction Price Per Share"
    code: str = "Transaction Acquired Disposed Code"
    owned: str = "Shares Owned Following Transaction"


@dataclass(frozen=True)
class RowTable:
    """A user-defined table extracted from filings. Both mappings map column names to labels.

    The first entry in `lists` produces one row per value; `scalars` are repeated on every row.
    """

    scalars: Mapping[str, str] = field(default_factory=dict)
    lists: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        names = [
            name.lower() for name in ("url", "row_pos", *self.scalars, *self.lists)
        ]
        if (
            not self.lists
            or len(set(names)) < len(names)
            or not all(map(str.isidentifier, names))
        ):
            raise ValueError(
                f"a row table needs a list, and plain, distinct names, not {names}"
            )


def _default_row_tables() -> dict[str, RowTable]:
    labels = RecordLabels()
    return {
        "trades": RowTable(
            scalars={"symbol": labels.symbol, "owner_ids": "Owner Id"},
            lists={
                "shares": labels.shares,
                "trade_date": "Transaction Date",
                "price": labels.price,
            },
        ),
        "owners": RowTable(
            scalars={"issuer": "Issuer Name"},
            lists={
                "owner_id": "Owner Id",
                "owner_name": "Owner Name",
                "role": "Owner Role",
            },
        ),
    }


@dataclass(frozen=True)
class IngestSettings:
    """Layout of the filing pages. `alignment` is `position` or `block`."""

    published: Selector = Selector("abbr", "class", "published")
    row: Selector = Selector("div", "class", "divTr")
    cell: Selector = Selector("div", "class", "divTd")
    labels: RecordLabels = RecordLabels()
    max_attempts: int = 20
    alignment: str = "position"

    def __post_init__(self):
        if self.alignment not in ("position", "block"):
            raise ValueError(
                f"alignment must be 'position' or 'block', not {self.alignment!r}"
            )


@dataclass(frozen=True)
class QuoteSettings:
    """Settings for requesting quote pages and extracting market data from them."""

    url_prefix: str = "https://quotes.example/stocks/"
    request_limit: int = 140
    recent_days: int = 1
    symbol: FieldSpec = FieldSpec(
        "symbol",
        selector=Selector("div", "class", "symbol-name bc-show-for-landscape"),
        delimiter="(",
        indexes=(1,),
        remove_chars=(r"\)",),
    )
    fallback_symbol: Selector = Selector("div", "class", "symbol-name")
    volume: FieldSpec = FieldSpec(
        "volume",
        selector=Selector("span", "data-ng-class", "highlightValue('averageVolume')"),
        remove_chars=(",",),
    )
    cap_in_thousands: FieldSpec = FieldSpec(
        "cap_in_thousands",
        selector=Selector("div", "class", "small-12 large-6 column"),
        delimiter="space",
        indexes=(5,),
        remove_chars=(",",),
    )


@dataclass(frozen=True)
class Thresholds:
    """Lower bounds that define a cluster. `min_count` is inclusive; the other three are exclusive."""

    min_volume: int = 90_000
    min_cap: int = 250_000_000
    min_ratio: float = 0.8
    min_count: int = 2


@dataclass(frozen=True)
class Schedule:
    """The trigger interval of each stage in streaming mode."""

    discover: str = "20 minutes"
    ingest: str = "20 minutes"
    enrich: str = "30 minutes"
    screen: str = "1 hour"


@dataclass(frozen=True)
class DatabaseSettings:
    """The database table for importing and exporting records. `properties` are JDBC options, e.g. `user`."""

    url: str = ""
    table: str = "records"
    max_connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Paths:
    """Data locations, on any file system that Spark can access.

    Each table or directory is stored by name under `warehouse` unless `locations` overrides its
    path. `seeds` points to existing Parquet data used as a table's initial contents, without copying.
    """

    inputs: str = ""
    warehouse: str = ""
    locations: Mapping[str, str] = field(default_factory=dict)
    seeds: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Field names match the sections of the settings file."""

    queue_delimiter: str = "|"
    paths: Paths = field(default_factory=Paths)
    discovery: DiscoverySettings = DiscoverySettings()
    ingest: IngestSettings = IngestSettings()
    row_tables: Mapping[str, RowTable] = field(default_factory=_default_row_tables)
    signature: FieldSpec = FieldSpec(
        "signature", kind="lookup", value="Signature Date", date_format="yyyy-MM-dd"
    )
    quotes: QuoteSettings = QuoteSettings()
    thresholds: Thresholds = Thresholds()
    schedule: Schedule = Schedule()
    database: DatabaseSettings = field(default_factory=DatabaseSettings)


DEFAULTS = Settings()

# Accepted TOML types for setting types that have no TOML equivalent, or more than one.
_TOML_TYPES = {tuple: list, float: (int, float)}


def load_settings(path: str | None = None, overrides: Sequence[str] = ()) -> Settings:
    """Apply a TOML file and then `overrides`, such as `ingest.max_attempts=5`, to the defaults.

    Raises `ValueError` for an unknown key or a value of the wrong type.
    """
    settings = DEFAULTS
    if path:
        with open(path, "rb") as settings_file:
            settings = _merge_settings(settings, tomllib.load(settings_file))
    for override in overrides:
        settings = _merge_settings(settings, _parse_override(override))
    return settings


def _parse_override(override: str) -> dict:
    """Parse a `key=value` override as TOML, allowing unquoted string values."""
    try:
        return tomllib.loads(override)
    except tomllib.TOMLDecodeError:
        key, separator, raw_value = override.partition("=")
        return tomllib.loads(
            f"{key}{separator}{json.dumps(raw_value, ensure_ascii=False)}"
        )


def _merge_settings(current: Any, override: Any, key_path: str = "settings") -> Any:
    """Return `current` with the TOML value `override` validated and recursively merged in."""
    expected_type = (
        dict if is_dataclass(current) else _TOML_TYPES.get(type(current), type(current))
    )
    if not isinstance(override, expected_type):
        raise ValueError(f"{key_path} cannot be {override!r}")
    if key_path == "settings.row_tables":
        return {
            table: _parse_row_table(config, f"{key_path}.{table}")
            for table, config in override.items()
        }
    if not is_dataclass(current):
        return type(current)(override)
    if unknown_keys := set(override) - {f.name for f in fields(current)}:
        raise ValueError(f"unknown keys in {key_path}: {sorted(unknown_keys)}")
    changes = {
        key: _merge_settings(getattr(current, key), value, f"{key_path}.{key}")
        for key, value in override.items()
    }
    return replace(current, **changes)


def _parse_row_table(config: Any, key_path: str) -> RowTable:
    try:
        return RowTable(
            **{section: dict(labels) for section, labels in dict(config).items()}
        )
    except TypeError as error:
        raise ValueError(
            f"{key_path} takes only the tables `scalars` and `lists`"
        ) from error
