"""Load filings into tables whose columns and labels are configured in the settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
)

from insiderlens.functions.text import collect_ordered
from insiderlens.operators import filings, queue
from insiderlens.operators.joins import anti_join
from insiderlens.operators.labels import resolve_labels, value_for_label
from insiderlens.operators.ordered import GroupOrdering
from insiderlens.operators.rejects import as_rejects
from insiderlens.schemas import INT, TEXT, schema
from insiderlens.scratch import scratch_tables
from insiderlens.settings import DEFAULTS, RowTable, Settings
from insiderlens.sources.tables import Table
from insiderlens.sources.warehouse import Warehouse


def get_row_table(warehouse: Warehouse, name: str, layout: RowTable) -> Table:
    """Return the table for `layout`, with `url`, `row_pos` and one text column per field."""
    fields = dict.fromkeys([*layout.scalars, *layout.lists], TEXT)
    return warehouse.table(
        f"row_tables/{name}", schema(url=TEXT, row_pos=INT, **fields)
    )


def ingest_row_tables(
    warehouse: Warehouse,
    lines: DataFrame,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict:
    """Append the queued filings missing from each of `settings.row_tables`, and return the metrics.

    Each page is parsed once for all tables. If any of a table's lists is shorter than its first
    list, the page is rejected from that table only, under the stage `parse:<table>`.
    """
    layouts = settings.row_tables
    if not layouts:
        raise ValueError("the settings name no row_tables")
    tables = {
        name: get_row_table(warehouse, name, layout) for name, layout in layouts.items()
    }
    parsed = queue.parse_lines(lines, settings.queue_delimiter)

    with scratch_tables(warehouse.spark) as store:
        queued = store(queue.dedupe_keep_first(parsed.where("valid"), "url"))
        missing_per_table = [
            anti_join(queued, table.read(), ["url"]) for table in tables.values()
        ]
        missing = store(queue.union_batches(*missing_per_table).distinct())
        label_values = store(_collect_label_values(missing, captures, settings))

        pages = label_values.where(~col("uncaptured"))
        appended_counts = {}
        rejects = {
            "queue": queue.malformed_line_rejects(parsed),
            "fetch": as_rejects(
                label_values.where("uncaptured"), "fetch", "no_capture"
            ),
        }
        for name, layout in layouts.items():
            stage, has_short_list = f"parse:{name}", _has_list_length_mismatch(layout)
            rejects[stage] = as_rejects(
                pages.where(has_short_list), stage, "short_list"
            )
            rows = _explode_table_rows(pages.where(~has_short_list), layout)
            appended_counts[name] = tables[name].append_missing(rows, ["url"]).count
        rejected = warehouse.reject(queue.union_batches(*rejects.values()), *rejects)
    return warehouse.report(
        "ingest_row_tables", appended=appended_counts, rejected=rejected
    )


def _collect_label_values(
    wanted: DataFrame, captures: DataFrame, settings: Settings
) -> DataFrame:
    """Build a `values` map per `wanted` filing: each configured label to its values in page order."""
    label_maps = [
        mapping
        for layout in settings.row_tables.values()
        for mapping in (layout.scalars, layout.lists)
    ]
    labels = sorted({label for mapping in label_maps for label in mapping.values()})
    value_arrays = array(
        *[collect_ordered("pos", value_for_label(label)) for label in labels]
    )

    ordering = GroupOrdering(["url", "uncaptured"], "pos")
    pages = filings.select_filing_pages(wanted, captures, settings.ingest).select(
        *ordering.keys, "rows"
    )
    resolved = resolve_labels(filings.explode_label_rows(pages), ordering)
    return resolved.groupBy(*ordering.keys).agg(
        map_from_arrays(lit(labels), value_arrays).alias("values")
    )


def _has_list_length_mismatch(layout: RowTable) -> Column:
    sizes = [size(col("values")[label]) for label in layout.lists.values()]
    return array_min(array(*sizes)) < sizes[0]


def _explode_table_rows(pages: DataFrame, layout: RowTable) -> DataFrame:
    """Return one row per value in the first list, or one row with blank list columns if it is empty."""
    values = col("values")
    first_list = values[next(iter(layout.lists.values()))]
    scalar_cols = [
        array_join(values[label], "|").alias(name)
        for name, label in layout.scalars.items()
    ]
    list_cols = [
        coalesce(get(values[label], col("pos")), lit("")).alias(name)
        for name, label in layout.lists.items()
    ]
    exploded = pages.select("url", "values", posexplode_outer(first_list))
    return exploded.select(
        "url", coalesce("pos", lit(0)).alias("row_pos"), *scalar_cols, *list_cols
    )
