"""Parse HTML tables with merged cells and multi-row headers into a grid.

Python only extracts a table's rows and cells. A cell's position depends on all preceding cells, so
the grid is built by folding over each page's arrays, using Spark expressions and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from insiderlens.functions.text import full_match, strip_text
from insiderlens.operators.pages import read_pages, spanning_rows_extraction
from insiderlens.settings import DEFAULTS, Selector

# The maximum `colspan` that HTML allows. Larger spans are treated as invalid.
MAX_SPAN = 1000

# A placed cell covers the half-open column range [left, right) and row range [top, bottom).
# Each grid row lists the cells that overlap it, in page order.
_GRID_ROW_TYPE = (
    "array<struct<left: int, right: int, top: int, bottom: int, text: string>>"
)


def extract_table_grid(
    captures: DataFrame,
    table: Selector = DEFAULTS.discovery.table,
    key: str = "capture_id",
) -> DataFrame:
    """Return (key, row_pos, col_pos, headers, cell) per body row and column of each page's table.

    A cell starts at the first unoccupied column of its row; if cells overlap, the earlier one takes
    precedence. `cell` is null where no cell exists. `headers` lists a column's distinct header cells
    from top to bottom. Header rows are those in a `thead` or, if there are none, the leading rows
    without a `td`. Nested tables are treated as text of the enclosing cell.
    """
    col_indices = sequence(lit(0), array_max(flatten("grid")["right"]) - 1)
    header_rows, body_rows = (
        _filter_grid_rows(col("is_header"), is_header) for is_header in (True, False)
    )

    def get_headers(col_index: Column) -> Column:
        header_cells = transform(
            header_rows, lambda row: _get_covering_cell(row, col_index)
        )
        return array_distinct(array_compact(header_cells))["text"]

    parsed_df = read_pages(
        captures.select(key, "html"), rows=spanning_rows_extraction(table)
    )
    grid_df = _select_without_inlining(
        parsed_df,
        key,
        grid=_build_grid(col("rows")),
        is_header=_header_row_flags(col("rows")),
    )
    return (
        _select_without_inlining(
            grid_df, key, body=body_rows, columns=transform(col_indices, get_headers)
        )
        .select(key, "columns", posexplode("body").alias("row_pos", "row"))
        .select(
            key, "row_pos", "row", posexplode("columns").alias("col_pos", "headers")
        )
        .withColumn("cell", _get_covering_cell(col("row"), col("col_pos"))["text"])
        .drop("row")
    )


def _select_without_inlining(df: DataFrame, key: str, **columns: Column) -> DataFrame:
    """Select through a generator so that Spark does not inline the expressions downstream."""
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(key, inline(array(struct_col)))


def _build_grid(rows: Column) -> Column:
    def add_row(grid: Column, row: Column) -> Column:
        top = size(grid)
        previous_row = coalesce(_last_element(grid), array())
        rowspan_cells = F.filter(previous_row, lambda cell: cell["bottom"] > top)
        return concat(
            grid,
            array(
                concat(rowspan_cells, _place_cells(row["cells"], top, rowspan_cells))
            ),
        )

    return aggregate(rows, array().cast(f"array<{_GRID_ROW_TYPE}>"), add_row)


def _place_cells(cells: Column, top: Column, rowspan_cells: Column) -> Column:
    """Place the cells of row `top` left to right, skipping columns occupied by `rowspan_cells`."""

    def skip_occupied(col_index: Column, cell: Column) -> Column:
        return when(_covers_column(cell, col_index), cell["right"]).otherwise(col_index)

    def add_cell(placed_cells: Column, cell: Column) -> Column:
        next_col_index = coalesce(_last_element(placed_cells)["right"], lit(0))
        left = aggregate(sort_array(rowspan_cells), next_col_index, skip_occupied)
        right = left + _parse_span(cell["colspan"])
        bottom = top + _parse_span(cell["rowspan"])
        new_cell = struct(left, right, top, bottom, strip_text(cell["text"]))
        return concat(placed_cells, array(new_cell).cast(_GRID_ROW_TYPE))

    return aggregate(cells, array().cast(_GRID_ROW_TYPE), add_cell)


def _parse_span(raw_span: Column) -> Column:
    digits = strip_text(raw_span)
    span = when(full_match(digits, "[0-9]+"), digits.try_cast("int"))
    return when(span.between(1, MAX_SPAN), span).otherwise(1)


def _header_row_flags(rows: Column) -> Column:
    has_data = transform(rows, lambda row: array_contains(row["cells"]["tag"], "td"))
    num_header_rows = array_position(array_append(has_data, True), True).cast("int") - 1
    flags = [
        array_repeat(lit(True), num_header_rows),
        array_repeat(lit(False), size(rows)),
    ]
    in_head = rows["in_head"]
    return when(array_contains(in_head, True), in_head).otherwise(concat(*flags))


def _filter_grid_rows(flags: Column, wanted: bool) -> Column:
    return F.filter("grid", lambda _, index: get(flags, index) == wanted)


def _covers_column(cell: Column, col_index: Column) -> Column:
    return (cell["left"] <= col_index) & (col_index < cell["right"])


def _get_covering_cell(row: Column, col_index: Column) -> Column:
    return get(F.filter(row, lambda cell: _covers_column(cell, col_index)), 0)


def _last_element(values: Column) -> Column:
    return try_element_at(values, lit(-1))
