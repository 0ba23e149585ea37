"""Extract HTML tables from stored web pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.markup import (
    extract_all_tables_html,
    bare_row_markup,
    extract_cell_texts,
    has_data_cell,
    row_markup,
)
from tallyhouse.functions.names import unique_headers


def extract_tables(
    pages_df: DataFrame,
    table_html: Column,
    html_col: str = "html",
    sections: bool = True,
) -> DataFrame:
    """Replace each page's ``html_col`` with the parsed content of one of its tables.

    ``table_html`` selects the table, usually via
    :func:`tallyhouse.functions.markup.extract_table_html`.
    Adds ``headers``, the last header row; ``rows``, the body rows that have cells, each as a
    struct of ``cells`` and ``has_data``; and ``failed``, true for a page without any such row.
    A malformed page never fails the job. With ``sections=False``, ``thead`` and ``tbody`` are not
    required, and the leading rows of ``th`` cells are treated as the header.
    """

    def parse_row(row: Column) -> Column:
        return F.struct(
            extract_cell_texts(row).alias("cells"), has_data_cell(row).alias("has_data")
        )

    parsed = F.transform(
        (row_markup if sections else bare_row_markup)(F.col("_table")), parse_row
    )
    body_rows = F.filter(
        "_parsed", lambda row, index: (index > 0) & (F.size(row["cells"]) > 0)
    )
    return (
        pages_df.withColumn(
            "_table", _prevent_inlining(F.coalesce(table_html, F.lit("")))
        )
        .withColumn("_parsed", _prevent_inlining(parsed))
        .withColumns({"headers": F.col("_parsed")[0]["cells"], "rows": body_rows})
        .withColumn("failed", F.size("rows") == 0)
        .drop(html_col, "_table", "_parsed")
    )


def extract_unsectioned_tables(
    pages_df: DataFrame, html_col: str = "html"
) -> DataFrame:
    """Return one row per table with data, parsed by :func:`extract_tables` without sections.

    ``table_no`` is the 0-based index among all tables on the page. A page with no data yields a
    single failed row.
    """

    def add_index(table_html: Column, index: Column) -> Column:
        return F.struct(index.alias("table_no"), table_html.alias("_markup"))

    tables = F.transform(extract_all_tables_html(F.col(html_col)), add_index)
    data_tables = F.filter(tables, lambda table: has_data_cell(table["_markup"]))
    tables_df = (
        pages_df.select("*", F.inline_outer(data_tables))
        .drop(html_col)
        .fillna({"table_no": 0})
    )
    return extract_tables(tables_df, F.col("_markup"), "_markup", sections=False)


def explode_rows(tables_df: DataFrame) -> DataFrame:
    """Return one row per body row, with a 1-based ``row_no``, ``cells`` and ``has_data``."""
    return _explode_numbered_rows(tables_df, F.col("rows"))


def explode_data_rows(tables_df: DataFrame) -> DataFrame:
    """Like :func:`explode_rows`, but drop header-only rows before numbering."""
    return _explode_numbered_rows(
        tables_df, F.filter("rows", lambda row: row["has_data"])
    )


def explode_cells(tables_df: DataFrame) -> DataFrame:
    """Return one row per body cell, with ``row_no``, ``col_no``, ``header`` and ``cell``.

    ``row_no`` is 1-based and ``col_no`` is 0-based. A failed page yields a single row with both set
    to 0 and null text columns.
    """
    rows_df = tables_df.select(
        "*", F.posexplode_outer("rows.cells").alias("row_no", "_cells")
    )
    cells_df = rows_df.select("*", F.posexplode_outer("_cells").alias("col_no", "cell"))
    position_cols = {
        "header": F.get("headers", "col_no"),
        "row_no": F.coalesce(F.col("row_no") + 1, F.lit(0)),
        "col_no": F.coalesce("col_no", F.lit(0)),
    }
    return cells_df.withColumns(position_cols).drop("headers", "rows", "_cells")


def with_column_names(tables_df: DataFrame) -> DataFrame:
    """Add ``names``: a unique column name for every position in the header or any row."""
    width = F.greatest(
        F.size("headers"), F.array_max(F.transform("rows.cells", F.size))
    )
    padding = F.array_repeat(F.lit(None).cast("string"), width - F.size("headers"))
    padded_df = tables_df.withColumn(
        "names", _prevent_inlining(F.concat("headers", padding))
    )
    return padded_df.withColumn(
        "names", _prevent_inlining(unique_headers(F.col("names")))
    )


def cells_by_position(names: Sequence[str]) -> list[Column]:
    """Map ``cells`` to the named columns by position. Remaining cells go to ``extra_cells``."""
    extra_cells = F.slice("cells", len(names) + 1, F.size("cells"))
    named_cols = [F.get("cells", index).alias(name) for index, name in enumerate(names)]
    return [*named_cols, _extra_cells(extra_cells)]


def cells_by_name(names: Sequence[str]) -> list[Column]:
    """Like :func:`cells_by_position`, but match cells using each table's ``names`` column."""
    indices = {name: F.array_position("names", name).cast("int") - 1 for name in names}
    pairs = F.zip_with(
        "names", "cells", lambda n, c: F.struct(n.alias("name"), c.alias("cell"))
    )
    extra_cells = F.filter(pairs, lambda _, index: ~index.isin(list(indices.values())))
    named_cols = [F.get("cells", index).alias(name) for name, index in indices.items()]
    return [*named_cols, _extra_cells(extra_cells)]


def _extra_cells(cells: Column) -> Column:
    return F.when(F.size(cells) > 0, F.to_json(cells)).alias("extra_cells")


def _explode_numbered_rows(tables_df: DataFrame, rows: Column) -> DataFrame:
    exploded_df = tables_df.select("*", F.posexplode(rows).alias("_position", "_row"))
    numbered_df = exploded_df.select(
        "*", (F.col("_position") + 1).alias("row_no"), "_row.*"
    )
    return numbered_df.drop("rows", "failed", "_position", "_row")


def _prevent_inlining(expr: Column) -> Column:
    """Stop the optimizer from inlining a costly expression into later filters and projections."""
    return F.explode_outer(F.array(expr))
