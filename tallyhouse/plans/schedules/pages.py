"""Extract the target table from each stored HTML page and profile its columns."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.markup import extract_table_html
from tallyhouse.functions.numbers import infer_narrowest_type
from tallyhouse.operators.distributions import value_counts
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.folders import checkpoint
from tallyhouse.sources.html_tables import extract_tables, with_column_names
from tallyhouse.sources.tables import ensure_min_parallelism

logger = logging.getLogger(__name__)

PAGES_SCHEMA = """
    url string, sport string, page_kind string, season int, team_code string, league string,
    html string
"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse one table per page. Football pages have several, so the table is selected by HTML id."""
    html = F.col("html")
    table_html = (
        F.when(
            F.col("page_kind") == "attendance", extract_table_html(html, "attendance")
        )
        .when(F.col("sport") == "football", extract_table_html(html, "games"))
        .otherwise(extract_table_html(html))
    )
    return extract_tables(ensure_min_parallelism(pages), table_html)


def parse_and_report(pages: DataFrame, folder: str) -> DataFrame:
    """Parse and checkpoint pages for reuse. Skip those without a table and list them in ``folder``."""
    tables = checkpoint(parse_pages(pages))
    failed_pages = tables.filter("failed").select(
        "url", "sport", "page_kind", "season", "team_code"
    )
    failure_count = failed_pages.count()
    if failure_count:
        write_csv(failed_pages.hint("rebalance"), folder)
        logger.warning(
            "%d pages have no table and were skipped; see %s", failure_count, folder
        )
    return tables.filter(~F.col("failed"))


def infer_column_types(pages: DataFrame) -> DataFrame:
    """Return the position, non-null count and inferred type of each schedule column, per sport."""
    return (
        _explode_schedule_cells(pages)
        .groupBy("sport", "column_name")
        .agg(
            F.min("col_no").alias("col_no"),
            F.count("cell").alias("filled_cells"),
            infer_narrowest_type(F.col("cell")).alias("inferred_type"),
        )
    )


def count_unnamed_column_values(pages: DataFrame) -> DataFrame:
    """Return value counts for columns without a header, to help identify what they contain."""
    unnamed_cells = _explode_schedule_cells(pages).filter(
        F.get("headers", "col_no").isNull()
    )
    return value_counts(unnamed_cells, ["sport", "column_name", "cell"])


def _explode_schedule_cells(pages: DataFrame) -> DataFrame:
    """Explode schedules into one row per cell with its column name, skipping repeated headers."""
    tables = parse_pages(pages.filter(F.col("page_kind") == "schedule")).filter(
        ~F.col("failed")
    )
    first_header = F.get("headers", 0)
    data_rows = F.filter(
        "rows.cells", lambda cells: ~F.coalesce(cells[0] == first_header, F.lit(False))
    )
    return (
        with_column_names(tables)
        .select("sport", "headers", "names", F.explode_outer(data_rows).alias("cells"))
        .select("*", F.posexplode("names").alias("col_no", "column_name"))
        .withColumn("cell", F.get("cells", "col_no"))
    )
