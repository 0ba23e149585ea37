"""Jobs that read the ``property_sales`` table without modifying it."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.property_sales import cleaning, listings
from tallyhouse.sources.folders import generate_unique_path
from tallyhouse.sources.tables import read_table, replace_table


def clean_property_sales(
    spark: SparkSession,
    data_dir: str,
    table: str = "cleaned_property_sales",
    folder: str | None = None,
) -> DataFrame:
    """Clean the sales and save them to ``table``, overwriting any previous output."""
    return replace_table(
        cleaning.clean(_read_sales(spark, data_dir)), table, parent=folder
    )


def clean_property_sales_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales, ignoring case and trailing spaces in comparisons, and trim address parts."""
    return cleaning.clean(_read_sales(spark, data_dir), ignore_case=True, trim=True)


def property_address_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fill value for each sale with a null address."""
    return cleaning.get_address_fills(_read_sales(spark, data_dir))


def property_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale with a null address to the other sales of the same parcel."""
    return cleaning.find_address_candidates(_read_sales(spark, data_dir))


def property_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales dropped by deduplication, each with the retained sale's ID."""
    return cleaning.build_duplicate_report(_read_sales(spark, data_dir))


def vacancy_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancy flag values before and after recoding."""
    return cleaning.count_vacancy_values(_read_sales(spark, data_dir))


def property_sorted_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all sales as sorted CSV files and read them back."""
    folder = folder or generate_unique_path(spark, "property-export")
    return listings.export_sorted_sales(_read_sales(spark, data_dir), folder)


def property_sorted_slice(
    spark: SparkSession, data_dir: str, offset: int = 30, length: int = 30
) -> DataFrame:
    """Return one page of sales ranked by price (rows 31 to 60 by default)."""
    return listings.get_price_ranking_page(_read_sales(spark, data_dir), offset, length)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_sales", cleaning.SALES_SCHEMA)
