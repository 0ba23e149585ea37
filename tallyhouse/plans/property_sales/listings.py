"""Export and paginate globally sorted property sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.ordering import number_rows, slice_rows
from tallyhouse.sources.csv_files import round_trip_csv


def export_sorted_sales(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write numbered sales to CSV, sorted by parcel and descending date, and read them back."""
    sort_order = [
        F.asc_nulls_first("parcel_id"),
        F.desc_nulls_last("sale_date"),
        F.asc("unique_id"),
    ]
    value_cols = ["parcel_id", "sale_date", "sale_price", "property_address"]
    numbered = number_rows(sales.select("unique_id", *value_cols), sort_order)
    export_df = numbered.select("unique_id", "row_no", *value_cols)
    return round_trip_csv(export_df, output_dir, keep_empty_text=False)


def get_price_ranking_page(sales: DataFrame, offset: int, page_size: int) -> DataFrame:
    """Return one page of sales ranked by descending price, with null and NaN prices last."""
    sort_order = [
        nan_to_null(F.col("sale_price")).desc_nulls_last(),
        F.asc("unique_id"),
    ]
    prices = sales.select("unique_id", "parcel_id", "sale_price")
    return slice_rows(prices, sort_order, page_size, offset).select(
        "row_no", *prices.columns
    )
