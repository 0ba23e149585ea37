"""Clean property sales. By default, strings are compared exactly and are not trimmed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_case, part_from_right, recode, split_first
from tallyhouse.operators.cleaning import update_where
from tallyhouse.operators.groups import (
    fill_nulls_from_group,
    first_per_key,
    find_duplicate_rows,
)
from tallyhouse.operators.joins import join_siblings
from tallyhouse.operators.reshape import union_tagged
from tallyhouse.sources.folders import checkpoint

SALES_SCHEMA = """
    unique_id bigint, parcel_id string, property_address string, sale_date timestamp_ntz,
    sale_price double, legal_reference string, sold_as_vacant string, owner_address string,
    tax_district string
"""

# Rows that match on all of these columns are duplicates of the same sale.
SALE_DEDUP_KEY = [
    "legal_reference",
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date",
]

# Maps abbreviated vacancy flags to their canonical values.
VACANCY_MAPPING = {"Y": "Yes", "N": "No"}


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Fill null addresses with the parcel's first non-null address, ordered by ``unique_id``."""
    return fill_nulls_from_group(sales, "parcel_id", "property_address", "unique_id")


def clean(sales: DataFrame, ignore_case: bool = False, trim: bool = False) -> DataFrame:
    """Fill addresses, deduplicate sales, split both addresses and recode the vacancy flag.

    Filling runs first because it can expose duplicates, of which the lowest ``unique_id`` is kept.
    ``ignore_case`` mimics a case-insensitive collation, and ``trim`` trims the address parts.
    """
    sales = sales.drop("tax_district")
    if ignore_case:
        deduplicated = _deduplicate_case_insensitive(sales)
    else:
        deduplicated = first_per_key(
            fill_addresses(sales), SALE_DEDUP_KEY, ["unique_id"]
        )
    street, city = split_first(F.col("property_address"))
    address_parts = {
        "property_street": street,
        "property_city": city,
        "owner_street": part_from_right(F.col("owner_address"), 3),
        "owner_city": part_from_right(F.col("owner_address"), 2),
        "owner_state": part_from_right(F.col("owner_address"), 1),
    }
    return deduplicated.select(
        "unique_id",
        "parcel_id",
        "sale_price",
        "legal_reference",
        recode(F.col("sold_as_vacant"), VACANCY_MAPPING).alias("sold_as_vacant"),
        F.col("sale_date").cast("date").alias("sale_date_converted"),
        *[
            (F.trim(part) if trim else part).alias(name)
            for name, part in address_parts.items()
        ],
    )


def get_address_fills(sales: DataFrame) -> DataFrame:
    """Return the fill value, if any, for each sale with a null address."""
    flagged = sales.withColumn("was_missing", F.col("property_address").isNull())
    filled = fill_addresses(flagged).filter("was_missing")
    address = F.col("property_address").alias("filled_address")
    return filled.select("unique_id", "parcel_id", address)


def find_address_candidates(sales: DataFrame) -> DataFrame:
    """Join each sale with a null address to every other sale of the same parcel."""
    addresses = sales.select(
        "unique_id", "parcel_id", F.col("property_address").alias("address")
    )
    candidates = join_siblings(
        addresses,
        "parcel_id",
        "unique_id",
        where=F.col("address").isNull(),
        carry=["address"],
    )
    sibling_id = F.col("sibling_unique_id").alias("sibling_id")
    return candidates.select("unique_id", sibling_id, "parcel_id", "sibling_address")


def build_duplicate_report(sales: DataFrame) -> DataFrame:
    """List dropped duplicates with their row number in the group and the retained sale's ID."""
    filled = checkpoint(fill_addresses(sales.select("unique_id", *SALE_DEDUP_KEY)))
    duplicates = find_duplicate_rows(filled, SALE_DEDUP_KEY, "unique_id")
    return duplicates.select(
        "unique_id", "parcel_id", F.col("copy_no").cast("int"), "kept_id"
    )


def count_vacancy_values(sales: DataFrame) -> DataFrame:
    """Count vacancy flag values before and after recoding. Null is reported with a count of 0."""
    flag = F.col("sold_as_vacant")
    raw_counts = sales.groupBy(flag).agg(F.count(flag).alias("value_count"))
    recoded_counts = raw_counts.groupBy(
        recode(flag, VACANCY_MAPPING).alias("sold_as_vacant")
    ).agg(F.sum("value_count").alias("value_count"))
    counts_by_stage = union_tagged(
        {"raw": raw_counts, "recoded": recoded_counts}, "stage"
    )
    return counts_by_stage.orderBy("stage", "value_count", "sold_as_vacant")


def _deduplicate_case_insensitive(sales: DataFrame) -> DataFrame:
    """Fill addresses and deduplicate on case-folded keys, then normalize Y/N flags for recoding."""
    keyed = sales.withColumn("_parcel", fold_case(F.col("parcel_id")))
    filled = fill_nulls_from_group(keyed, "_parcel", "property_address", "unique_id")
    string_cols = [name for name, dtype in sales.dtypes if dtype == "string"]
    dedup_key = F.struct(
        *[
            fold_case(F.col(name)) if name in string_cols else name
            for name in SALE_DEDUP_KEY
        ]
    )
    deduplicated = first_per_key(
        filled.withColumn("_sale", dedup_key), ["_sale"], ["unique_id"]
    )
    flag = fold_case(F.col("sold_as_vacant"))
    return update_where(
        deduplicated, {"sold_as_vacant": flag}, where=flag.isin(*VACANCY_MAPPING)
    )
