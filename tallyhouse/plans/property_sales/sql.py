"""DuckDB reference queries for the property sales jobs."""


def _ranked_duplicates_sql(key: str) -> str:
    """Build address fill and duplicate ranking CTEs. The ``key`` template normalizes text keys."""
    return f"""
    filled AS (
        SELECT *, coalesce(property_address, CASE WHEN parcel_id IS NOT NULL THEN
            arg_min(property_address, unique_id) OVER (PARTITION BY {key.format("parcel_id")})
            END) AS address
        FROM property_sales
    ),
    copies AS (
        SELECT *, (row_number() OVER same_sale)::INT AS copy_no,
               min(unique_id) OVER same_sale AS kept_id
        FROM filled
        WINDOW same_sale AS (
            PARTITION BY {key.format("parcel_id")}, {key.format("address")}, sale_price, sale_date,
                         {key.format("legal_reference")}
            ORDER BY unique_id)
    )
    """


def _clean_sales_sql(key: str, part: str) -> str:
    """Build the cleaning query. The ``part`` template formats each output address part."""
    return f"""
    WITH {_ranked_duplicates_sql(key)},
    kept AS (
        SELECT *, string_split_regex(owner_address, '[,.]') AS pieces,
               CASE WHEN len(pieces) <= 4 THEN [nullif(piece, '') FOR piece IN pieces] END AS owner,
               string_split(address, ',')[1] AS street,
               CASE WHEN contains(address, ',') THEN address[strpos(address, ',') + 1:] END AS city
        FROM copies WHERE copy_no = 1
    )
    SELECT unique_id, parcel_id, sale_price, legal_reference,
           CASE {key.format("sold_as_vacant")} WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No'
                ELSE sold_as_vacant END AS sold_as_vacant,
           sale_date::DATE AS sale_date_converted,
           {part.format("street")} AS property_street, {part.format("city")} AS property_city,
           {part.format("owner[-3]")} AS owner_street, {part.format("owner[-2]")} AS owner_city,
           {part.format("owner[-1]")} AS owner_state
    FROM kept
    """


_RANKED_DUPLICATES_CTE = _ranked_duplicates_sql(key="{}")

CLEAN_PROPERTY_SALES = _clean_sales_sql(key="{}", part="{}")

CLEAN_PROPERTY_SALES_ANY_CASE = _clean_sales_sql(
    key="upper(rtrim({}, ' '))", part="trim({}, ' ')"
)

PROPERTY_ADDRESS_FILLS = f"""
WITH {_RANKED_DUPLICATES_CTE}
SELECT unique_id, parcel_id, address AS filled_address FROM filled WHERE property_address IS NULL
"""

PROPERTY_ADDRESS_CANDIDATES = """
SELECT sale.unique_id, sibling.unique_id AS sibling_id, parcel_id,
       sibling.property_address AS sibling_address
FROM property_sales sale JOIN property_sales sibling USING (parcel_id)
WHERE sale.property_address IS NULL AND sale.unique_id <> sibling.unique_id
"""

PROPERTY_DUPLICATE_REPORT = f"""
WITH {_RANKED_DUPLICATES_CTE}
SELECT unique_id, parcel_id, copy_no, kept_id FROM copies WHERE copy_no > 1
"""

VACANCY_VALUE_COUNTS = """
SELECT stage, sold_as_vacant, count(sold_as_vacant) AS value_count
FROM (
    SELECT 'raw' AS stage, sold_as_vacant FROM property_sales
    UNION ALL
    SELECT 'recoded',
           CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END
    FROM property_sales
)
GROUP BY ALL ORDER BY stage, value_count
"""

PROPERTY_SORTED_EXPORT = """
SELECT unique_id,
       row_number() OVER (ORDER BY s.parcel_id NULLS FIRST, sale_date DESC NULLS LAST, unique_id)
           AS row_no,
       nullif(parcel_id, '') AS parcel_id, sale_date, sale_price,
       nullif(property_address, '') AS property_address
FROM property_sales s
"""

PROPERTY_SORTED_SLICE = """
SELECT row_number() OVER (
           ORDER BY if(isnan(sale_price), NULL, sale_price) DESC NULLS LAST, unique_id) AS row_no,
       unique_id, parcel_id, sale_price
FROM property_sales QUALIFY row_no BETWEEN 31 AND 60 ORDER BY row_no
"""
