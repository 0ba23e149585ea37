"""DuckDB SQL builders for the column summaries shared across subject areas."""

from collections.abc import Mapping, Sequence


def build_numeric_summary_sql(source: str, columns: Sequence[str]) -> str:
    """Build a query for each column's count, mean, standard deviation, min, max and quartiles."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
               stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
               quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM {source}) WHERE NOT isnan(x)
        """ for name in columns)


def build_column_profile_sql(
    label_col: str, label: str, source: str, dtypes: Mapping[str, str]
) -> str:
    """Build a query for each column's type, non-null count and null count, tagged by ``label``."""
    exprs = {
        name: f"if(isnan({name}), NULL, {name})" if dtype == "double" else name
        for name, dtype in dtypes.items()
    }
    return " UNION ALL ".join(f"""
        SELECT '{label}' AS {label_col}, '{name}' AS column_name, '{dtypes[name]}' AS data_type,
               count({expr}) AS non_null_count, count(*) - count({expr}) AS null_count
        FROM {source}
        """ for name, expr in exprs.items())
