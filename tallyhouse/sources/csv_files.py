"""CSV readers and writers that support lossless round trips.

Commas, quotes, line breaks, surrounding whitespace and microseconds are preserved. Null is written
as an empty field and an empty string as ``""``. Like most tools, the readers parse both as null by
default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.names import columns
from tallyhouse.operators.reshape import get_header_names

DIALECT = {"escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
_WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so cap the rows per file.
_ROWS_PER_FILE = 2_000_000

# Spark always reads an unquoted empty field as null, but a quoted "" only if nullValue is empty.
_NULL_SENTINEL = "\uffff\uffff"


def write_csv(
    df: DataFrame,
    folder: str,
    header: bool = True,
    partition_by: Sequence[str] = (),
    rows_per_file: int = _ROWS_PER_FILE,
) -> None:
    """Write CSV files to a folder that must not exist yet. File names sort in row order."""
    writer = df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.partitionBy(*partition_by).csv(folder, header=header)


def write_sorted_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    tasks: int,
) -> None:
    """Write one sorted file per partition, with the same header and format as :func:`write_csv`.

    The ``order_by`` columns sort each file and are not written. Rows are serialized before the
    shuffle and sort because CSV lines are smaller than their fields. Spark's text writer names the
    output files ``*.txt``.
    """
    data_cols = [name for name in df.columns if name not in (*partition_by, *order_by)]
    keys = columns(partition_by)
    sort_cols = columns(order_by)
    line, header = (
        F.to_csv(F.struct(*values), _WRITE_OPTIONS)
        for values in (columns(data_cols), map(F.lit, data_cols))
    )
    lines_df = df.select(*keys, *sort_cols, line.alias("_line")).repartition(
        tasks, *keys
    )
    is_first_row = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols)) == 1
    )
    text = F.concat_ws("\n", F.when(is_first_row, header), "_line")
    lines_df.select(*keys, text.alias("_line")).write.partitionBy(*partition_by).text(
        folder
    )


def read_csv_positional(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    multiline: bool = True,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV fields by position into an explicit schema, skipping the header line.

    Values that cannot be parsed as their type become null. Disable ``multiline`` for very large
    files without embedded line breaks so that Spark can split them.
    """
    reader = spark.read.options(
        **DIALECT, nullValue=_NULL_SENTINEL if keep_empty_text else ""
    )
    return reader.csv(path, schema, header=header, multiLine=multiline)


def read_csv(
    spark: SparkSession, path: str, na_values: Sequence[str] = ()
) -> DataFrame:
    """Read CSV as string columns named by the header; ``na_values`` and empty strings become null.

    Blank and duplicate column names are made unique. If there are none, headers are validated, so
    a mismatch between files fails the job instead of loading values into the wrong columns.
    Large files are split across tasks unless any line has unbalanced quotes.
    """
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    multiline = not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
    raw_df = spark.read.options(**DIALECT).csv(path, multiLine=multiline)
    names = get_header_names(raw_df) or []
    is_valid_header = tuple(names) == raw_df.first() and len(
        {*map(str.lower, names)}
    ) == len(names)
    schema = StructType([StructField(name, StringType()) for name in names])
    df = spark.read.options(**DIALECT).csv(
        path,
        schema if is_valid_header else raw_df.schema,
        header=True,
        multiLine=multiline,
        enforceSchema=not is_valid_header,
    )
    values = columns(df.columns)
    if na_values:
        values = [F.when(~value.isin(*na_values), value) for value in values]
    return df.select(*values).toDF(*names)


def round_trip_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    keep_empty_text: bool = True,
) -> DataFrame:
    """Write ``df`` as CSV with headers and read it back with the same schema."""
    write_csv(df, folder, partition_by=partition_by)
    spark = df.sparkSession
    stored_df = read_csv_positional(
        spark, folder, df.schema, keep_empty_text=keep_empty_text
    )
    return stored_df.select(*columns(df.columns))
