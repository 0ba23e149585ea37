"""Helpers for Parquet datasets, catalog tables and views."""

from collections.abc import Iterable, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.names import column, columns, quote
from tallyhouse.sources.folders import generate_unique_path


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def holds_rows(parquet_df: DataFrame) -> bool:
    """Return whether a Parquet table has any rows, reading file footers to avoid a Spark job."""
    spark = parquet_df.sparkSession
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    parquet = jvm.org.apache.parquet

    def get_row_count(uri: str) -> int:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        input_file = parquet.hadoop.util.HadoopInputFile.fromPath(path, hadoop_conf)
        options = parquet.HadoopReadOptions.builder(hadoop_conf, path).build()
        with closing(
            parquet.hadoop.ParquetFileReader.open(input_file, options)
        ) as reader:
            return reader.getRecordCount()

    return any(map(get_row_count, parquet_df.inputFiles()))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder.

    A checkpoint inherits the size estimate of its source plan, whereas a table reports its actual
    size. Use this before a broadcast join decision when that estimate would be far off.
    """
    return write_table(df, generate_unique_path(df.sparkSession, prefix))


def replace_table(
    df: DataFrame, name: str, schema: str | None = None, parent: str | None = None
) -> DataFrame:
    """Create or replace the external catalog table ``name`` from ``df``, and read it back.

    If ``schema`` is given, columns are cast by position and values that fail the cast become null.
    Data is written to a new folder under ``parent`` before the table is dropped and recreated, so
    a failed write leaves the old table readable. Existing files are never deleted, so managed
    tables are rejected: dropping one would delete its files.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} exists and is not an external table")
    if schema is not None:
        pairs = zip(df.columns, StructType.fromDDL(schema), strict=True)
        df = df.select(
            *[column(c).try_cast(f.dataType).alias(f.name) for c, f in pairs]
        )
    folder = generate_unique_path(spark, name, parent)
    df.write.parquet(folder)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    return spark.catalog.createTable(name, folder, "parquet", df.schema)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view, and return the view as a DataFrame."""
    df.createOrReplaceTempView(quote(name))
    return df.sparkSession.table(quote(name))


def create_persistent_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view over catalog tables, visible to other sessions, and read it."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_name(name)} AS {query}")
    return spark.table(quote_table_name(name))


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching its columns by name."""
    df.select(*columns(df.sparkSession.table(name).columns)).write.insertInto(name)


def quote_table_name(name: str) -> str:
    """Quote each part of a table name, such as ``reports.deaths``, for use in SQL."""
    return ".".join(map(quote, name.split(".")))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).limit(0).select(*null_cols)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as fitted centroids or a file listing."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), fields)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
