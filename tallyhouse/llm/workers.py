"""Helpers for running this package's vectorized code in Spark tasks, on size-bounded batches."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.sources.folders import create_file, generate_unique_path

# A task's working memory is roughly 30x this size, or 30x its longest text if that is larger.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts = weakref.WeakSet()
_prepare_lock = threading.Lock()


def whole_text(text: Column | str = "text") -> Column:
    """Sanitize text for the operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps arrays to an array of the same length."""
    prepare_workers(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = [
            func(*(array[row_slice] for array in arrays))
            for row_slice in _compute_batch_slices(arrays)
        ]
        return pa.concat_arrays([chunk.cast(arrow_type) for chunk in chunks])

    return F.arrow_udf(apply, data_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch. It returns any number of rows, as one array per column."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _compute_batch_slices(batch.columns):
                yield pa.record_batch(func(batch[row_slice])).cast(arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like ``map_batches``, but with one batch per group. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(func(group.combine_chunks().to_batches()[0])).cast(arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once, and cap the Arrow batch size if not configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            path = f"{generate_unique_path(spark, 'code')}/tallyhouse-workers.zip"
            create_file(spark, path, _zip_library())
            spark.sparkContext.addPyFile(path)
            _prepared_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    pending = [("tallyhouse", resources.files("tallyhouse"))]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def _compute_batch_slices(arrays: list[pa.Array]) -> list[slice]:
    """Split rows into contiguous slices of about ``BATCH_BYTES`` of string and list data each."""
    row_bytes = np.zeros(len(arrays[0]), np.int64)
    for array in arrays:
        if array.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(array).fill_null(0).to_numpy()
        elif pa.types.is_list(array.type):
            row_bytes += 8 * array.value_lengths().fill_null(0).to_numpy().astype(
                np.int64
            )
    offsets = run_offsets((np.cumsum(row_bytes) - row_bytes) // BATCH_BYTES)
    return [slice(start, end) for start, end in pairwise(offsets.tolist())]
