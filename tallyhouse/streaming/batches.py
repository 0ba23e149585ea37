"""Run a stream in micro-batches until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.deliveries import MAX_FILE_AGE
from tallyhouse.sources.table_set import TableSet, Transaction

_LAST_BATCH_KEY = "last_stream_batch"


def stream_parquet(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a folder with the given schema, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def process_available_batches(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Call ``handler`` on every available micro-batch, then stop.

    Progress is stored in ``checkpoint_dir`` so that the next call resumes from it. A batch that
    was in progress during a failure is replayed.
    """
    writer = stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def apply_batches_exactly_once(
    stream_df: DataFrame,
    tables: TableSet,
    apply_batch: Callable[[DataFrame, Transaction], None],
) -> None:
    """Apply every available micro-batch to ``tables`` exactly once.

    The batch ID is committed atomically with the batch's changes, so replays are detected and
    skipped. The streaming checkpoint is stored alongside the tables to keep the two in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tables.transaction() as transaction:
            if batch_id > transaction.marks.get(_LAST_BATCH_KEY, -1):
                apply_batch(batch_df, transaction)
                transaction.marks[_LAST_BATCH_KEY] = batch_id

    process_available_batches(stream_df, process_batch, f"{tables.root}/_stream")
