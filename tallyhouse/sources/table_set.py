"""Atomic transactions across multiple Parquet tables.

Plain Parquet has no multi-table commit, so a transaction writes each table's rows to a new folder,
``<root>/<table>/batch=<id>``, and then creates a small manifest in ``<root>/_commits`` that lists
all valid folders. Readers use the latest manifest and never see a partial write. Storage is
append-only. Only one writer is supported at a time; a concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.groups import last_per_key
from tallyhouse.operators.loading import find_new_rows
from tallyhouse.session import inherit_thread_context
from tallyhouse.sources.folders import create_text_file, list_files, read_text
from tallyhouse.sources.tables import create_empty_df, holds_rows, write_table

# An upserted table is compacted into a single folder once it has this many batch folders.
_MAX_UPSERT_FOLDERS = 16


@dataclass(frozen=True)
class Table:
    """A table's schema and partitioning. If ``upsert_key`` is set, writes upsert on that key."""

    schema: str
    partition_by: Sequence[str] = ()
    upsert_key: Sequence[str] = ()


@dataclass(frozen=True)
class TableSet:
    """Named tables under one root folder. They read as empty before the first commit."""

    spark: SparkSession
    root: str
    tables: Mapping[str, Table]

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        commits = list_files(self.spark, f"{self.root}/_commits", "*.json")
        if not commits:
            return Snapshot(self)
        return Snapshot(self, **json.loads(read_text(self.spark, commits[-1].path)))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits on exit, only if the block and all writes succeed."""
        with ThreadPoolExecutor() as pool:
            transaction = Transaction(self.snapshot(), pool)
            yield transaction
            transaction.commit()


@dataclass(frozen=True)
class Snapshot:
    """The tables as of one commit, with the writers' progress markers in ``marks``."""

    table_set: TableSet
    version: int = 0
    batches: Mapping[str, Sequence[str]] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def has_rows(self, name: str) -> bool:
        """Return whether any rows have ever been committed to the table."""
        return name in self.batches

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        spark = self.table_set.spark
        table = self.table_set.tables[name]
        if not self.has_rows(name):
            return create_empty_df(spark, table.schema)
        base_path = f"{self.table_set.root}/{name}"
        folders = [f"{base_path}/batch={batch_id}" for batch_id in self.batches[name]]
        rows = spark.read.schema(f"{table.schema}, batch string").option(
            "basePath", base_path
        )
        rows = rows.parquet(*folders)
        if table.upsert_key and len(folders) > 1:
            rows = last_per_key(rows, table.upsert_key, ["batch"])
        return rows.select(*StructType.fromDDL(table.schema).names)


class Transaction:
    """A set of writes on top of the ``before`` snapshot, run concurrently and committed together."""

    def __init__(self, before: Snapshot, pool: Executor) -> None:
        self.before = before
        self.version = before.version + 1
        self.marks = dict(before.marks)
        self._table_set = before.table_set
        self._batch = f"{self.version:010d}-{uuid.uuid4().hex[:8]}"
        self._batches = dict(before.batches)
        self._writers = pool
        self._writes: list[Future] = []

    def write(self, name: str, rows: DataFrame) -> None:
        """Append or upsert rows asynchronously. Call at most once per table in a transaction."""
        table = self._table_set.tables[name]
        fields = StructType.fromDDL(table.schema)
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in fields])
        retained_batches = self._batches.get(name, [])
        if table.upsert_key and len(retained_batches) >= _MAX_UPSERT_FOLDERS:
            unchanged_df = find_new_rows(self.before.read(name), rows, table.upsert_key)
            rows, retained_batches = rows.unionByName(unchanged_df), []

        def write_batch() -> None:
            folder = f"{self._table_set.root}/{name}/batch={self._batch}"
            if holds_rows(write_table(rows, folder, table.partition_by)):
                self._batches[name] = [*retained_batches, self._batch]

        self._writes.append(
            self._writers.submit(
                inherit_thread_context(self._table_set.spark, write_batch)
            )
        )

    def commit(self) -> None:
        """Wait for pending writes and make them visible to readers. No-op if nothing changed."""
        for future in self._writes:
            future.result()
        if (self._batches, self.marks) != (self.before.batches, self.before.marks):
            manifest = {
                "version": self.version,
                "batches": self._batches,
                "marks": self.marks,
            }
            path = f"{self._table_set.root}/_commits/{self.version:010d}.json"
            create_text_file(self._table_set.spark, path, json.dumps(manifest))
