"""Ingest CSV files from a drop folder, loading each file once and then archiving it.

Pending files are loaded in file name order, whether they are streamed or read directly.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.deliveries import (
    LISTING_SCHEMA,
    READ_ERROR,
    Delivery,
    FileReadError,
    FileLayout,
    parse_delivery,
    read_delivery,
    stream_lines,
    build_unreadable_file_log,
)
from tallyhouse.sources.folders import FileInfo, list_files, make_folder, move_files
from tallyhouse.sources.tables import create_local_df
from tallyhouse.streaming.batches import process_available_batches

logger = logging.getLogger(__name__)

# The ``problem`` value logged for files whose names do not match the pattern.
IGNORED = "ignored"


class DeliveryTarget(Protocol):
    """Sink for the files ingested from a drop folder."""

    def load_delivery(self, delivery: Delivery) -> None:
        """Write the rows and file log entries in a single commit. Must be idempotent."""

    def file_log(self) -> DataFrame:
        """Return the ``files`` entries of all committed deliveries."""


class _InboxListing(NamedTuple):
    """Inbox files by load status. ``resent`` flags a pending file with an already logged name."""

    loaded: list[FileInfo]
    waiting: list[FileInfo]
    unlogged_others: list[FileInfo]
    resent: bool


@dataclass(frozen=True)
class DropFolder:
    """Loader for files in ``inbox`` matching ``pattern``. Columns map to ``layout`` by position.

    ``parts`` lists the files that are parts of larger ones; see :meth:`Delivery.reassembled`.
    """

    spark: SparkSession
    inbox: str
    pattern: str
    layout: FileLayout
    target: DeliveryTarget
    parts: DataFrame | None = None

    def ingest(
        self, archive_dir: str, checkpoint_dir: str, max_bytes: int | None = None
    ) -> list[str]:
        """Stream new files into the target, archive loaded files, and return failed file names.

        ``max_bytes`` splits a large backlog into batches without changing the stored result.
        """
        make_folder(self.spark, self.inbox)
        listing = self._inventory()
        # A file stream reads each name only once, and would split a backlog by modification time.
        if listing.resent or len(_batch_files_by_size(listing.waiting, max_bytes)) > 1:
            failed_names = self._load_listed(listing, max_bytes)
        else:
            lines_df = stream_lines(self.spark, self.inbox, self.pattern)
            process_available_batches(lines_df, self._load_batch, checkpoint_dir)
            listing = self._inventory()
            failed_names = self._load_listed(listing, max_bytes)
        self._archive(
            self._inventory().loaded if listing.waiting else listing.loaded, archive_dir
        )
        return failed_names

    def load_waiting(
        self, archive_dir: str | None = None, max_bytes: int | None = None
    ) -> list[str]:
        """Load like :meth:`ingest`, but in batch mode. Archive only if ``archive_dir`` is set."""
        failed_names = self._load_listed(self._inventory(), max_bytes)
        if archive_dir is not None:
            self._archive(self._inventory().loaded, archive_dir)
        return failed_names

    def _load_listed(self, listing: _InboxListing, max_bytes: int | None) -> list[str]:
        if not listing.waiting and not listing.unlogged_others:
            return []
        ignored_df = create_local_df(
            self.spark, listing.unlogged_others, LISTING_SCHEMA
        )
        failures = []
        for files in _batch_files_by_size(listing.waiting, max_bytes):
            delivery = read_delivery(self.spark, files, self.layout)
            file_log_df = delivery.files.union(
                build_unreadable_file_log(ignored_df, F.lit(IGNORED))
            )
            self._load(replace(delivery, files=file_log_df))
            failures += sorted(
                delivery.files.select("file_name", "problem").dropna().collect()
            )
        for name, reason in failures:
            logger.warning("%s was not loaded: %s", name, reason)
        return [name for name, _ in failures]

    def _load_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        try:
            delivery = parse_delivery(lines_df, self.layout)
        except FileReadError:
            logger.warning(
                "batch %d has a damaged file; its files will be read directly", batch_id
            )
        else:
            self._load(delivery)

    def _load(self, delivery: Delivery) -> None:
        if self.parts is not None:
            delivery = delivery.reassembled(self.parts)
        self.target.load_delivery(delivery)

    def _inventory(self) -> _InboxListing:
        """Classify inbox files against the file log, collecting only entries for their names."""
        files = list_files(self.spark, self.inbox)
        listing_df = create_local_df(self.spark, files, LISTING_SCHEMA)
        log_entries = {
            *map(
                tuple,
                self.target.file_log()
                .join(listing_df, "file_name", "left_semi")
                .collect(),
            )
        }
        logged_keys = {entry[:3] for entry in log_entries}
        loaded_keys = {entry[:3] for entry in log_entries if entry[-1] is None}
        processed_keys = {entry[:3] for entry in log_entries if entry[-1] != READ_ERROR}
        matching_files = {
            file for file in files if fnmatchcase(file.name, self.pattern)
        }
        pending_files = sorted(
            file for file in matching_files if file[:3] not in loaded_keys
        )
        unprocessed_names = {
            file.name for file in pending_files if file[:3] not in processed_keys
        }
        return _InboxListing(
            loaded=sorted(matching_files.difference(pending_files)),
            waiting=pending_files,
            unlogged_others=[
                f for f in files if f not in matching_files and f[:3] not in logged_keys
            ],
            resent=any(name in unprocessed_names for name, *_ in log_entries),
        )

    def _archive(self, files: Sequence[FileInfo], archive_dir: str) -> None:
        """Move files to the archive, appending a random suffix on name collisions."""
        make_folder(self.spark, archive_dir)
        destinations = {file.path: f"{archive_dir}/{file.name}" for file in files}
        while collisions := move_files(self.spark, destinations):
            destinations = {
                path: f"{destinations[path]}.{uuid.uuid4().hex[:8]}"
                for path in collisions
            }


def _batch_files_by_size(
    files: Sequence[FileInfo], max_bytes: int | None
) -> list[list[FileInfo]]:
    """Group consecutive files into batches of up to ``max_bytes``; a larger file gets its own."""
    batches, batch_bytes = [[]], 0
    for file in files:
        if (
            batches[-1]
            and max_bytes is not None
            and batch_bytes + file.size > max_bytes
        ):
            batches.append([])
            batch_bytes = 0
        batches[-1].append(file)
        batch_bytes += file.size
    return batches
