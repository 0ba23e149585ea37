"""Shared cluster storage and file utilities for any Hadoop-compatible file system.

These helpers never delete or overwrite a file.
"""

import re
import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Renames are I/O-bound, so many can run concurrently.
_CONCURRENT_MOVES = 32


class FileInfo(NamedTuple):
    """File metadata from a folder listing."""

    name: str
    size: int
    modified_ms: int
    path: str


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def generate_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Generate a unique path under ``parent``, which defaults to the shared folder."""
    return f"{(parent or get_shared_folder(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[FileInfo]:
    """List matching files directly in ``folder``, sorted by name. A missing folder yields ``[]``."""
    fs, (hadoop_path,) = _resolve_hadoop_paths(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    files = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if fnmatchcase(name, pattern) and status.isFile():
            files.append(
                FileInfo(name, status.getLen(), status.getModificationTime(), path)
            )
    return sorted(files)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, (hadoop_path,) = _resolve_hadoop_paths(spark, folder)
    fs.mkdirs(hadoop_path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its file system. Raises ``FileExistsError`` if the target exists."""
    if move_files(spark, {source: target}):
        raise FileExistsError(target)


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> list[str]:
    """Rename files within one file system to distinct targets, concurrently and in any order.

    Files whose target already exists are skipped, and their source paths are returned.
    """
    if not targets:
        return []
    fs, _ = _resolve_hadoop_paths(spark, next(iter(targets)))
    path_class = _get_hadoop_path_class(spark)

    def move(source: str) -> bool:
        target_path = path_class(targets[source])
        if fs.exists(target_path):
            return False
        if not fs.rename(path_class(source), target_path):
            raise OSError(f"could not move {source} to {targets[source]}")
        return True

    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        return [
            source
            for source, moved in zip(targets, pool.map(move, targets))
            if not moved
        ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, (hadoop_path,) = _resolve_hadoop_paths(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, (hadoop_path,) = _resolve_hadoop_paths(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move_file(spark, temp_path, path)


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_hadoop_paths(spark: SparkSession, *paths: str):
    """Return the first path's Hadoop ``FileSystem`` and all paths as Hadoop ``Path`` objects."""
    hadoop_paths = list(map(_get_hadoop_path_class(spark), paths))
    return hadoop_paths[0].getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_paths
