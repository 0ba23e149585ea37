"""Ingest a delivery of CSV files, tagging each row with its source file name and record number.

Files are read as text lines so that Spark can split large ones, and fields are parsed by position.
Multiline quoted values are reassembled with a prefix scan over the input splits (blocks), so no
file has to be read twice or by a single task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.ordering import cumulative_sum
from tallyhouse.operators.skew import lookup, shuffle_join
from tallyhouse.session import (
    get_advisory_partition_bytes,
    configured,
    get_shuffle_partitions,
)
from tallyhouse.sources.csv_files import DIALECT
from tallyhouse.sources.folders import FileInfo, checkpoint, escape_glob
from tallyhouse.sources.tables import materialize, create_local_df

FILE_KEY = ["file_name", "file_size", "modified_ms"]
FILE_LOG_SCHEMA = """
    file_name string, file_size bigint, modified_ms bigint, rows bigint, problem string
"""
LISTING_SCHEMA = "file_name string, file_size bigint, modified_ms bigint, path string"

# The only potentially transient error: a retry may succeed without the file changing.
READ_ERROR = "read_error"

# The file source skips files this much older than the newest one. Set high enough to skip none.
MAX_FILE_AGE = "36500d"

_PARSER_OPTIONS = {
    **DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
}
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'
_BYTE_ORDER_MARK_BYTES = 3
_FILE = ["_path", "file_size", "modified_ms"]
_BLOCK = ["_path", "_block"]


@dataclass(frozen=True)
class FileLayout:
    """A file's schema, and a predicate on the first field that distinguishes data from a header."""

    schema: str
    is_data: Callable[[Column], Column] = lambda first_field: F.lit(False)


@dataclass(frozen=True)
class Delivery:
    """The parsed rows and file log for a set of files.

    ``rows`` holds the rows of the readable files: ``file_name``, ``line_no`` (1-based, excluding
    the header and empty lines), the schema's fields, and the ``unparsed`` text of a malformed row.
    Missing values and values of the wrong type are null.

    ``files`` follows ``FILE_LOG_SCHEMA``. An unreadable file has no rows and the first ``problem``
    that applies: ``read_error``, ``damaged`` (invalid UTF-8 or an unterminated quote), ``empty``,
    ``wrong_shape`` (a header with too few fields, or any record with too many) or ``no_header``.

    ``max_rows`` is the number of lines read, an upper bound on the row count.
    """

    rows: DataFrame
    files: DataFrame
    max_rows: int | None = None

    def reassembled(self, parts_df: DataFrame) -> "Delivery":
        """Map rows from multipart files back to their original file name and line number.

        ``parts_df`` has one row per part, with ``file_name``, ``whole_name`` and ``lines_before``.
        """
        lineage_cols = {
            "file_name": F.coalesce("whole_name", "file_name"),
            "line_no": F.col("line_no") + F.zeroifnull("lines_before"),
        }
        rows_df = lookup(self.rows, parts_df, ["file_name"]).withColumns(lineage_cols)
        return replace(self, rows=rows_df.select(*self.rows.columns))


class FileReadError(Exception):
    """Raised when the bytes of an input file cannot be read."""


def stream_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream lines from new matching files in a folder, in batches for :func:`parse_delivery`."""
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, ignoreMissingFiles=True)
    return _with_file_metadata(
        reader.text(folder, lineSep="\n", pathGlobFilter=pattern)
    )


def read_delivery(
    spark: SparkSession, files: Sequence[FileInfo], layout: FileLayout
) -> Delivery:
    """Read the listed files. Read errors cost one extra pass, regardless of how many files fail."""
    listing_df = create_local_df(spark, files, LISTING_SCHEMA)
    try:
        staged_df, read_failed = _stage_lines(_read_lines(spark, files)), F.lit(False)
    except FileReadError:
        staged_df = _stage_lines(_read_lines(spark, files, ignoreCorruptFiles=True))
        bytes_df = staged_df.groupBy(*_FILE).agg(
            F.sum(F.octet_length("_line") + 1).alias("_bytes")
        )
        complete_df = bytes_df.filter(~_is_incomplete_read(F.col("_bytes")))
        complete_df = materialize(complete_df.select("_path", "_bytes"), "whole-files")
        staged_df = lookup(staged_df, complete_df, ["_path"], "left_semi")
        listing_df = listing_df.join(
            complete_df.select(_decode_file_name(), "_bytes"), "file_name", "left"
        )
        read_failed = _is_incomplete_read(F.zeroifnull("_bytes"))

    delivery = _parse_staged_lines(staged_df, layout)
    missing_df = listing_df.join(delivery.files, "file_name", "left_anti")
    errors_df = build_unreadable_file_log(
        missing_df, F.when(read_failed, READ_ERROR).otherwise("empty")
    )
    return replace(delivery, files=checkpoint(delivery.files.union(errors_df)))


def parse_delivery(lines: DataFrame, layout: FileLayout) -> Delivery:
    """Parse lines into numbered rows, excluding unreadable files and noting them in the file log."""
    return _parse_staged_lines(_stage_lines(lines), layout)


def build_unreadable_file_log(listing_df: DataFrame, problem: Column) -> DataFrame:
    """Build file log entries for listed files that produced no rows."""
    return listing_df.select(
        *FILE_KEY, F.lit(0).cast("bigint").alias("rows"), problem.alias("problem")
    )


def _parse_staged_lines(staged_df: DataFrame, layout: FileLayout) -> Delivery:
    blocks_df = _compute_block_stats(staged_df, layout)
    line_count, any_irregular = (
        blocks_df.coalesce(1).agg(F.sum("_records"), F.max("_irregular")).first()
    )
    if any_irregular:
        irregular_df = blocks_df.filter("_irregular")
        merged_df = checkpoint(_assemble_multiline_records(staged_df, irregular_df))
        staged_df = lookup(
            staged_df, irregular_df.select(*_BLOCK), _BLOCK, "left_anti"
        ).unionByName(merged_df)
        blocks_df = blocks_df.filter("NOT _irregular").union(
            _compute_block_stats(merged_df, layout)
        )

    offsets_df = blocks_df.filter(F.col("problem").isNull()).select(
        *_BLOCK, "file_name", "_shift"
    )
    schema = f"{layout.schema}, unparsed string"
    record = F.from_csv(_strip_carriage_return("_line"), schema, _PARSER_OPTIONS)
    rows_df = (
        lookup(staged_df, offsets_df, _BLOCK, "inner")
        .withColumn("line_no", F.col("_slot") + F.col("_shift"))
        .filter(F.col("line_no") > 0)
        # Wrap the record in a generator so it is parsed once, not again for each downstream filter.
        .select("file_name", "line_no", F.inline_outer(F.array(record)))
    )
    file_log_df = blocks_df.filter("_opens_file").select(*FILE_KEY, "rows", "problem")
    return Delivery(rows_df, file_log_df, line_count or 0)


def _read_lines(
    spark: SparkSession, files: Sequence[FileInfo], **options: bool
) -> DataFrame:
    # Cap file listing parallelism; Spark would otherwise launch one task per path.
    num_tasks = str(spark.sparkContext.defaultParallelism)
    with configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    ):
        paths = [escape_glob(file.path) for file in files]
        return _with_file_metadata(
            spark.read.options(**options).text(paths, lineSep="\n")
        )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("value").alias("_line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        "_metadata.file_size",
        F.unix_millis("_metadata.file_modification_time").alias("modified_ms"),
    )


def _stage_lines(lines: DataFrame) -> DataFrame:
    """Checkpoint the lines with a ``_slot`` ID that is consecutive within each block."""
    try:
        return checkpoint(lines.withColumn("_slot", F.monotonically_increasing_id()))
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" in str(error):
            raise FileReadError(str(error)) from error
        raise


def _compute_block_stats(staged_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row of statistics per block, including its file's ``rows`` and ``problem``.

    ``_shift`` is the offset from ``_slot`` to line number. The statistics assume one record per
    line, so they are not valid for ``_irregular`` files. Slots are unique across the blocks of one
    read, so a block's first slot serves as a compact ``_block_id``.
    """
    line = F.col("_line")
    expected_width = len(StructType.fromDDL(layout.schema))
    line_stats_df = staged_df.withColumn("_unquoted", _unquoted(line)).withColumns(
        {
            "_width": _count_commas("_unquoted") + 1,
            "_is_data": layout.is_data(
                F.btrim(F.substring_index(line, ",", 1), F.lit('"'))
            ),
        }
    )
    blocks_df = line_stats_df.groupBy(*_FILE, "_block").agg(
        F.count("*").alias("_records"),
        F.min("_slot").alias("_first_slot"),
        F.min_by("_width", "_slot").alias("_first_width"),
        F.min_by("_is_data", "_slot").alias("_starts_with_data"),
        F.max("_width").alias("_widest"),
        F.bool_and(F.is_valid_utf8(line).eqNullSafe(True)).alias("_intact"),
        F.bool_or(_is_empty(line) | _has_opening_quote(F.col("_unquoted"))).alias(
            "_irregular"
        ),
    )
    file_window = Window.partitionBy("_path")
    running_window = file_window.orderBy("_block")
    is_intact = F.bool_and("_intact").over(file_window)
    header_width = F.first("_first_width").over(running_window)
    max_width = F.max("_widest").over(file_window)
    has_width_mismatch = (header_width < expected_width) | (max_width > expected_width)
    problem = (
        F.when(~is_intact, "damaged")
        .when(has_width_mismatch, "wrong_shape")
        .when(F.first("_starts_with_data").over(running_window), "no_header")
    )
    records_before = F.sum("_records").over(running_window) - F.col("_records")
    block_stats_df = blocks_df.select(
        *_FILE,
        "_block",
        F.col("_first_slot").alias("_block_id"),
        "_records",
        _decode_file_name(),
        F.when(problem.isNull(), F.sum("_records").over(file_window) - 1)
        .otherwise(0)
        .alias("rows"),
        problem.alias("problem"),
        (records_before - F.col("_first_slot")).alias("_shift"),
        (records_before == 0).alias("_opens_file"),
        (is_intact & F.bool_or("_irregular").over(file_window)).alias("_irregular"),
    )
    return materialize(block_stats_df, "blocks")


def _assemble_multiline_records(
    staged_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Assemble the records in ``blocks_df``, the blocks of files with empty lines or open quotes.

    A record belongs to the block in which it ends, and slots are consecutive within each block. A
    truncated file yields one null line per block. All lines are shuffled once; only fragments of
    multiline records are shuffled again to merge them.
    """
    lines = lookup(staged_df, blocks_df.select(*_BLOCK, "_block_id"), _BLOCK, "inner")
    lines = _repartition_by_block(
        lines.select("_block_id", "_slot", "_line"), blocks_df
    )
    lines = checkpoint(_track_quote_state(lines))

    file_window = Window.partitionBy("_path")
    end_states = [
        F.max_by(name, "_slot").alias(name)
        for name in ("_from_outside", "_from_inside")
    ]
    blocks_df = shuffle_join(
        blocks_df, lines.groupBy("_block_id").agg(*end_states), ["_block_id"]
    )
    blocks_df = _compose_quote_transitions(
        blocks_df, file_window.orderBy("_block")
    ).select(
        *_FILE,
        "_block",
        "_block_id",
        F.lag("_from_outside", 1, False)
        .over(file_window.orderBy("_block"))
        .alias("_entered_inside"),
        F.max_by("_from_outside", "_block").over(file_window).alias("_cut_off"),
    )
    blocks_df = materialize(blocks_df, "quotes")

    starts_in_quotes = F.col("_entered_inside")
    resolved_cols = {
        name: F.when(starts_in_quotes, F.col(f"{name}_inside")).otherwise(
            F.col(f"{name}_outside")
        )
        for name in ("_starts", "_number")
    }
    lines = lookup(lines, blocks_df.filter("NOT _cut_off"), ["_block_id"], "inner")
    lines = lines.withColumns(resolved_cols)
    is_fragment = (starts_in_quotes & F.col("_wrapped_inside")) | (
        ~starts_in_quotes & F.col("_wrapped_outside")
    )
    merged_df = checkpoint(_merge_record_fragments(lines.filter(is_fragment)))
    single_line_df = lines.filter(~is_fragment & ~_is_empty(F.col("_line"))).withColumn(
        "_piece", F.lit(0)
    )
    records_df = single_line_df.select(*merged_df.columns).union(merged_df)

    stray_quotes_df = merged_df.filter("_piece > 0").select(*_BLOCK)
    if not stray_quotes_df.isEmpty():
        records_df = _renumber(
            records_df, materialize(stray_quotes_df.distinct(), "stray-quotes")
        )
    records_df = records_df.select(
        *_FILE, "_block", F.col("_number").alias("_slot"), "_line"
    )
    truncated_df = blocks_df.filter("_cut_off").select(*_FILE, "_block")
    return records_df.unionByName(truncated_df, allowMissingColumns=True)


def _repartition_by_block(lines: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Repartition by block, exceeding the session's partition count if needed to limit their size."""
    spark = lines.sparkSession
    file_size = F.when(F.col("_opens_file"), F.col("file_size"))
    num_blocks, total_bytes = (
        blocks_df.coalesce(1).agg(F.count("*"), F.sum(file_size)).first()
    )
    num_partitions = min(
        num_blocks, math.ceil(total_bytes / get_advisory_partition_bytes(spark))
    )
    partition_args = (
        [num_partitions] if num_partitions > get_shuffle_partitions(spark) else []
    )
    return lines.repartition(*partition_args, "_block_id")


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state for both initial block states: ``outside`` and ``inside``.

    ``_from_*`` flags lines that end inside quotes, ``_starts_*`` lines that start a record, and
    ``_wrapped_*`` fragments of multiline records. ``_number_*`` counts completed records so far.
    """
    line = F.col("_line")
    end_states = {
        "_from_outside": _has_opening_quote(_unquoted(line)),
        "_from_inside": _has_opening_quote(_unquoted(F.concat(F.lit('"'), line))),
    }
    block_window = Window.partitionBy("_block_id").orderBy("_slot")
    state_cols = {}
    for state in ("outside", "inside"):
        ends_record = ~F.col(f"_from_{state}")
        starts_record = F.lag(ends_record, 1, state == "outside").over(block_window)
        state_cols[f"_starts_{state}"] = starts_record
        state_cols[f"_wrapped_{state}"] = ~(starts_record & ends_record)
        state_cols[f"_number_{state}"] = F.count_if(
            ends_record & ~_is_empty(line)
        ).over(block_window)
    return _compose_quote_transitions(
        lines.withColumns(end_states), block_window
    ).withColumns(state_cols)


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge line fragments into records, each with the block and ``_number`` of its last line.

    If a merged record contains a stray quote, its lines stay separate and are indexed by
    ``_piece``. This way the quote corrupts only one line rather than the following lines too.
    """
    line = F.col("_line")
    sort_cols = [F.col("_block"), F.col("_slot")]
    fragments_df = fragments_df.select(*_FILE, *sort_cols, "_starts", "_number", line)
    sorted_lines = F.sort_array(F.collect_list(F.struct(*sort_cols, line)))["_line"]
    records_df = (
        cumulative_sum(
            fragments_df, ["_path"], sort_cols, F.col("_starts").cast("int"), "_record"
        )
        .groupBy(*_FILE, "_record")
        .agg(
            sorted_lines.alias("_pieces"),
            F.max(F.struct("_block", "_number")).alias("_end"),
        )
    )
    merged = F.array_join("_pieces", "\n")
    texts = F.when(_unquoted(merged).contains('"'), F.col("_pieces")).otherwise(
        F.array(merged)
    )
    records_df = records_df.select(
        *_FILE, "_end.*", F.posexplode(texts).alias("_piece", "_line")
    )
    return records_df.filter(~_is_empty(line))


def _renumber(records_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Assign each ``_piece`` in the given blocks its own ``_number``, without sorting other blocks."""
    records_df = lookup(
        records_df, blocks_df.withColumn("_renumber", F.lit(True)), _BLOCK
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_BLOCK).orderBy("_number", "_piece")
    )
    renumbered_df = records_df.filter("_renumber").withColumn("_number", row_number)
    return records_df.filter("_renumber IS NULL").union(renumbered_df).drop("_renumber")


def _compose_quote_transitions(df: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative ones, for both initial states.

    A transition preserves the state, toggles it, or resets it to a fixed value, so the result
    depends only on the last reset and the number of toggles since.
    """
    from_outside, from_inside, is_toggled = map(
        F.col, ["_from_outside", "_from_inside", "_odd"]
    )
    reset_state = F.when(from_outside == from_inside, from_outside != is_toggled)
    last_reset = F.last(reset_state, ignorenulls=True).over(running_window)
    end_states = {
        "_from_outside": F.coalesce(last_reset, F.lit(False)) != is_toggled,
        "_from_inside": F.coalesce(last_reset, F.lit(True)) != is_toggled,
    }
    toggle_count = F.count_if(from_outside & ~from_inside).over(running_window)
    return (
        df.withColumn("_odd", toggle_count % 2 == 1)
        .withColumns(end_states)
        .drop("_odd")
    )


def _unquoted(line: Column) -> Column:
    return F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)


def _count_commas(name: str) -> Column:
    return F.octet_length(name) - F.octet_length(F.replace(name, F.lit(",")))


def _has_opening_quote(unquoted: Column) -> Column:
    return unquoted.startswith('"') | unquoted.contains(',"')


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _strip_carriage_return(name: str) -> Column:
    line = F.col(name)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _is_incomplete_read(bytes_read: Column) -> Column:
    return F.col("file_size") > bytes_read + _BYTE_ORDER_MARK_BYTES


def _decode_file_name() -> Column:
    encoded = F.replace(F.substring_index("_path", "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")
