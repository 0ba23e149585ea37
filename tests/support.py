"""Helpers shared by the tests."""

import json
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import MIN_ROWS_PER_SALT_CONF
from tallyhouse.session import configured

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])

# Prefer the dataset with nulls and duplicate keys when available, as it covers more edge cases.
SAMPLE_DIR = str(DATA_ROOT / ("odd" if (DATA_ROOT / "odd").is_dir() else "sf0.01"))

# Simulate large inputs: disable auto-broadcast and partition coalescing, lower the salt threshold.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_ROWS_PER_SALT_CONF: "2",
}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from test rows. Columns missing from a dict row are null."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_input(
    data_dir: Path, name: str, schema: str, rows: Iterable[Sequence | dict]
) -> str:
    """Write test rows to a Parquet input table and return the input directory."""
    pq.write_table(_make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def collect_multiset_with_shuffle_loss(df: DataFrame) -> Counter:
    """Like ``collect_multiset``, but drop all shuffle output after reading half the partitions."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partitions = list(range(rdd.getNumPartitions()))

    rows_before_loss = sc.runJob(rdd, list, partitions[::2])
    spark_env = sc._jsc.sc().env()
    executor_id = spark_env.blockManager().blockManagerId().executorId()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)
    rows_after_loss = sc.runJob(rdd, list, partitions[1::2])

    assert rows_before_loss and rows_after_loss
    return Counter(map(tuple, rows_before_loss + rows_after_loss))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has the expected rows, in any order, within float tolerance."""
    assert_same_rows(collect_rows(df), [tuple(row) for row in expected])


def assert_maps(
    spark: SparkSession,
    data_type: str,
    function: Callable[[Column], Column],
    cases: Mapping,
) -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    outputs = [row[0] for row in input_df.select(function(input_df["value"])).collect()]
    assert dict(zip(cases, outputs)) == cases, f"got {dict(zip(cases, outputs))}"


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that two lists of rows are equal within float tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        matches = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert (
            matches
        ), f"got {got}, expected {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so by default DuckDB assumes the data has no NaNs.
            table = connection.sql(f"FROM read_parquet('{files}', can_have_nan=true)")
            table.create_view(path.stem)
        return pa.table(connection.sql(sql))


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: str | Path, ordered_by: Sequence[str] = ()
) -> None:
    """Assert that a table matches the SQL result in schema, rows and ``ordered_by`` key order."""
    expected = run_duckdb(sql, data_dir)
    got, wanted = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert got == wanted, f"got {got}, expected {wanted}"
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))
    if ordered_by:
        keys = [
            arrow_to_rows(table.select(list(ordered_by)))
            for table in (actual, expected)
        ]
        assert_same_rows(*keys, ordered=True)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> Counter:
    """Return the shuffle ``rows`` and ``bytes`` an action writes. ``log_dir`` must not exist."""
    totals = Counter()
    for event in _capture_events(spark, action, log_dir):
        if sent := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            totals.update(
                rows=sent["Shuffle Records Written"],
                bytes=sent["Shuffle Bytes Written"],
            )
    return totals


def count_scanned_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> Counter:
    """Count rows scanned per warehouse table, grouping checkpoint scans under ``checkpoints``."""
    sources, totals = {}, Counter()

    def find_scans(node: dict) -> None:
        match = re.search(r"/warehouse/(\w+)/", node["metadata"].get("Location", ""))
        if match or node["nodeName"].startswith("Scan ExistingRDD"):
            for metric in node["metrics"]:
                if metric["name"] == "number of output rows":
                    sources[metric["accumulatorId"]] = (
                        match[1] if match else "checkpoints"
                    )
        for child in node["children"]:
            find_scans(child)

    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        events = _capture_events(spark, action, log_dir)
    for event in events:
        if "sparkPlanInfo" in event:
            find_scans(event["sparkPlanInfo"])
    for event in events:
        for metric in event.get("Task Info", {}).get("Accumulables", []):
            if metric["ID"] in sources and event["Event"] == "SparkListenerTaskEnd":
                totals[sources[metric["ID"]]] += int(metric["Update"])
    return totals


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _capture_events(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().addToEventLogQueue(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))


def _make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(fields.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, fields)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, float(f"{value:.9g}"))
        return (2, value)

    return [key(value) for value in row]
