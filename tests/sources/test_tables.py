from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import folders, table_set
from tallyhouse.sources.table_set import Table, TableSet
from tallyhouse.sources.tables import holds_rows, replace_table, write_table
from tests.awkward_tables import NAN
from tests.support import assert_rows, make_df

TABLES = {
    "log": Table("n int, year int", partition_by=["year"]),
    "latest": Table("key string, n int", upsert_key=["key"]),
}


def test_replace_table_casts_by_position_and_keeps_old_files(spark, tmp_path):
    replace_table(spark.range(3), "replaced", parent=str(tmp_path))
    old_files = set(tmp_path.rglob("*.parquet"))
    df = make_df(spark, "x double", [(2.5,), (-2.5,), (NAN,), (1e30,)])
    replace_table(df, "replaced", "whole decimal(18,0)", str(tmp_path))
    assert spark.table("replaced").dtypes == [("whole", "decimal(18,0)")]
    assert_rows(
        spark.table("replaced"), [(Decimal(3),), (Decimal(-3),), (None,), (None,)]
    )
    assert old_files < set(tmp_path.rglob("*.parquet"))


def test_replace_table_rejects_managed_table(spark):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        replace_table(spark.range(2), "managed")
    assert spark.table("managed").count() == 1


def test_checkpoints_are_written_to_shared_folder(spark):
    folders.checkpoint(spark.range(1))
    shared_dir = Path(folders.get_shared_folder(spark).removeprefix("file:"))
    assert Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).is_relative_to(shared_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert folders.generate_unique_path(session, "job").startswith(
        "hdfs:///shared/job-"
    )


def test_failed_write_leaves_entire_transaction_uncommitted(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), TABLES)
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), F.raise_error("lost").alias("n")
    )
    with pytest.raises(Exception, match="lost"), tables.transaction() as transaction:
        transaction.write("log", make_df(spark, TABLES["log"].schema, [(1, 2020)]))
        transaction.write("latest", failing_df)
    assert list(tmp_path.glob("log/*/year=2020/*.parquet"))
    assert_rows(tables.snapshot().read("log"), [])

    with tables.transaction() as transaction:
        transaction.write("log", make_df(spark, TABLES["log"].schema, [(2, 2021)]))
    assert_rows(tables.snapshot().read("log"), [(2, 2021)])


def test_second_concurrent_commit_fails(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), TABLES)
    with pytest.raises(FileExistsError), tables.transaction() as outer_txn:
        with tables.transaction() as inner_txn:
            inner_txn.marks["writer"] = 1
        outer_txn.marks["writer"] = 2
    assert tables.snapshot().marks == {"writer": 1}


def test_upserts_replace_rows_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "_MAX_UPSERT_FOLDERS", 2)
    tables = TableSet(spark, str(tmp_path), TABLES)
    expected = {}
    for changes in ({"a": 9, "b": 1, None: 1}, {"a": 2}, {"c": 3, None: 3}, {"b": 0}):
        with tables.transaction() as transaction:
            transaction.write(
                "latest", make_df(spark, TABLES["latest"].schema, changes.items())
            )
        expected.update(changes)
        assert_rows(tables.snapshot().read("latest"), expected.items())
        assert len(tables.snapshot().batches["latest"]) <= 2


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_footer_check_distinguishes_all_null_row_from_empty_table(
    spark, tmp_path, partition_by
):
    for target_id in (3, 4):
        filtered = spark.range(4, numPartitions=4).filter(f"id = {target_id}")
        df = filtered.selectExpr("nullif(id, 3) AS id", "string(NULL) AS text")
        table = write_table(
            df, str(tmp_path / f"100% odd+name {target_id}"), partition_by
        )
        assert holds_rows(table) == (target_id == 3)
