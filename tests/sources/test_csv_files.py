from datetime import datetime
from functools import partial

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.session import configured
from tallyhouse.sources.csv_files import (
    read_csv,
    read_csv_positional,
    round_trip_csv,
    write_csv,
    write_sorted_csv,
)
from tallyhouse.sources.folders import generate_unique_path
from tests.support import assert_rows, make_df, measure_shuffle

texts = st.none() | st.text(' ,"\\\n\r\t#é😀a', max_size=6)
timestamps = st.none() | st.datetimes(datetime(1500, 1, 1), datetime(9999, 1, 1))


@given(
    rows=st.lists(
        st.tuples(texts, st.none() | st.floats(), timestamps, texts), min_size=40
    )
)
@example(rows=[])
@example(
    rows=[(None, None, None, None), ("NA", 0.1 + 0.2, datetime(2021, 1, 1), "null")]
)
def test_round_trip_preserves_values(spark, rows):
    rows = [(*row, index) for index, row in enumerate(rows)]
    df = make_df(
        spark, "a string, x double, at timestamp_ntz, `b.c` string, n int", rows
    )
    assert_rows(
        round_trip_csv(df.coalesce(1), generate_unique_path(spark, "csv")), rows
    )


def test_write_sorted_csv_produces_identical_files_with_smaller_shuffle(
    spark, tmp_path
):
    # Synthetic strings that exercise CSV quoting, escaping and encoding.
    edge_cases = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\0",
        "\ufeff",
        "#",
        "\\",
        "é😀",
    ]
    text_col = F.get(F.lit(edge_cases), (F.col("id") % len(edge_cases)).cast("int"))
    numeric_cols = [
        F.pmod(F.hash("id", F.lit(n)), 1000).alias(f"n{n}") for n in range(10)
    ]
    fields = [text_col.alias("a,b"), *numeric_cols, text_col.alias("c.d")]
    df = spark.range(3000).select(
        F.expr("id % 3 AS file"), F.expr("-id AS place"), *fields
    )
    sorted_df = (
        df.repartition(2, "file").sortWithinPartitions("file", "place").drop("place")
    )
    writers = {
        "fields": partial(write_csv, sorted_df),
        "lines": partial(write_sorted_csv, df, order_by=["place"], tasks=2),
    }
    shuffle_metrics, contents = {}, {}
    for name, write in writers.items():
        folder = tmp_path / name
        action = partial(write, str(folder), partition_by=["file"])
        shuffle_metrics[name] = measure_shuffle(spark, action, tmp_path / f"{name}-log")
        contents[name] = [path.read_bytes() for path in sorted(folder.glob("*/part-*"))]
    assert len(contents["lines"]) == 3 and contents["lines"] == contents["fields"]
    assert shuffle_metrics["lines"]["bytes"] < shuffle_metrics["fields"]["bytes"]


def test_existing_folder_is_not_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def test_blank_and_duplicate_headers_get_unique_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("zip,,Opp,Opp\n02134,@,NA,\nzip,,Opp,Opp\n")
    df = read_csv(spark, str(tmp_path), na_values=["NA"])
    assert df.columns == ["zip", "Unnamed: 1", "Opp", "Opp.1"]
    assert_rows(df, [("02134", "@", None, None), ("zip", None, "Opp", "Opp")])


def test_file_is_split_unless_it_has_multiline_values(spark, tmp_path):
    csv_text = "n,text\n" + "".join(f'{n},"a,""b"""\n' for n in range(300))
    (tmp_path / "plain.csv").write_text(csv_text)
    (tmp_path / "wrapped.csv").write_text(csv_text.replace("a,", "a\n"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        plain_df, multiline_df = (
            read_csv(spark, f"{tmp_path}/{name}.csv") for name in ("plain", "wrapped")
        )
        assert plain_df.rdd.getNumPartitions() > 1
        assert_rows(plain_df, [(str(n), 'a,"b"') for n in range(300)])
        assert_rows(multiline_df, [(str(n), 'a\n"b"') for n in range(300)])


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_fields_are_named_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text('VA,051\n"",many\n')
    df = read_csv_positional(
        spark, str(tmp_path), "state string, code int", header=False
    )
    assert_rows(df, [("VA", 51), (None, None)])
