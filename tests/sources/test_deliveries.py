"""Test delivery reads using synthetic files, several of which are deliberately corrupt."""

import csv
import random
from unittest.mock import Mock

from tallyhouse.session import configured
from tallyhouse.sources import deliveries
from tallyhouse.sources.deliveries import FileLayout, read_delivery
from tallyhouse.sources.folders import create_text_file, list_files
from tests.support import assert_rows, measure_shuffle

LAYOUT = FileLayout(
    "name string, n bigint", is_data=lambda first_field: first_field == "x"
)


def read_csv_delivery(spark, folder):
    return read_delivery(spark, list_files(spark, str(folder), "*.csv"), LAYOUT)


def test_line_numbers_are_stable_when_files_are_split_and_bin_packed(
    spark, any_scale, tmp_path
):
    row_counts = {"big.csv": 700, "odd name+[1]%.csv": 3, "small.csv": 40}
    for name, count in row_counts.items():
        (tmp_path / name).write_text(
            "a,b\n" + "".join(f"{name},{n}\n" for n in range(1, count + 1))
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "999",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, split_conf):
        df = read_csv_delivery(spark, tmp_path).rows
    expected = [
        (name, n, name, n, None)
        for name in row_counts
        for n in range(1, row_counts[name] + 1)
    ]
    assert_rows(df, expected)


def test_malformed_rows_keep_raw_text_and_quoted_newlines_do_not_split_rows(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        b'a,b\r\nx,many\r\nshort\r\n"x,y",1.5\r\n"say ""hi""",4'
    )
    (tmp_path / "b.csv").write_text('a,b\n"two\nlines",1\nlast,2\n')
    delivery = read_csv_delivery(spark, tmp_path)
    assert_rows(
        delivery.rows,
        [
            ("a.csv", 1, "x", None, "x,many"),
            ("a.csv", 2, "short", None, "short"),
            ("a.csv", 3, "x,y", None, '"x,y",1.5'),
            ("a.csv", 4, 'say "hi"', 4, None),
            ("b.csv", 1, "two\nlines", 1, None),
            ("b.csv", 2, "last", 2, None),
        ],
    )
    assert_rows(
        delivery.files.select("file_name", "rows"), [("a.csv", 4), ("b.csv", 2)]
    )


def test_multiline_records_and_blank_lines_can_span_split_boundaries(spark, tmp_path):
    rng = random.Random(3)
    tokens = ["é", " ", ",", '"', "\n", "\n\n", "\r\n"]
    names = [
        "v" + "".join(rng.choices(tokens, k=rng.choice([0, 3, 90]))) for _ in range(80)
    ]
    rows = [(name, n) for n, name in enumerate(names, 1)]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8-sig") as file:
        for row in [(), ("a", "b"), *rows]:
            csv.writer(file).writerows([row, *[()] * rng.randint(0, 2)])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "99"}):
        df = read_csv_delivery(spark, tmp_path).rows
    assert_rows(df, [("a.csv", n, name, n, None) for name, n in rows])


def test_unbalanced_quote_corrupts_only_its_own_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n5" nail,\nx,2\ny,3\n')
    (tmp_path / "b.csv").write_text('a,b\n"closed by chance,1\nx,2\n"y, z",3\n')
    df = read_csv_delivery(spark, tmp_path).rows.select("file_name", "line_no", "n")
    expected_lines = [(1, None), (2, 2), (3, 3)]
    assert_rows(
        df, [(name, *line) for name in ("a.csv", "b.csv") for line in expected_lines]
    )


def test_lines_in_file_with_multiline_record_are_shuffled_only_once(spark, tmp_path):
    plain_lines = "".join(f'"row, {n}",{n}\n' for n in range(2, 2001))
    (tmp_path / "a.csv").write_text(f'a,b\n"two\nlines",1\n\n{plain_lines}')
    (tmp_path / "b.csv").write_text('a,b\n"closed by chance,1\n"y, z",2\n')

    def read_and_verify():
        assert (
            read_csv_delivery(spark, tmp_path).rows.filter("line_no = n").count()
            == 2001
        )

    assert (
        measure_shuffle(spark, read_and_verify, tmp_path / "log")["rows"] < 1.1 * 2000
    )


def test_line_numbers_are_stable_across_splits_with_unbalanced_quotes_duplicates_and_blanks(
    spark, any_scale, tmp_path
):
    chunk = '"stray,1\n\nx,2\n"y, z",3\n"two\n\nlines",4\n,\n\r\nx,6\nx,6\n'
    (tmp_path / "a.csv").write_text("\na,b\n" + (chunk + "\n" * 50) * 6)
    (tmp_path / "cut.csv").write_text("a,b\n" + chunk * 2 + '"never closed')
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "41"}):
        delivery = read_csv_delivery(spark, tmp_path)
    expected_values = [None, 2, 3, 4, None, 6, 6] * 6
    assert_rows(delivery.rows.select("line_no", "n"), enumerate(expected_values, 1))
    files = delivery.files.select("file_name", "rows", "problem")
    assert_rows(
        files, [("a.csv", len(expected_values), None), ("cut.csv", 0, "damaged")]
    )


def test_unreadable_files_are_reported_and_yield_no_rows(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\nx,1\n")
    (tmp_path / "bare.csv").write_text("a,b\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "wide.csv").write_text("a,b,c\nx,1\n")
    (tmp_path / "blank.csv").write_bytes(b"\xef\xbb\xbf\r\n\n\n")
    (tmp_path / "narrow.csv").write_text("a\nx,1\n")
    (tmp_path / "ragged.csv").write_text('a,b\nx,1\n"x,y",1,000\n')
    (tmp_path / "headless.csv").write_text('\n"x",1\ny,2\n')
    (tmp_path / "cut.csv").write_text('a,b\n"never closed,1\nx,2\ny,3\n')
    (tmp_path / "binary.csv").write_bytes(b"\xff\xfe\x01\x02\n\x03")
    create_text_file(spark, str(tmp_path / "rotten.csv"), "a,b\nx,1\n")
    # Modifying the file outside Hadoop invalidates its stored checksum.
    (tmp_path / "rotten.csv").write_text("a,b\ny,2\n")

    delivery = read_csv_delivery(spark, tmp_path)
    assert_rows(delivery.rows, [("good.csv", 1, "x", 1, None)])
    assert dict(delivery.files.select("file_name", "problem").collect()) == {
        "good.csv": None,
        "bare.csv": None,
        "empty.csv": "empty",
        "blank.csv": "empty",
        "wide.csv": "wrong_shape",
        "narrow.csv": "wrong_shape",
        "ragged.csv": "wrong_shape",
        "headless.csv": "no_header",
        "cut.csv": "damaged",
        "binary.csv": "damaged",
        "rotten.csv": "read_error",
    }


def test_multiple_checksum_failures_trigger_only_one_retry(
    spark, tmp_path, monkeypatch
):
    names = [f"rotten{index}.csv" for index in range(4)]
    for name in names:
        create_text_file(spark, str(tmp_path / name), "a,b\nx,1\n")
        (tmp_path / name).write_text("a,b\ny,2\n")
    monkeypatch.setattr(
        deliveries, "_read_lines", read_spy := Mock(wraps=deliveries._read_lines)
    )
    delivery = read_csv_delivery(spark, tmp_path)
    assert read_spy.call_count == 2
    assert_rows(delivery.rows, [])
    assert_rows(
        delivery.files.select("file_name", "problem"),
        [(n, "read_error") for n in names],
    )
