import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import reshape
from tallyhouse.operators.cleaning import drop_sentinel_rows, update_where
from tests.awkward_tables import NAN
from tests.support import assert_rows, make_df

LABELS = {"W": "wins", "L": "losses"}


@pytest.fixture
def results(spark):
    rows = [("a", "W", 1), ("a", "W", 3), ("a", "L", None), (None, "T", 9)]
    return make_df(spark, "team string, `W/L` string, runs int", rows)


def test_missing_crosstab_cell_is_null_and_excluded_from_row_total(results):
    crosstab_df = reshape.crosstab(results, ["team"], "W/L", LABELS)
    totals_df = reshape.with_row_total(crosstab_df, list(LABELS.values()), "games")
    assert_rows(totals_df, [("a", 2, 1, 3), (None, None, None, 0)])


def test_pivot_names_columns_by_aggregate_and_label(results):
    aggregates = {"n": F.count("*"), "max": F.max("runs")}
    pivoted_df = reshape.pivot(results, ["team"], "W/L", LABELS, aggregates)
    assert pivoted_df.columns == [
        "team",
        "n_wins",
        "n_losses",
        "max_wins",
        "max_losses",
    ]
    assert_rows(pivoted_df.dropna(subset="team"), [("a", 2, 1, 3, None)])


def test_union_tagged_matches_columns_by_name_and_keeps_duplicates(spark):
    dfs = {
        "x": make_df(spark, "a int, b int", [(1, 2)] * 2),
        "y": make_df(spark, "b int", [(3,)]),
    }
    assert_rows(
        reshape.union_tagged(dfs, "from"), [("x", 1, 2), ("x", 1, 2), ("y", None, 3)]
    )


def test_normalize_names_raises_on_collision(spark):
    df = make_df(spark, "`SO2 (lbs)` int, `so2` int", [])
    assert reshape.normalize_names(df).columns == ["so2_lbs", "so2"]
    with pytest.raises(ValueError, match="collide"):
        reshape.normalize_names(df, ["_lbs"])


def test_promote_header_uses_and_removes_the_first_row(spark):
    rows = [(7, "x", "y", "z"), (4, "Opp", None, "Opp")]
    df = make_df(spark, "n int, a string, b string, c string", rows)
    promoted_df = reshape.promote_header(df, "n")
    assert promoted_df.columns == ["n", "Opp", "Unnamed: 1", "Opp.1"]
    assert_rows(promoted_df, rows[:1])


def test_infer_types_checks_every_value(spark):
    schema = ", ".join(
        f"{name} string" for name in ("whole", "real", "crowd", "blank", "zip")
    )
    rows = [("-1", "1", "1", None, "02134"), (None, "2.5", "1,000", None, "1")]
    typed_df = reshape.infer_types(make_df(spark, schema, rows), keep_text=["zip"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]


def test_drops_rows_with_any_sentinel_or_missing_value(spark):
    df = make_df(
        spark, "a double, b int", [(-1.0, 1), (0.0, 1), (NAN, 1), (1.0, None), (1.0, 0)]
    )
    assert_rows(drop_sentinel_rows(df, ["a", "b"]), [(-1.0, 1)])


def test_update_where_reads_original_values_and_skips_unmatched_rows(spark):
    df = make_df(spark, "a int", [(1,), (2,), (None,)])
    updated_df = update_where(
        df, {"a": F.lit(0), "old": F.col("a")}, where=F.col("a") == 1
    )
    assert_rows(updated_df, [(0, 1), (2, None), (None, None)])
