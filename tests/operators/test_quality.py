from tallyhouse.operators import quality
from tallyhouse.operators.joins import merge
from tallyhouse.operators.quality import TableConstraints
from tests.awkward_tables import NAN
from tests.support import assert_rows, collect_multiset, make_df, collect_rows


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = make_df(
        spark, "`a.b` double, text string", [(NAN, ""), (None, ""), (1.0, None)]
    )
    assert_rows(
        quality.profile_columns(df), [("a.b", "double", 1, 2), ("text", "string", 2, 1)]
    )
    assert_rows(quality.count_duplicates(df), [(3, 1)])


def test_audit_join_predicts_join_row_counts(spark):
    left = make_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    right = make_df(spark, "k int", [(1,), (1,), (1,), (3,), (None,), (None,)])
    audit_rows = collect_rows(quality.audit_join(left, right, ["k"]))
    assert len(audit_rows) == 6
    for how in ("left", "full"):
        match_counts = collect_multiset(
            merge(left, right, ["k"], how, indicator="match"), "match"
        )
        assert {
            (match,): count
            for join_type, match, count in audit_rows
            if join_type == how and count
        } == match_counts


def test_check_constraints_counts_each_violation_type(spark, any_scale):
    parent_df = make_df(spark, "id int", [(1,), (1,), (None,)])
    child_df = make_df(
        spark,
        "no int, id int, name string",
        [(1, 1, "a"), (2, 7, None), (3, None, "c")],
    )
    constraints = {
        "parent": TableConstraints(["id"]),
        "child": TableConstraints(["no"], ["name"], {"id": "parent"}),
    }
    assert_rows(
        quality.check_constraints(
            {"parent": parent_df, "child": child_df}, constraints
        ),
        [
            ("parent", "primary_key", 1),
            ("parent", "not_null", 1),
            ("child", "primary_key", 0),
            ("child", "not_null", 1),
            ("child", "foreign_key_id", 1),
        ],
    )
