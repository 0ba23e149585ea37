import math
import random
from itertools import combinations
from statistics import correlation

from tallyhouse.operators.correlation import correlate_over_join
from tests.support import assert_rows, make_df


def test_correlations_match_materialized_join(spark):
    rng = random.Random(6)

    def make_random_row(*means: float) -> tuple:
        values = [
            [None, math.nan, math.inf, *[rng.gauss(mean, 1)] * 9] for mean in means
        ]
        return rng.choice([None, *range(6)]), *map(rng.choice, values)

    left_rows = [make_random_row(1e5) for _ in range(40)]
    right_rows = [make_random_row(0, 7) for _ in range(60)]
    joined_rows = [
        {"a": a, "b": b, "c": c}
        for left_key, a in left_rows
        for right_key, b, c in right_rows
        if left_key is not None and left_key == right_key
    ]
    expected = []
    for columns in combinations("abc", 2):
        pairs = [[row[column] for column in columns] for row in joined_rows]
        finite_pairs = [
            pair for pair in pairs if None not in pair and all(map(math.isfinite, pair))
        ]
        expected.append((*columns, len(finite_pairs), correlation(*zip(*finite_pairs))))
    input_dfs = make_df(spark, "k int, a double", left_rows), make_df(
        spark, "k int, b double, c double", right_rows
    )
    assert_rows(correlate_over_join(*input_dfs, "k"), expected)


def test_correlation_is_null_for_constant_or_all_null_columns(spark):
    left_df = make_df(spark, "k int, a double", [(1, 1.0), (2, 2.0), (2, 3.0)])
    right_df = make_df(
        spark, "k int, b double, c double", [(1, 0.1, None), (2, 0.1, None)] * 3
    )
    expected = [("a", "b", 9, None), ("a", "c", 0, None), ("b", "c", 0, None)]
    assert_rows(correlate_over_join(left_df, right_df, "k"), expected)
