import numpy as np
from pyspark.sql.functions import array, lit

from tallymill.functions.numeric import (
    cut,
    equal_width_bin,
    pct_diff,
    safe_divide,
    round_even,
    row_count,
    row_sum,
    tolerance_flag,
)
from tests.support import values


def test_division_by_zero_is_null(spark):
    assert values(
        spark, safe_divide("a", "b"), "a int, b int", (1, 4), (1, 0), (None, 2)
    ) == [0.25, None, None]
    assert values(spark, pct_diff("a", "b"), "a int, b int", (4, 3), (1, 0)) == [
        33.33,
        None,
    ]


def test_round_even_matches_numpy(spark):
    assert values(spark, round_even("x"), "x double", 0.5, 1.5, 2.5) == [0, 2, 2]
    thousandths = (np.arange(2000) / 1000).tolist()
    assert (
        values(spark, round_even("x", 2), "x double", *thousandths)
        == np.round(thousandths, 2).tolist()
    )


def test_tolerance_flag_has_inclusive_bounds_and_flags_nulls(spark):
    out_of_tolerance = tolerance_flag("x", lit(100.0))
    assert values(
        spark, out_of_tolerance, "x double", 79.0, 80.0, 120.0, 121.0, None
    ) == [1, 0, 0, 1, 1]


def test_cut_is_right_closed_and_includes_lowest_edge(spark):
    assert values(spark, cut("x", 5), "x double", 0.0, 5.0, 5.1, -0.1, None) == [
        1,
        1,
        2,
        None,
        None,
    ]


def test_equal_width_bin_assigns_maximum_to_last_bin(spark):
    bins = equal_width_bin("x", lit(0.0), "high", 4)
    rows = [(0.0, 8.0), (2.0, 8.0), (8.0, 8.0), (0.0, 0.0), (None, 8.0)]
    assert values(spark, bins, "x double, high double", *rows) == [1, 2, 4, 1, None]


def test_row_reductions_skip_nulls(spark):
    sum_and_count = array(row_sum(["a", "b"]), row_count(["a", "b"]))
    assert values(
        spark, sum_and_count, "a int, b int", (3, 4), (3, None), (None, None)
    ) == [[7, 2], [3, 1], [0, 0]]
