import math

import pytest
from pyspark.sql.functions import col, lit

from tallymill.functions.statistics import student_two_sided_p
from tallymill.operators.hypotheses import student_ttest, welch_ttest
from tests.brute_force import student_t_p_value
from tests.support import values


def run(ttest, table, sample_a, sample_b, **options):
    df = table(
        [("a", x) for x in sample_a] + [("b", x) for x in sample_b],
        "side string, x double",
    )
    return ttest(
        df, "x", {"sides": (col("side") == "a", col("side") == "b")}, **options
    ).first()


def test_p_values_match_numerical_integration(spark):
    cases = [(0.0, 5.0), (1.0, 1.0), (-2.5, 7.3), (6.0, 300.0), (0.01, 1e5)]
    p_values = values(
        spark, student_two_sided_p("t", "df"), "t double, df double", *cases
    )
    assert p_values == pytest.approx(
        [student_t_p_value(*case) for case in cases], rel=1e-7
    )


def test_p_values_match_normal_distribution_for_large_degrees_of_freedom(spark):
    p_values = values(
        spark, student_two_sided_p("t", lit(1e10)), "t double", 0.5, 1.96, 5.0
    )
    assert p_values == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for t in (0.5, 1.96, 5.0)], rel=1e-4
    )


def test_student_ttest_matches_known_values_for_each_alternative(table):
    results = [
        run(student_ttest, table, [1, 2, 3, None], [4, 5, 6], alternative=a)
        for a in ("two-sided", "less", "greater")
    ]
    assert (results[0].t, results[0].df) == (pytest.approx(-3.6742, abs=1e-4), 4)
    assert [result.p_value for result in results] == pytest.approx(
        [0.02131, 0.01066, 0.98934], abs=1e-5
    )
    assert [result.reject for result in results] == [True, True, False]


@pytest.mark.parametrize(
    ("test", "a", "b", "is_defined"),
    [
        (student_ttest, [1], [2, 3], True),
        (welch_ttest, [1], [2, 3], False),
        (welch_ttest, [1, 1], [2, 3], True),
        (student_ttest, [], [2, 3], False),
        (student_ttest, [0.1] * 3, [0.7] * 3, False),
    ],
)
def test_ttest_returns_nulls_only_when_undefined(table, test, a, b, is_defined):
    result = run(test, table, a, b)
    assert [
        value is not None
        for value in (result.t, result.df, result.p_value, result.reject)
    ] == [is_defined] * 4
