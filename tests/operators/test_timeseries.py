import numpy as np
import pandas as pd
import pytest
from tallymill.operators.anomalies import iqr_anomalies
from tallymill.operators.series_models import adf_test
from tests.brute_force import dickey_fuller
from tests.support import assert_rows, to_sorted_tuples


@pytest.fixture
def series(table):
    def make_series(**values_by_key):
        rows = [
            (key, t, None if x is None else float(x))
            for key, xs in values_by_key.items()
            for t, x in enumerate(xs)
        ]
        return table(rows, "key string, t int, x double")

    return make_series


def test_alerts_only_on_values_outside_iqr_bounds(series):
    history = [10, 11, 12, 13, 14]
    flagged_df = iqr_anomalies(
        series(
            edge=[*history, 21], beyond=[*history, 22], gap=[None, *history[1:], 99]
        ),
        "x",
        ["key"],
        "t",
    )
    expected = [
        ("edge", 3.0, 21.0, False),
        ("beyond", 3.0, 21.0, True),
        ("gap", None, None, False),
    ]
    assert_rows(
        flagged_df.where("t = 5").select("key", "low", "up", "is_alert"), expected
    )


def test_stationarity(series):
    noise = np.random.default_rng(5).normal(size=300)
    random_walk = np.cumsum(noise + 0.2)
    df = series(
        noise=noise,
        walk=random_walk,
        short=noise[:47],
        constant=[2] * 99,
        alternating=[0, 1] * 50,
        line=range(99),
    )
    results = {
        key: stats
        for key, _, *stats in to_sorted_tuples(adf_test(df, "x", ["key"], "t"))
    }
    assert results.pop("noise") == pytest.approx([*dickey_fuller(noise)[:2], True])
    assert results.pop("walk") == pytest.approx(
        [*dickey_fuller(random_walk)[:2], False]
    )
    assert results == dict.fromkeys(
        ["short", "constant", "alternating", "line"], [None] * 3
    )
