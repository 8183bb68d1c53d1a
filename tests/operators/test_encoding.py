import math

import pytest

from tallymill.operators.encoding import (
    fit_levels,
    fit_scaling,
    one_hot,
    ordinal_encode,
    standardize,
)
from tallymill.operators.masking import mask_features, unmask_features
from tests.support import assert_rows


def test_scaling_uses_population_stddev_of_training_data(table):
    train_df = table(
        [(1, 5, None), (2, 5, None), (3, 5, None)], "a int, flat int, absent int"
    )
    scaled_df = standardize(
        table([(3, 7, 1), (None, 5, 1)], "a int, flat int, absent int"),
        fit_scaling(train_df, train_df.columns),
    )
    assert_rows(
        scaled_df.select("a_z", "flat_z", "absent_z"),
        [(math.sqrt(1.5), 2.0, None), (None, 0.0, None)],
    )


def test_ordinal_and_one_hot_encoding_use_training_levels(table, large_scale_paths):
    levels = fit_levels(
        table([("b",), ("B",), ("b",), ("é",), (None,)], "x string"), ["x"]
    )
    df = table([("B",), ("é",), ("unseen",), (None,)], "x string")
    encoded_df = one_hot(
        ordinal_encode(df, levels, {"x": "code"}), levels, {"x": "flags"}
    )
    assert_rows(
        encoded_df,
        [
            ("B", 0, [0, 0]),
            ("é", 2, [0, 1]),
            ("unseen", None, [0, 0]),
            (None, None, [0, 0]),
        ],
    )


def test_masking_right_multiplies_by_key_matrix_and_is_invertible(table):
    key_matrix = [[1, 2], [3, 5]]
    masked_cols = mask_features(["a", "b"], key_matrix)
    result_df = table([(1.0, 10.0)], "a double, b double").select(
        *masked_cols, *unmask_features(masked_cols, key_matrix)
    )
    assert_rows(result_df, [(31.0, 52.0, 1.0, 10.0)])


@pytest.mark.parametrize(
    "key",
    [
        [[1, 2], [2, 4]],
        [[1, 2], [1, 2 + 1e-12]],
        [[1, 2]],
        [[0, 0], [0, 0]],
        [[1, 0], [0, math.nan]],
    ],
)
def test_masking_rejects_non_invertible_or_ill_conditioned_key(key):
    with pytest.raises(ValueError, match="key matrix"):
        mask_features(["a", "b"], key)
