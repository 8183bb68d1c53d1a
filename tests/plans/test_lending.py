from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallymill.plans import lending
from tallymill.plans.lending import sql
from tests.brute_force import least_squares, rmse, add_intercept
from tests.support import assert_rows, read_report, run_sql, write_table


def test_dropped_records_are_reported(spark, tmp_path):
    clients = [
        {"education": "Higher"},
        {"education": "HIGHER", "total_income": 0.9},
        {"children": -1},
        {"debt": 1},
    ]
    data_dir = write_table(
        tmp_path,
        "borrowers",
        [{"row_no": i, "debt": 0, **client} for i, client in enumerate(clients)],
    )
    lending.loan_default_report(spark, data_dir, str(tmp_path))
    assert read_report(tmp_path, "dropped_rows") == [
        {"n_rows": 4, "invalid": 1, "repeats": 1, "kept": 2}
    ]


def test_stratified_split_has_exact_sizes_per_class(spark, rough_tables):
    split = lending.stratified_split(spark, rough_tables).toPandas()
    assert sorted(split.row_no) == sorted(
        pd.read_parquet(f"{rough_tables}/borrowers.parquet").row_no
    )
    for _, rows in split.groupby("debt"):
        n_train = 3 * len(rows) // 5
        n_test = (len(rows) - n_train) // 2
        assert Counter(rows.split) == Counter(
            train=n_train, test=n_test, valid=len(rows) - n_train - n_test
        )


def test_masked_table_contains_no_raw_pii_columns(spark, rough_tables, tmp_path):
    lending.personal_data_masking(spark, rough_tables, output_dir=str(tmp_path))
    masked = pd.read_parquet(tmp_path / "masked_clients")
    assert list(masked) == [
        "row_no",
        "masked_1",
        "masked_2",
        "masked_3",
        "masked_4",
        "debt",
    ]
    assert read_report(tmp_path, "restoration") == [
        {"largest_error": pytest.approx(0, abs=1e-8), "lost": 0}
    ]


def test_masking_rejects_singular_key_matrix_before_writing(
    spark, rough_tables, tmp_path
):
    with pytest.raises(ValueError, match="not invertible"):
        lending.personal_data_masking(
            spark, rough_tables, [[1, 2, 3, 4]] * 4, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "kept", ["true", "gender = 'F'"], ids=["all clients", "a constant feature"]
)
def test_masking_preserves_regression_metrics(spark, rough_tables, tmp_path, kept):
    complete_rows_sql = f"FROM borrowers SEMI JOIN ({sql.PERSONAL_DATA_MASKING}) USING (row_no) WHERE {kept}"
    clients = run_sql(complete_rows_sql, rough_tables)
    data_dir = write_table(tmp_path, "borrowers", clients)
    clients = clients.to_pandas()
    x = np.column_stack(
        [clients.gender == "M", clients[["dob_years", "total_income", "children"]]]
    )
    expected_rmse = rmse(
        clients.debt, add_intercept(x) @ least_squares(x, clients.debt)
    )
    metrics = (
        len(clients),
        expected_rmse,
        1 - expected_rmse**2 / clients.debt.var(ddof=0),
    )
    assert_rows(
        lending.masked_regression_check(spark, data_dir),
        [("raw", *metrics), ("masked", *metrics)],
    )
