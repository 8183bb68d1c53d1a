from datetime import datetime

import pandas as pd
import pytest

from tallymill.plans import realty
from tallymill.plans.realty import sql
from tallymill.plans.realty.exports import load_listing_export
from tallymill.plans.realty.price_model import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.brute_force import rmse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_report,
    get_test_data_dir,
    to_sorted_tuples,
    write_table,
)


def test_prepared_listings_include_area_and_location_repairs(
    spark, rough_tables, tmp_path
):
    n_retained = realty.listing_preparation(spark, rough_tables, str(tmp_path)).count()
    columns = [
        "row_no",
        "kitchen_area",
        "living_filled",
        "kitchen_filled",
        "centre_filled",
        "parks_nearest",
    ]
    expected_sql = f"""
        SELECT {", ".join(columns)} FROM ({sql.LISTING_AREA_IMPUTATION}) JOIN ({sql.LISTING_LOCATION_REPAIR})
        USING (row_no) SEMI JOIN ({sql.LISTING_PREPARATION}) USING (row_no)"""
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/prepared_listings").select(columns),
        expected_sql,
        rough_tables,
    )
    n_rows = len(pd.read_parquet(f"{rough_tables}/listings.parquet"))
    assert read_report(tmp_path, "rows_kept") == [
        {"n_rows": n_rows, "kept": n_retained, "share_kept": n_retained / n_rows}
    ]


def test_listing_export_load_preserves_all_rows(spark, tmp_path):
    export_path = tmp_path / "export.tsv"
    export_path.write_text(
        "\tRowNo\t Locality Name \tlastPrice\ttotal.area\tIs_Apartment\tДата\n"
        "0\t1\t Orvane\t1.29E1\t40.5\ttrue\t2021-06-14T00:00:00\n"
        "1\t2\t\t-0.9\t\t\t14.06.2021\n"
    )
    loaded = load_listing_export(spark, str(export_path), str(tmp_path))
    assert_rows(
        loaded,
        [
            (1, " Orvane", 12, 40.5, True, datetime(2021, 6, 14)),
            (2, None, 0, None, None, None),
        ],
    )
    assert read_report(tmp_path, "parse_failures") == [
        {"column_name": "posted_at", "failures": 1, "example": "14.06.2021"}
    ]


def test_model_with_lowest_validation_rmse_scores_all_distinct_listings(
    spark, tmp_path
):
    scored = realty.listing_price_model(
        spark, get_test_data_dir("sf0.1"), output_dir=str(tmp_path)
    ).toPandas()
    listings = (
        pd.read_parquet(f"{get_test_data_dir('sf0.1')}/listings.parquet")
        .query("last_price > 0")
        .sort_values("row_no")
    )
    deduplicated = listings.drop_duplicates(
        ["last_price", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES], keep="last"
    )
    assert sorted(scored.row_no) == deduplicated.row_no.tolist()

    train, valid, test = (
        scored[scored.split == split] for split in ("train", "valid", "test")
    )
    assert rmse(test.last_price, test.prediction) < 0.9 * rmse(
        test.last_price, train.last_price.mean()
    )
    rmse_by_model = (
        pd.read_parquet(tmp_path / "leaderboard").set_index("model").valid_rmse
    )
    assert (
        set(scored.model) == {rmse_by_model.idxmin()}
        and rmse_by_model.idxmax() == "mean"
    )
    assert rmse_by_model.min() == pytest.approx(
        rmse(valid.last_price, valid.prediction)
    )


def test_saved_tree_rmse_matches_grid_search_result(spark, tmp_path):
    results = realty.price_grid_search(
        spark, get_test_data_dir("sf0.01"), output_dir=str(tmp_path)
    ).toPandas()
    assert results.max_depth.tolist() == list(range(1, 15))
    assert results.train_rmse.is_monotonic_decreasing
    assert results.index[results.is_best].tolist() == [results.valid_rmse.idxmin()]
    valid = pd.read_parquet(tmp_path / "valid_predictions")
    assert rmse(valid.last_price, valid.prediction) == pytest.approx(
        results.valid_rmse.min()
    )
    assert results.valid_rmse.min() < results.baseline_rmse[0]


def test_saved_model_reproduces_training_job_predictions_on_raw_listings(
    spark, rough_tables, tmp_path
):
    scored = realty.listing_price_model(spark, rough_tables, output_dir=str(tmp_path))
    rescored = realty.listing_price_scoring(
        spark, rough_tables, str(tmp_path), str(tmp_path)
    )
    assert set(to_sorted_tuples(scored, "row_no", "model", "prediction")) < set(
        to_sorted_tuples(rescored, "row_no", "model", "prediction")
    )
    (timing,) = read_report(tmp_path, "scoring_time")
    assert (
        timing["n_rows"] == len(pd.read_parquet(f"{rough_tables}/listings.parquet"))
        and timing["seconds"] > 0
    )

    listings = [
        {"row_no": n, "locality_name": "Newtown", "last_price": price}
        for n, price in enumerate([None, 0.0, 5.0])
    ]
    new_scores = realty.listing_price_scoring(
        spark, write_table(tmp_path, "listings", listings), str(tmp_path)
    ).toPandas()
    assert (
        new_scores.sort_values("row_no").is_unpriced.tolist() == [True, True, False]
        and new_scores.prediction.nunique() == 1
    )
