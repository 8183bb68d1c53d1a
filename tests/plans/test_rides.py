import pandas as pd
import pytest

from tallymill.plans import profiling, rides
from tallymill.plans.rides import sql
from tests.support import (
    assert_rows,
    get_physical_plan,
    read_report,
    run_sql,
    get_test_data_dir,
    write_table,
)


def test_ride_features_push_down_filters_and_prune_columns(spark):
    plan = get_physical_plan(rides.ride_features(spark, get_test_data_dir("sf0.001")))
    assert (
        "EqualTo(prediction_price_type,upfront)" in plan and "device_name" not in plan
    )


def test_accuracy_report_row_counts_reconcile_with_source(
    spark, rough_tables, tmp_path
):
    rides.ride_price_accuracy(spark, rough_tables, str(tmp_path))
    valid_rides = run_sql(sql.RIDE_FEATURES, rough_tables).to_pandas()
    stages = read_report(tmp_path, "dropped_tickets")
    assert stages[-1]["remaining"] == len(valid_rides)
    tickets = pd.read_parquet(f"{rough_tables}/rides.parquet")
    assert sum(stage["dropped"] for stage in stages) + len(valid_rides) == len(tickets)
    outliers = valid_rides[
        (valid_rides.distance_diff > 200) | (valid_rides.duration_diff > 200)
    ]
    assert sorted(pd.read_parquet(tmp_path / "far_off_rides").order_id_new) == sorted(
        outliers.order_id_new
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    tickets = pd.read_parquet(f"{get_test_data_dir('sf0.1')}/rides.parquet")
    estimates = rides.approx_ride_quantiles(spark, get_test_data_dir("sf0.1")).collect()
    assert len(estimates) == 12
    for measure, pct, n, estimate in estimates:
        non_null = tickets[measure].dropna()
        assert n == len(non_null)
        assert (
            (non_null < estimate).mean() - 0.001
            <= pct / 100
            <= (non_null <= estimate).mean() + 0.001
        )


def test_quantile_sketches_and_samples_are_exact_for_small_tables(spark, tmp_path):
    distances = [None, 4.0, 0.0, 4.0, -1.0]
    data_dir = write_table(
        tmp_path,
        "rides",
        [{"ticket_id_new": i, "distance": x} for i, x in enumerate(distances)],
    )
    expected = [
        ("distance", pct, 4, x)
        for pct, x in {25: -1.0, 50: 0.0, 75: 4.0, 99: 4.0}.items()
    ]
    assert_rows(rides.approx_ride_quantiles(spark, data_dir), expected)
    assert_rows(
        profiling.exact_random_sample(spark, data_dir).select("ticket_id_new"),
        zip(range(5)),
    )


def test_random_sample_has_exact_size_and_no_id_bias(spark):
    tickets = pd.read_parquet(f"{get_test_data_dir('sf0.1')}/rides.parquet")
    sample = profiling.exact_random_sample(spark, get_test_data_dir("sf0.1")).toPandas()
    assert sorted(sample.draw_no) == list(range(1, 1001))
    assert sample.merge(tickets).ticket_id_new.nunique() == 1000
    assert (
        sample.ticket_id_new < tickets.ticket_id_new.median()
    ).mean() == pytest.approx(0.5, abs=0.06)


def test_ride_miss_model_beats_majority_class_baseline(spark, tmp_path):
    scored = rides.ride_miss_model(
        spark, get_test_data_dir("sf0.1"), output_dir=str(tmp_path)
    ).toPandas()
    test = scored[scored.split == "test"]
    accuracy = (test.prediction == test.price_check).mean()
    assert accuracy > (test.price_check == 0).mean() + 0.03
    assert scored.groupby("split").price_check.mean().std() < 0.001
    assert read_report(tmp_path, "test_accuracy") == [
        {
            "test_accuracy": pytest.approx(accuracy),
            "random_accuracy": pytest.approx(0.5, abs=0.03),
        }
    ]
    assert pd.read_parquet(
        tmp_path / "feature_importance"
    ).importance.sum() == pytest.approx(1)
