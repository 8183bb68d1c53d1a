"""Test that the ML jobs recover a known signal from small synthetic tables that include invalid and duplicate rows."""

import random
from datetime import date, datetime, timedelta

import pytest

from tallymill.learning import features
from tallymill.learning.models import fit
from tallymill.plans import churn, realty, rides, telecom
from tests.support import write_table

START_TIME = datetime(2024, 1, 1)


@pytest.fixture
def draw():
    return random.Random(12)


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


@pytest.fixture
def elderly_leavers(spark, tmp_path):
    customers = [
        {"age": age, "exited": int(age > 60), "tenure": 3}
        for age in [20, 30, 40, 70] * 100
    ]
    dirty_rows = [
        {"age": 70, "exited": None, "tenure": 3},
        {"age": 20, "exited": 2, "tenure": 3},
        {"age": 20, "exited": 1},
    ]
    rows = [
        {"row_no": i, "customer_id": 1, **row}
        for i, row in enumerate(customers + dirty_rows * 10)
    ]
    return write_table(tmp_path, "account_holders", rows)


def test_all_churn_variants_achieve_perfect_auc(spark, elderly_leavers):
    leaderboard = churn.churn_rebalancing_comparison(spark, elderly_leavers).toPandas()
    assert leaderboard.auc.tolist() == pytest.approx([1] * 12)


def test_churn_roc_curve_includes_perfect_classification_point(spark, elderly_leavers):
    assert (
        not churn.churn_roc_curve(spark, elderly_leavers)
        .where("tpr = 1 AND fpr = 0")
        .isEmpty()
    )


def test_low_gps_confidence_predicts_price_mismatches(spark, tmp_path, draw):
    def make_ticket(ticket_id, order_id):
        return {
            "ticket_id_new": ticket_id,
            "order_id_new": order_id,
            "order_try_id_new": order_id,
            "calc_created": hours_after_start(draw.randrange(200)),
            "prediction_price_type": "upfront",
            "dest_change_number": 1,
            "gps_confidence": int(order_id % 4 > 0),
            "metered_price": 10.0,
            "upfront_price": 10.0 if order_id % 4 else draw.choice([None, 0.0, 20.0]),
        }

    data_dir = write_table(
        tmp_path,
        "rides",
        [make_ticket(ticket_id, ticket_id % 120) for ticket_id in range(150)],
    )
    scored = rides.ride_miss_model(spark, data_dir).toPandas()
    assert len(scored) == 120 and (scored.prediction == scored.price_check).all()


def test_recommends_ultra_plan_for_high_call_volume(spark, tmp_path):
    tariffs = ["smart", "smart", "ultra", "Ultra"] * 20
    write_table(
        tmp_path,
        "subscribers",
        [{"user_id": user, "tariff": tariff} for user, tariff in enumerate(tariffs)],
    )
    caller_ids = [user for user in range(90) for _ in range(20 if user % 4 == 2 else 2)]
    calls = [
        {"record_id": i, "user_id": u, "kind": "call", "usage_date": date(2024, 1, 9)}
        for i, u in enumerate(caller_ids)
    ]
    scored = telecom.plan_recommendation(
        spark, write_table(tmp_path, "usage_records", calls + calls[:1] * 30)
    ).toPandas()
    assert len(scored) == 60 and (scored.prediction == scored.is_ultra).all()
    assert set(scored.model) == {"tree"}


def test_grid_search_selects_hyperparameters_that_fit_rare_expensive_listings(
    spark, tmp_path
):
    room_counts = ([2] + [1] * 19) * 20
    listings = [
        {"row_no": i, "floor_no": i, "rooms": rooms, "last_price": 1e6 * rooms}
        for i, rooms in enumerate(room_counts)
    ]
    param_grid = {"minInstancesPerNode": [100, 2], "minInfoGain": [1e15, 0.0]}
    results = realty.price_grid_search(
        spark, write_table(tmp_path, "listings", listings), [1, 2], param_grid
    )
    assert results.count() == 8 and tuple(results.where("is_best").first())[:3] == (
        1,
        2,
        0.0,
    )


def test_grid_search_selects_shallowest_tree_with_zero_rmse(spark, tmp_path):
    listings = [
        {
            "row_no": i,
            "floor_no": i,
            "rooms": i % 4,
            "last_price": 1e6 * (1 + i % 4),
            "locality_name": f"place {i}",
        }
        for i in range(200)
    ]
    dirty_rows = [
        {"row_no": -1, "rooms": 3, "last_price": 0.0},
        {"row_no": -2},
        {**listings[0], "row_no": -3},
    ]
    results = realty.price_grid_search(
        spark, write_table(tmp_path, "listings", listings + dirty_rows), [5, 1, 2, 3]
    ).toPandas()
    assert results.max_depth[results.is_best].tolist() == [2]
    assert (results.valid_rmse > 0).tolist() == [True, False, False, False]


@pytest.fixture
def gas_driven_temperature(spark, tmp_path):
    def make_batch(batch_id):
        gas = 10.0 * (batch_id % 2)
        records = [
            {"record_type": "gas", "gas": gas},
            {
                "record_type": "temp",
                "event_time": hours_after_start(0),
                "temperature": 1550.0,
            },
            {
                "record_type": "temp",
                "event_time": hours_after_start(1),
                "temperature": 1560 + gas,
            },
            {"record_type": "temp", "event_time": hours_after_start(2)},
            *(
                {"record_type": record_type}
                for record_type in ("arc", "bulk", "bulk_time", "wire", "wire_time")
            ),
        ]
        return [{"batch_id": batch_id, **record} for record in records]

    records = [record for batch_id in range(200) for record in make_batch(batch_id)]
    return write_table(
        tmp_path, "ladle_log", records + records[:40] + make_batch(-1)[:3]
    )
