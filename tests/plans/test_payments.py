from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallymill.plans import payments
from tallymill.plans.payments.sheets import load_transfer_sheets
from tests.support import assert_rows, read_report, to_sorted_tuples, write_table

SIGNUP_DATE = date(2022, 6, 1)


@pytest.fixture
def bank(tmp_path):
    holders = [
        {
            "row_no": row_no,
            "customer_id": customer_id,
            "current_address_country": "UK",
            "customer_since_date": SIGNUP_DATE,
        }
        for row_no, customer_id in enumerate([1, 2, 2])
    ]
    transfers = [
        (10, 1, Decimal("7.25"), "EUR --> USD", SIGNUP_DATE),
        (11, 1, Decimal(-5), "EUR --> EUR", SIGNUP_DATE),
        (11, 1, Decimal(10), "EUR --> EUR", SIGNUP_DATE),
        (12, 1, None, None, SIGNUP_DATE),
        (13, 2, Decimal(1), "EUR --> USD", None),
        (14, 1, Decimal(1), "EUR --> USD", date(2022, 5, 31)),
    ]
    columns = [
        "transaction_id",
        "customer_id",
        "amount_gbp",
        "currency_route",
        "transaction_date",
    ]
    write_table(tmp_path, "account_holders", holders)
    return write_table(
        tmp_path, "transfers", [dict(zip(columns, transfer)) for transfer in transfers]
    )


def test_every_transfer_is_accepted_or_quarantined_once(spark, bank, tmp_path):
    for _ in range(2):
        quarantined = payments.transfer_quarantine(spark, bank, str(tmp_path / "out"))
    assert to_sorted_tuples(
        quarantined,
        "transaction_id",
        "reused_id",
        "bad_amount",
        "no_holder",
        "bad_date",
    ) == [
        (11, True, False, False, False),
        (11, True, True, False, False),
        (12, False, True, False, False),
        (13, False, False, True, False),
        (14, False, False, False, True),
    ]
    accepted = pq.read_table(tmp_path / "out" / "accepted")
    assert to_sorted_tuples(
        accepted, "transaction_id", "current_address_country", "customer_type"
    ) == [(10, "UK", "Unknown")]


def test_volume_report_applies_period_and_currency_and_reports_exclusions(
    spark, bank, tmp_path
):
    report = payments.regulatory_volume_report(
        spark, bank, SIGNUP_DATE, SIGNUP_DATE, "EUR", ["UK"], str(tmp_path)
    )
    assert to_sorted_tuples(
        report, "basis", "route_class", "n_transfers", "volume_gbp"
    ) == [
        ("raw", "cross", 1, Decimal("7.25")),
        ("raw", "other", 1, 0),
        ("raw", "same", 2, 5),
        ("validated", "cross", 1, Decimal("7.25")),
        ("validated", "other", 0, 0),
        ("validated", "same", 0, 0),
    ]
    exclusions = [
        (row["dropped"], row["remaining"])
        for row in read_report(tmp_path, "exclusions")
    ]
    assert exclusions == [(2, 4), (1, 3), (1, 2), (1, 1)]
    assert to_sorted_tuples(pq.read_table(tmp_path / "repeated_customer_ids")) == [
        (2, 2)
    ]
    assert to_sorted_tuples(pq.read_table(tmp_path / "repeated_transaction_ids")) == [
        (11, 2)
    ]


def test_transfer_sheet_load_reports_skipped_line_count(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(
        "Transfers\n,Transaction Id,Customer_Id ,Amount_GBP,Currency_Route ,Transaction Date,Notes\n"
        ",1,2,0.10, gbp --> eur ,2022-06-01,checked\n,End\n"
    )
    loaded = load_transfer_sheets(spark, str(csv_path), str(tmp_path))
    assert_rows(loaded, [(1, 2, Decimal("0.10"), " gbp --> eur ", SIGNUP_DATE)])
    assert read_report(tmp_path, "skipped_lines") == [
        {"n_lines": 4, "skipped_lines": 3}
    ]
