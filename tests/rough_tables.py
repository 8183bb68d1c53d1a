"""Generate dirty test data by corrupting the source tables while preserving their few guaranteed constraints."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallymill.sources.catalog import SCHEMAS
from tests.support import write_table

NON_NULL_COLUMNS = {
    "feed_actions": "user_id post_id action event_time",
    "message_actions": "user_id receiver_id event_time",
    "account_holders": "row_no customer_id",
    "transfers": "transaction_id customer_id",
    "subscribers": "user_id tariff reg_date",
    "usage_records": "record_id user_id kind usage_date",
    "rides": "ticket_id_new order_id_new calc_created pickup_zone",
    "borrowers": "row_no debt",
    "listings": "row_no",
    "game_releases": "row_no platform na_sales eu_sales jp_sales other_sales",
    "ladle_log": "batch_id record_type",
    "flotation_readings": "line_id measured_at sample_set",
    "documents": "doc_id",
    "pages": "page_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "face_photos": "photo_id",
    "face_labels": "photo_id",
}
SKEWED_KEY_COLUMNS = {
    "feed_actions": "user_id",
    "message_actions": "receiver_id",
    "transfers": "customer_id",
    "usage_records": "user_id",
    "rides": "pickup_zone",
    "game_releases": "title",
}
TABLES_WITH_EXACT_DUPLICATES = (
    "feed_actions",
    "message_actions",
    "transfers",
    "usage_records",
    "ladle_log",
)
TABLES_WITH_REKEYED_DUPLICATES = (
    "account_holders",
    "rides",
    "borrowers",
    "listings",
    "game_releases",
    "documents",
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    "unknown",
    "other",
    'say "hi",\tthen \\ go',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    '\0 "nul"',
    "7.5\n",
    "2021-02-30T00:00:00",
    "Ünïcode \N{KELVIN SIGN}elvin 𝒳 ｚ",
]


def _make_edge_case_value(value, column: str, rng: random.Random):
    if isinstance(value, str):
        return rng.choice(EDGE_CASE_STRINGS)
    if isinstance(value, list):
        return rng.choice([[], value[:3], value + value, [None] * len(value)])
    if type(value) in (int, float, Decimal) and not column.endswith(
        ("_id", "_new", "_no")
    ):
        return rng.choice([value * 0, -value or value, value * 2])
    return value


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Write a dirty copy of each source table, split across two Parquet files."""
    rng = random.Random(7)
    for name in SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        if name == "usage_records":
            # Rows sharing a record_id must stay identical, so deduplicate first and add duplicates after corruption.
            rows = list({row["record_id"]: row for row in rows}.values())
        first_row = dict(rows[0])
        for row in rows:
            for column in row:
                random_value = rng.random()
                if random_value < 0.03 and column not in NON_NULL_COLUMNS[name].split():
                    row[column] = None
                elif random_value > (0.99 if name == "ladle_log" else 0.95):
                    row[column] = _make_edge_case_value(row[column], column, rng)
            if name in SKEWED_KEY_COLUMNS and rng.random() < 1 / 3:
                row[SKEWED_KEY_COLUMNS[name]] = first_row[SKEWED_KEY_COLUMNS[name]]
        duplicates = rng.choices(rows, k=len(rows) // 10) + [rows[1]] * 30
        if name in TABLES_WITH_EXACT_DUPLICATES:
            rows += duplicates
        elif name in TABLES_WITH_REKEYED_DUPLICATES:
            rows += [
                {**row, next(iter(row)): 10**9 + index}
                for index, row in enumerate(duplicates)
            ]
        rng.shuffle(rows)
        write_table(target_dir, name, rows[::2])
        write_table(target_dir, name, rows[1::2])
    return str(target_dir)
