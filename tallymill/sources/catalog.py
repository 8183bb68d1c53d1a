"""Source table schemas and readers for a directory of Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.temporal import in_time_range
from tallymill.sources.row_groups import period_filter_options

SCHEMAS = {
    "feed_actions": """
        user_id bigint, post_id bigint, action string, event_time timestamp_ntz,
        gender int, age int, os string, source string, city string, genre string""",
    "message_actions": """
        user_id bigint, receiver_id bigint, event_time timestamp_ntz,
        gender int, age int, os string, source string, city string""",
    "account_holders": """
        row_no bigint, customer_id bigint, surname string, customer_type string, current_address_country string,
        customer_since_date date, credit_score int, gender string, age int, tenure int, balance double,
        num_of_products int, has_cr_card int, is_active_member int, estimated_salary double, exited int""",
    "transfers": """
        transaction_id bigint, customer_id bigint, amount_gbp decimal(14,2), currency_route string,
        transaction_date date""",
    "subscribers": """
        user_id bigint, first_name string, last_name string, age int, city string, tariff string,
        reg_date date, churn_date date""",
    "usage_records": """
        record_id bigint, user_id bigint, kind string, usage_date date, duration double, mb_used decimal(10,2)""",
    "rides": """
        ticket_id_new bigint, order_id_new bigint, order_try_id_new bigint, calc_created timestamp_ntz,
        pickup_zone bigint, metered_price double, upfront_price double, distance double, duration double,
        predicted_distance double, predicted_duration double, gps_confidence int, eu_indicator int,
        dest_change_number int, entered_by string, prediction_price_type string, change_reason_pricing string,
        fraud_score double, b_state string, device_token string, device_name string, overpaid_ride_ticket int""",
    "borrowers": """
        row_no bigint, children int, days_employed double, dob_years int, education string, education_id int,
        family_status string, family_status_id int, gender string, income_type string, debt int,
        total_income double, purpose string""",
    "listings": """
        row_no bigint, first_day_exposition string, last_price double, total_area double, living_area double,
        kitchen_area double, ceiling_height double, rooms int, floor_no int, floors_total int, balcony int,
        total_images int, is_apartment boolean, locality_name string, city_centers_nearest double,
        parks_around3000 int, parks_nearest double, ponds_nearest double, days_exposition double""",
    "game_releases": """
        row_no bigint, title string, platform string, year_of_release int, genre string,
        na_sales decimal(8,2), eu_sales decimal(8,2), jp_sales decimal(8,2), other_sales decimal(8,2),
        critic_score double, user_score string, rating string""",
    "ladle_log": """
        batch_id bigint, record_type string, event_time timestamp_ntz, end_time timestamp_ntz,
        active_power double, reactive_power double, gas double, temperature double,
        amounts array<double>, feed_times array<timestamp_ntz>""",
    "flotation_readings": """
        line_id bigint, measured_at timestamp_ntz, sample_set string,
        rougher_input_feed_au double, rougher_input_feed_ag double, rougher_input_feed_pb double,
        rougher_input_feed_sol double, rougher_input_feed_rate double, rougher_input_feed_size double,
        rougher_input_sulfate double, rougher_input_xanthate double, rougher_state_air double,
        rougher_state_level double, primary_cleaner_input_depressant double, primary_cleaner_state_air double,
        secondary_cleaner_state_air double,
        rougher_output_concentrate_au double, rougher_output_concentrate_ag double,
        rougher_output_concentrate_pb double, rougher_output_concentrate_sol double,
        rougher_output_tail_au double, rougher_output_recovery double,
        primary_cleaner_output_concentrate_au double, primary_cleaner_output_concentrate_ag double,
        primary_cleaner_output_concentrate_pb double, primary_cleaner_output_concentrate_sol double,
        final_output_concentrate_au double, final_output_concentrate_ag double,
        final_output_concentrate_pb double, final_output_concentrate_sol double,
        final_output_tail_au double, final_output_recovery double""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "face_photos": "photo_id bigint, content binary",
    "face_labels": "photo_id bigint, real_age int",
}

# Event logs may be partitioned by day, with directories such as ``event_date=2024-04-30``.
DAY_PARTITION = "event_date"


def _scan(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return _scan(spark, data_dir, table_name).drop(DAY_PARTITION)


def read_period(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start: date,
    end: date | datetime,
) -> DataFrame:
    """Read events in ``[start, end)``, pruning partitions and row groups outside that range."""
    events = _scan(
        spark,
        data_dir,
        table_name,
        **period_filter_options(spark, "event_time", start, end),
    )
    if DAY_PARTITION in events.columns:
        events = events.where(in_time_range(DAY_PARTITION, start, end))
    return events.where(in_time_range("event_time", start, end)).drop(DAY_PARTITION)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, max_bytes_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxBytesPerTrigger=max_bytes_per_batch,
        recursiveFileLookup=True,
        # By default Spark ignores files modified over a week before the newest one, which could skip backfill data.
        maxFileAge="36500d",
    )
    # The file source requires a directory or a glob. A glob matching only this table also works for a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def read_query(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    args: Mapping[str, Any] | None = None,
    period: tuple[date, date | datetime] | None = None,
) -> DataFrame:
    """Run Spark SQL with table placeholders such as ``{feed_actions}`` and named parameters such as ``:day``.

    If ``period`` is set, the tables must be event logs and are read with :func:`read_period`.
    """

    def read_source(name: str) -> DataFrame:
        return (
            read_period(spark, data_dir, name, *period)
            if period
            else read_table(spark, data_dir, name)
        )

    tables = {
        name: read_source(name)
        for name in set(re.findall(r"\{(\w+)\}", sql)) & set(SCHEMAS)
    }
    return spark.sql(sql, args=dict(args or {}), **tables)


def lookup_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Arrow gives Spark accurate size stats and avoids a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
