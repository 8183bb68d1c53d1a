"""DuckDB reference queries used by the tests to verify the profiling jobs."""

from itertools import permutations

from tallymill.operators.sql import describe_sql
from tallymill.plans.profiling.tables import (
    LISTING_COLUMNS_WITH_NULLS,
    MANUALLY_MAINTAINED_TABLES,
    RIDE_CATEGORIES,
)

NUMERIC_PROFILE = describe_sql(
    """SELECT *
       FROM (SELECT COLUMNS(* EXCLUDE (row_no, first_day_exposition, is_apartment, locality_name))::DOUBLE
             FROM listings)
       UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))""",
    by="column_name",
)

_RIDE_CELLS = """
SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM rides) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
"""

COLUMN_ROLES = """
SELECT column_name, n_rows, n_rows - filled AS n_nulls,
       n_nulls / nullif(n_rows, 0) AS null_share, n_distinct,
       CASE WHEN n_distinct = 0 THEN 'empty' WHEN n_distinct = 1 THEN 'constant'
            WHEN 10 * filled < n_rows THEN 'sparse' WHEN n_distinct = 2 THEN 'binary' ELSE 'regular' END AS role
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM rides)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
JOIN (FROM (SELECT count(DISTINCT COLUMNS(*)) FROM rides) UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*))))
    USING (column_name)
"""

CATEGORY_FREQUENCIES = f"""
SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1 AS is_top
FROM (SELECT column_name, value, count(*) AS n FROM ({_RIDE_CELLS})
      WHERE value IS NOT NULL AND column_name IN {RIDE_CATEGORIES} GROUP BY ALL)
"""

CO_MISSING_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS missing_a, count(*) - count({b}) AS missing_both,
               missing_both / nullif(missing_a, 0) AS share, coalesce(share = 1, false) AS implies
        FROM listings WHERE {a} IS NULL"""
    for a, b in permutations(LISTING_COLUMNS_WITH_NULLS, 2)
)

DUPLICATE_REPORT = " UNION ALL ".join(
    f"""SELECT '{check_name}' AS subject, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
               count(*) FILTER (copies > 1) AS repeated_groups,
               coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS rows_in_repeats,
               n_rows - n_distinct AS surplus_rows
        FROM (SELECT {key_expr}, count(*) AS copies FROM {table} GROUP BY ALL)"""
    for check_name, table, key_expr in [
        ("feed_rows", "feed_actions", "*"),
        ("transaction_ids", "transfers", "transaction_id"),
        ("customer_ids", "account_holders", "customer_id"),
        ("ride_orders", "rides", "order_id_new"),
        ("listing_rows", "listings", "* EXCLUDE (row_no)"),
    ]
)

MISSING_VALUE_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, count(*) AS n_rows, count(*) FILTER (gap) AS n_nulls,
               n_nulls / n_rows AS null_share
        FROM (SELECT COLUMNS(*) IS NULL FROM {table}) UNPIVOT (gap FOR column_name IN (COLUMNS(*))) GROUP BY 2"""
    for table in MANUALLY_MAINTAINED_TABLES
)

TEXT_PROFILE = """
SELECT column_name, sum(copies)::BIGINT AS n, count(*) AS n_distinct, first(value ORDER BY copies DESC, value) AS top,
       max(copies) AS top_count, min(value) AS first_value, max(value) AS last_value, max(len(value))::INT AS max_length
FROM (SELECT column_name, value, count(*) AS copies
      FROM (SELECT surname, customer_type, current_address_country, customer_since_date::VARCHAR AS customer_since_date,
                   gender FROM account_holders)
           UNPIVOT (value FOR column_name IN (COLUMNS(*)))
      GROUP BY ALL)
GROUP BY column_name
"""
