"""Reference DuckDB queries that define the expected results of the flotation jobs in tests."""

from tallymill.operators.sql import correlations_sql, describe_sql
from tallymill.plans.gold.readings import PROCESS_FEATURES, STAGE_PREFIXES

_FORWARD_FILL_COLUMNS = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER so_far AS {name}"
    for name in PROCESS_FEATURES
)

SENSOR_FORWARD_FILL = f"""
SELECT line_id, measured_at, {_FORWARD_FILL_COLUMNS} FROM flotation_readings
WINDOW so_far AS (PARTITION BY line_id ORDER BY measured_at ROWS UNBOUNDED PRECEDING)
"""

RECOVERY_RECONCILIATION = """
SELECT line_id, sample_set, count(*) AS n_rows, count(gap) AS n_compared, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM (SELECT line_id, sample_set, rougher_output_concentrate_au AS c, rougher_input_feed_au AS f,
             rougher_output_tail_au AS t,
             abs(100 * c * (f - t) / nullif(f * (c - t), 0) - rougher_output_recovery) AS gap
      FROM flotation_readings)
GROUP BY ALL
"""

_ASSAYS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, [{prefix}au, {prefix}ag, {prefix}pb, {prefix}sol] AS assays FROM flotation_readings"
    for stage, prefix in STAGE_PREFIXES.items()
)

STAGE_CONCENTRATIONS = f"""
SELECT stage, substance, count(x) AS n, avg(x) AS mean, count(*) FILTER (x <= 1) AS near_zero
FROM (SELECT stage, unnest(['au', 'ag', 'pb', 'sol', 'total']) AS substance,
             unnest(list_append(assays, coalesce(list_sum(assays), 0))) AS x FROM ({_ASSAYS}))
GROUP BY ALL
"""

CORRELATED_FEATURE_PRUNING = f"""
SELECT *, coalesce(max(abs(r)) OVER (PARTITION BY column_b) > 0.9, false) AS b_dropped
FROM ({correlations_sql("flotation_readings", PROCESS_FEATURES)})
"""

SAMPLE_SET_COMPARISON = describe_sql(
    """SELECT * FROM flotation_readings
       UNPIVOT (v FOR measure IN (rougher_input_feed_size, rougher_input_feed_au, final_output_recovery))""",
    by="measure, sample_set",
)
