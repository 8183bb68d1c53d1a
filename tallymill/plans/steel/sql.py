"""DuckDB reference queries that produce the expected results for the steel job tests."""

from tallymill.operators.sql import box_stats_sql, histogram_sql

_READINGS = """
SELECT batch_id, count(*) AS readings, first(temperature ORDER BY event_time, temperature) AS first_temperature,
       last(temperature ORDER BY event_time, temperature) AS last_temperature
FROM (SELECT DISTINCT * FROM ladle_log)
WHERE record_type = 'temp' AND temperature IS NOT NULL AND event_time IS NOT NULL GROUP BY batch_id
"""

LADLE_FAULTY_BATCHES = f"""
SELECT batch_id, count(*) FILTER (record_type = 'arc' AND reactive_power < 0) > 0 AS negative_reactive,
       count(*) FILTER (record_type = 'arc' AND active_power > 3.5) > 0 AS excess_active,
       count(*) FILTER (record_type = 'gas' AND gas > 60) > 0 AS excess_gas,
       count(*) FILTER (first_temperature < 1500 OR last_temperature < 1500) > 0 AS too_cold, count(*) AS n_rows
FROM ladle_log LEFT JOIN ({_READINGS}) USING (batch_id) GROUP BY batch_id
HAVING negative_reactive OR excess_active OR excess_gas OR too_cold
"""


def _additives_join_sql(record_type: str, n_materials: int, left_out: int) -> str:
    feature_sums = ", ".join(
        f"sum(amounts[{i}]) AS {record_type}_{i}"
        for i in range(1, n_materials + 1)
        if i != left_out
    )
    all_sums = ", ".join(f"sum(amounts[{i}])" for i in range(1, n_materials + 1))
    return f"""
        JOIN (SELECT batch_id, {feature_sums}, list_count([{all_sums}])::INT AS {record_type}_count
              FROM records WHERE record_type = '{record_type}' GROUP BY batch_id) USING (batch_id)
        JOIN (SELECT batch_id, epoch(max(list_max(feed_times)) - min(list_min(feed_times))) AS {record_type}_seconds
              FROM records WHERE record_type = '{record_type}_time' GROUP BY batch_id) USING (batch_id)"""


LADLE_BATCH_FEATURES = f"""
WITH records AS (SELECT DISTINCT * FROM ladle_log)
SELECT * FROM (
    SELECT batch_id, count(*) AS heats, sum(epoch(end_time - event_time)) AS heat_seconds,
           avg(r.active_power) AS active_power, avg(r.reactive_power) AS reactive_power,
           avg(r.reactive_power) / nullif(avg(r.active_power), 0) AS power_ratio
    FROM records r WHERE record_type = 'arc' GROUP BY batch_id)
JOIN (SELECT batch_id, sum(gas) AS gas FROM records WHERE record_type = 'gas' GROUP BY batch_id) USING (batch_id)
{_additives_join_sql("bulk", 15, left_out=8)}
{_additives_join_sql("wire", 9, left_out=5)}
JOIN ({_READINGS}) USING (batch_id)
WHERE readings >= 2 AND batch_id NOT IN (SELECT batch_id FROM ({LADLE_FAULTY_BATCHES}))
"""

_AMOUNTS = """
SELECT batch_id, record_type, generate_subscripts(amounts, 1)::INT AS material, unnest(amounts) AS v
FROM ladle_log WHERE record_type IN ('bulk', 'wire')
"""

ADDITIVE_HISTOGRAMS = histogram_sql(_AMOUNTS, by="record_type, material", bins=50)

ADDITIVE_USAGE = f"""
SELECT record_type, material, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT batch_id) FILTER (v IS NOT NULL) AS used_in, used_in / n_batches AS share,
       share < 0.001 AS is_rare
FROM ({_AMOUNTS}) GROUP BY 1, 2
"""

LADLE_MEASUREMENT_SPREAD = box_stats_sql(
    """SELECT 'active_power' AS measure, active_power AS v FROM ladle_log WHERE record_type = 'arc'
       UNION ALL SELECT 'reactive_power', reactive_power FROM ladle_log WHERE record_type = 'arc'
       UNION ALL SELECT 'gas', gas FROM ladle_log WHERE record_type = 'gas'
       UNION ALL SELECT 'temperature', temperature FROM ladle_log WHERE record_type = 'temp'""",
    by="measure",
)
