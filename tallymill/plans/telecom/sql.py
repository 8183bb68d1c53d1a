"""DuckDB reference queries that produce the expected results for the telecom job tests."""

from tallymill.operators.sql import correlations_sql, histogram_sql

_RECORDS = """
SELECT DISTINCT ON (record_id) *, date_trunc('month', usage_date)::DATE AS month_start,
       coalesce(CASE kind WHEN 'call' THEN ceil(duration)::DECIMAL(38, 2) WHEN 'internet' THEN mb_used ELSE 1 END, 0)
           AS quantity
FROM usage_records
"""

MONTHLY_USAGE = f"""
SELECT user_id, month_start, count(*) FILTER (kind = 'call') AS calls,
       coalesce(sum(quantity) FILTER (kind = 'call'), 0)::BIGINT AS minutes,
       count(*) FILTER (kind = 'message') AS messages,
       coalesce(ceil(sum(quantity) FILTER (kind = 'internet')), 0)::BIGINT AS mb, tariff, city
FROM ({_RECORDS}) LEFT JOIN subscribers USING (user_id) GROUP BY ALL
"""

MONTHLY_BILLING = f"""
SELECT user_id, month_start, tariff, if(tariff = 'smart', 550, 1950)::BIGINT AS fee,
       greatest(0, if(tariff = 'smart', (minutes - 500) * 3, minutes - 3000)) AS call_charge,
       greatest(0, if(tariff = 'smart', (messages - 50) * 3, messages - 1000)) AS message_charge,
       greatest(0, if(tariff = 'smart', ceil((mb - 15360) / 1024) * 200, ceil((mb - 30720) / 1024) * 150))::BIGINT
           AS data_charge,
       fee + call_charge + message_charge + data_charge AS total
FROM ({MONTHLY_USAGE}) WHERE tariff IS NOT NULL
"""

_SERVICE_USAGE = f"""
SELECT tariff, kind, ceil(sum(quantity))::DOUBLE AS v
FROM ({_RECORDS}) JOIN subscribers USING (user_id)
WHERE kind IN ('call', 'message', 'internet') GROUP BY user_id, month_start, tariff, kind
"""

PLAN_USAGE_DISPERSION = f"""
SELECT tariff, kind, count(*) AS n, avg(v) AS mean, var_samp(v) AS variance, stddev_samp(v) AS std
FROM ({_SERVICE_USAGE}) GROUP BY ALL
"""

PLAN_USAGE_HISTOGRAMS = histogram_sql(_SERVICE_USAGE, by="tariff, kind", bins=20)

USAGE_CORRELATIONS = f"""
WITH months AS (SELECT * FROM ({MONTHLY_USAGE}) WHERE tariff IS NOT NULL)
SELECT *, coalesce(max(abs(r)) OVER (PARTITION BY column_b) > 0.9, false) AS b_dropped
FROM ({correlations_sql("months", ["calls", "minutes", "messages", "mb"])})
"""

USAGE_WITH_MONTH_TOTALS = f"""
SELECT record_id, user_id, kind, usage_date, quantity,
       count(*) OVER service_month AS month_records, sum(quantity) OVER service_month AS month_quantity
FROM ({_RECORDS}) WINDOW service_month AS (PARTITION BY user_id, kind, month_start)
"""

IDLE_SUBSCRIBERS = """
SELECT user_id, service, tariff, reg_date
FROM (SELECT *, unnest(['call', 'message', 'internet', 'any']) AS service FROM subscribers) s
WHERE NOT EXISTS (SELECT 1 FROM usage_records r WHERE r.user_id = s.user_id AND s.service IN (r.kind, 'any'))
"""

EMPTY_SESSION_SHARE = f"""
SELECT user_id, count(record_id) AS sessions, count(*) FILTER (mb_used < 0.1) AS empty_sessions,
       coalesce(100 * empty_sessions / nullif(sessions, 0), 0) AS empty_pct
FROM subscribers LEFT JOIN (SELECT * FROM ({_RECORDS}) WHERE kind = 'internet') USING (user_id) GROUP BY user_id
"""

USAGE_ORDER_CHECK = f"""
SELECT user_id, count(*) AS n_records, count(*) FILTER (usage_date < previous) AS steps_back,
       steps_back = 0 AS is_monotonic
FROM (SELECT *, lag(usage_date) OVER (PARTITION BY user_id ORDER BY record_id) AS previous FROM ({_RECORDS}))
GROUP BY user_id
"""
