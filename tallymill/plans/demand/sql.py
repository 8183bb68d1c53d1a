"""Reference DuckDB queries that define the expected results of the demand jobs in tests."""

HOURLY_ORDERS = """
WITH counted AS (
    SELECT pickup_zone, date_trunc('hour', calc_created) AS hour_start, count(DISTINCT order_id_new) AS n
    FROM rides GROUP BY ALL),
spine AS (
    SELECT pickup_zone, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counted GROUP BY pickup_zone)
SELECT pickup_zone, hour_start, coalesce(n, 0) AS n_orders,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY hour_start) AS step,
       count(*) OVER (PARTITION BY pickup_zone) AS n_hours
FROM spine LEFT JOIN counted USING (pickup_zone, hour_start)
"""

HOURLY_ORDER_SERIES = f"""
SELECT pickup_zone, hour_start, n_orders,
       n_orders - lag(n_orders, 1, 0) OVER (PARTITION BY pickup_zone ORDER BY hour_start) AS difference,
       if(step >= 15, avg(n_orders) OVER recent, NULL) AS rolling_mean,
       if(step >= 15, stddev_samp(n_orders) OVER recent, NULL) AS rolling_std
FROM ({HOURLY_ORDERS}) WINDOW recent AS (PARTITION BY pickup_zone ORDER BY hour_start ROWS 14 PRECEDING)
"""

SEASONAL_DECOMPOSITION = f"""
WITH trends AS (
    SELECT *, hour(hour_start) AS clock,
           CASE WHEN step BETWEEN 13 AND n_hours - 12 THEN
               (sum(n_orders) OVER (in_zone ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
                + sum(n_orders) OVER (in_zone ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)) / 48 END AS trend
    FROM ({HOURLY_ORDERS}) WHERE n_hours >= 48 WINDOW in_zone AS (PARTITION BY pickup_zone ORDER BY hour_start)),
pattern AS (
    SELECT pickup_zone, clock, avg(n_orders - trend) - avg(avg(n_orders - trend)) OVER (PARTITION BY pickup_zone)
           AS seasonal
    FROM trends GROUP BY pickup_zone, clock)
SELECT pickup_zone, hour_start, n_orders, trend, seasonal, n_orders - trend - seasonal AS residual
FROM trends JOIN pattern USING (pickup_zone, clock)
"""

_LAGS = ", ".join(f"lag(n_orders, {k}) OVER in_zone AS lag_{k}" for k in range(1, 33))

FORECAST_FEATURES = f"""
SELECT pickup_zone, hour_start, n_orders, day(hour_start)::INT AS day_of_month, month(hour_start)::INT AS month_of_year,
       hour(hour_start)::INT AS hour_of_day, (isodow(hour_start) - 1)::INT AS day_of_week, {_LAGS},
       avg(n_orders) OVER (in_zone ROWS BETWEEN 32 PRECEDING AND 1 PRECEDING) AS rolling_mean,
       CASE WHEN step <= last_train THEN 'train' WHEN step <= last_train + (n_hours - last_train) // 2 THEN 'valid'
            ELSE 'test' END AS split
FROM (SELECT *, 32 + floor(0.8 * (n_hours - 32))::BIGINT AS last_train FROM ({HOURLY_ORDERS}))
WINDOW in_zone AS (PARTITION BY pickup_zone ORDER BY hour_start)
QUALIFY step > 32
"""
