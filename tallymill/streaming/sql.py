"""DuckDB reference queries for the final output of each streaming job, used as expected results in tests."""

from tallymill.plans.app.sql import (
    ALERT_BAND_CTES,
    DAILY_SLICES,
    INTERVAL_METRICS,
    PRODUCT_USER_DAYS,
)

STREAM_DAILY_SLICES = DAILY_SLICES

STREAM_INTERVAL_METRICS = f"""
SELECT product, bucket_start, strftime(bucket_start, '%H:%M') AS hm, users, views, likes, ctr, messages_sent
FROM ({INTERVAL_METRICS}) QUALIFY bucket_start < max(bucket_start) OVER (PARTITION BY product)
"""

STREAM_METRIC_ALERTS = f"""
WITH buckets AS ({STREAM_INTERVAL_METRICS}), {ALERT_BAND_CTES}
SELECT product, metric, bucket_start, value, low, up, deviation FROM bands WHERE is_alert
"""

STREAM_USER_FIRST_SEEN = f"""
SELECT product, user_id, min(event_date) AS first_day, max(event_date) AS last_day, count(*) AS active_days
FROM ({PRODUCT_USER_DAYS}) GROUP BY ALL
"""

STREAM_LIVE_METRICS = f"""
SELECT * FROM ({INTERVAL_METRICS})
WHERE bucket_start + INTERVAL 15 MINUTE + INTERVAL 72 HOUR <= if(
    product = 'feed', (SELECT max(event_time) FROM feed_actions), (SELECT max(event_time) FROM message_actions))
"""
