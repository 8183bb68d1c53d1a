"""DuckDB reference queries that produce the expected results for the app job tests."""

USER_DAILY_ACTIVITY = """
WITH feed AS (
    SELECT user_id, event_time::DATE AS event_date,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM feed_actions GROUP BY ALL),
sent AS (
    SELECT user_id, event_time::DATE AS event_date, count(*) AS n, count(DISTINCT receiver_id) AS partners
    FROM message_actions GROUP BY ALL),
received AS (
    SELECT m.receiver_id AS user_id, event_time::DATE AS event_date, count(*) AS n,
           count(DISTINCT m.user_id) AS partners
    FROM message_actions m GROUP BY 1, 2)
SELECT user_id, event_date, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(sent.n, 0) AS messages_sent, coalesce(sent.partners, 0) AS users_sent,
       coalesce(received.n, 0) AS messages_received, coalesce(received.partners, 0) AS users_received
FROM feed FULL JOIN sent USING (user_id, event_date) FULL JOIN received USING (user_id, event_date)
"""

DAILY_SLICES = f"""
WITH activity AS ({USER_DAILY_ACTIVITY}),
attributes AS (
    SELECT user_id, event_time::DATE AS event_date, max(os) AS os, max(gender) AS gender, max(age) AS age
    FROM (SELECT user_id, event_time, os, gender, age FROM feed_actions
          UNION ALL SELECT user_id, event_time, os, gender, age FROM message_actions)
    GROUP BY ALL),
sliced AS (
    SELECT activity.*, unnest(['os', 'gender', 'age']) AS dimension,
           unnest([os, gender::VARCHAR, age::VARCHAR]) AS attribute
    FROM activity LEFT JOIN attributes USING (user_id, event_date))
SELECT event_date, dimension, coalesce(attribute, 'unknown') AS dimension_value,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(messages_received)::BIGINT AS messages_received, sum(messages_sent)::BIGINT AS messages_sent,
       sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent
FROM sliced GROUP BY ALL
"""

DAILY_SLICES_LOAD = (
    f"SELECT * FROM ({DAILY_SLICES}) WHERE event_date = DATE '2024-04-30'"
)

PRODUCT_USER_DAYS = """
SELECT *, min(event_date) OVER (PARTITION BY product, user_id) AS start_date
FROM (SELECT 'feed' AS product, user_id, event_time::DATE AS event_date FROM feed_actions
      UNION SELECT 'messenger', user_id, event_time::DATE FROM message_actions)
"""

AUDIENCE_HISTORY = f"""
SELECT event_date,
       count(*) FILTER (product = 'feed') AS feed_dau,
       count(*) FILTER (product = 'feed' AND start_date <= event_date - 14) AS feed_core,
       count(*) FILTER (product = 'messenger') AS message_dau,
       count(*) FILTER (product = 'messenger' AND start_date <= event_date - 14) AS message_core,
       count(*) - count(DISTINCT user_id) AS shared_dau
FROM ({PRODUCT_USER_DAYS}) GROUP BY ALL
"""

COHORT_ACTIVITY = f"""
SELECT product, start_date, event_date AS activity_date, count(*) AS active_users
FROM ({PRODUCT_USER_DAYS}) WHERE start_date >= DATE '2024-04-15' GROUP BY ALL
"""

_ENGAGEMENT = """count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr"""

FEED_DAILY_REPORT = f"""
SELECT *, CASE WHEN event_date = DATE '2024-04-30' THEN concat_ws(chr(10),
              'Feed on 2024-04-30', 'DAU: ' || dau, 'Views: ' || views, 'Likes: ' || likes,
              'CTR: ' || coalesce(printf('%.4f', round_even(ctr * 10000, 0) / 10000), 'n/a')) END AS message
FROM (SELECT event_time::DATE AS event_date, count(DISTINCT user_id) AS dau, {_ENGAGEMENT}
      FROM feed_actions WHERE event_time::DATE BETWEEN DATE '2024-04-24' AND DATE '2024-04-30' GROUP BY 1)
"""

TOP_POSTS_EXPORT = f"""
SELECT (row_number() OVER (ORDER BY coverage DESC, post_id))::INT AS place, *
FROM (SELECT post_id, count(DISTINCT user_id) AS coverage, {_ENGAGEMENT} FROM feed_actions GROUP BY 1)
QUALIFY place <= 20
"""

APP_SUMMARY_REPORT = f"""
WITH feed AS (SELECT event_time::DATE AS event_date, {_ENGAGEMENT} FROM feed_actions GROUP BY 1),
sent AS (SELECT event_time::DATE AS event_date, count(*) AS messages FROM message_actions GROUP BY 1),
measured AS (
    SELECT event_date,
           unnest(['feed_dau', 'views', 'likes', 'ctr', 'message_dau', 'messages', 'feed_core', 'message_core',
                   'shared_dau']) AS metric,
           unnest([feed_dau, views, likes, round_even(ctr * 10000, 0) / 10000, message_dau, messages, feed_core,
                   message_core, shared_dau]) AS found
    FROM (VALUES (DATE '2024-04-30'), (DATE '2024-04-24'), (DATE '2024-04-01')) AS wanted(event_date)
    LEFT JOIN ({AUDIENCE_HISTORY}) USING (event_date) LEFT JOIN feed USING (event_date)
    LEFT JOIN sent USING (event_date)),
compared AS (
    SELECT metric, max(value) FILTER (event_date = DATE '2024-04-30') AS yesterday,
           max(value) FILTER (event_date = DATE '2024-04-24') AS week_ago,
           max(value) FILTER (event_date = DATE '2024-04-01') AS month_ago
    FROM (SELECT *, if(metric = 'ctr', found, coalesce(found, 0)) AS value FROM measured) GROUP BY 1)
SELECT *, round_even((yesterday - week_ago) * 100 / nullif(yesterday, 0) * 10, 0) / 10 AS week_change,
       round_even((yesterday - month_ago) * 100 / nullif(yesterday, 0) * 10, 0) / 10 AS month_change,
       if(month_change > 0, 'up', 'down') AS trend
FROM compared
"""

INTERVAL_METRICS = f"""
SELECT 'feed' AS product, time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start,
       count(DISTINCT user_id) AS users, {_ENGAGEMENT}, NULL::BIGINT AS messages_sent
FROM feed_actions GROUP BY 1, 2
UNION ALL
SELECT 'messenger', time_bucket(INTERVAL 15 MINUTE, event_time), count(DISTINCT user_id), NULL, NULL, NULL, count(*)
FROM message_actions GROUP BY 1, 2
"""

# CTEs to append to a WITH clause that already defines `buckets`.
ALERT_BAND_CTES = """
series AS (
    SELECT product, bucket_start, unnest(['users', 'views', 'likes', 'ctr']) AS metric,
           unnest([users, views, likes, ctr]) AS value
    FROM buckets WHERE product = 'feed'
    UNION ALL
    SELECT product, bucket_start, unnest(['users', 'messages_sent']), unnest([users, messages_sent])
    FROM buckets WHERE product = 'messenger'),
quartiles AS (
    SELECT *, if(count(value) OVER past = 5, quantile_cont(value, 0.25) OVER past, NULL) AS q25,
           if(count(value) OVER past = 5, quantile_cont(value, 0.75) OVER past, NULL) AS q75,
           abs(1 - value / nullif(lag(value) OVER (PARTITION BY product, metric ORDER BY bucket_start), 0))
               AS deviation
    FROM series
    WINDOW past AS (PARTITION BY product, metric ORDER BY bucket_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
smoothed AS (
    SELECT *, avg(q25 - 4 * (q75 - q25)) OVER live AS low, avg(q75 + 4 * (q75 - q25)) OVER live AS up,
           avg(q25 - 4 * (q75 - q25)) OVER chart AS chart_low, avg(q75 + 4 * (q75 - q25)) OVER chart AS chart_up
    FROM quartiles
    WINDOW live AS (PARTITION BY product, metric ORDER BY bucket_start ROWS 2 PRECEDING),
           chart AS (PARTITION BY product, metric ORDER BY bucket_start ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
bands AS (SELECT *, coalesce(value < low - 1e-9 OR value > up + 1e-9, false) AS is_alert FROM smoothed)
"""

METRIC_ALERT_CHECK = f"""
WITH buckets AS (
    SELECT * FROM ({INTERVAL_METRICS})
    WHERE bucket_start >= TIMESTAMP '2024-04-30 00:00:00' AND bucket_start < TIMESTAMP '2024-05-01 11:00:00'),
{ALERT_BAND_CTES}
SELECT product, metric, bucket_start, value, low, up, is_alert, deviation
FROM bands QUALIFY bucket_start = max(bucket_start) OVER (PARTITION BY product)
"""

ALERT_REPLAY = f"""
WITH logged AS (SELECT * FROM ({INTERVAL_METRICS}) WHERE product = 'feed'),
spine AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 15 MINUTE)) AS bucket_start
    FROM logged),
buckets AS (
    SELECT 'feed' AS product, bucket_start, coalesce(users, 0) AS users, coalesce(views, 0) AS views,
           coalesce(likes, 0) AS likes, ctr, messages_sent
    FROM spine LEFT JOIN logged USING (bucket_start)),
{ALERT_BAND_CTES}
SELECT metric, bucket_start, value, q25, q75, low, up, chart_low, chart_up, is_alert FROM bands
"""

_PLAYS = """
SELECT DISTINCT * REPLACE (coalesce(genre, 'unknown') AS genre)
FROM feed_actions WHERE action = 'view' AND city IS NOT NULL
"""

CITY_WEEKDAY_PIVOT = f"""
SELECT city, count(*) FILTER (d = 1) AS monday, count(*) FILTER (d = 2) AS tuesday,
       count(*) FILTER (d = 3) AS wednesday, count(*) FILTER (d = 4) AS thursday, count(*) FILTER (d = 5) AS friday,
       count(*) FILTER (d = 6) AS saturday, count(*) FILTER (d = 7) AS sunday, count(*) AS total
FROM (SELECT city, isodow(event_time) AS d FROM ({_PLAYS})) GROUP BY city
"""

LISTENING_HABITS_REPORT = f"""
WITH plays AS (
    SELECT city, event_time, if(genre IN ('hip', 'hop', 'hip-hop'), 'hiphop', genre) AS genre FROM ({_PLAYS})),
slotted AS (
    SELECT *, 'all' AS slot FROM plays
    UNION ALL SELECT *, 'monday_morning' FROM plays WHERE isodow(event_time) = 1 AND hour(event_time) BETWEEN 7 AND 10
    UNION ALL SELECT *, 'friday_evening' FROM plays WHERE isodow(event_time) = 5 AND hour(event_time) BETWEEN 17 AND 22)
SELECT city, slot, (row_number() OVER (PARTITION BY city, slot ORDER BY plays DESC, genre))::INT AS place, genre, plays
FROM (SELECT city, slot, genre, count(*) AS plays FROM slotted GROUP BY ALL)
QUALIFY place <= 10
"""

MESSENGER_DAILY_KPIS = """
SELECT event_time::DATE AS event_date, count(DISTINCT user_id) AS dau, count(*) AS messages,
       messages / dau AS messages_per_user
FROM message_actions WHERE event_time::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' GROUP BY 1
"""
