"""DuckDB reference queries that produce the expected results for the ride job tests."""

from tallymill.operators.sql import box_stats_sql, correlations_sql

_PRICE_MISSED = "if(upfront_price BETWEEN 0.8::DOUBLE * metered_price AND 1.2::DOUBLE * metered_price, 0, 1)"

_QUOTED_RIDES = f"""
SELECT *, {_PRICE_MISSED} AS price_check,
       hour(calc_created)::INT AS order_hour, (isodow(calc_created) - 1)::INT AS order_weekday,
       round_even((distance - predicted_distance) / nullif(predicted_distance, 0) * 100 * 100, 0) / 100
           AS distance_diff,
       round_even((duration - predicted_duration) / nullif(predicted_duration, 0) * 100 * 100, 0) / 100
           AS duration_diff,
       round_even((metered_price - upfront_price) / nullif(upfront_price, 0) * 100 * 100, 0) / 100 AS price_diff
FROM rides
WHERE prediction_price_type = 'upfront' AND dest_change_number = 1 AND order_id_new = order_try_id_new
QUALIFY ticket_id_new = min(ticket_id_new) OVER (PARTITION BY order_id_new)
"""

RIDE_FEATURES = f"""
SELECT order_id_new, ticket_id_new, price_check, order_hour, order_weekday, distance_diff, duration_diff, price_diff
FROM ({_QUOTED_RIDES})
"""

RIDE_PRICE_ACCURACY = f"""
SELECT dimension, bucket::BIGINT AS bucket, count(*) AS n_rides, sum(price_check)::BIGINT AS misses,
       avg(price_check) AS miss_rate
FROM (SELECT price_check,
             unnest(['all', 'weekday', 'hour', 'gps_confidence', 'eu_indicator', 'predicted_distance',
                     'predicted_duration']) AS dimension,
             unnest([0, order_weekday, order_hour, gps_confidence, eu_indicator,
                     CASE sign(predicted_distance) WHEN 0 THEN 1 WHEN 1 THEN ceil(predicted_distance / 5000) END,
                     CASE sign(predicted_duration) WHEN 0 THEN 1 WHEN 1 THEN ceil(predicted_duration / 500) END])
                 AS bucket
      FROM ({_QUOTED_RIDES}))
WHERE bucket IS NOT NULL GROUP BY 1, 2
"""

RIDE_MISMATCH_CROSSTAB = f"""
WITH errors AS (
    SELECT gps_confidence, eu_indicator, unnest(['distance_diff', 'duration_diff']) AS measure,
           round(unnest([distance_diff, duration_diff]) * 100)::BIGINT AS hundredths
    FROM ({_QUOTED_RIDES})),
binned AS (
    SELECT *, (hundredths - (min(hundredths) OVER (PARTITION BY measure) - 100) + 4999) // 5000 AS bin
    FROM errors WHERE hundredths IS NOT NULL),
cells AS (
    SELECT measure, flag, bin, count(*) AS both_values, count(*) FILTER (found = 1) AS ones
    FROM (SELECT measure, bin, unnest(['gps_confidence', 'eu_indicator']) AS flag,
                 unnest([gps_confidence, eu_indicator]) AS found FROM binned)
    WHERE found IN (0, 1) GROUP BY ALL)
SELECT measure, flag, bin, flag_value, n, n / both_values AS share
FROM (SELECT *, unnest([0, 1]) AS flag_value, unnest([both_values - ones, ones]) AS n FROM cells)
"""

RIDE_ESTIMATE_ERRORS = """
SELECT pickup_zone, target, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) ^ 2) AS mse, sqrt(mse) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2,
       100 * avg(if(y = p, 0, 2 * abs(y - p) / (abs(y) + abs(p)))) AS smape
FROM (SELECT pickup_zone, unnest(['price', 'distance', 'duration']) AS target,
             unnest([metered_price, distance, duration]) AS y,
             unnest([upfront_price, predicted_distance, predicted_duration]) AS p
      FROM (SELECT * FROM rides QUALIFY ticket_id_new = min(ticket_id_new) OVER (PARTITION BY order_id_new)))
WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2
"""

COMPLAINT_CONFUSION_REPORT = f"""
WITH tickets AS (
    SELECT overpaid_ride_ticket AS y, {_PRICE_MISSED} AS p, unnest([0, 1]) AS label
    FROM rides WHERE overpaid_ride_ticket IN (0, 1))
SELECT label, count(*) FILTER (y = label AND p = 0) AS predicted_0,
       count(*) FILTER (y = label AND p = 1) AS predicted_1, predicted_0 + predicted_1 AS support,
       coalesce(avg((y = p)::INT) FILTER (p = label), 0) AS class_precision,
       coalesce(avg((y = p)::INT) FILTER (y = label), 0) AS class_recall,
       coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1,
       coalesce(avg((y = p)::INT), 0) AS accuracy
FROM (VALUES (0), (1)) AS classes(label) LEFT JOIN tickets USING (label) GROUP BY label
"""

COMPLAINT_ROC_CURVE = """
WITH tickets AS (
    SELECT overpaid_ride_ticket AS y, metered_price / upfront_price AS threshold
    FROM rides WHERE overpaid_ride_ticket IN (0, 1) AND metered_price IS NOT NULL AND upfront_price > 0),
points AS (
    SELECT DISTINCT dense_rank() OVER down AS point, threshold,
           (sum(y) OVER down)::BIGINT AS tp, (sum(1 - y) OVER down)::BIGINT AS fp,
           sum(y) OVER down / nullif(sum(y) OVER (), 0) AS tpr,
           sum(1 - y) OVER down / nullif(sum(1 - y) OVER (), 0) AS fpr
    FROM tickets WINDOW down AS (ORDER BY threshold DESC))
SELECT * EXCLUDE (strip), sum(strip) OVER () AS auc
FROM (SELECT *, (fpr - lag(fpr, 1, 0) OVER (ORDER BY point)) * (tpr + lag(tpr, 1, 0) OVER (ORDER BY point)) / 2 AS strip
      FROM points)
"""

RIDE_BOX_STATS = box_stats_sql(
    "SELECT pickup_zone, unnest(['distance', 'duration']) AS measure, unnest([distance, duration]) AS v FROM rides",
    by="pickup_zone, measure",
)

LONG_RIDES = """
SELECT measure, order_id_new, value, quantile_cont(value, 0.99) OVER (PARTITION BY measure) AS threshold
FROM (SELECT order_id_new, unnest(['distance', 'duration']) AS measure, unnest([distance, duration]) AS value
      FROM (SELECT * FROM rides QUALIFY ticket_id_new = min(ticket_id_new) OVER (PARTITION BY order_id_new)))
QUALIFY value > threshold
"""

_MISS_FACTORS = [
    "gps_confidence",
    "eu_indicator",
    "predicted_distance",
    "predicted_duration",
    "fraud_score",
]

RIDE_MISS_CORRELATIONS = f"WITH quoted AS ({_QUOTED_RIDES}) " + correlations_sql(
    "quoted", [*_MISS_FACTORS, "price_check"]
)
