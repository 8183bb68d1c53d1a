"""DuckDB reference queries used by the tests to verify the listing jobs."""

from tallymill.operators.sql import box_stats_sql, describe_sql, histogram_sql

LISTING_AREA_IMPUTATION = """
WITH usual AS (
    SELECT *, avg(total_area / living_area) FILTER (total_area > 0 AND living_area > 0) OVER () AS living_ratio,
           avg(total_area / kitchen_area) FILTER (total_area > 0 AND kitchen_area > 0 AND rooms BETWEEN 1 AND 19)
               OVER (PARTITION BY rooms) AS kitchen_ratio
    FROM listings),
estimated AS (
    SELECT row_no, nullif(living_area, 0) AS living, nullif(kitchen_area, 0) AS kitchen,
           if(total_area > 0, round_even(total_area / living_ratio * 10, 0) / 10, NULL) AS living_estimate,
           if(total_area > 0, round_even(total_area / kitchen_ratio * 10, 0) / 10, NULL) AS kitchen_estimate
    FROM usual)
SELECT row_no, coalesce(living, living_estimate) AS living_area, coalesce(kitchen, kitchen_estimate) AS kitchen_area,
       living IS NULL AND living_estimate IS NOT NULL AS living_filled,
       kitchen IS NULL AND kitchen_estimate IS NOT NULL AS kitchen_filled
FROM estimated
"""

_PLACE = (
    "if(locality_name IN ('village Orvane', 'villàge Orvane'), 'Orvane', locality_name)"
)

LISTING_LOCATION_REPAIR = f"""
SELECT row_no, place AS locality_name, coalesce(city_centers_nearest, known) AS centre_filled,
       coalesce(known, city_centers_nearest) AS centre_overwritten,
       coalesce(parks_nearest, ponds_nearest) AS parks_nearest
FROM (SELECT *, {_PLACE} AS place,
             CASE place WHEN 'Orvane' THEN 15000 WHEN 'Tessby' THEN 22000 WHEN 'Halvern' THEN 47000 END AS known
      FROM listings)
"""

_PREPARED_LISTINGS = f"""
SELECT * FROM (
    SELECT l.* REPLACE ({_PLACE} AS locality_name, coalesce(balcony, 0) AS balcony,
                        if(ceiling_height BETWEEN 2.5 AND 4.5, ceiling_height, NULL) AS ceiling_height),
           a.living_area AS filled_living_area,
           round_even(last_price / total_area / 1000, 0) AS price_per_meter,
           round_even(a.living_area / total_area * 100, 0) AS living_perc,
           CASE floor_no WHEN 1 THEN 'first' WHEN floors_total THEN 'last' ELSE 'other' END AS floor_category
    FROM listings l JOIN ({LISTING_AREA_IMPUTATION}) a ON l.row_no = a.row_no WHERE total_area > 0)
WHERE total_area < 550 AND last_price < 200000000 AND living_perc > 30 AND price_per_meter > 40
      AND price_per_meter < if(locality_name = 'Velmora', 600, 200)
"""

LISTING_PREPARATION = f"""
SELECT row_no, locality_name, last_price, total_area, filled_living_area AS living_area, price_per_meter, living_perc,
       ceiling_height, balcony, floor_category
FROM ({_PREPARED_LISTINGS})
"""

LISTING_PRICE_PROFILE = f"""
WITH flats AS ({_PREPARED_LISTINGS})
(SELECT 'locality' AS section, locality_name AS label, count(*) AS n_listings,
        avg(price_per_meter) AS mean_price_per_meter
 FROM flats WHERE locality_name <> 'Velmora' GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'kilometre', round_even(city_centers_nearest / 1000, 0)::BIGINT::VARCHAR, count(*), avg(price_per_meter)
FROM flats WHERE locality_name = 'Velmora' AND city_centers_nearest IS NOT NULL GROUP BY 2
"""

_FACTORS = (
    "['total_area', 'living_area', 'kitchen_area', 'rooms', 'city_centers_nearest']"
)

LISTING_PRICE_DRIVERS = f"""
WITH pairs AS (
    SELECT segment, last_price AS y, unnest({_FACTORS}) AS factor,
           unnest([total_area, living_area, kitchen_area, rooms, city_centers_nearest]) AS x
    FROM (SELECT *, unnest(['all', if(locality_name = 'Velmora', 'city', 'region')]) AS segment FROM ({_PREPARED_LISTINGS})))
SELECT segment, factor, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (SELECT *, unnest({_FACTORS}) AS factor FROM (SELECT unnest(['all', 'city', 'region']) AS segment))
LEFT JOIN (SELECT * FROM pairs WHERE x IS NOT NULL) USING (segment, factor) GROUP BY 1, 2
"""

_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
_CALENDAR_CELLS = ", ".join(
    [
        f"avg(price_per_meter) FILTER (month(posted) = {month}) AS month_{month}"
        for month in range(1, 13)
    ]
    + [
        f"avg(price_per_meter) FILTER (dayname(posted) = '{day}') AS {day.lower()}"
        for day in _WEEKDAYS
    ]
)

LISTING_PRICE_CALENDAR = f"""
SELECT year(posted)::INT AS posted_year, count(*) AS n_listings, avg(price_per_meter) AS whole_year, {_CALENDAR_CELLS}
FROM (SELECT *, try_strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S') AS posted FROM ({_PREPARED_LISTINGS}))
WHERE strftime(posted, '%Y-%m-%dT%H:%M:%S') = first_day_exposition GROUP BY 1
"""

_MEASURES = "['total_area', 'last_price', 'price_per_meter', 'ceiling_height']"

_CITY_MEASURES = f"""
SELECT if(city_centers_nearest < 1000, 'centre', 'city') AS segment, unnest({_MEASURES}) AS measure,
       unnest([total_area, last_price, price_per_meter, ceiling_height]) AS v
FROM ({_PREPARED_LISTINGS}) WHERE locality_name = 'Velmora' AND city_centers_nearest IS NOT NULL
"""

CENTRE_VERSUS_CITY = describe_sql(
    f"""SELECT * FROM (SELECT *, unnest({_MEASURES}) AS measure FROM (SELECT unnest(['centre', 'city']) AS segment))
        LEFT JOIN ({_CITY_MEASURES}) USING (segment, measure)""",
    by="segment, measure",
)

CENTRE_VERSUS_CITY_HISTOGRAMS = histogram_sql(
    _CITY_MEASURES, by="segment, measure", bins=20
)

LISTING_OUTLIER_FENCES = box_stats_sql(
    """SELECT if(locality_name = 'Velmora', 'city', 'region') AS segment,
              unnest(['total_area', 'last_price', 'price_per_meter', 'rooms', 'ceiling_height', 'days_exposition'])
                  AS measure,
              unnest([total_area, last_price, round_even(last_price / nullif(total_area, 0) / 1000, 0), rooms,
                      ceiling_height, days_exposition]) AS v
       FROM listings""",
    by="segment, measure",
)

AREA_DENSITY = """
WITH areas AS (
    SELECT total_area AS v, stddev_samp(total_area) OVER () * pow(count(*) OVER (), -0.2) AS h,
           min(total_area) OVER () AS lo, max(total_area) OVER () AS hi
    FROM listings WHERE total_area > 0 AND total_area < 550),
gridded AS (
    SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM areas WHERE lo < hi))
SELECT point, x, if(estimate < 1e-12, 0, estimate) AS density
FROM (SELECT point, min(x) AS x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
      FROM gridded GROUP BY point)
"""

PRICE_DISTANCE_GRID = """
SELECT x_bin, y_bin, count(*) AS n
FROM (SELECT least(coalesce(floor((x - min(x) OVER ()) * 50 / nullif(max(x) OVER () - min(x) OVER (), 0)), 0) + 1,
                   50)::INT AS x_bin,
             least(coalesce(floor((y - min(y) OVER ()) * 50 / nullif(max(y) OVER () - min(y) OVER (), 0)), 0) + 1,
                   50)::INT AS y_bin
      FROM (SELECT city_centers_nearest AS x, last_price / total_area AS y FROM listings
            WHERE city_centers_nearest IS NOT NULL AND last_price > 0 AND total_area > 0))
GROUP BY ALL
"""
