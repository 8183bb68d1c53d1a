"""Reference DuckDB queries that define the expected results of the game market jobs in tests."""

from tallymill.operators.sql import box_stats_sql

CLEAN_CATALOGUE = r"""
SELECT * FROM (
    SELECT * REPLACE (
               CASE title WHEN 'Quorvan Rally' THEN 2008 WHEN 'Zelmith Saga' THEN 2011 WHEN 'Oskwyn Derby' THEN 2014
                    ELSE year_of_release END AS year_of_release,
               CASE WHEN regexp_full_match(user_score, '\d+(\.\d+)?') THEN user_score::DOUBLE END AS user_score,
               coalesce(rating, 'other') AS rating),
           na_sales + eu_sales + jp_sales + other_sales AS sales
    FROM game_releases)
WHERE title IS NOT NULL AND year_of_release <> 0
"""

_CURRENT_RELEASES = f"SELECT * FROM ({CLEAN_CATALOGUE}) WHERE year_of_release >= 2014 AND platform NOT IN ('Lumq', 'Wuvo')"

GAME_MARKET_REPORT = f"""
SELECT platform, year_of_release, count(*) AS releases, sum(sales) AS total_sales,
       sum(sum(sales)) OVER (PARTITION BY platform) AS platform_sales
FROM ({CLEAN_CATALOGUE}) GROUP BY 1, 2
"""

PLATFORM_LIFESPANS = f"""
SELECT platform, min(year_of_release) AS first_year, max(year_of_release) AS last_year,
       last_year - first_year + 1 AS years_of_life, rank() OVER (ORDER BY sum(sales) DESC, platform) <= 5 AS is_leader
FROM ({CLEAN_CATALOGUE}) GROUP BY platform
"""

REGIONAL_TOP_SHARES = f"""
WITH sums AS (
    SELECT region, dimension, item, sum(sold) AS sold
    FROM (SELECT *, unnest(['na', 'eu', 'jp']) AS region, unnest([na_sales, eu_sales, jp_sales]) AS sold
          FROM (SELECT *, unnest(['platform', 'genre', 'rating']) AS dimension,
                       unnest([platform, genre, rating]) AS item FROM ({_CURRENT_RELEASES})))
    WHERE item IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT *, least(rank() OVER (PARTITION BY region, dimension ORDER BY sold DESC, item), 6)::INT AS place FROM sums)
SELECT region, dimension, place, if(place = 6, 'other', item) AS label, sum(sold) AS total_sales,
       sum(sold)::DOUBLE / nullif(sum(sum(sold)) OVER (PARTITION BY region, dimension), 0)::DOUBLE AS share
FROM placed GROUP BY 1, 2, 3, 4
"""

REVIEW_SALES_CORRELATION = f"""
WITH means AS (
    SELECT platform, title, unnest(['critic_score', 'min_age', 'total_sales', 'user_score']) AS variable,
           unnest([avg(critic_score),
                   avg(CASE rating WHEN 'EC' THEN 0 WHEN 'E' THEN 6 WHEN 'K-A' THEN 6 WHEN 'E10+' THEN 10
                            WHEN 'T' THEN 13 WHEN 'M' THEN 17 WHEN 'AO' THEN 18 END),
                   avg(sales), avg(user_score)]) AS v
    FROM ({_CURRENT_RELEASES}) GROUP BY platform, title)
SELECT a.platform, a.variable AS variable_a, b.variable AS variable_b, count(a.v + b.v) AS n,
       CASE WHEN regr_sxx(a.v, b.v) > 1e-20 AND regr_syy(a.v, b.v) > 1e-20 THEN corr(a.v, b.v) END AS r
FROM means a JOIN means b ON a.platform = b.platform AND a.title = b.title AND a.variable < b.variable
GROUP BY 1, 2, 3
"""

_CATEGORIES = ("title", "platform", "genre", "rating")
_CODE_JOINS = "\n".join(
    f"""LEFT JOIN (SELECT {name}, row_number() OVER (ORDER BY {name}) - 1 AS {name}_code FROM game_releases
                   WHERE year_of_release BETWEEN 1 AND 2013 AND {name} IS NOT NULL GROUP BY {name}) USING ({name})"""
    for name in _CATEGORIES
)

ORDINAL_CATEGORY_CODES = f"""
SELECT row_no, title_code, platform_code, genre_code, rating_code FROM game_releases {_CODE_JOINS}
"""

GAME_SALES_SPREAD = box_stats_sql(
    f"""SELECT unnest(['platform', 'genre']) AS dimension, unnest([platform, genre]) AS label, sales * 1000000 AS v
        FROM ({_CURRENT_RELEASES})""",
    by="dimension, label",
)

_YEARLY_SALES = ", ".join(
    f"sum(sales) FILTER (year_of_release = {year}) AS sales_{year}"
    for year in range(2011, 2017)
)

PLATFORM_SALES_BY_YEAR = f"""
SELECT platform, {_YEARLY_SALES} FROM ({CLEAN_CATALOGUE}) WHERE year_of_release BETWEEN 2011 AND 2016 GROUP BY platform
"""
