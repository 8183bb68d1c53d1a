"""DuckDB SQL equivalents of the statistical operators, shared by the jobs' reference queries.

``values_query`` is a query that returns the grouping columns ``by`` and a value column ``v``.
"""

from collections.abc import Sequence
from itertools import combinations


def correlations_sql(table: str, col_names: Sequence[str]) -> str:
    """Build SQL for the Pearson correlation of each column pair, over rows where both are non-null."""
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
                   CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
            FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in combinations(col_names, 2)
    )


def box_stats_sql(values_query: str, by: str) -> str:
    """Build SQL for box plot quartiles, whiskers and outlier counts per group."""
    return f"""
WITH measured AS (SELECT {by}, v::DOUBLE AS v FROM ({values_query}) WHERE v IS NOT NULL),
boxes AS (
    SELECT {by}, count(*) AS n, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q75
    FROM measured GROUP BY ALL)
SELECT {by}, n, q25, median, q75, min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, v BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
      FROM measured JOIN boxes USING ({by}))
GROUP BY ALL
"""


def describe_sql(values_query: str, by: str) -> str:
    """Build SQL for the count, mean, standard deviation, minimum, maximum and quartiles per group."""
    return f"""
SELECT {by}, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS maximum
FROM ({values_query}) GROUP BY {by}
"""


def histogram_sql(values_query: str, by: str, bins: int) -> str:
    """Build SQL for an equal-width histogram over each group's range, including empty bins."""
    return f"""
WITH measured AS (SELECT {by}, v::DOUBLE AS v FROM ({values_query}) WHERE v IS NOT NULL),
ranges AS (
    SELECT {by}, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM measured GROUP BY ALL),
counted AS (
    SELECT {by}, least(floor((v - lo) * {bins} / (hi - lo)) + 1, {bins})::INT AS bin, count(*) AS n
    FROM measured JOIN ranges USING ({by}) GROUP BY ALL)
SELECT {by}, bin, lo + (bin - 1) * (hi - lo) / {bins} AS bin_low, lo + bin * (hi - lo) / {bins} AS bin_high,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(generate_series(1, {bins}))::INT AS bin FROM ranges) LEFT JOIN counted USING ({by}, bin)
"""
