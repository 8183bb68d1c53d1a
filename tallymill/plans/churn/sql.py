"""DuckDB reference queries that produce the expected results for the churn job tests."""

_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) FILTER (is_train) OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (is_train) OVER (), 0), 1) AS {name}_z"""
    for name in (
        "credit_score",
        "age",
        "tenure",
        "balance",
        "num_of_products",
        "estimated_salary",
    )
)

CHURN_FEATURE_ENCODING = f"""
WITH marked AS (SELECT *, coalesce(customer_since_date < DATE '2022-01-01', false) AS is_train FROM account_holders),
levels AS (
    SELECT coalesce(list_sort(list_distinct(list(current_address_country)))[2:], []) AS countries,
           coalesce(list_sort(list_distinct(list(gender)))[2:], []) AS genders
    FROM marked WHERE is_train)
SELECT row_no, is_train, {_Z_SCORES},
       list_transform(countries, lambda c: if(c = current_address_country, 1, 0)) AS country_flags,
       list_transform(genders, lambda g: if(g = gender, 1, 0)) AS gender_flags
FROM (SELECT *, (SELECT countries FROM levels) AS countries, (SELECT genders FROM levels) AS genders FROM marked)
"""
