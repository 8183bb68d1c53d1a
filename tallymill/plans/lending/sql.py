"""Reference DuckDB queries that define the expected results of the lending jobs in tests."""

_CLIENTS = """
SELECT *,
       (1 + len(list_filter([79159, 158318, 237477, 316636], lambda edge: total_income >= edge)))::INT AS income_band,
       CASE WHEN children IS NULL THEN 'unknown' WHEN children >= 4 THEN '4+' WHEN children >= 2 THEN '2-3'
            WHEN children = 1 THEN '1' ELSE '0' END AS children_band,
       CASE WHEN purpose IS NULL THEN 'unknown' WHEN regexp_matches(purpose, 'estate|hous') THEN 'realty'
            WHEN purpose LIKE '%wedding%' THEN 'wedding' WHEN purpose LIKE '%car%' THEN 'car'
            WHEN purpose LIKE '%educat%' THEN 'education' ELSE 'other' END AS purpose_category
FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no)
      FROM (SELECT * REPLACE (trunc(coalesce(days_employed, 0))::BIGINT AS days_employed,
                              trunc(coalesce(total_income, 0))::BIGINT AS total_income, lower(education) AS education)
            FROM borrowers WHERE children IS DISTINCT FROM -1)
      GROUP BY ALL)
"""

BORROWER_CLEANING = f"""
SELECT row_no, days_employed, total_income, education, income_band, children_band, purpose_category FROM ({_CLIENTS})
"""

BORROWER_RULE_AUDIT = """
WITH counted AS (
    SELECT count(*) AS n_rows,
           [count(*) FILTER (children < 0), count(*) FILTER (dob_years = 0), count(*) FILTER (total_income < 0),
            count(*) FILTER (days_employed < 0), count(*) FILTER (gender = 'XNA'),
            count(*) FILTER (total_income IS NULL),
            count(*) FILTER (children < 0 OR dob_years = 0 OR total_income < 0 OR days_employed < 0
                             OR gender = 'XNA' OR total_income IS NULL)] AS broken
    FROM borrowers)
SELECT rule, violations, n_rows, violations / nullif(n_rows, 0) AS share, n_rows - violations AS retained
FROM (SELECT n_rows, unnest(broken) AS violations,
             unnest(['negative_children', 'zero_age', 'negative_income', 'negative_employment', 'unknown_gender',
                     'missing_income', 'any']) AS rule
      FROM counted)
"""

PURPOSE_TERM_COUNTS = r"""
SELECT CASE word WHEN 'housing' THEN 'house' WHEN 'saving' THEN 'save' WHEN 'used' THEN 'use' WHEN 'was' THEN 'be'
            ELSE word END AS lemma,
       count(*) FILTER (copy_no = 1) AS in_distinct_texts, count(*) AS in_all_rows
FROM (SELECT copy_no, lower(unnest(regexp_extract_all(purpose, '\pL+'))) AS word
      FROM (SELECT purpose, row_number() OVER (PARTITION BY purpose) AS copy_no FROM borrowers))
GROUP BY 1
"""

LOAN_DEFAULT_REPORT = f"""
SELECT dimension, segment, count(*) AS n_clients, count(*) FILTER (debt = 1) AS debtors,
       debtors / n_clients AS default_rate,
       debtors / nullif(sum(debtors) OVER (PARTITION BY dimension), 0) AS debtor_share
FROM (SELECT debt, unnest(['children', 'family_status', 'income', 'purpose']) AS dimension,
             unnest([children_band, coalesce(family_status, 'unknown'), income_band::VARCHAR, purpose_category])
                 AS segment
      FROM ({_CLIENTS}))
GROUP BY 1, 2
"""

INCOME_BAND_RISK = f"""
WITH clients AS ({_CLIENTS}),
fifth AS (
    SELECT total_income AS unit FROM clients
    QUALIFY row_number() OVER (ORDER BY total_income) - 1 = count(*) OVER () // 5),
banded AS (
    SELECT debt, coalesce(list_min(list_filter([1, 2, 3, 4], lambda k: total_income < k * unit)), 5) AS band
    FROM (SELECT *, (SELECT unit FROM fifth) AS unit FROM clients))
SELECT band, (SELECT unit FROM fifth) AS unit, count(debt) AS n_clients, count(*) FILTER (debt = 1) AS debtors,
       debtors / nullif(n_clients, 0) AS default_rate
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS band) LEFT JOIN banded USING (band) GROUP BY band
"""

PERSONAL_DATA_MASKING = """
SELECT row_no, list_dot_product(x, [0.9, 0.3, 0.2, 0.5]) AS masked_1,
       list_dot_product(x, [0.2, 0.8, 0.6, 0.1]) AS masked_2, list_dot_product(x, [0.4, 0.1, 0.7, 0.3]) AS masked_3,
       list_dot_product(x, [0.1, 0.5, 0.3, 0.9]) AS masked_4, debt, true AS restored
FROM (SELECT *, [if(gender = 'M', 1, 0), dob_years, total_income, children] AS x FROM borrowers
      WHERE gender IS NOT NULL AND dob_years IS NOT NULL AND total_income IS NOT NULL AND children IS NOT NULL)
"""
