"""Reference DuckDB queries that define the expected results of the payment jobs in tests."""

_VALIDATED_TRANSFERS = """
SELECT t.*, h.current_address_country AS entity,
       count(*) OVER (PARTITION BY transaction_id) > 1 AS reused_id,
       amount_gbp IS NULL OR amount_gbp <= 0 AS bad_amount,
       h.customer_id IS NULL AS no_holder,
       h.customer_id IS NOT NULL AND coalesce(transaction_date < customer_since_date, true) AS bad_date
FROM transfers t
LEFT JOIN (SELECT * FROM account_holders QUALIFY count(*) OVER (PARTITION BY customer_id) = 1) h
    ON t.customer_id = h.customer_id
"""

TRANSFER_QUARANTINE = f"""
SELECT * EXCLUDE (entity) FROM ({_VALIDATED_TRANSFERS}) WHERE reused_id OR bad_amount OR no_holder OR bad_date
"""

REGULATORY_VOLUME_REPORT = f"""
WITH in_period AS (
    SELECT *, CASE len(string_split(currency_route, 'GBP')) WHEN 2 THEN 'cross' WHEN 3 THEN 'same' ELSE 'other' END
              AS route_class
    FROM ({_VALIDATED_TRANSFERS}) WHERE transaction_date BETWEEN DATE '2022-04-01' AND DATE '2023-08-01'),
counted AS (
    SELECT 'raw' AS basis, * FROM in_period
    UNION ALL SELECT 'validated', * FROM in_period WHERE NOT (reused_id OR bad_amount OR no_holder OR bad_date)),
cells AS (
    SELECT *, unnest(['cross', 'same', 'other']) AS route_class
    FROM (SELECT *, unnest(['UK', 'USA']) AS entity FROM (SELECT unnest(['raw', 'validated']) AS basis)))
SELECT basis, entity, route_class, count(transaction_id) AS n_transfers,
       coalesce(sum(amount_gbp), 0)::DECIMAL(38, 2) AS volume_gbp
FROM cells LEFT JOIN counted USING (basis, entity, route_class) GROUP BY ALL
"""
