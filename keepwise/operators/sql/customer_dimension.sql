WITH {staged_subscribers}
SELECT
  customer_id,
  CAST(DATE '2024-06-30' - to_months(CAST(tenure AS INTEGER)) AS TIMESTAMP) AS created_at,
  'US' AS country,
  'Telecom' AS industry,
  CAST(CASE WHEN senior_citizen = 1 THEN 50 ELSE 100 END AS BIGINT) AS company_size,
  CASE
    WHEN lower(contract) LIKE '%two year%' THEN 'enterprise'
    WHEN lower(contract) LIKE '%one year%' THEN 'pro'
    ELSE 'basic'
  END AS plan_tier
FROM chosen
