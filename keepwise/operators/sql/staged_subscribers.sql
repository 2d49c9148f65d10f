clean AS (
  SELECT
    trim(customerID, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS customer_id,
    CAST(trim(SeniorCitizen) AS BIGINT) AS senior_citizen,
    CAST(trim(tenure) AS BIGINT) AS tenure,
    CASE
      WHEN isnan(try_cast(trim(MonthlyCharges, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE))
        OR isinf(try_cast(trim(MonthlyCharges, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE))
      THEN NULL
      ELSE try_cast(trim(MonthlyCharges, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)
    END AS monthly_mrr,
    Contract AS contract,
    InternetService AS internet_service,
    lower(trim(Churn, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS cancel_label
  FROM subscriber_landing
),
chosen AS (
  SELECT *
  FROM clean
  WHERE customer_id IS NOT NULL AND customer_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY tenure DESC NULLS LAST, monthly_mrr DESC NULLS LAST
  ) = 1
),
subs AS (
  SELECT
    'S' || lpad(CAST(CAST('0x' || substr(md5(customer_id || ':sub'), 1, 15) AS BIGINT) % 100000000 AS VARCHAR), 8, '0')
      AS subscription_id,
    customer_id,
    CASE WHEN cancel_label IN ('yes', 'true', '1') THEN 'canceled' ELSE 'active' END AS status,
    monthly_mrr,
    CAST(DATE '2024-06-30' - to_months(CAST(tenure AS INTEGER)) AS DATE) AS start_date,
    CASE WHEN cancel_label IN ('yes', 'true', '1')
      THEN CAST(CAST(DATE '2024-06-30' - to_months(CAST(tenure AS INTEGER)) AS DATE) + to_months(CAST(tenure AS INTEGER)) AS DATE)
    END AS cancel_date
  FROM chosen
)
