WITH {staged_subscribers},
months AS (
  SELECT customer_id, tenure, monthly_mrr, unnest(range(0, CAST(greatest(coalesce(tenure, 0), 0) AS BIGINT))) AS mo
  FROM chosen
)
SELECT
  'I' || lpad(CAST(row_number() OVER (ORDER BY customer_id, mo) AS VARCHAR), 7, '0') AS invoice_id,
  customer_id,
  CAST(CAST(DATE '2024-06-30' - to_months(CAST(tenure AS INTEGER)) AS DATE) + to_months(CAST(mo AS INTEGER)) AS DATE)
    AS invoice_date,
  monthly_mrr AS amount,
  CASE WHEN (CAST('0x' || substr(md5(customer_id), 1, 15) AS BIGINT) % 100000000 + mo
             + CAST('0x' || substr(md5(customer_id || ':inv'), 1, 15) AS BIGINT) % 100000000) % 17 = 0
    THEN 'failed' ELSE 'paid' END AS status
FROM months
