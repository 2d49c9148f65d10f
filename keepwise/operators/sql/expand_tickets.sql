WITH {staged_subscribers},
counts AS (
  SELECT
    customer_id,
    tenure,
    CAST(DATE '2024-06-30' - to_months(CAST(tenure AS INTEGER)) AS DATE) AS start_date,
    CAST('0x' || substr(md5(customer_id), 1, 15) AS BIGINT) % 100000000 AS r,
    CASE WHEN tenure IS NULL THEN 0
      ELSE least(12, CAST(floor(tenure / 6) AS BIGINT) + CASE WHEN cancel_label IN ('yes', 'true', '1') THEN 2 ELSE 0 END)
    END AS n
  FROM chosen
),
tickets AS (
  SELECT customer_id, tenure, start_date, r, unnest(range(1, n + 1)) AS ti FROM counts WHERE n > 0
)
SELECT
  'T' || lpad(CAST(row_number() OVER (ORDER BY customer_id, ti) AS VARCHAR), 7, '0') AS ticket_id,
  customer_id,
  CAST(start_date AS TIMESTAMP) + to_days(CAST((r + 11 * ti) % greatest(10 * tenure, 1) AS INTEGER)) AS created_at,
  (['low', 'medium', 'high', 'critical'])[CAST((r + ti) % 4 AS INTEGER) + 1] AS priority,
  round(4 + (r % 80) + 3 * ti, 2)::DOUBLE AS resolution_hours
FROM tickets
