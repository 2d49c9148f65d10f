SELECT
  customer_id,
  CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS support_month,
  avg(resolution_hours) AS avg_resolution_hours,
  CAST(count(*) FILTER (
    WHERE lower(trim(priority, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('high', 'critical')
  ) AS BIGINT) AS high_priority_tickets
FROM support_tickets
WHERE CAST(timezone('UTC', created_at) AS DATE) <= DATE '2024-06-30'
GROUP BY 1, 2
