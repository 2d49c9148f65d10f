SELECT customer_id, CAST(timezone('UTC', event_ts) AS DATE) AS usage_date, CAST(count(*) AS BIGINT) AS usage_events
FROM usage_events
WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
  AND CAST(timezone('UTC', event_ts) AS DATE) <= DATE '2024-06-30'
GROUP BY 1, 2
