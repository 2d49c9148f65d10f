WITH {staged_subscribers},
spine AS (
  SELECT
    customer_id,
    CAST(least(120, greatest(7, 4 * tenure)) AS BIGINT) AS w,
    greatest(1, least(25, CAST(round(monthly_mrr / 5) AS BIGINT)
      + CASE WHEN lower(internet_service) = 'no' THEN 0 ELSE 5 END)) AS intensity,
    CAST('0x' || substr(md5(customer_id), 1, 15) AS BIGINT) % 100000000 AS r
  FROM chosen
  WHERE tenure IS NOT NULL AND monthly_mrr IS NOT NULL
),
days AS (
  SELECT customer_id, w, intensity, r, unnest(range(0, w)) AS k FROM spine
),
day_rows AS (
  SELECT customer_id, r, CAST(DATE '2024-06-30' - CAST(w - 1 - k AS INTEGER) AS DATE) AS usage_date,
    greatest(0, intensity + (r + k) % 5 - 2) AS daily_events
  FROM days
),
events AS (
  SELECT customer_id, r, usage_date, unnest(range(1, daily_events + 1)) AS i FROM day_rows WHERE daily_events > 0
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY customer_id, usage_date, i) AS n FROM events
)
SELECT
  'E' || lpad(CAST(n AS VARCHAR), 9, '0') AS event_id,
  customer_id,
  CAST(usage_date AS TIMESTAMP) + to_seconds(CAST((r + n) % 86400 AS BIGINT)) AS event_ts,
  (['login', 'api_call', 'feature_use', 'export'])[CAST((r + n) % 4 AS INTEGER) + 1] AS event_type
FROM numbered
