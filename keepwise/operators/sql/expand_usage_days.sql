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
)
SELECT
  customer_id,
  CAST(DATE '2024-06-30' - CAST(w - 1 - k AS INTEGER) AS DATE) AS usage_date,
  CAST(k AS BIGINT) AS day_index,
  CAST(greatest(0, intensity + (r + k) % 5 - 2) AS BIGINT) AS daily_events
FROM days
