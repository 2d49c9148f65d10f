WITH {staged_subscribers},
dates AS (
  SELECT CAST(DATE '2024-05-05' + CAST(7 * i AS INTEGER) AS DATE) AS d FROM range(0, 9) AS t(i)
),
subs_at AS (
  SELECT c.customer_id, c.monthly_mrr, dates.d AS snapshot_date
  FROM chosen c, dates
),
daily AS (
  SELECT customer_id, CAST(timezone('UTC', event_ts) AS DATE) AS usage_date, count(*) AS usage_events
  FROM usage_events
  WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY 1, 2
),
trend AS (
  SELECT
    dates.d AS snapshot_date,
    daily.customer_id,
    sum(usage_events) FILTER (WHERE usage_date >= dates.d - 30) AS usage_30d,
    sum(usage_events) FILTER (WHERE usage_date <= dates.d - 31) AS usage_prev_30d
  FROM daily JOIN dates ON daily.usage_date BETWEEN dates.d - 60 AND dates.d
  GROUP BY 1, 2
),
failed AS (
  SELECT dates.d AS snapshot_date, i.customer_id,
    count(*) FILTER (WHERE lower(trim(i.status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'failed')
      AS failed_invoices_90d
  FROM invoices i JOIN dates
    ON i.invoice_date <= dates.d AND i.invoice_date >= CAST(date_trunc('month', dates.d) - INTERVAL 3 MONTH AS DATE)
  GROUP BY 1, 2
),
monthly AS (
  SELECT dates.d AS snapshot_date, t.customer_id,
    date_trunc('month', CAST(timezone('UTC', t.created_at) AS DATE)) AS support_month,
    avg(t.resolution_hours) AS hours
  FROM support_tickets t JOIN dates
    ON CAST(timezone('UTC', t.created_at) AS DATE) <= dates.d
   AND CAST(timezone('UTC', t.created_at) AS DATE) >= CAST(date_trunc('month', dates.d) - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1, 2, 3
),
hours AS (
  SELECT snapshot_date, customer_id, avg(hours) AS avg_resolution_hours_30d FROM monthly GROUP BY 1, 2
)
SELECT
  s.customer_id,
  s.snapshot_date,
  s.monthly_mrr,
  CAST(t.usage_30d - t.usage_prev_30d AS DOUBLE) / nullif(t.usage_prev_30d, 0) AS usage_drop_pct,
  CAST(coalesce(f.failed_invoices_90d, 0) AS BIGINT) AS failed_invoices_90d,
  coalesce(h.avg_resolution_hours_30d, 0.0) AS avg_resolution_hours_30d
FROM subs_at s
LEFT JOIN trend t USING (snapshot_date, customer_id)
LEFT JOIN failed f USING (snapshot_date, customer_id)
LEFT JOIN hours h USING (snapshot_date, customer_id)
