daily AS (
  SELECT customer_id, CAST(timezone('UTC', event_ts) AS DATE) AS usage_date, count(*) AS usage_events
  FROM usage_events
  WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    AND CAST(timezone('UTC', event_ts) AS DATE) <= DATE '2024-06-30'
  GROUP BY 1, 2
),
trend AS (
  SELECT
    customer_id,
    CAST(sum(usage_events) FILTER (WHERE usage_date >= DATE '2024-06-30' - 30) AS BIGINT) AS usage_30d,
    CAST(sum(usage_events) FILTER (WHERE usage_date <= DATE '2024-06-30' - 31) AS BIGINT) AS usage_prev_30d
  FROM daily
  WHERE usage_date BETWEEN DATE '2024-06-30' - 60 AND DATE '2024-06-30'
  GROUP BY 1
),
trend_pct AS (
  SELECT *, CAST(usage_30d - usage_prev_30d AS DOUBLE) / nullif(usage_prev_30d, 0) AS usage_drop_pct FROM trend
),
billing AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month,
    count(*) FILTER (WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'failed')
      AS failed_invoices
  FROM invoices
  WHERE invoice_date <= DATE '2024-06-30'
  GROUP BY 1, 2
),
failed AS (
  SELECT customer_id, CAST(sum(failed_invoices) AS BIGINT) AS failed_invoices_90d
  FROM billing
  WHERE invoice_month >= DATE '2024-03-01'
  GROUP BY 1
),
support AS (
  SELECT customer_id, date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS support_month,
    avg(resolution_hours) AS avg_resolution_hours
  FROM support_tickets
  WHERE CAST(timezone('UTC', created_at) AS DATE) <= DATE '2024-06-30'
  GROUP BY 1, 2
),
hours AS (
  SELECT customer_id, avg(avg_resolution_hours) AS avg_resolution_hours_30d
  FROM support
  WHERE support_month >= DATE '2024-05-01'
  GROUP BY 1
)
