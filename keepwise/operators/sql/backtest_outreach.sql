WITH {staged_subscribers},
scored AS (
  SELECT snapshot_date, customer_id, CAST(predicted_churned_30d.scores[2] AS DOUBLE) AS prob, monthly_mrr, churned_30d = 1 AS canceled
  FROM batch_predictions
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id) = 1
),
dates AS (SELECT DISTINCT snapshot_date AS d FROM scored),
long_enough AS (
  SELECT dates.d, c.customer_id
  FROM chosen c, dates
  WHERE date_diff('day', CAST(dates.d - to_months(CAST(c.tenure AS INTEGER)) AS DATE), dates.d) >= 14
),
usage AS (
  SELECT d, customer_id, CAST(recent - earlier AS DOUBLE) / nullif(earlier, 0) AS change
  FROM (
    SELECT dates.d, customer_id,
      count(*) FILTER (WHERE CAST(timezone('UTC', event_ts) AS DATE) >= dates.d - 30) AS recent,
      count(*) FILTER (WHERE CAST(timezone('UTC', event_ts) AS DATE) < dates.d - 30) AS earlier
    FROM usage_events JOIN dates ON CAST(timezone('UTC', event_ts) AS DATE) BETWEEN dates.d - 60 AND dates.d
    GROUP BY 1, 2
  )
  WHERE recent > 0
),
failed AS (
  SELECT dates.d, i.customer_id, count(*) AS invoices
  FROM invoices i JOIN dates
    ON i.invoice_date <= dates.d AND i.invoice_date >= CAST(date_trunc('month', dates.d) - INTERVAL 3 MONTH AS DATE)
  WHERE lower(trim(i.status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'failed'
  GROUP BY 1, 2
),
hours AS (
  SELECT d, customer_id, avg(hours) AS hours
  FROM (
    SELECT dates.d, t.customer_id, avg(t.resolution_hours) AS hours
    FROM support_tickets t JOIN dates
      ON CAST(timezone('UTC', t.created_at) AS DATE) <= dates.d
     AND CAST(timezone('UTC', t.created_at) AS DATE) >= CAST(date_trunc('month', dates.d) - INTERVAL 1 MONTH AS DATE)
    GROUP BY 1, 2, date_trunc('month', CAST(timezone('UTC', t.created_at) AS DATE))
  )
  GROUP BY 1, 2
),
priced AS (
  SELECT s.*,
    CASE WHEN l.customer_id IS NULL THEN 2.0 WHEN f.invoices >= 2 THEN 8.0 WHEN h.hours > 48 THEN 30.0
      WHEN u.change < -0.3 THEN 25.0 ELSE 2.0 END::DOUBLE AS cost,
    CASE WHEN l.customer_id IS NULL THEN 0.07 WHEN f.invoices >= 2 THEN 0.18 WHEN h.hours > 48 THEN 0.32
      WHEN u.change < -0.3 THEN 0.28 ELSE 0.07 END::DOUBLE AS rate
  FROM scored s
  LEFT JOIN long_enough l ON l.d = s.snapshot_date AND l.customer_id = s.customer_id
  LEFT JOIN failed f ON f.d = s.snapshot_date AND f.customer_id = s.customer_id
  LEFT JOIN hours h ON h.d = s.snapshot_date AND h.customer_id = s.customer_id
  LEFT JOIN usage u ON u.d = s.snapshot_date AND u.customer_id = s.customer_id
),
ranked AS (
  SELECT *, prob * monthly_mrr * rate AS saved,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY prob * monthly_mrr * rate - cost DESC NULLS LAST, customer_id) <= 200 AS selected
  FROM priced
)
SELECT
  snapshot_date,
  count(*) AS scored_customers,
  count(*) FILTER (WHERE selected) AS selected_customers,
  count(*) FILTER (WHERE canceled) AS canceled_customers,
  count(*) FILTER (WHERE canceled AND selected) AS canceled_selected,
  count(*) FILTER (WHERE canceled AND selected) / nullif(count(*) FILTER (WHERE selected), 0) AS precision,
  count(*) FILTER (WHERE canceled AND selected) / nullif(count(*) FILTER (WHERE canceled), 0) AS recall,
  sum(saved) FILTER (WHERE selected) AS total_expected_mrr_saved,
  sum(cost) FILTER (WHERE selected) AS total_action_cost
FROM ranked
GROUP BY snapshot_date
