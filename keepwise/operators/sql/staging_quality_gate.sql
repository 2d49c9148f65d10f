WITH {staged_subscribers}, {usage_features}, {retention_inputs},
usage_day AS (
  SELECT customer_id FROM usage_events
  WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    AND CAST(timezone('UTC', event_ts) AS DATE) <= DATE '2024-06-30'
  GROUP BY customer_id, CAST(timezone('UTC', event_ts) AS DATE)
),
billing_m AS (
  SELECT customer_id FROM invoices WHERE invoice_date <= DATE '2024-06-30'
  GROUP BY customer_id, date_trunc('month', invoice_date)
),
support_m AS (
  SELECT customer_id FROM support_tickets WHERE CAST(timezone('UTC', created_at) AS DATE) <= DATE '2024-06-30'
  GROUP BY customer_id, date_trunc('month', CAST(timezone('UTC', created_at) AS DATE))
),
tests AS (
  SELECT 'not_null_clean_subscribers_customer_id' AS check_name,
    (SELECT count(*) FROM clean WHERE customer_id IS NULL) AS failed_rows
  UNION ALL SELECT 'not_null_subscriptions_customer_id', (SELECT count(*) FROM subs WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null_customer_dimension_customer_id', (SELECT count(*) FROM chosen WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null_usage_daily_customer_id', (SELECT count(*) FROM usage_day WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null_billing_monthly_customer_id', (SELECT count(*) FROM billing_m WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null_support_monthly_customer_id', (SELECT count(*) FROM support_m WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null_health_snapshot_customer_id', (SELECT count(*) FROM health WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null_subscription_snapshot_monthly_mrr', (SELECT count(*) FROM subs WHERE monthly_mrr IS NULL)
  UNION ALL SELECT 'not_null_training_set_churned_30d', (SELECT count(*) FROM training WHERE churned_30d IS NULL)
  UNION ALL SELECT 'unique_clean_subscribers_customer_id',
    (SELECT count(*) FROM (SELECT customer_id FROM clean WHERE customer_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_subscriptions_customer_id',
    (SELECT count(*) FROM (SELECT customer_id FROM subs WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_customer_dimension_customer_id',
    (SELECT count(*) FROM (SELECT customer_id FROM chosen WHERE customer_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
)
SELECT check_name, CAST(failed_rows AS BIGINT) AS failed_rows, failed_rows = 0 AS passed FROM tests
