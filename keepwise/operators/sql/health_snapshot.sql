WITH {staged_subscribers}, {usage_features}
SELECT
  s.customer_id,
  DATE '2024-06-30' AS snapshot_date,
  s.monthly_mrr,
  t.usage_drop_pct,
  coalesce(f.failed_invoices_90d, 0) AS failed_invoices_90d,
  coalesce(h.avg_resolution_hours_30d, 0.0) AS avg_resolution_hours_30d
FROM subs s
LEFT JOIN trend_pct t USING (customer_id)
LEFT JOIN failed f USING (customer_id)
LEFT JOIN hours h USING (customer_id)
