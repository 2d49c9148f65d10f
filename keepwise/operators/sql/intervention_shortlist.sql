WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT
  r.customer_id, r.predicted_prob, r.monthly_mrr, r.mrr_at_risk, r.primary_risk_driver,
  CASE r.primary_risk_driver WHEN 'payment_issues' THEN 'billing_outreach' WHEN 'usage_drop' THEN 'product_training_call'
    WHEN 'support_pain' THEN 'priority_support_callback' ELSE 'csm_checkin_email' END AS policy_action_name,
  r.roi_score, r.expected_mrr_saved,
  CASE WHEN c.customer_id IS NULL THEN NULL
       WHEN lower(c.contract) LIKE '%two year%' THEN 'enterprise'
       WHEN lower(c.contract) LIKE '%one year%' THEN 'pro' ELSE 'basic' END AS plan_tier,
  CAST(r.priority_rank AS BIGINT) AS priority_rank
FROM ranked r
LEFT JOIN chosen c USING (customer_id)
WHERE r.priority_rank <= 200 AND r.snapshot_date = (SELECT max(snapshot_date) FROM batch_predictions)
ORDER BY r.priority_rank
