WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT
  CASE primary_risk_driver WHEN 'payment_issues' THEN 'billing_outreach' WHEN 'usage_drop' THEN 'product_training_call'
    WHEN 'support_pain' THEN 'priority_support_callback' ELSE 'csm_checkin_email' END AS policy_action_name,
  CAST(count(*) AS BIGINT) AS customers
FROM ranked
WHERE priority_rank <= 200 AND snapshot_date = (SELECT max(snapshot_date) FROM batch_predictions)
GROUP BY 1
ORDER BY customers DESC, policy_action_name
