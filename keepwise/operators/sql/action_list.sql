WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT
  snapshot_date, customer_id, predicted_prob, monthly_mrr, mrr_at_risk, primary_risk_driver,
  CASE primary_risk_driver WHEN 'payment_issues' THEN 'billing_outreach' WHEN 'support_pain' THEN 'csm_escalation'
    WHEN 'usage_drop' THEN 'product_training_session' ELSE 'retention_email_and_checkin' END AS recommended_action,
  predicted_prob * monthly_mrr AS priority_score
FROM actions
