WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT snapshot_date, customer_id, predicted_prob, monthly_mrr, mrr_at_risk, primary_risk_driver,
  expected_mrr_saved, roi_score, CAST(priority_rank AS BIGINT) AS priority_rank,
  priority_rank <= 200 AS selected_for_intervention
FROM ranked
