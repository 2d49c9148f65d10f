WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT snapshot_date, customer_id, predicted_prob, monthly_mrr, mrr_at_risk, primary_risk_driver,
  expected_mrr_saved, roi_score, CAST(priority_rank AS BIGINT) AS priority_rank
FROM ranked
WHERE snapshot_date = (SELECT max(snapshot_date) FROM batch_predictions) AND priority_rank <= 200
ORDER BY priority_rank
