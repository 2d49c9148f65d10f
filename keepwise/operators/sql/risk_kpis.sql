WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT
  CAST(count(*) FILTER (WHERE predicted_prob >= 0.7) AS BIGINT) AS high_risk_customers,
  sum(mrr_at_risk) AS total_mrr_at_risk,
  avg(predicted_prob) AS avg_predicted_prob
FROM scores
WHERE snapshot_date = (SELECT max(snapshot_date) FROM batch_predictions)
