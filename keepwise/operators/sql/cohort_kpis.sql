WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT CAST(count(*) AS BIGINT) AS selected_customers, sum(expected_mrr_saved) AS total_expected_mrr_saved,
  sum(mrr_at_risk) AS total_mrr_at_risk
FROM ranked
WHERE priority_rank <= 200 AND snapshot_date = (SELECT max(snapshot_date) FROM batch_predictions)
