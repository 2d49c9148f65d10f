WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT snapshot_date, avg(predicted_prob) AS avg_predicted_prob FROM scores GROUP BY 1 ORDER BY 1
