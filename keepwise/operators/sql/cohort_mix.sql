WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT primary_risk_driver, CAST(count(*) AS BIGINT) AS customers
FROM ranked
WHERE priority_rank <= 200 AND snapshot_date = (SELECT max(snapshot_date) FROM batch_predictions)
GROUP BY 1
ORDER BY customers DESC, primary_risk_driver
