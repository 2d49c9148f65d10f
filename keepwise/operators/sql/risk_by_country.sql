WITH {staged_subscribers}, {usage_features}, {retention_inputs}
SELECT CASE WHEN c.customer_id IS NULL THEN NULL ELSE 'US' END AS country, sum(s.mrr_at_risk) AS total_mrr_at_risk
FROM scores s
LEFT JOIN chosen c USING (customer_id)
WHERE s.snapshot_date = (SELECT max(snapshot_date) FROM batch_predictions)
GROUP BY 1
ORDER BY total_mrr_at_risk DESC NULLS LAST
LIMIT 500
