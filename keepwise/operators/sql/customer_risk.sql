WITH {staged_subscribers}, {usage_features}, {retention_inputs},
latest AS (
  SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) = 1
)
SELECT
  l.customer_id, l.snapshot_date, l.predicted_prob, l.monthly_mrr, l.mrr_at_risk, r.primary_risk_driver,
  r.expected_mrr_saved, r.roi_score, r.priority_rank <= 200 AS selected_for_intervention
FROM latest l
LEFT JOIN ranked r USING (customer_id, snapshot_date)
