scores AS (
  SELECT
    snapshot_date,
    customer_id,
    CAST(predicted_churned_30d.scores[2] AS DOUBLE) AS predicted_prob,
    monthly_mrr,
    CAST(predicted_churned_30d.scores[2] AS DOUBLE) * monthly_mrr AS mrr_at_risk
  FROM batch_predictions
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id) = 1
),
health AS (
  SELECT
    s.customer_id,
    DATE '2024-06-30' AS snapshot_date,
    s.monthly_mrr,
    t.usage_drop_pct,
    coalesce(f.failed_invoices_90d, 0) AS failed_invoices_90d,
    coalesce(h.avg_resolution_hours_30d, 0.0) AS avg_resolution_hours_30d,
    s.status,
    s.start_date
  FROM subs s
  LEFT JOIN trend_pct t USING (customer_id)
  LEFT JOIN failed f USING (customer_id)
  LEFT JOIN hours h USING (customer_id)
),
training AS (
  SELECT
    snapshot_date, customer_id, monthly_mrr,
    coalesce(usage_drop_pct, 0.0) AS usage_drop_pct,
    failed_invoices_90d, avg_resolution_hours_30d,
    CAST(CASE WHEN status = 'canceled' THEN 1 ELSE 0 END AS BIGINT) AS churned_30d
  FROM health
  WHERE date_diff('day', start_date, snapshot_date) >= 14
),
actions AS (
  SELECT
    s.*,
    CASE
      WHEN t.failed_invoices_90d >= 2 THEN 'payment_issues'
      WHEN t.avg_resolution_hours_30d > 48 THEN 'support_pain'
      WHEN t.usage_drop_pct < -0.3 THEN 'usage_drop'
      ELSE 'general_engagement_risk'
    END AS primary_risk_driver
  FROM scores s
  LEFT JOIN training t USING (customer_id)
),
priced AS (
  SELECT
    a.*,
    CASE primary_risk_driver WHEN 'payment_issues' THEN 8.0 WHEN 'usage_drop' THEN 25.0
      WHEN 'support_pain' THEN 30.0 ELSE 2.0 END::DOUBLE AS action_cost,
    CASE primary_risk_driver WHEN 'payment_issues' THEN 0.18 WHEN 'usage_drop' THEN 0.28
      WHEN 'support_pain' THEN 0.32 ELSE 0.07 END::DOUBLE AS action_success_rate
  FROM actions a
),
decisions AS (
  SELECT
    *,
    predicted_prob * monthly_mrr * action_success_rate AS expected_mrr_saved,
    predicted_prob * monthly_mrr * action_success_rate - action_cost AS roi_score
  FROM priced
),
ranked AS (
  SELECT
    *,
    row_number() OVER (
      PARTITION BY snapshot_date
      ORDER BY roi_score DESC NULLS LAST, customer_id ASC
    ) AS priority_rank
  FROM decisions
)
