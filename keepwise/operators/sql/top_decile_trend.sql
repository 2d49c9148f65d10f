WITH {staged_subscribers}, {usage_features}, {retention_inputs},
joined AS (
  SELECT s.customer_id, s.predicted_prob, t.churned_30d
  FROM scores s
  JOIN training t USING (customer_id)
  WHERE s.snapshot_date = DATE '2024-06-30'
),
decile_ranked AS (
  SELECT *, row_number() OVER (ORDER BY predicted_prob DESC NULLS LAST, customer_id) AS pos,
    count(*) OVER () AS n
  FROM joined
)
SELECT
  DATE '2024-06-30' AS snapshot_date,
  count(*) FILTER (WHERE pos <= ceil(n / 10.0) AND churned_30d = 1)
    / nullif(count(*) FILTER (WHERE pos <= ceil(n / 10.0)), 0) AS precision_at_10,
  count(*) FILTER (WHERE pos <= ceil(n / 10.0) AND churned_30d = 1) / nullif(sum(churned_30d), 0) AS recall_at_10
FROM decile_ranked
