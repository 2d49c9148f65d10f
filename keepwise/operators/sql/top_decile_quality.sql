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
),
agg AS (
  SELECT
    CAST(count(*) AS BIGINT) AS scored_customers,
    CAST(count(*) FILTER (WHERE pos <= ceil(n / 10.0)) AS BIGINT) AS customers_in_top10pct,
    CAST(count(*) FILTER (WHERE pos <= ceil(n / 10.0) AND churned_30d = 1) AS BIGINT) AS canceled_in_top10pct,
    CAST(coalesce(sum(churned_30d), 0) AS BIGINT) AS all_canceled
  FROM decile_ranked
)
SELECT
  DATE '2024-06-30' AS snapshot_date,
  *,
  canceled_in_top10pct / nullif(customers_in_top10pct, 0) AS precision_at_10,
  canceled_in_top10pct / nullif(all_canceled, 0) AS recall_at_10
FROM agg
