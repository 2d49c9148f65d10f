WITH scores AS (
  SELECT CAST(predicted_churned_30d.scores[2] AS DOUBLE) AS p
  FROM batch_predictions
  WHERE snapshot_date = DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id) = 1
),
ranked AS (
  SELECT p, row_number() OVER (ORDER BY p) AS pos, count(*) OVER () AS m FROM scores WHERE p IS NOT NULL
),
picked AS (
  SELECT q.i, r.p
  FROM range(0, 11) AS q(i)
  JOIN ranked r ON r.pos = greatest(1, CAST(ceil(q.i * r.m / 10.0) AS BIGINT))
)
SELECT
  DATE '2024-06-30' AS snapshot_date,
  (SELECT avg(p) FROM scores) AS avg_prob,
  (SELECT stddev_samp(p) FROM scores) AS std_prob,
  (SELECT CAST(count(*) AS BIGINT) FROM scores) AS scored_customers,
  (SELECT string_agg(printf('%.4f', p), ', ' ORDER BY i) FROM picked) AS deciles_text
