WITH scores AS (
  SELECT CAST(predicted_churned_30d.scores[2] AS DOUBLE) AS p
  FROM batch_predictions
  WHERE snapshot_date = DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id) = 1
),
ranked AS (
  SELECT p, row_number() OVER (ORDER BY p) AS pos, count(*) OVER () AS m
  FROM scores
  WHERE p IS NOT NULL
),
picked AS (
  SELECT q.i, r.p
  FROM range(0, 11) AS q(i)
  JOIN ranked r ON r.pos = greatest(1, CAST(ceil(q.i * r.m / 10.0) AS BIGINT))
),
deciles AS (
  SELECT list(p ORDER BY i) AS prob_deciles FROM picked
),
stats AS (
  SELECT avg(p) AS avg_prob, stddev_samp(p) AS std_prob, CAST(count(*) AS BIGINT) AS scored_customers FROM scores
)
SELECT DATE '2024-06-30' AS snapshot_date, deciles.prob_deciles, stats.avg_prob, stats.std_prob, stats.scored_customers
FROM deciles, stats
