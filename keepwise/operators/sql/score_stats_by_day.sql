WITH scores AS (
  SELECT snapshot_date, customer_id, CAST(predicted_churned_30d.scores[2] AS DOUBLE) AS p
  FROM batch_predictions
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id) = 1
)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS scored_customers, avg(p) AS avg_score, stddev_samp(p) AS std_score
FROM scores
GROUP BY 1
