WITH labelled AS (
  SELECT CAST(predicted_churned_30d.scores[2] AS DOUBLE) AS p, churned_30d AS y
  FROM batch_predictions
  WHERE snapshot_date = DATE '2024-06-30'
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id) = 1
),
rows AS (SELECT * FROM labelled WHERE p IS NOT NULL),
ranked AS (
  SELECT *, rank() OVER (ORDER BY p) AS lo, count(*) OVER (PARTITION BY p) AS ties FROM rows
),
counts AS (
  SELECT
    sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos,
    sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS neg,
    sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum,
    sum(CASE WHEN p >= 0.5 AND y = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN p >= 0.5 AND y <> 1 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN p < 0.5 AND y = 1 THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN p < 0.5 AND y <> 1 THEN 1 ELSE 0 END) AS tn,
    avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
          + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM ranked
)
SELECT
  (rank_sum - pos * (pos + 1) / 2.0) / nullif(pos * neg, 0) AS roc_auc,
  log_loss,
  tp / nullif(tp + fp, 0) AS precision,
  tp / nullif(tp + fn, 0) AS recall,
  (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
  2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
    / nullif((tp / nullif(tp + fp, 0)) + (tp / nullif(tp + fn, 0)), 0) AS f1_score
FROM counts
