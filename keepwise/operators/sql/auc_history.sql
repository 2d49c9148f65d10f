SELECT
  run_ts,
  max(auc) FILTER (WHERE model_name = 'churn_logreg_baseline') AS baseline_auc,
  max(auc) FILTER (WHERE model_name = 'churn_tabular_challenger') AS challenger_auc
FROM model_metrics_log
WHERE model_name IN ('churn_logreg_baseline', 'churn_tabular_challenger')
GROUP BY run_ts
ORDER BY run_ts
