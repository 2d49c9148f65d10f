WITH {usage_features}
SELECT customer_id, usage_30d, usage_prev_30d, usage_drop_pct FROM trend_pct
