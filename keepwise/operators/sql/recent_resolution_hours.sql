WITH {usage_features}
SELECT customer_id, avg_resolution_hours_30d FROM hours
