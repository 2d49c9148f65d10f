WITH {usage_features}
SELECT customer_id, failed_invoices_90d FROM failed
