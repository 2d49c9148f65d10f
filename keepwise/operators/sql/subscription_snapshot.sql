WITH {staged_subscribers}
SELECT customer_id, status, monthly_mrr, start_date, cancel_date, DATE '2024-06-30' AS snapshot_date FROM subs
