SELECT event_id, customer_id, event_ts, event_type FROM usage_events WHERE customer_id IS NULL
