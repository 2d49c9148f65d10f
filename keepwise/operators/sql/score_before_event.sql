WITH happened AS (
    SELECT 'invoice' AS event_kind, invoice_id AS event_id, customer_id, invoice_date AS event_date FROM invoices
    UNION ALL
    SELECT 'ticket', CAST(ticket_id AS VARCHAR), customer_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) FROM support_tickets
),
scores AS (
    SELECT DISTINCT customer_id, snapshot_date, predicted_churned_30d.scores[2] AS predicted_prob
    FROM batch_predictions
    WHERE predicted_churned_30d.scores[2] IS NOT NULL
)
SELECT h.event_kind, h.event_id, h.customer_id, h.event_date, s.snapshot_date AS score_date, s.predicted_prob
FROM happened h ASOF LEFT JOIN scores s ON h.customer_id = s.customer_id AND h.event_date > s.snapshot_date
