WITH versions AS (
    SELECT customer_id, ticket_id, created_at, max(resolution_hours) AS hours
    FROM support_tickets
    WHERE created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY ALL
),
spans AS (
    SELECT customer_id, ticket_id, created_at, epoch_us(created_at) AS begins,
           CASE WHEN hours IS NULL THEN epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00')
                ELSE epoch_us(created_at) + CAST(round(hours * 3600000000) AS BIGINT) END AS ends
    FROM versions
    WHERE hours IS NULL OR hours > 0
)
SELECT a.customer_id, a.ticket_id AS first_ticket_id, a.created_at AS first_created_at,
       b.ticket_id AS second_ticket_id, b.created_at AS second_created_at,
       (least(a.ends, b.ends) - b.begins) / 3600000000 AS overlap_hours
FROM spans a JOIN spans b ON a.customer_id = b.customer_id AND (a.begins, a.ticket_id) < (b.begins, b.ticket_id) AND b.begins < a.ends
