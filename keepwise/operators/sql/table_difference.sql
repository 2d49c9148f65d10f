WITH published AS (
    SELECT customer_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS usage_date, count(*) AS usage_events
    FROM usage_events
    WHERE customer_id IS NOT NULL AND CAST(event_ts AT TIME ZONE 'UTC' AS DATE) <= DATE '2024-06-30' GROUP BY 1, 2
),
rebuilt AS (
    SELECT customer_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS usage_date, count(*) AS usage_events
    FROM (SELECT DISTINCT * FROM usage_events)
    WHERE customer_id IS NOT NULL AND CAST(event_ts AT TIME ZONE 'UTC' AS DATE) <= DATE '2024-06-30' GROUP BY 1, 2
)
SELECT customer_id, usage_date, usage_events, CAST(sum(p) AS BIGINT) AS published_rows, CAST(sum(r) AS BIGINT) AS rebuilt_rows
FROM (SELECT *, 1 AS p, 0 AS r FROM published UNION ALL SELECT *, 0, 1 FROM rebuilt)
GROUP BY customer_id, usage_date, usage_events HAVING sum(p) <> sum(r)
