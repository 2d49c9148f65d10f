WITH objects AS MATERIALIZED (
    SELECT DISTINCT message_id, publish_ts, value FROM usage_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
decoded AS (
    SELECT publish_ts AT TIME ZONE 'UTC' AS published, value ->> '$.customer_id' AS customer_id,
           try_strptime(value ->> '$.event_ts', '%Y-%m-%d %H:%M:%S') AS event_ts
    FROM objects
),
on_time AS (
    SELECT customer_id, event_ts,
           lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) AS before
    FROM decoded
    WHERE customer_id IS NOT NULL AND event_ts <= published AND event_ts >= published - INTERVAL 24 HOURS
),
numbered AS (
    SELECT customer_id, event_ts,
           sum(CASE WHEN before IS NULL OR event_ts >= before + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
               OVER (PARTITION BY customer_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS number
    FROM on_time
)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events
FROM numbered GROUP BY customer_id, number
